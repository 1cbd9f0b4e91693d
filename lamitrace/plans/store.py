"""Stored tables: the cleaned movements, their totals for exploring, and the quarantine of unreadable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lamitrace.operators.explore import movement_panel
from lamitrace.operators.normalize import normalize_movements, parse_rejects


def write_normalized_store(raw: DataFrame, out_path: str, max_records_per_file: int = 5_000_000,
                           row_group_bytes: int = 32 * 2 ** 20, keys_per_row_group: int = 200_000) -> None:
    """Clean raw movements and write them partitioned by ANIO (null years in their
    own partition), replacing the whole table.

    Readers prune by year, skip reparsing text, and look up one lot or order by reading
    a few row groups. For that, rows lie by lot within each year, so a lot's rows fill
    neighbouring row groups whose smallest and largest lot tell readers to skip the
    others. An order draws on several lots; Bloom filters, sized for
    keys_per_row_group different values, say which row groups can hold it. Tasks take ranges
    of year, lot and ID, so the blank lot is spread over many.
    """
    clean = normalize_movements(raw)
    writer = (clean.repartitionByRange("ANIO", "LOTE", "ID").sortWithinPartitions("ANIO", "LOTE", "ID")
              .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).option("parquet.block.size", row_group_bytes))
    for key in ("LOTE", "ORDEN"):
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option(
            f"parquet.bloom.filter.expected.ndv#{key}", keys_per_row_group)
    writer.partitionBy("ANIO").parquet(out_path)


def read_normalized_store(spark, path: str) -> DataFrame:
    """The stored cleaned movements with the declared column order."""
    from lamitrace.schemas import NORMALIZED_COLUMNS

    return spark.read.parquet(path).select(*NORMALIZED_COLUMNS)


def write_movement_panel(mov: DataFrame, out_path: str) -> None:
    """Store the totals and sketches that explore_panel reads, replacing the previous ones."""
    movement_panel(mov).write.mode("overwrite").parquet(out_path)


def write_parse_rejects(raw: DataFrame, out_path: str) -> None:
    """Write the rows with unreadable quantity, amount or date to a quarantine folder.

    The same rows stay in the cleaned movements with null values.
    """
    parse_rejects(raw).write.mode("overwrite").parquet(out_path)
