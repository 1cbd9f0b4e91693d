"""Loading all four sources in one run, so that every report reads the same state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_FAMILY, DEFAULT_LAYERS, Family, LayerRules
from lamitrace.operators.products import product_headers, stock_layers
from lamitrace.plans.reports import new_run, publish, read_report_table
from lamitrace.sources.jdbc import RANGE_KEYS, read_source
from lamitrace.sources.snapshot import prepack_rows, write_snapshot
from lamitrace.sources.tables import read_table, table_path

AUDIT = "load_audit"


def refresh_sources(spark: SparkSession, source: str, out_dir: str, properties: dict[str, str] | None = None,
                    family: Family = DEFAULT_FAMILY, rules: LayerRules = DEFAULT_LAYERS) -> DataFrame:
    """Snapshot movements, notifications, headers and layers; returns one audit row each.

    source is a folder of Parquet tables or a JDBC address, whose tables carry the
    same names. The columns and types of all four are checked before anything is written,
    and the snapshots become current together at the end: a run that fails leaves the
    previous ones in place. ``read_report_table`` reads a current snapshot, ``read_audit``
    the rows returned here, which are written beside the snapshots.
    """
    def opened(name: str) -> DataFrame:
        if source.startswith("jdbc:"):
            return read_source(spark, source, name, properties)
        return read_table(spark, table_path(source, name), name)

    tables = {name: opened(name) for name in RANGE_KEYS}
    newest_first = F.col("DATE_NOTIF").desc_nulls_last()
    wanted = {
        "movements": tables["movements"],
        "prepack": prepack_rows(tables["prepack"], family).repartitionByRange(newest_first),
        "product_header": product_headers(tables["product_header"]),
        "bom": stock_layers(tables["bom"], rules),
    }
    run_dir, counts, audits = new_run(out_dir), {}, []
    for name, rows in wanted.items():
        path = f"{run_dir}/{name}"
        audit = write_snapshot(spark, rows, path, source=name, sort=[newest_first] if name == "prepack" else None)
        counts[name] = audit.first()["rows"]
        audits.append(audit.select(
            "source", F.lit(tables[name].count()).cast("bigint").alias("source_rows"), "rows",
            F.lit(spark.read.parquet(path).select(RANGE_KEYS[name]).distinct().count()).cast("bigint").alias("distinct_keys"),
            "loaded_at", "seconds", "megabytes", "path"))
    reduce(DataFrame.unionByName, audits).coalesce(1).write.parquet(f"{run_dir}/{AUDIT}")
    publish(spark, run_dir, counts)
    return spark.read.parquet(f"{run_dir}/{AUDIT}")


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the current snapshots were loaded from: one row per source."""
    return read_report_table(spark, out_dir, AUDIT)
