"""Snapshot loads: copy a source into a Parquet folder and record a load audit.

Executors read and write the rows in parallel with no shuffle; only the audit
numbers (row count, seconds, size) reach the driver. The row count is observed
on the write itself, so the source is read once.
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamitrace.config import DEFAULT_FAMILY, Family
from lamitrace.functions import pad_order
from lamitrace.schemas import MOVEMENTS_SCHEMA, PREPACK_SCHEMA
from lamitrace.sources.jdbc import read_source
from lamitrace.sources.tables import read_table

AUDIT_SCHEMA = T.StructType([
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("megabytes", T.DoubleType()),
    T.StructField("path", T.StringType()),
])


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def audit_path(out_path: str) -> str:
    """Where the audit of a snapshot is written: a sibling folder ``<snapshot>_audit``."""
    return out_path.rstrip("/") + "_audit"


def write_snapshot(spark: SparkSession, rows: DataFrame, out_path: str, source: str,
                   sort: list | None = None) -> DataFrame:
    """Write ``rows`` to ``out_path`` (replacing it) and return the one-row audit.

    The audit (load start, source, rows written, seconds, megabytes, path) is
    also written as JSON beside the snapshot. A rerun after a stop replaces any
    partial output, because the write overwrites the whole folder.
    """
    started = datetime.datetime.now(datetime.timezone.utc)
    clock = time.monotonic()
    observed = Observation("snapshot_rows")
    out = rows.observe(observed, F.count(F.lit(1)).alias("rows"))
    if sort:
        out = out.sortWithinPartitions(*sort)
    out.write.mode("overwrite").parquet(out_path)
    written = int(observed.get["rows"])
    seconds = max(time.monotonic() - clock, 1e-6)
    megabytes = folder_bytes(spark, out_path) / (1024 ** 2)
    audit = spark.createDataFrame([(started, source, written, seconds, megabytes, out_path)], AUDIT_SCHEMA)
    audit.coalesce(1).write.mode("overwrite").json(audit_path(out_path))
    return audit


def _source_rows(spark: SparkSession, source: str, name: str, properties: dict[str, str] | None) -> DataFrame:
    """A table from its Parquet path, or by its name from the database at a jdbc: address."""
    return read_source(spark, source, name, properties) if source.startswith("jdbc:") else read_table(spark, source, name)


def movements_snapshot(spark: SparkSession, source_path: str, out_path: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Copy every row and all 21 columns of a movements source, declared types,
    no cleaning or de-duplication. Returns the load audit.

    The source is a Parquet path or a jdbc: address, with its driver and user in properties."""
    rows = _source_rows(spark, source_path, "movements", properties)
    return write_snapshot(spark, rows, out_path, source=source_path)


def movements_snapshot_from_frame(spark: SparkSession, rows: DataFrame, out_path: str, source: str) -> DataFrame:
    """Snapshot of movements that were read elsewhere (a JDBC source, for instance)."""
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MOVEMENTS_SCHEMA.fields])
    return write_snapshot(spark, rows, out_path, source=source)


def prepack_rows(prepack: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Pre-packing notifications only (cancelled included), ORDEN padded, other columns unchanged."""
    return (prepack.where(F.col("CLV_MODEL") == F.lit(family.prepack_model))
            .withColumn("ORDEN", pad_order("ORDEN"))
            .select(*[f.name for f in PREPACK_SCHEMA.fields]))


def prepack_snapshot(spark: SparkSession, source_path: str, out_path: str,
                     family: Family = DEFAULT_FAMILY, properties: dict[str, str] | None = None) -> DataFrame:
    """Snapshot of pre-packing notifications, newest first, with its load audit.

    Rows are range-partitioned by notification time (newest first, null times
    last) so part files in name order read newest first; there is no single
    sorted task.
    """
    rows = prepack_rows(_source_rows(spark, source_path, "prepack", properties), family)
    newest_first = F.col("DATE_NOTIF").desc_nulls_last()
    ordered = rows.repartitionByRange(newest_first)
    return write_snapshot(spark, ordered, out_path, source=source_path, sort=[newest_first])
