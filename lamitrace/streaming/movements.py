"""Structured Streaming jobs over a folder of movement files.

All three jobs declare the 21-column input schema (no inference), keep their
progress in a checkpoint folder, and can be stopped and restarted without
losing or repeating rows:

* ``normalize_stream`` appends cleaned rows to a Parquet table; the file sink's
  commit log makes each micro-batch land exactly once.
* ``material_monthly_amount_stream`` keeps amount per (material, month) in the
  aggregation state store and rewrites the result table each micro-batch, so
  late rows for an old month still update it.
* ``trace_origin_stream`` keeps the origin trace current even when a receipt
  that makes a lot a seed arrives after that lot's consumption rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lamitrace.config import DEFAULT_FAMILY, DIRECT_LABEL, INHERITED_LABEL, Family
from lamitrace.operators.lineage import family_text, origin_row, production_consumption
from lamitrace.operators.normalize import normalize_movements
from lamitrace.schemas import MOVEMENTS_SCHEMA, NORMALIZED_SCHEMA

LOT_BUCKETS = 64


def movement_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Raw movements arriving as Parquet files in the folder ``source``, declared schema.

    ``file_glob`` keeps only matching file names (such as 'movements*.parquet'
    in a landing folder shared with other extracts).
    """
    reader = spark.readStream.schema(MOVEMENTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def normalize_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> StreamingQuery:
    """Append the cleaned form of every arriving movement to ``out_path``."""
    clean = normalize_movements(movement_stream(spark, source, max_files_per_trigger, file_glob))
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _start(writer, available_now)


def material_monthly_amount_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                                   available_now: bool = True, max_files_per_trigger: int | None = None,
                                   file_glob: str | None = None) -> StreamingQuery:
    """Keep ``out_path`` equal to the amount per (MATERIAL, mes) over all input so far.

    The running sums live in the checkpointed state store (one entry per
    material and month, null groups included); each micro-batch rewrites the
    result table from the complete state, so replaying a batch after a stop
    writes the same table.
    """
    clean = normalize_movements(movement_stream(spark, source, max_files_per_trigger, file_glob))
    sums = clean.groupBy("MATERIAL", F.col("MES").alias("mes")).agg(F.sum(F.abs("IMPORTE_N")).alias("importe"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _start(writer, available_now)


def _read_epochs(spark: SparkSession, path: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows of ``path`` written by epochs earlier than ``before``; empty when nothing exists yet."""
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise
    return df.where(F.col("epoch") < F.lit(before))


def _lot_bucket(c) -> F.Column:
    return F.pmod(F.xxhash64(F.coalesce(c, F.lit("\u0000null"))), F.lit(LOT_BUCKETS))


TRACED_SCHEMA = T.StructType(NORMALIZED_SCHEMA.fields + [T.StructField("tipo_y3", T.StringType())])
SEED_SCHEMA = T.StructType([T.StructField("LOTE", T.StringType())])
BATCH_SCHEMA = T.StructType(TRACED_SCHEMA.fields + [
    T.StructField("state", T.StringType()), T.StructField("lot_bucket", T.LongType())])
EMITTED, PENDING = "emitted", "pending"


def trace_origin_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, state_dir: str,
                       family: Family = DEFAULT_FAMILY) -> None:
    """Advance the origin trace by one micro-batch of raw movements.

    Writes three epoch partitions, each replaced if the epoch is replayed:
    ``batch`` holds the batch's production rows once, marked emitted (family
    text or a seed lot known by now) or pending (a lot not yet a seed), and
    bucketed by lot; ``late`` holds pending rows of earlier epochs whose lot
    became a seed in this epoch; ``seeds`` holds the lots that became seeds
    here. Reads see earlier epochs only, so every traced row is emitted
    exactly once, in the epoch where both it and its seed have arrived.
    """
    base = state_dir.rstrip("/")
    mov = normalize_movements(batch)
    prior_seeds = _read_epochs(spark, f"{base}/seeds", SEED_SCHEMA, epoch_id).select("LOTE")
    batch_seeds = mov.where(origin_row(family)).select("LOTE").distinct()
    new_seeds = batch_seeds.join(
        prior_seeds, batch_seeds["LOTE"].eqNullSafe(prior_seeds["LOTE"]), "left_anti").persist()
    try:
        seeds = prior_seeds.unionByName(new_seeds).select(F.col("LOTE").alias("_seed_lot")).withColumn(
            "_is_seed", F.lit(True))
        production = mov.where(production_consumption(family)).withColumn("_y3", family_text(family))
        marked = production.join(seeds, production["LOTE"].eqNullSafe(seeds["_seed_lot"]), "left")
        traced = F.col("_y3") | F.col("_is_seed").isNotNull()
        rows = marked.select(
            *[F.col(f.name) for f in NORMALIZED_SCHEMA.fields],
            F.when(F.col("_y3"), F.lit(DIRECT_LABEL)).otherwise(F.lit(INHERITED_LABEL)).alias("tipo_y3"),
            F.when(traced, F.lit(EMITTED)).otherwise(F.lit(PENDING)).alias("state"),
            _lot_bucket(F.col("LOTE")).alias("lot_bucket"),
        )
        # One write of the batch. Tasks take ranges of equal size, so each bucket is in few files
        # and the rows of a large lot, such as the blank one, are spread over several tasks.
        rows.repartitionByRange("state", "lot_bucket", "LOTE", "ID").write.mode("overwrite").partitionBy(
            "state", "lot_bucket").parquet(f"{base}/batch/epoch={epoch_id}")

        # Only the buckets holding a new seed are read back (partition pruning).
        buckets = [r["b"] for r in new_seeds.select(_lot_bucket(F.col("LOTE")).alias("b")).distinct().collect()]
        earlier = _read_epochs(spark, f"{base}/batch", BATCH_SCHEMA, epoch_id)
        pending = earlier.where((F.col("state") == F.lit(PENDING))
                                & (F.col("lot_bucket").isin(*buckets) if buckets else F.lit(False)))
        claimed = pending.join(new_seeds, pending["LOTE"].eqNullSafe(new_seeds["LOTE"]), "left_semi")
        claimed.select(*[f.name for f in TRACED_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{base}/late/epoch={epoch_id}")
        new_seeds.write.mode("overwrite").parquet(f"{base}/seeds/epoch={epoch_id}")
    finally:
        new_seeds.unpersist()


def trace_origin_stream(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                        family: Family = DEFAULT_FAMILY, available_now: bool = True,
                        max_files_per_trigger: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Keep the origin trace of all movements read so far under ``state_dir/rows``."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        trace_origin_batch(spark, batch, epoch_id, state_dir, family)

    writer = (movement_stream(spark, source, max_files_per_trigger, file_glob).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(process))
    return _start(writer, available_now)


def read_traced(spark: SparkSession, state_dir: str) -> DataFrame:
    """The origin trace kept by trace_origin_stream, as a table."""
    base = state_dir.rstrip("/")
    columns = [f.name for f in TRACED_SCHEMA.fields]
    emitted = _read_epochs(spark, f"{base}/batch", BATCH_SCHEMA, 2 ** 62).where(F.col("state") == F.lit(EMITTED))
    late = _read_epochs(spark, f"{base}/late", TRACED_SCHEMA, 2 ** 62)
    return emitted.select(*columns).unionByName(late.select(*columns))
