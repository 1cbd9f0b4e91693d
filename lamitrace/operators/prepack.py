"""Order status and order-to-product map from pre-packing notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.config import CANCELLED_MARK, DEFAULT_FAMILY, PENDING_LABEL, PREPACKED_LABEL, Family
from lamitrace.functions import pad_order, strip_ws


def prepack_notifications(prepack: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Pre-packing rows only, ORDEN padded; cancelled ones too unless the family
    setting leaves them out."""
    rows = prepack.where(F.col("CLV_MODEL") == F.lit(family.prepack_model))
    if not family.include_cancelled:
        rows = rows.where(F.coalesce(F.col("ANULADO") != F.lit(CANCELLED_MARK), F.lit(True)))
    return rows.withColumn("ORDEN", pad_order("ORDEN"))


def prepack_status(prepack: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Distinct padded orders that have a pre-packing notification, as PREEMPAQUE."""
    return (prepack_notifications(prepack, family).select("ORDEN").distinct()
            .withColumn("ESTADO_PREEMPAQUE", F.lit(PREPACKED_LABEL)))


def order_product_map(prepack: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """ORDEN and the stripped ZFER of its latest pre-packing notification.

    Latest by DATE_NOTIF with null times last; equal times go to the smallest
    ZFER text, null last. Built as a min over an ordering struct, so the hash
    aggregate pre-reduces map-side and an order with many notifications is not
    a hot group.
    """
    rows = prepack_notifications(prepack, family).select(
        "ORDEN",
        F.struct(
            F.col("DATE_NOTIF").isNull().alias("no_time"),
            (-F.unix_micros("DATE_NOTIF")).alias("newest"),
            F.col("ZFER").isNull().alias("no_product"),
            strip_ws("ZFER").alias("ZFER"),
        ).alias("pick"),
    )
    return rows.groupBy("ORDEN").agg(F.min("pick").alias("pick")).select("ORDEN", F.col("pick.ZFER").alias("ZFER"))


def attach_status(df: DataFrame, status: DataFrame) -> DataFrame:
    """Add ESTADO_PREEMPAQUE by ORDEN: PREEMPAQUE when in ``status``, else PENDIENTE."""
    marked = df.join(status.select("ORDEN", F.lit(True).alias("_prepacked")), "ORDEN", "left")
    return marked.withColumn(
        "ESTADO_PREEMPAQUE",
        F.when(F.col("_prepacked").isNotNull(), F.lit(PREPACKED_LABEL)).otherwise(F.lit(PENDING_LABEL)),
    ).drop("_prepacked")
