"""Lot report: family lots, their orders, companion materials and totals.

All sums are gross: absolute values are summed, so reversals are never
netted, and quantities are added whatever their unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_FAMILY, Family
from lamitrace.functions import abs_sum, is_blank
from lamitrace.operators.lineage import (
    _seed_set,
    consumption,
    family_text,
    origin_row,
    production_consumption,
    traced_annotated,
    traced_from_annotated,
)
from lamitrace.operators.prepack import attach_status


def lot_summary(traced_origin: DataFrame) -> DataFrame:
    """Per (LOTE, MATERIAL, TEXTO_MATE, tipo_y3): first and last use, days in use,
    distinct orders, movements, square metres and amount. Most orders first."""
    rows = traced_origin.where(
        F.col("LOTE").isNotNull() & F.col("MATERIAL").isNotNull() & F.col("TEXTO_MATE").isNotNull())
    out = rows.groupBy("LOTE", "MATERIAL", "TEXTO_MATE", "tipo_y3").agg(
        F.min("FECHA").alias("primera_orden"),
        F.max("FECHA").alias("ultima_orden"),
        F.count_distinct("ORDEN").alias("ordenes"),
        F.count(F.lit(1)).alias("movimientos"),
        abs_sum("CANTIDAD_N").alias("m2_consumidos"),
        abs_sum("IMPORTE_N").alias("importe_COP"),
    ).withColumn("dias_en_uso", F.datediff("ultima_orden", "primera_orden"))
    return out.select(
        "LOTE", "MATERIAL", "TEXTO_MATE", "tipo_y3", "primera_orden", "ultima_orden",
        "dias_en_uso", "ordenes", "movimientos", "m2_consumidos", "importe_COP",
    ).orderBy(F.desc("ordenes"), "LOTE", "MATERIAL", "TEXTO_MATE", "tipo_y3")


def lot_orders(traced_origin: DataFrame, status: DataFrame) -> DataFrame:
    """Per (LOTE, TEXTO_MATE, ORDEN, ALMACEN): first date, square metres and the
    order's pre-packing status. Aggregated before the status join."""
    rows = traced_origin.where(
        F.col("LOTE").isNotNull() & F.col("TEXTO_MATE").isNotNull() & F.col("ALMACEN").isNotNull())
    agg = rows.groupBy("LOTE", "TEXTO_MATE", "ORDEN", "ALMACEN").agg(
        F.min("FECHA").alias("fecha_orden"),
        abs_sum("CANTIDAD_N").alias("m2_y3"),
    )
    return attach_status(agg, status).select(
        "LOTE", "TEXTO_MATE", "ORDEN", "ALMACEN", "ESTADO_PREEMPAQUE", "fecha_orden", "m2_y3",
    ).orderBy("LOTE", "ORDEN", "TEXTO_MATE", "ALMACEN")


def companion_materials(mov: DataFrame, traced_origin: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Materials without family text issued to family orders, in any warehouse.

    Family orders are the distinct orders of the origin trace (the all-zero
    order included); inherited MODMED rows count as companions.
    """
    orders = traced_origin.select("ORDEN").distinct()
    rows = mov.where(
        consumption(family) & ~family_text(family)
        & F.col("MATERIAL").isNotNull() & F.col("TEXTO_MATE").isNotNull()
    )
    # Grouped by order first, so that the rows of a very large order meet as partial sums.
    per_order = rows.groupBy("ORDEN", "MATERIAL", "TEXTO_MATE").agg(
        abs_sum("CANTIDAD_N").alias("m2"), abs_sum("IMPORTE_N").alias("importe"), F.count(F.lit(1)).alias("n"))
    return per_order.join(orders, "ORDEN", "left_semi").groupBy("MATERIAL", "TEXTO_MATE").agg(
        F.count("ORDEN").alias("ordenes_con_y3"),
        F.sum("m2").alias("m2_total"),
        F.sum("importe").alias("importe_COP"),
        F.sum("n").alias("movimientos"),
    ).orderBy(F.desc("ordenes_con_y3"), "MATERIAL", "TEXTO_MATE")


def top_ranked(df: DataFrame, n: int, order: list, columns: list[str]) -> DataFrame:
    """First ``n`` rows by ``order`` with rank from 1.

    The sort-and-limit plans as a per-partition top-k merged in one task of at
    most ``n`` rows per partition; the rank window then runs over those n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *columns).orderBy("rank")


def companion_top10(companions: DataFrame, n: int = 10) -> DataFrame:
    """The companion materials found in the most family orders."""
    return top_ranked(companions, n, [F.desc("ordenes_con_y3"), F.asc("MATERIAL"), F.asc("TEXTO_MATE")],
                      ["MATERIAL", "TEXTO_MATE", "ordenes_con_y3"])


def lot_receipt_gaps(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Per seed lot (origin rule, blank and null lots aside): its first family
    receipt against its first production issue.

    primera_recepcion: first FECHA of its receiving rows with family text;
    primera_salida: first FECHA of its production-consumption rows (any
    description); dias_hasta_salida: days between them (negative when issued
    before received); salidas_antes: production rows dated before the first
    receipt. Lots issued before they were received are traced anyway (the
    trace ignores time), so this lists them for review. Latest gaps first.
    """
    lots = mov.where(F.col("LOTE").isNotNull() & ~is_blank("LOTE"))
    receipts = lots.where(origin_row(family)).groupBy("LOTE").agg(F.min("FECHA").alias("primera_recepcion"))
    issues = lots.where(production_consumption(family)).join(receipts, "LOTE", "inner")
    first_issue = issues.groupBy("LOTE").agg(
        F.min("FECHA").alias("primera_salida"),
        F.count_if(F.col("FECHA") < F.col("primera_recepcion")).alias("salidas_antes"),
    )
    out = receipts.join(first_issue, "LOTE", "left").select(
        "LOTE", "primera_recepcion", "primera_salida",
        F.datediff("primera_salida", "primera_recepcion").alias("dias_hasta_salida"),
        F.coalesce("salidas_antes", F.lit(0)).cast("bigint").alias("salidas_antes"),
    )
    return out.orderBy(F.asc_nulls_last("dias_hasta_salida"), "LOTE")


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Put one-row totals with distinct columns side by side in one row.

    Each input is a one-row aggregate; they are stacked (missing columns null)
    and folded with max, so no join between them is planned.
    """
    stacked = totals[0]
    for other in totals[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    names = [c for t in totals for c in t.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def lot_kpis_from(annotated: DataFrame, seeds: DataFrame, summary: DataFrame) -> DataFrame:
    """Lot KPIs from the origin trace with its flags, the seed set and the lot summary.

    ``annotated`` holds the traced rows with _y3 and _is_seed (every
    production row with family text or of a seed lot is among them), so the
    direct and inherited counts need no second pass over the movements.
    """
    movement_totals = annotated.agg(
        F.count_if(F.col("_y3")).alias("movimientos_directos"),
        F.count_if(F.col("_is_seed")).alias("movimientos_indirectos"),
        F.count_distinct("LOTE").alias("lotes_distintos"),
        F.count_distinct("ORDEN").alias("ordenes"),
        F.count(F.lit(1)).alias("movimientos"),
    )
    seed_count = seeds.agg(F.count(F.lit(1)).alias("lotes_semilla"))
    spread = summary.agg(
        F.count(F.lit(1)).alias("filas_lotes"),
        F.count_if(F.col("ordenes") == 1).alias("lotes_una_orden"),
        F.count_if(F.col("ordenes") > 10).alias("lotes_mas_10_ordenes"),
        F.max("ordenes").alias("max_ordenes_lote"),
    )
    return combine_totals(seed_count, movement_totals, spread).select(
        "lotes_semilla", "movimientos_directos", "movimientos_indirectos", "lotes_distintos",
        "ordenes", "movimientos", "filas_lotes", "lotes_una_orden", "lotes_mas_10_ordenes",
        "max_ordenes_lote",
    )


def lot_kpis(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """One row of lot-report totals: seed lots, direct and inherited movements (they
    overlap), distinct lots and orders, traced rows, and lot spread over orders."""
    annotated = traced_annotated(mov, family)
    seeds = _seed_set(mov.where(origin_row(family)), family)
    summary = lot_summary(traced_from_annotated(annotated, mov.columns, family))
    return lot_kpis_from(annotated, seeds, summary)


__all__ = [
    "companion_materials",
    "companion_top10",
    "combine_totals",
    "lot_kpis",
    "lot_kpis_from",
    "lot_orders",
    "lot_receipt_gaps",
    "lot_summary",
    "top_ranked",
]


def lot_trace_timeline(traced_any: DataFrame, family: Family = DEFAULT_FAMILY, block: int = 1_000_000) -> DataFrame:
    """Movements of family lots in entry order (ID) with the quantity issued so far.

    salida_acumulada adds absolute issue quantities up to and including the row's
    ID; reversals are not taken off. Rows without a lot are left out. The sum runs
    inside blocks of IDs, each started from the end of the one before, so a lot of
    any size is spread over many tasks.
    """
    rows = traced_any.where(~is_blank("LOTE"))
    issued = F.when(consumption(family), F.abs("CANTIDAD_N"))
    per_id = rows.groupBy("LOTE", "ID").agg(F.coalesce(F.sum(issued), F.lit(0.0)).alias("_issued")).withColumn(
        "_block", F.col("ID") - F.pmod("ID", F.lit(block)))
    inside = per_id.withColumn("_inside", F.sum("_issued").over(Window.partitionBy("LOTE", "_block").orderBy("ID")))
    earlier = Window.partitionBy("LOTE").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = inside.groupBy("LOTE", "_block").agg(F.max("_inside").alias("_total")).select(
        "LOTE", "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias("_start"))
    running = inside.join(starts, ["LOTE", "_block"]).select("LOTE", "ID", (F.col("_start") + F.col("_inside")).alias("salida_acumulada"))
    return rows.join(running, ["LOTE", "ID"]).select(
        "LOTE", "ID", "FECHA", "HORA", "CLASE_MOV", "ALMACEN", "MATERIAL", "TEXTO_MATE", "ORDEN", "CANTIDAD_N", "UNIDAD",
        "salida_acumulada").orderBy("LOTE", "ID")
