"""Order report: the actual recipe of every family order (consumption rule)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_FAMILY, Family
from lamitrace.functions import abs_sum, sorted_distinct_text, sorted_text_keep_duplicates
from lamitrace.operators.lineage import consumption, family_text
from lamitrace.operators.lots import combine_totals, top_ranked
from lamitrace.operators.prepack import attach_status


def order_material_detail(mov: DataFrame, traced_consumption: DataFrame,
                          family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Per (ORDEN, MATERIAL, TEXTO_MATE, UNIDAD) of family orders, any warehouse:
    square metres, amount, lots used, movements, first and last date, es_y3.

    es_y3 is family text, or a material seen in any indirect row of the trace,
    whatever order or lot. The flag set is joined after aggregation.
    """
    orders = traced_consumption.select("ORDEN").distinct()
    inherited = (traced_consumption.where(F.col("es_indirecto")).select("MATERIAL").distinct()
                 .withColumn("_inherited", F.lit(True)))
    rows = mov.where(
        consumption(family) & F.col("MATERIAL").isNotNull()
        & F.col("TEXTO_MATE").isNotNull() & F.col("UNIDAD").isNotNull()
    )
    # Grouped first, so that the rows of a very large order meet as partial sums.
    agg = rows.groupBy("ORDEN", "MATERIAL", "TEXTO_MATE", "UNIDAD").agg(
        abs_sum("CANTIDAD_N").alias("m2_consumidos"),
        abs_sum("IMPORTE_N").alias("importe_COP"),
        F.count_distinct("LOTE").alias("lotes_usados"),
        F.count(F.lit(1)).alias("movimientos"),
        F.min("FECHA").alias("primera_fecha"),
        F.max("FECHA").alias("ultima_fecha"),
    ).join(orders, "ORDEN", "left_semi")
    flagged = agg.join(inherited, "MATERIAL", "left").withColumn(
        "es_y3", family_text(family) | F.col("_inherited").isNotNull())
    return flagged.select(
        "ORDEN", "MATERIAL", "TEXTO_MATE", "UNIDAD", "m2_consumidos", "importe_COP",
        "lotes_usados", "movimientos", "primera_fecha", "ultima_fecha", "es_y3",
    )


def order_summary(detail: DataFrame, status: DataFrame) -> DataFrame:
    """One row per family order: date, material count, family and other material
    lists (duplicates kept, joined by ' | '), amount, family and total square
    metres and pre-packing status. Newest first."""
    agg = detail.groupBy("ORDEN").agg(
        F.min("primera_fecha").alias("fecha_orden"),
        F.count(F.lit(1)).alias("n_materiales"),
        sorted_text_keep_duplicates(F.when(F.col("es_y3"), F.col("TEXTO_MATE")), " | ").alias("materiales_y3"),
        sorted_text_keep_duplicates(F.when(~F.col("es_y3"), F.col("TEXTO_MATE")), " | ").alias("otros_materiales"),
        F.sum("importe_COP").alias("importe_total_COP"),
        F.coalesce(F.sum(F.when(F.col("es_y3"), F.col("m2_consumidos"))), F.lit(0.0)).alias("m2_y3"),
        F.sum("m2_consumidos").alias("m2_total"),
    )
    return attach_status(agg, status).select(
        "ORDEN", "fecha_orden", "n_materiales", "materiales_y3", "otros_materiales",
        "importe_total_COP", "m2_y3", "m2_total", "ESTADO_PREEMPAQUE",
    ).orderBy(F.desc_nulls_last("fecha_orden"), "ORDEN")


def order_recipes(detail: DataFrame) -> DataFrame:
    """Per order, its distinct descriptions sorted and joined by ' + '."""
    return detail.groupBy("ORDEN").agg(sorted_distinct_text("TEXTO_MATE", " + ").alias("receta"))


def recipe_frequency(recipes: DataFrame) -> DataFrame:
    """How many orders used each exact recipe text; most used first."""
    return (recipes.groupBy("receta").agg(F.count(F.lit(1)).alias("veces_usada"))
            .orderBy(F.desc("veces_usada"), "receta"))


def recipe_top10(frequency: DataFrame, n: int = 10) -> DataFrame:
    """The most frequent exact recipes, ties by recipe text."""
    return top_ranked(frequency, n, [F.desc("veces_usada"), F.asc("receta")], ["receta", "veces_usada"])


def order_kpis(traced_consumption: DataFrame, detail: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: orders reached directly, through inherited lots, in total; report row counts."""
    orders = traced_consumption.agg(
        F.count_distinct(F.when(F.col("es_directo"), F.col("ORDEN"))).alias("ordenes_directas"),
        F.count_distinct(F.when(F.col("es_indirecto"), F.col("ORDEN"))).alias("ordenes_indirectas"),
        F.count_distinct("ORDEN").alias("ordenes_total"),
    )
    rows = combine_totals(
        orders,
        detail.agg(F.count(F.lit(1)).alias("filas_detalle")),
        summary.agg(F.count(F.lit(1)).alias("filas_resumen")),
    )
    return rows.select("ordenes_directas", "ordenes_indirectas", "ordenes_total", "filas_detalle", "filas_resumen")


def order_unit_mix(traced_origin: DataFrame) -> DataFrame:
    """Family orders (origin rule) whose traced square metres add quantities in
    more than one unit: the units, and the gross quantity per unit.

    unidades lists the distinct non-null units sorted; cantidad_por_unidad
    lists 'UNIT:quantity' in unit order. Per-unit sums are aggregated first,
    so the per-order step sees at most one row per unit.
    """
    per_unit = traced_origin.where(F.col("UNIDAD").isNotNull()).groupBy("ORDEN", "UNIDAD").agg(
        abs_sum("CANTIDAD_N").alias("cantidad"))
    per_order = per_unit.groupBy("ORDEN").agg(
        F.count(F.lit(1)).alias("n_unidades"),
        F.array_sort(F.collect_list(F.struct("UNIDAD", "cantidad"))).alias("_units"),
    )
    return per_order.where(F.col("n_unidades") > 1).select(
        "ORDEN", "n_unidades",
        F.array_join(F.transform("_units", lambda u: u["UNIDAD"]), " | ").alias("unidades"),
        F.array_join(F.transform("_units", lambda u: F.concat(u["UNIDAD"], F.lit(":"),
                                                                  F.format_number(u["cantidad"], 3))), " | ")
        .alias("cantidad_por_unidad"),
    ).orderBy("ORDEN")
