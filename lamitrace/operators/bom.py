"""Planned recipes: family orders, the products they made, BOM layers and the
interlayer composition between the last glass and the first polycarbonate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_LAYERS, PENDING_LABEL, PREPACKED_LABEL, LayerRules
from lamitrace.functions import (
    abs_sum,
    canonical_product_key,
    number_text,
    sorted_distinct_numbers_text,
    sorted_distinct_text,
)


def order_consumption(traced_origin: DataFrame) -> DataFrame:
    """Per family order: square metres, amount, distinct lots (count and sorted
    list joined by ' | ') and first date.

    The list is built from one row per order and lot; its size is the order's
    distinct lots, which is what the report shows.
    """
    per_lot = traced_origin.groupBy("ORDEN", "LOTE").agg(
        abs_sum("CANTIDAD_N").alias("m2"), abs_sum("IMPORTE_N").alias("importe"), F.min("FECHA").alias("fecha"))
    return per_lot.groupBy("ORDEN").agg(
        F.sum("m2").alias("m2_y3"),
        F.sum("importe").alias("importe_COP"),
        F.array_sort(F.collect_list("LOTE")).alias("_lots"),
        F.min("fecha").alias("fecha_orden"),
    ).select(
        "ORDEN", "m2_y3", "importe_COP",
        F.size("_lots").cast("bigint").alias("N_LOTES"),
        F.array_join("_lots", " | ").alias("LOTES"),
        "fecha_orden",
    )


def order_products(consumption: DataFrame, product_map: DataFrame, headers: DataFrame) -> DataFrame:
    """Family orders with the product they made, its headers and pre-packing status.

    An order whose product has k headers gives k rows; none gives one row with
    null header fields. Status is PREEMPAQUE when the order is in the product
    map, even with a blank or bad product key.
    """
    mapped = product_map.select(
        "ORDEN", canonical_product_key("ZFER").alias("ZFER"), F.lit(True).alias("_in_map"))
    with_product = consumption.join(mapped, "ORDEN", "left")
    header_side = headers.select(
        F.col("MATERIAL").alias("ZFER"), F.col("TEXTO_BREVE_MATERIAL").alias("TEXTO_ZFER"), "ZFOR")
    joined = with_product.join(header_side, "ZFER", "left")
    return joined.select(
        "ORDEN", "LOTES", "ZFER", "TEXTO_ZFER", "ZFOR",
        F.when(F.col("_in_map").isNotNull(), F.lit(PREPACKED_LABEL)).otherwise(F.lit(PENDING_LABEL))
        .alias("ESTADO_PREEMPAQUE"),
        "fecha_orden", "m2_y3", "importe_COP", "N_LOTES",
    ).orderBy("ORDEN", F.asc_nulls_last("TEXTO_ZFER"), F.asc_nulls_last("ZFOR"))


def _with_headers(df: DataFrame, key: str, headers: DataFrame) -> DataFrame:
    side = headers.select(F.col("MATERIAL").alias(key), "TEXTO_BREVE_MATERIAL", "ZFOR")
    return df.join(side, key, "left")


def product_bom(family_bom: DataFrame, headers: DataFrame) -> DataFrame:
    """BOM layers of each family product with its header text and format."""
    rows = _with_headers(family_bom.withColumnRenamed("MATERIAL", "ZFER_MATERIAL"), "ZFER_MATERIAL", headers)
    return rows.select(
        "ZFER_MATERIAL", "TEXTO_BREVE_MATERIAL", "ZFOR", "POSICION", "TIPO", "CLASE",
        "ESPESOR", "CLAVE_FORMULA", "CANTIDAD",
    ).orderBy("ZFER_MATERIAL", F.asc_nulls_last("POSICION"), F.asc_nulls_last("TIPO"),
              F.asc_nulls_last("CLASE"), F.asc_nulls_last("ESPESOR"))


def bom_summary(family_bom: DataFrame) -> DataFrame:
    """Per product: layer count and sorted distinct types, classes, thicknesses
    (sorted as numbers, then written as text) and formulas."""
    return family_bom.groupBy("MATERIAL").agg(
        F.count("POSICION").alias("n_capas"),
        sorted_distinct_text("TIPO", " | ").alias("tipos_capa"),
        sorted_distinct_text("CLASE", " | ").alias("clases"),
        sorted_distinct_numbers_text("ESPESOR", " | ").alias("espesores"),
        sorted_distinct_text("CLAVE_FORMULA", " | ").alias("formulas"),
    )


def order_bom(products_of_orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Order facts plus the BOM summary of the product each order made."""
    side = summary.withColumnRenamed("MATERIAL", "ZFER")
    return products_of_orders.join(side, "ZFER", "left").select(
        "ORDEN", "ZFER", "ZFOR", "ESTADO_PREEMPAQUE", "fecha_orden", "m2_y3",
        "n_capas", "tipos_capa", "clases", "espesores", "formulas",
    ).orderBy("ORDEN", F.asc_nulls_last("ZFOR"))


def layer_class(rules: LayerRules = DEFAULT_LAYERS) -> Column:
    """Y3, MODMED or OTRO by case-sensitive CLASE prefix; null is OTRO."""
    return (F.when(F.col("CLASE").startswith(rules.family_prefix), F.lit(rules.family_label))
            .when(F.col("CLASE").startswith(rules.inherited_prefix), F.lit(rules.inherited_label))
            .otherwise(F.lit(rules.other_label)))


def layer_composition(family_bom: DataFrame, rules: LayerRules = DEFAULT_LAYERS) -> DataFrame:
    """Per product, the layers strictly between the last glass below the first
    polycarbonate and that polycarbonate, counted per class and labelled.

    PC_pos is the smallest PC position, ultimo_SL_pos the largest SL position
    below it. A product without PC, without SL below it or with nothing between
    gives no row. composicion joins the non-zero parts Y3x{n}, MODMEDx{n},
    OTROSx{n} with '+'; capas_entre lists P{pos}:{TIPO}/{ESPESOR}({class}) in
    position order; clases_entre the sorted distinct classes.

    Both boundary windows and the final aggregate share one hash partitioning
    by product, so the plan has a single shuffle. A product's layers are a
    physical stack, so each window partition stays small.
    """
    rows = family_bom.where(F.col("POSICION").isNotNull())
    by_product = Window.partitionBy("MATERIAL")
    rows = rows.withColumn(
        "PC_pos", F.min(F.when(F.col("TIPO") == F.lit(rules.polycarbonate_type), F.col("POSICION"))).over(by_product))
    rows = rows.withColumn(
        "ultimo_SL_pos",
        F.max(F.when((F.col("TIPO") == F.lit(rules.glass_type)) & (F.col("POSICION") < F.col("PC_pos")),
                     F.col("POSICION"))).over(by_product))
    between = rows.where((F.col("POSICION") > F.col("ultimo_SL_pos")) & (F.col("POSICION") < F.col("PC_pos")))
    cls = layer_class(rules)
    text = F.format_string(
        "P%s:%s/%s(%s)", F.col("POSICION"), F.coalesce(F.col("TIPO"), F.lit("?")),
        F.coalesce(number_text("ESPESOR"), F.lit("?")), cls)
    agg = between.groupBy("MATERIAL").agg(
        F.first("ultimo_SL_pos").alias("ultimo_SL_pos"),
        F.first("PC_pos").alias("PC_pos"),
        F.array_sort(F.collect_list(F.struct(F.col("POSICION").alias("p"), text.alias("t")))).alias("_layers"),
        F.count(F.lit(1)).alias("n_capas_entre"),
        F.count_if(cls == F.lit(rules.family_label)).alias("n_y3"),
        F.count_if(cls == F.lit(rules.inherited_label)).alias("n_modmed"),
        F.count_if(cls == F.lit(rules.other_label)).alias("n_otros_pvpb"),
        sorted_distinct_text("CLASE", " | ").alias("clases_entre"),
    )

    def part(label: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.concat(F.lit(f"{label}x"), F.col(n).cast("string")))

    return agg.select(
        F.col("MATERIAL").alias("ZFER_MATERIAL"),
        F.col("ultimo_SL_pos").cast("int").alias("ultimo_SL_pos"),
        F.col("PC_pos").cast("int").alias("PC_pos"),
        F.array_join(F.transform("_layers", lambda x: x["t"]), " | ").alias("capas_entre"),
        F.concat_ws("+", part(rules.family_label, "n_y3"), part(rules.inherited_label, "n_modmed"),
                    part(rules.other_part, "n_otros_pvpb")).alias("composicion"),
        "n_capas_entre", "n_y3", "n_modmed", "n_otros_pvpb", "clases_entre",
    )


def product_composition(composition: DataFrame, headers: DataFrame) -> DataFrame:
    """Layer compositions with the product header text and format (k headers, k rows)."""
    rows = _with_headers(composition, "ZFER_MATERIAL", headers)
    return rows.select(
        "ZFER_MATERIAL", "TEXTO_BREVE_MATERIAL", "ZFOR", "ultimo_SL_pos", "PC_pos", "n_capas_entre",
        "n_y3", "n_modmed", "n_otros_pvpb", "composicion", "capas_entre", "clases_entre",
    ).orderBy("composicion", "ZFER_MATERIAL", F.asc_nulls_last("TEXTO_BREVE_MATERIAL"), F.asc_nulls_last("ZFOR"))


def order_composition(products_of_orders: DataFrame, compositions: DataFrame) -> DataFrame:
    """Family orders with the composition of the product they made; orders
    without one stay once with null composition."""
    side = compositions.select(F.col("ZFER_MATERIAL").alias("ZFER"), "composicion", "n_y3", "n_modmed")
    return products_of_orders.join(side, "ZFER", "left").select(
        "ORDEN", "ZFER", "TEXTO_ZFER", "composicion", "n_y3", "n_modmed", "ESTADO_PREEMPAQUE",
        "fecha_orden", "m2_y3", "importe_COP", "LOTES", "N_LOTES",
    ).orderBy(F.asc_nulls_last("composicion"), "ORDEN")


def composition_rollup(orders_with_composition: DataFrame) -> DataFrame:
    """Per composition: distinct products and orders, first and last order date."""
    return (orders_with_composition.where(F.col("composicion").isNotNull()).groupBy("composicion").agg(
        F.count_distinct("ZFER").alias("zfer"),
        F.count_distinct("ORDEN").alias("ordenes"),
        F.min("fecha_orden").alias("primera_fecha"),
        F.max("fecha_orden").alias("ultima_fecha"),
    ).orderBy(F.desc("ordenes"), "composicion"))


def composition_counts(compositions: DataFrame) -> DataFrame:
    """Product composition rows per label (a product with two headers counts twice)."""
    return (compositions.groupBy("composicion").agg(F.count(F.lit(1)).alias("productos"))
            .orderBy(F.desc("productos"), "composicion"))


def filter_compositions(compositions: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Product composition rows whose label is listed (all labels when None)."""
    rows = compositions
    if labels is not None:
        rows = rows.where(F.col("composicion").isin(*labels)) if labels else rows.where(F.lit(False))
    return rows.select(
        "ZFER_MATERIAL", "TEXTO_BREVE_MATERIAL", "ZFOR", "ultimo_SL_pos", "PC_pos", "n_y3",
        "n_modmed", "composicion", "capas_entre",
    ).orderBy("composicion", "ZFER_MATERIAL", F.asc_nulls_last("TEXTO_BREVE_MATERIAL"), F.asc_nulls_last("ZFOR"))
