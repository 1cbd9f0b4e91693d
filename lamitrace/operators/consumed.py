"""What orders really consumed, seen from the finished products and from the lots.

The map from orders to products (the latest pre-packing notification) links
movements to products. Movements are grouped by order before they meet it, so a
very large order travels as a few partial results and not as raw rows.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamitrace.config import BLANK_ORDER, DEFAULT_FAMILY, DEFAULT_LAYERS, PENDING_LABEL, PREPACKED_LABEL, Family, LayerRules
from lamitrace.functions import abs_sum, canonical_product_key, is_blank, sorted_distinct_text, strip_ws
from lamitrace.operators.bom import layer_composition
from lamitrace.operators.lineage import consumption, family_text, inherited_text
from lamitrace.operators.products import stock_layers

REVERSAL_CLASS = "262"


def _of_orders() -> Column:
    """Rows that name an order."""
    return F.col("ORDEN") != F.lit(BLANK_ORDER)


def _products_of_orders(product_map: DataFrame) -> DataFrame:
    return product_map.select("ORDEN", canonical_product_key("ZFER").alias("ZFER")).where(F.col("ZFER").isNotNull())


def composition_drift(mov: DataFrame, product_map: DataFrame, bom: DataFrame, family: Family = DEFAULT_FAMILY,
                      rules: LayerRules = DEFAULT_LAYERS) -> DataFrame:
    """Products whose planned interlayer classes differ from those their orders consumed.

    previsto and consumido name the classes, Y3 and MODMED, joined by '+'. Products
    without a layer composition or without consuming orders are not judged.
    """
    per_order = mov.where(consumption(family) & _of_orders()).groupBy("ORDEN").agg(
        F.bool_or(family_text(family)).alias("_y3"),
        F.bool_or(inherited_text(family) & ~family_text(family)).alias("_modmed"))
    consumed = per_order.join(_products_of_orders(product_map), "ORDEN").groupBy(F.col("ZFER").alias("ZFER_MATERIAL")).agg(
        F.count(F.lit(1)).alias("ordenes"), F.count_if("_y3").alias("ordenes_y3"), F.count_if("_modmed").alias("ordenes_modmed"))

    def classes(y3: str, modmed: str) -> Column:
        return F.concat_ws("+", F.when(F.col(y3) > 0, F.lit(rules.family_label)), F.when(F.col(modmed) > 0, F.lit(rules.inherited_label)))

    planned = layer_composition(stock_layers(bom, rules), rules)
    return (planned.join(consumed, "ZFER_MATERIAL")
            .withColumn("previsto", classes("n_y3", "n_modmed")).withColumn("consumido", classes("ordenes_y3", "ordenes_modmed"))
            .where("previsto <> consumido")
            .select("ZFER_MATERIAL", "composicion", "previsto", "consumido", "ordenes", "ordenes_y3", "ordenes_modmed"))


def product_actual_recipe(mov: DataFrame, product_map: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Per product, material, unit and currency: what its orders were issued and gave back.

    ordenes counts the orders issued that material, ordenes_producto those issued
    anything. Rows without material, unit or currency are left out.
    """
    issue, reversal = consumption(family), F.col("CLASE_MOV") == F.lit(REVERSAL_CLASS)
    line = ["MATERIAL", "UNIDAD", "MONEDA"]
    sums = {"cantidad_emitida": (issue, "CANTIDAD_N"), "cantidad_anulada": (reversal, "CANTIDAD_N"),
            "importe_emitido": (issue, "IMPORTE_N"), "importe_anulado": (reversal, "IMPORTE_N")}
    rows = mov.where((issue | reversal) & _of_orders()).dropna(subset=line)
    per_order = rows.groupBy("ORDEN", *line).agg(
        F.bool_or(issue).alias("_issued"),
        *[abs_sum(F.when(which, F.col(value))).alias(name) for name, (which, value) in sums.items()])
    of_products = per_order.join(_products_of_orders(product_map), "ORDEN")
    orders = of_products.where("_issued").groupBy("ZFER").agg(F.count_distinct("ORDEN").alias("ordenes_producto"))
    return (of_products.groupBy("ZFER", *line)
            .agg(F.count_if("_issued").alias("ordenes"), *[F.sum(name).alias(name) for name in sums])
            .join(orders, "ZFER", "left")
            .select("ZFER", *line, "ordenes", F.coalesce("ordenes_producto", F.lit(0)).alias("ordenes_producto"), *sums))


def lot_recall(mov: DataFrame, product_map: DataFrame, header: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Per consumed lot: the products and orders it went into, apart by pre-packing status.

    Lots are compared without outer white space, so that a recall misses no row.
    Orders without a known product are listed under a null ZFER.
    """
    pairs = (mov.where(consumption(family) & _of_orders() & ~is_blank("LOTE")).groupBy(strip_ws("LOTE").alias("LOTE"), "ORDEN")
             .agg(F.min("FECHA").alias("_first"), F.max("FECHA").alias("_last")))
    mapped = product_map.select("ORDEN", canonical_product_key("ZFER").alias("ZFER"), F.lit(PREPACKED_LABEL).alias("_status"))
    recall = (pairs.join(mapped, "ORDEN", "left")
              .groupBy("LOTE", "ZFER", F.coalesce("_status", F.lit(PENDING_LABEL)).alias("ESTADO_PREEMPAQUE"))
              .agg(F.count(F.lit(1)).alias("ordenes"), sorted_distinct_text("ORDEN", " | ").alias("lista_ordenes"),
                   F.min("_first").alias("primera_fecha"), F.max("_last").alias("ultima_fecha")))
    texts = header.groupBy(canonical_product_key("MATERIAL").alias("ZFER")).agg(
        sorted_distinct_text("TEXTO_BREVE_MATERIAL", " | ").alias("_text"))
    return recall.join(texts, "ZFER", "left").select(
        "LOTE", "ZFER", F.coalesce("_text", F.lit("")).alias("TEXTO_ZFER"), "ESTADO_PREEMPAQUE",
        "ordenes", "lista_ordenes", "primera_fecha", "ultima_fecha")


def material_combinations(detail: DataFrame, min_proporcion: float = 0.01, min_ordenes: int = 10) -> DataFrame:
    """Every set of two or more materials that enough family orders contain whole.

    detail is the order report's material detail. A set is listed when at least
    min_ordenes orders and that proportion of all orders contain it, also inside a
    larger listed set. textos names one description per material.
    """
    orders = detail.where(_of_orders()).groupBy("ORDEN").agg(F.collect_set("MATERIAL").alias("items"))
    total = orders.count()
    # Half an order below the smallest count, so that rounding loses no set; the exact limits follow.
    least = max(min_ordenes, int(min_proporcion * total), 1) - 0.5
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(total, 1))).fit(orders).freqItemsets
    listed = (sets.where((F.size("items") > 1) & (F.col("freq") >= min_ordenes))
              .withColumn("proporcion", F.col("freq") / F.lit(float(total))).where(F.col("proporcion") >= min_proporcion)
              .select(F.array_sort("items").alias("items"), F.col("freq").alias("ordenes"), "proporcion"))
    texts = detail.groupBy("MATERIAL").agg(F.min("TEXTO_MATE").alias("text"))
    named = (listed.select("*", F.posexplode("items").alias("at", "MATERIAL")).join(texts, "MATERIAL")
             .groupBy("items", "ordenes", "proporcion").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts")))
    return named.select(
        F.array_join("items", " + ").alias("materiales"), F.size("items").alias("n_materiales"), "ordenes", "proporcion",
        F.array_join("texts.text", " + ").alias("textos"))
