"""Products of family orders and their master data (headers and BOM).

Product codes are written with and without leading zeros, spaced, or as junk
('None', blank). Every table is keyed by the canonical product key (the integer
the code spells, without leading zeros), so a product written two ways is one
product and bad keys never join. Master data is restricted to family products
with a semi-join on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_LAYERS, LayerRules
from lamitrace.functions import canonical_product_key, sorted_distinct_text

HEADER_COLUMNS = ["MATERIAL", "ZFOR", "TEXTO_BREVE_MATERIAL"]
LAYER_COLUMNS = ["MATERIAL", "POSICION", "TIPO", "ESPESOR", "CLAVE_FORMULA", "CANTIDAD", "CLASE"]


def _keyed(df: DataFrame) -> DataFrame:
    """MATERIAL as the canonical key; rows without one are left out."""
    return df.withColumn("MATERIAL", canonical_product_key("MATERIAL")).where(F.col("MATERIAL").isNotNull())


def family_products(traced_origin: DataFrame, product_map: DataFrame) -> DataFrame:
    """Canonical products (ZFER) made by family orders, with ordenes mapped to each."""
    orders = traced_origin.select("ORDEN").distinct()
    mapped = product_map.join(orders, "ORDEN", "left_semi").select(
        "ORDEN", canonical_product_key("ZFER").alias("ZFER"))
    # The product map holds one row per order, so a row count is the order count.
    return mapped.where(F.col("ZFER").isNotNull()).groupBy("ZFER").agg(F.count(F.lit(1)).alias("ordenes"))


def _restrict_to_products(df: DataFrame, products: DataFrame) -> DataFrame:
    keyed = df.withColumn("MATERIAL", canonical_product_key("MATERIAL"))
    return keyed.join(products.select(F.col("ZFER").alias("MATERIAL")), "MATERIAL", "left_semi")


def family_product_headers(header: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct header rows of family products, MATERIAL as the canonical key.

    A product with two different formats keeps two rows.
    """
    rows = _restrict_to_products(header, products)
    return rows.select(*HEADER_COLUMNS).distinct()


def family_product_bom(bom: DataFrame, products: DataFrame, rules: LayerRules = DEFAULT_LAYERS) -> DataFrame:
    """Distinct stock-item BOM rows of family products, MATERIAL as the canonical key."""
    rows = _restrict_to_products(bom.where(F.col("TIPO_POSICION") == F.lit(rules.stock_item_category)), products)
    return rows.select(*LAYER_COLUMNS).distinct()


def stock_layers(bom: DataFrame, rules: LayerRules = DEFAULT_LAYERS) -> DataFrame:
    """Distinct stock-item BOM rows of every product with a usable key."""
    rows = bom.where(F.col("TIPO_POSICION") == F.lit(rules.stock_item_category))
    return _keyed(rows).select(*LAYER_COLUMNS).distinct()


def product_headers(header: DataFrame) -> DataFrame:
    """Distinct header rows of every product with a usable key."""
    return _keyed(header).select(*HEADER_COLUMNS).distinct()


def product_header_conflicts(header: DataFrame) -> DataFrame:
    """Products holding more than one distinct (ZFOR, TEXTO_BREVE_MATERIAL) header.

    Such products multiply report rows. Two aggregation steps (per header, then
    per product) keep each step partial-aggregated.
    """
    per_header = _keyed(header).groupBy("MATERIAL", "ZFOR", "TEXTO_BREVE_MATERIAL").agg(F.count(F.lit(1)).alias("_rows"))
    per_product = per_header.groupBy("MATERIAL").agg(
        F.count(F.lit(1)).alias("n_headers"),
        F.sum("_rows").alias("n_filas"),
        sorted_distinct_text("ZFOR", " | ").alias("zfor_valores"),
    )
    return per_product.where(F.col("n_headers") > 1).orderBy("MATERIAL")
