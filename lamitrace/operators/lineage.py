"""Tracing a material family through its lots.

Three rules decide which movements belong to the family; they look alike but
give different row sets, and each report uses its own:

* origin: lots received with family text in the receiving warehouse are seeds;
  keep production consumption with family text or of a seed lot, whatever its
  description (lot, order and companion reports, bill-of-materials report).
* consumption: lots consumed in production with family text are seeds; keep
  production consumption with family text, plus rows of a seed lot carrying the
  inherited material text (order report).
* any: every movement of a lot that ever carried family text (explorers).

Seed sets are one-column distinct DataFrames that are joined, never collected.
Blank and null lots are values too, matched with null-safe equality. A seed set
is broadcast only when AQE measures it under the broadcast threshold; beyond
that the join is a sort-merge join whose skewed partitions (the blank lot) AQE
splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamitrace.config import BLANK_ORDER, DEFAULT_FAMILY, DIRECT_LABEL, INHERITED_LABEL, Family
from lamitrace.functions import contains_ci, is_blank


def family_text(family: Family = DEFAULT_FAMILY) -> Column:
    """The description contains the family text in any letter case; null is false."""
    return contains_ci("TEXTO_MATE", family.family_text)


def inherited_text(family: Family = DEFAULT_FAMILY) -> Column:
    return contains_ci("TEXTO_MATE", family.inherited_text)


def consumption(family: Family = DEFAULT_FAMILY) -> Column:
    """Issue movement (to an order or a cost centre), any warehouse.

    A plain IN on a raw column, so a filter on it reaches the Parquet scan; it
    is null for a null class, which a filter treats as false.
    """
    return F.col("CLASE_MOV").isin(*family.consumption_classes)


def production_consumption(family: Family = DEFAULT_FAMILY) -> Column:
    """Issue movement out of a production warehouse, compared exactly (filter use)."""
    return consumption(family) & F.col("ALMACEN").isin(*family.production_warehouses)


def origin_row(family: Family = DEFAULT_FAMILY) -> Column:
    """Receiving-warehouse row with family text: it names a seed lot (filter use)."""
    return F.col("ALMACEN").isin(*family.origin_warehouses) & family_text(family)


def _seed_set(rows: DataFrame, family: Family) -> DataFrame:
    """Distinct lots of ``rows`` as (_seed_lot, _is_seed)."""
    if family.exclude_blank_lots:
        rows = rows.where(~is_blank("LOTE"))
    return rows.select(F.col("LOTE").alias("_seed_lot")).distinct().withColumn("_is_seed", F.lit(True))


def _mark_seed_lots(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Left join rows to a seed set; _is_seed is true for rows of a seed lot."""
    joined = rows.join(seeds, rows["LOTE"].eqNullSafe(seeds["_seed_lot"]), "left")
    return joined.withColumn("_is_seed", F.coalesce(F.col("_is_seed"), F.lit(False))).drop("_seed_lot")


def _drop_blank_order(df: DataFrame, family: Family) -> DataFrame:
    return df.where(F.col("ORDEN") != F.lit(BLANK_ORDER)) if family.exclude_blank_order else df


def origin_seed_lots(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Seed lots by the origin rule, as a one-column (LOTE) distinct DataFrame."""
    return _seed_set(mov.where(origin_row(family)), family).select(F.col("_seed_lot").alias("LOTE"))


def origin_trace_rows(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """The rows and columns of the movements that the origin trace and its reports read.

    Reports that trace several times store these first, so the movements are read once.
    """
    return mov.where(origin_row(family) | production_consumption(family)).select(
        "TEXTO_MATE", "ALMACEN", "CLASE_MOV", "LOTE", "ORDEN", "CANTIDAD_N", "IMPORTE_N", "FECHA")


def annotate_origin(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Production-consumption rows with _y3 (family text) and _is_seed (seed lot)."""
    seeds = _seed_set(mov.where(origin_row(family)), family)
    production = mov.where(production_consumption(family)).withColumn("_y3", family_text(family))
    return _mark_seed_lots(production, seeds)


def trace_origin(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Family movements by the origin rule.

    Keeps each production-consumption row that has family text or whose lot is
    a seed lot, whatever its date or description (a lot counts even for rows
    entered before its receipt). Adds tipo_y3: DIRECTO for family text, else
    MODMED_LOTE_Y3. Repeated rows stay repeated.
    """
    return traced_from_annotated(annotate_origin(mov, family), mov.columns, family)


def traced_annotated(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """The origin-traced rows still carrying their _y3 and _is_seed flags."""
    return _drop_blank_order(annotate_origin(mov, family).where(F.col("_y3") | F.col("_is_seed")), family)


def traced_from_annotated(marked: DataFrame, columns: list[str], family: Family = DEFAULT_FAMILY) -> DataFrame:
    """The origin trace from annotated rows, keeping ``columns`` plus tipo_y3."""
    traced = marked.where(F.col("_y3") | F.col("_is_seed")).withColumn(
        "tipo_y3", F.when(F.col("_y3"), F.lit(DIRECT_LABEL)).otherwise(F.lit(INHERITED_LABEL)))
    return _drop_blank_order(traced.select(*columns, "tipo_y3"), family)


def trace_consumption(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Family movements by the consumption rule, with es_directo and es_indirecto.

    Direct: production consumption with family text; its lots are the seeds.
    Indirect: production consumption with the inherited text and a seed lot.
    Both flags can be true. Repeated rows stay repeated.
    """
    production = mov.where(production_consumption(family)).withColumns({
        "es_directo": family_text(family),
        "_inh": inherited_text(family),
    })
    seeds = _seed_set(production.where(F.col("es_directo")), family)
    marked = _mark_seed_lots(production, seeds)
    traced = marked.withColumn("es_indirecto", F.col("_inh") & F.col("_is_seed"))
    traced = traced.where(F.col("es_directo") | F.col("es_indirecto"))
    return _drop_blank_order(traced.select(*mov.columns, "es_directo", "es_indirecto"), family)


def mark_family_lots(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """All movements with _is_seed: their lot ever carried family text."""
    return _mark_seed_lots(mov, _seed_set(mov.where(family_text(family)), family))


def trace_any(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Every movement, any class or warehouse, of a lot that ever carried family text."""
    seeds = _seed_set(mov.where(family_text(family)), family)
    return mov.join(seeds, mov["LOTE"].eqNullSafe(seeds["_seed_lot"]), "left_semi")


def family_seed_lots(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Seed lots by the origin rule with filas_im02, the receiving rows naming each.

    Blank and null lots are their own rows; lots differing in white space differ.
    """
    rows = mov.where(origin_row(family))
    if family.exclude_blank_lots:
        rows = rows.where(~is_blank("LOTE"))
    return rows.groupBy("LOTE").agg(F.count(F.lit(1)).alias("filas_im02"))


def family_orders(traced_origin: DataFrame) -> DataFrame:
    """Orders reached by the origin trace: rows, and whether directly or through a lot."""
    return traced_origin.groupBy("ORDEN").agg(
        F.count(F.lit(1)).alias("movimientos"),
        F.bool_or(F.col("tipo_y3") == F.lit(DIRECT_LABEL)).alias("directo"),
        F.bool_or(F.col("tipo_y3") == F.lit(INHERITED_LABEL)).alias("indirecto"),
    )
