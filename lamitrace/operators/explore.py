"""Interactive exploration: filtered top-N rollups, drill-downs and pivots.

Each function takes the parameters an analyst would pick in a panel and
returns the table that panel shows. Filters are plain column predicates, so
they reach the Parquet scan when the input is a stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_FAMILY, Family
from lamitrace.functions import abs_sum, exact_abs_sum, exact_abs_sum_parts, pad_order_literal, sorted_distinct_text, strip_ws
from lamitrace.operators.lineage import consumption, family_text, mark_family_lots
from lamitrace.operators.lots import top_ranked
from lamitrace.operators.prepack import attach_status

MOVEMENT_DIMENSIONS = ("TEXTO_MATE", "MATERIAL", "ANIO", "MES", "CLASE_MOV", "LOTE", "ORDEN")
PANEL_DIMENSIONS = MOVEMENT_DIMENSIONS[:5]
FAMILY_DIMENSIONS = ("LOTE", "ORDEN", "ANIO", "MES", "TEXTO_MATE")
METRICS = ("m2", "gcop", "movimientos")


def _year_filter(df: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Inclusive year range; rows with a null year always drop out."""
    if years is None:
        return df.where(F.col("ANIO").isNotNull())
    lo, hi = years
    return df.where(F.col("ANIO").between(lo, hi))


def _isin_or_nothing(c: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.lit(True)
    return F.col(c).isin(*values) if values else F.lit(False)


def _rollup(rows: DataFrame, by: str, metric: str, n: int, totals: dict[str, Column]) -> DataFrame:
    """The n largest groups; totals has movimientos, m2, gcop and the distinct counts, by column name."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    # One aggregation keeps the null group too; the filtered row count is the sum
    # of all group counts.
    all_groups = rows.groupBy(F.col(by).cast("string").alias("grupo")).agg(*[total.alias(name) for name, total in totals.items()])
    groups = all_groups.where(F.col("grupo").isNotNull())
    order = [F.desc(metric), F.asc("grupo")]
    top = groups.orderBy(*order).limit(n)
    total = all_groups.agg(F.coalesce(F.sum("movimientos"), F.lit(0)).cast("bigint").alias("filas_filtradas"))
    rounded = {name: F.bround(name, 4).alias(name) for name in ("m2", "gcop")}
    return attach_total(top, total, "filas_filtradas").select(
        "grupo", *[rounded.get(name, name) for name in totals], "filas_filtradas").orderBy(*order)


def _row_totals(distinct: Callable[[str], Column] = F.count_distinct) -> dict[str, Column]:
    return {"movimientos": F.count(F.lit(1)), "m2": exact_abs_sum("CANTIDAD_N"), "gcop": exact_abs_sum("IMPORTE_N") / F.lit(1e9),
            "ordenes": distinct("ORDEN"), "lotes": distinct("LOTE")}


def attach_total(top: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Repeat a one-row total on every row of a small result (a top-n).

    The total row is stacked under the result and spread with a window over
    those at most n + 1 rows, so no join is planned.
    """
    stacked = top.withColumn("_total_row", F.lit(False)).unionByName(
        total.withColumn("_total_row", F.lit(True)), allowMissingColumns=True)
    spread = stacked.withColumn(name, F.max(name).over(Window.partitionBy()))
    return spread.where(~F.col("_total_row")).drop("_total_row")


def _chosen(mov: DataFrame, classes: Sequence[str] | None, years: tuple[int, int] | None, pattern: str | None) -> DataFrame:
    rows = _year_filter(mov.where(_isin_or_nothing("CLASE_MOV", classes)), years)
    text = (pattern or "").strip()
    return rows.where(F.coalesce(F.col("TEXTO_MATE").rlike("(?iu)" + text), F.lit(False))) if text else rows


def explore_movements(mov: DataFrame, classes: Sequence[str] | None = ("261", "201"),
                      years: tuple[int, int] | None = None, pattern: str | None = None,
                      by: str = "TEXTO_MATE", metric: str = "m2", n: int = 20) -> DataFrame:
    """Top-n groups of movements by ``by`` with movements, m2, gcop (amount / 1e9),
    distinct orders and lots, and the filtered row count.

    classes: CLASE_MOV values kept; years: inclusive ANIO range (null years drop
    out); pattern: case-insensitive regular expression searched in TEXTO_MATE
    when not blank. Ranked by ``metric`` then group text; m2 and gcop are
    rounded half-even to 4 places after ranking.
    """
    if by not in MOVEMENT_DIMENSIONS:
        raise ValueError(f"by must be one of {MOVEMENT_DIMENSIONS}")
    return _rollup(_chosen(mov, classes, years, pattern), by, metric, n, _row_totals())


def movement_panel(mov: DataFrame, sketch_size: int = 13) -> DataFrame:
    """Totals per description, material, month and class, for explore_panel to read instead of the movements.

    Orders and lots are kept as sketches that can be merged, each of at most
    2 ** sketch_size bytes, so the table grows with the months and materials, not with the rows.
    """
    # Sketches leave out empty texts, but the blank lot counts as one.
    sketch = lambda name: F.hll_sketch_agg(F.concat(F.lit("="), name), F.lit(sketch_size))
    (m2, m2_rest), (importe, importe_rest) = exact_abs_sum_parts("CANTIDAD_N"), exact_abs_sum_parts("IMPORTE_N")
    return mov.groupBy("TEXTO_MATE", "MATERIAL", "ANIO", "MES", "CLASE_MOV").agg(
        F.count(F.lit(1)).alias("movimientos"), m2.alias("m2"), m2_rest.alias("m2_rest"), importe.alias("importe"), importe_rest.alias("importe_rest"),
        sketch("ORDEN").alias("ordenes"), sketch("LOTE").alias("lotes"))


def explore_panel(panel: DataFrame, classes: Sequence[str] | None = ("261", "201"),
                  years: tuple[int, int] | None = None, pattern: str | None = None,
                  by: str = "TEXTO_MATE", metric: str = "m2", n: int = 20) -> DataFrame:
    """The same groups, ranking and totals as explore_movements, from a stored movement_panel.

    Only ordenes and lotes are estimates, about 1 % off. Single lots and orders are no groups here.
    """
    if by not in PANEL_DIMENSIONS:
        raise ValueError(f"by must be one of {PANEL_DIMENSIONS}")
    total = lambda name: F.sum(name).cast("double") + F.sum(f"{name}_rest")
    distinct = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name))
    return _rollup(_chosen(panel, classes, years, pattern), by, metric, n, {
        "movimientos": F.sum("movimientos"), "m2": total("m2"), "gcop": total("importe") / F.lit(1e9), "ordenes": distinct("ordenes"), "lotes": distinct("lotes")})


def explore_family(traced_any: DataFrame, materials: Sequence[str] | None = None,
                   warehouses: Sequence[str] | None = ("PP04",), years: tuple[int, int] | None = None,
                   by: str = "LOTE", metric: str = "m2", n: int = 20) -> DataFrame:
    """Top-n groups of every movement of family lots (no class filter)."""
    if by not in FAMILY_DIMENSIONS:
        raise ValueError(f"by must be one of {FAMILY_DIMENSIONS}")
    rows = traced_any.where(_isin_or_nothing("TEXTO_MATE", materials) & _isin_or_nothing("ALMACEN", warehouses))
    rows = _year_filter(rows, years)
    totals = _row_totals()
    del totals["lotes"]
    return _rollup(rows, by, metric, n, totals)


def order_lookup(mov: DataFrame, status: DataFrame, order: str | None,
                 family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Everything one order consumed, any class: per (MATERIAL, TEXTO_MATE, LOTE,
    UNIDAD) the square metres, lines and family flag, with the order's status
    and date range. Blank or all-zero input gives no rows."""
    key = pad_order_literal(order)
    rows = mov.where(F.col("ORDEN") == F.lit(key))
    if set(key) <= {"0"}:
        rows = rows.where(F.lit(False))
    span = rows.groupBy("ORDEN").agg(F.min("FECHA").alias("fecha_desde"), F.max("FECHA").alias("fecha_hasta"))
    groups = rows.where(
        F.col("MATERIAL").isNotNull() & F.col("TEXTO_MATE").isNotNull()
        & F.col("LOTE").isNotNull() & F.col("UNIDAD").isNotNull()
    ).groupBy("ORDEN", "MATERIAL", "TEXTO_MATE", "LOTE", "UNIDAD").agg(
        abs_sum("CANTIDAD_N").alias("m2"),
        F.count(F.lit(1)).alias("lineas"),
    ).withColumn("es_y3", family_text(family))
    with_span = groups.join(span, "ORDEN", "inner")
    return attach_status(with_span, status).select(
        "ORDEN", "ESTADO_PREEMPAQUE", "fecha_desde", "fecha_hasta", "MATERIAL", "TEXTO_MATE",
        "LOTE", "UNIDAD", "m2", "lineas", "es_y3",
    ).orderBy(F.desc("m2"), "MATERIAL", "TEXTO_MATE", "LOTE", "UNIDAD")


def monthly_pivot(mov: DataFrame, family: Family = DEFAULT_FAMILY, months: int = 24,
                  month_values: Sequence | None = None) -> DataFrame:
    """Square metres per (month, family description) over the latest months with
    data, zero filled, one row per pivot cell.

    The kept months (at most ``months`` values) are the pivot headings; they
    are fetched once unless given in ``month_values``. Descriptions are taken
    over the whole span. Cells are descriptions times the kept months, built by
    exploding the heading list, then left-joined to the aggregated sums.
    """
    rows = mov.where(family_text(family) & F.col("FECHA").isNotNull())
    if month_values is None:
        latest = rows.select("MES").distinct().orderBy(F.desc("MES")).limit(months)
        month_values = [r["MES"] for r in latest.collect()]
    month_values = sorted(month_values)[-months:] if month_values else []
    descriptions = rows.select("TEXTO_MATE").distinct().where(F.col("TEXTO_MATE").isNotNull())
    grid = descriptions.select(
        F.explode(F.array(*[F.lit(m) for m in month_values]) if month_values
                  else F.array().cast("array<date>")).alias("MES"),
        "TEXTO_MATE",
    )
    sums = rows.where(F.col("MES").isin(*month_values) if month_values else F.lit(False)).groupBy(
        "MES", "TEXTO_MATE").agg(abs_sum("CANTIDAD_N").alias("m2"))
    cells = grid.join(sums, ["MES", "TEXTO_MATE"], "left")
    return cells.select("MES", "TEXTO_MATE", F.coalesce("m2", F.lit(0.0)).alias("m2")).orderBy("MES", "TEXTO_MATE")


def monthly_pivot_table(cells: DataFrame, descriptions: Sequence[str]) -> DataFrame:
    """The monthly pivot as a wide table: one row per month, one column per description.

    ``cells`` is monthly_pivot's output; ``descriptions`` are the pivot columns
    (given explicitly, so no job runs to discover them). Missing cells are 0.
    """
    wide = cells.groupBy("MES").pivot("TEXTO_MATE", list(descriptions)).agg(F.sum("m2"))
    return wide.na.fill(0.0).orderBy("MES")


def _lot_rows(mov: DataFrame, lot: str | None) -> DataFrame:
    key = (lot or "").strip()
    rows = mov.where(F.col("LOTE") == F.lit(key))
    return rows if key else rows.where(F.lit(False))


def lot_origin(mov: DataFrame, lot: str | None, family: Family = DEFAULT_FAMILY, n: int = 5) -> DataFrame:
    """A lot's most frequent receiving descriptions (at most n) and whether any
    of its receiving rows carries family text."""
    rows = _lot_rows(mov, lot).where(F.col("ALMACEN").isin(*family.origin_warehouses))
    flag = rows.groupBy("LOTE").agg(F.coalesce(F.bool_or(family_text(family)), F.lit(False)).alias("es_lote_y3"))
    counts = (rows.where(F.col("TEXTO_MATE").isNotNull()).groupBy("LOTE", "TEXTO_MATE")
              .agg(F.count(F.lit(1)).alias("registros"))
              .orderBy(F.desc("registros"), "TEXTO_MATE").limit(n))
    return counts.join(flag, "LOTE", "inner").select(
        "LOTE", "TEXTO_MATE", "registros", "es_lote_y3").orderBy(F.desc("registros"), "TEXTO_MATE")


def _lot_consumption_aggs() -> list[Column]:
    return [
        sorted_distinct_text("TEXTO_MATE", " | ").alias("materiales"),
        F.count(F.lit(1)).alias("movimientos"),
        F.count_distinct("ORDEN").alias("ordenes"),
        abs_sum("CANTIDAD_N").alias("m2"),
        abs_sum("IMPORTE_N").alias("importe"),
    ]


def _warehouse_split(rows: DataFrame) -> DataFrame:
    """Per lot, 'ALMACEN:count' for each non-null warehouse, sorted, joined by ' | '."""
    per = rows.where(F.col("ALMACEN").isNotNull()).groupBy("LOTE", "ALMACEN").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("LOTE").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("ALMACEN", "n"))),
                                 lambda x: F.concat(x["ALMACEN"], F.lit(":"), x["n"].cast("string"))), " | ")
        .alias("almacenes"))


def lot_consumption(mov: DataFrame, lot: str | None, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """One row summarising a lot's issue movements; no row when it has none."""
    rows = _lot_rows(mov, lot).where(consumption(family))
    summary = rows.groupBy("LOTE").agg(*_lot_consumption_aggs())
    split = _warehouse_split(rows)
    return summary.join(split, "LOTE", "left").select(
        "LOTE", "materiales", "movimientos", "ordenes", "m2", "importe",
        F.coalesce("almacenes", F.lit("")).alias("almacenes"))


def lot_recent_movements(mov: DataFrame, lot: str | None, n: int = 30,
                         family: Family = DEFAULT_FAMILY) -> DataFrame:
    """A lot's latest n issue movements (by date, nulls last, then ID descending)
    with signed quantities and amounts."""
    order = [F.desc_nulls_last("FECHA"), F.desc("ID")]
    rows = _lot_rows(mov, lot).where(consumption(family))
    return rows.select("ID", "FECHA", "TEXTO_MATE", "ORDEN", "CLASE_MOV", "ALMACEN", "CANTIDAD_N",
                       "IMPORTE_N").orderBy(*order).limit(n)


def lot_audit_all(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """The lot audit for every consumed lot at once.

    Lots that are not null, not blank after stripping and have an issue
    movement. es_lote_y3: a receiving row with family text; descripcion_im02:
    the most frequent non-null receiving description (ties by smallest text);
    the remaining columns are those of lot_consumption. Every step is a
    partial-aggregated group-by, so a lot with a huge share of rows never
    reaches one task as raw rows.
    """
    lots = mov.where(F.col("LOTE").isNotNull() & (strip_ws("LOTE") != F.lit("")))
    issues = lots.where(consumption(family))
    summary = issues.groupBy("LOTE").agg(*_lot_consumption_aggs())
    split = _warehouse_split(issues)
    receiving = lots.where(F.col("ALMACEN").isin(*family.origin_warehouses))
    per_text = receiving.groupBy("LOTE", "TEXTO_MATE").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or(family_text(family)).alias("_y3"))
    evidence = per_text.groupBy("LOTE").agg(
        F.bool_or("_y3").alias("es_lote_y3"),
        F.min(F.when(F.col("TEXTO_MATE").isNotNull(), F.struct((-F.col("_n")).alias("n"), "TEXTO_MATE")))
        .alias("_top"),
    )
    out = summary.join(split, "LOTE", "left").join(evidence, "LOTE", "left")
    return out.select(
        "LOTE",
        F.coalesce("es_lote_y3", F.lit(False)).alias("es_lote_y3"),
        F.col("_top.TEXTO_MATE").alias("descripcion_im02"),
        "materiales", "movimientos", "ordenes", "m2", "importe",
        F.coalesce("almacenes", F.lit("")).alias("almacenes"),
    ).orderBy("LOTE")


def dimension_values(mov: DataFrame, compositions: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Sorted distinct filter choices: years, family descriptions, family
    warehouses and compositions, as (dimension, value) rows.

    Each movement gives its choices in one pass; a family lot's give three, others the year.
    """
    def choice(place: int, name: str, value: Column, number: Column = F.lit(0)) -> Column:
        return F.struct(F.lit(place).alias("place"), number.alias("number"),
                        F.lit(name).alias("dimension"), value.cast("string").alias("value"))

    year = choice(0, "ANIO", F.col("ANIO"), F.col("ANIO"))
    of_family = [choice(1, "TEXTO_MATE", F.col("TEXTO_MATE")), choice(2, "ALMACEN", F.col("ALMACEN"))]
    chosen = mark_family_lots(mov.select("ANIO", "TEXTO_MATE", "ALMACEN", "LOTE"), family).select(
        F.inline(F.when(F.col("_is_seed"), F.array(year, *of_family)).otherwise(F.array(year))))
    values = chosen.union(compositions.select(F.inline(F.array(choice(3, "composicion", F.col("composicion"))))))
    return values.where(F.col("value").isNotNull()).distinct().orderBy("place", "number", "value").select("dimension", "value")


def class_comparison(mov: DataFrame, family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Movements, quantity and amount per issue class that occurs."""
    return mov.where(consumption(family)).groupBy("CLASE_MOV").agg(
        F.count(F.lit(1)).alias("movimientos"),
        abs_sum("CANTIDAD_N").alias("cantidad"),
        abs_sum("IMPORTE_N").alias("importe"),
    ).orderBy("CLASE_MOV")


def top_materials(mov: DataFrame, metric: str = "cantidad", n: int = 20,
                  family: Family = DEFAULT_FAMILY) -> DataFrame:
    """The n materials with the most consumed quantity (or amount), ranked from 1."""
    if metric not in ("cantidad", "importe"):
        raise ValueError("metric must be cantidad or importe")
    per = mov.where(consumption(family) & F.col("MATERIAL").isNotNull()).groupBy("MATERIAL").agg(
        exact_abs_sum("CANTIDAD_N").alias("cantidad"),
        exact_abs_sum("IMPORTE_N").alias("importe"),
        F.count(F.lit(1)).alias("movimientos"),
    )
    return top_ranked(per, n, [F.desc(metric), F.asc("MATERIAL")], ["MATERIAL", "cantidad", "importe", "movimientos"])


def consumption_trend(mov: DataFrame, grain: str = "day", family: Family = DEFAULT_FAMILY) -> DataFrame:
    """Issue movements, quantity and amount per entry day (FECHA) or month (MES)
    and class; periods without rows have no row."""
    key = {"day": "FECHA", "month": "MES"}[grain]
    return mov.where(consumption(family) & F.col(key).isNotNull()).groupBy(key, "CLASE_MOV").agg(
        F.count(F.lit(1)).alias("movimientos"),
        abs_sum("CANTIDAD_N").alias("cantidad"),
        abs_sum("IMPORTE_N").alias("importe"),
    ).orderBy(key, "CLASE_MOV")


def profile_movements(mov: DataFrame) -> DataFrame:
    """Per column: type, row count, nulls, and the entry date range, from one pass."""
    fields = mov.schema.fields
    totals = mov.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("FECHA").alias("fecha_min"),
        F.max("FECHA").alias("fecha_max"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)],
    )
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("columna"), F.lit(f.dataType.simpleString()).alias("tipo"),
                 F.col(f"_nulls_{i}").alias("nulos"))
        for i, f in enumerate(fields)
    ])).alias("_c")
    return totals.select(stack, "_rows", "fecha_min", "fecha_max").select(
        "_c.columna", "_c.tipo", F.col("_rows").alias("filas"), "_c.nulos", "fecha_min", "fecha_max")


__all__ = [
    "attach_total",
    "class_comparison",
    "consumption_trend",
    "dimension_values",
    "explore_family",
    "explore_movements",
    "explore_panel",
    "lot_audit_all",
    "lot_consumption",
    "lot_origin",
    "lot_recent_movements",
    "monthly_pivot",
    "monthly_pivot_table",
    "movement_panel",
    "order_lookup",
    "profile_movements",
    "top_materials",
]
