"""End-to-end jobs: read the extracts, build a report, write it, report totals.

Each job takes input and output locations, reads every input once, persists
the traced rows its tables share while they are written, and returns the small
totals tables (KPIs, top 10s) that a person reads, as collected rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lamitrace.config import DEFAULT_FAMILY, DEFAULT_LAYERS, Family, LayerRules
from lamitrace.operators import bom as B
from lamitrace.operators import lineage as L
from lamitrace.operators import lots as LT
from lamitrace.operators import orders as O
from lamitrace.operators.consumed import lot_recall
from lamitrace.operators.normalize import normalize_movements
from lamitrace.operators.prepack import order_product_map, prepack_status
from lamitrace.plans import reports as R
from lamitrace.plans.store import write_normalized_store
from lamitrace.schemas import PREPACK_SCHEMA
from lamitrace.sources.tables import read_optional_table, read_table


@dataclass
class JobResult:
    """Where the run wrote its tables, their row counts and the totals shown to a person."""

    run_dir: str
    counts: dict[str, int]
    totals: dict[str, list[Row]] = field(default_factory=dict)


def _inputs(spark: SparkSession, movements: str, prepack: str | None) -> tuple[DataFrame, DataFrame]:
    mov = normalize_movements(read_table(spark, movements, "movements"))
    pre = read_optional_table(spark, prepack, "prepack") if prepack else spark.createDataFrame([], PREPACK_SCHEMA)
    return mov, pre


def run_lot_report(spark: SparkSession, movements: str, prepack: str | None, out_dir: str,
                   family: Family = DEFAULT_FAMILY) -> JobResult:
    """Write movimientos, lotes, lotes_ordenes and acompanantes; return lot KPIs and companion top 10.

    A missing prepack input counts as empty, so every order is PENDIENTE.
    """
    mov, pre = _inputs(spark, movements, prepack)
    annotated = R.checkpointed(spark, L.traced_annotated(mov, family))
    traced = L.traced_from_annotated(annotated, mov.columns, family)
    run_dir = R.new_run(out_dir)
    counts = R.write_tables({"movimientos": traced}, run_dir)
    # The other tables continue from the written trace, not from the raw source.
    written_trace = spark.read.parquet(f"{run_dir}/movimientos")
    tables = R.lot_report(mov, pre, family, traced=written_trace)
    del tables["movimientos"]
    counts.update(R.write_tables(tables, run_dir))
    seeds = L.origin_seed_lots(mov, family)
    totals = {
        "lot_kpis": LT.lot_kpis_from(annotated, seeds, spark.read.parquet(f"{run_dir}/lotes")).collect(),
        "companion_top10": LT.companion_top10(spark.read.parquet(f"{run_dir}/acompanantes")).collect(),
    }
    R.publish(spark, run_dir, counts)
    return JobResult(run_dir, counts, totals)


def run_order_report(spark: SparkSession, movements: str, prepack: str | None, out_dir: str,
                     family: Family = DEFAULT_FAMILY) -> JobResult:
    """Write detalle, resumen_ordenes and recetas; return order KPIs and recipe top 10."""
    mov, pre = _inputs(spark, movements, prepack)
    traced = R.checkpointed(spark, L.trace_consumption(mov, family).select("ORDEN", "MATERIAL", "es_directo", "es_indirecto"))
    tables = R.order_report(mov, pre, family, traced=traced)
    # The detail is the one table that scans the movements; the others build on its written copy.
    run_dir = R.new_run(out_dir)
    counts = R.write_tables({"detalle": tables["detalle"]}, run_dir)
    detail = spark.read.parquet(f"{run_dir}/detalle")
    rest = {
        "resumen_ordenes": O.order_summary(detail, prepack_status(pre, family)),
        "recetas": O.recipe_frequency(O.order_recipes(detail)),
    }
    counts.update(R.write_tables(rest, run_dir))
    summary = spark.read.parquet(f"{run_dir}/resumen_ordenes")
    totals = {
        "order_kpis": O.order_kpis(traced, detail, summary).collect(),
        "recipe_top10": O.recipe_top10(spark.read.parquet(f"{run_dir}/recetas")).collect(),
    }
    R.publish(spark, run_dir, counts)
    return JobResult(run_dir, counts, totals)


def run_bom_report(spark: SparkSession, movements: str, prepack: str | None, product_header: str, bom: str,
                   out_dir: str, family: Family = DEFAULT_FAMILY, rules: LayerRules = DEFAULT_LAYERS) -> JobResult:
    """Write ordenes_zfer, bom_por_zfer, receta_orden, composicion_sl_pc, ordenes_composicion
    and their rollup resumen_composiciones; return the coverage KPIs and the rollup's first 20 rows."""
    mov, pre = _inputs(spark, movements, prepack)
    header = read_table(spark, product_header, "product_header")
    bom_rows = read_table(spark, bom, "bom")
    mov = R.checkpointed(spark, L.origin_trace_rows(mov, family))
    traced = R.checkpointed(spark, L.trace_origin(mov, family))
    report = R.bom_report(mov, pre, header, bom_rows, family, rules, traced=traced)
    # Master data restricted to family products is small; keep it for the KPIs.
    kept = [report.product_map, report.products, report.headers, report.family_bom]
    for df in kept:
        df.persist()
    try:
        # Tables other tables build on are written first and read back.
        first = {"ordenes_zfer": report.order_products, "bom_por_zfer": report.product_bom,
                 "composicion_sl_pc": report.product_composition}
        run_dir = R.new_run(out_dir)
        counts = R.write_tables(first, run_dir)
        staged = report.with_tables(
            order_products=spark.read.parquet(f"{run_dir}/ordenes_zfer"),
            product_composition=spark.read.parquet(f"{run_dir}/composicion_sl_pc"),
        )
        later = {"receta_orden": staged.order_bom, "ordenes_composicion": staged.order_composition}
        counts.update(R.write_tables(later, run_dir))
        written = {name: spark.read.parquet(f"{run_dir}/{name}") for name in R.BomReport.TABLE_NAMES}
        counts.update(R.write_tables({"resumen_composiciones": B.composition_rollup(written["ordenes_composicion"])}, run_dir))
        totals = {
            "bom_coverage_kpis": R.bom_coverage_kpis_from_written(report, written, mov, pre, family).collect(),
            "composition_rollup": spark.read.parquet(f"{run_dir}/resumen_composiciones").orderBy(
                F.desc("ordenes"), "composicion").limit(20).collect(),
        }
    finally:
        for df in kept:
            df.unpersist()
    R.publish(spark, run_dir, counts)
    return JobResult(run_dir, counts, totals)


def run_lot_recall(spark: SparkSession, movements: str, prepack: str | None, product_header: str, out_dir: str,
                   family: Family = DEFAULT_FAMILY) -> JobResult:
    """Write the recall table (retiro_lotes): where every consumed lot went."""
    mov, pre = _inputs(spark, movements, prepack)
    recall = lot_recall(mov, order_product_map(pre, family), read_table(spark, product_header, "product_header"), family)
    run_dir = R.new_run(out_dir)
    counts = R.write_tables({"retiro_lotes": recall}, run_dir)
    R.publish(spark, run_dir, counts)
    return JobResult(run_dir, counts)


def run_normalized_store(spark: SparkSession, movements: str, out_dir: str) -> int:
    """Clean movements once into a table partitioned by ANIO; returns rows written."""
    raw = read_table(spark, movements, "movements")
    write_normalized_store(raw, out_dir)
    return spark.read.parquet(out_dir).count()
