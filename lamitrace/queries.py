"""Ready-to-run queries over a data folder.

Each function takes a session and a folder holding ``movements.parquet``,
``prepack.parquet``, ``product_header.parquet`` and ``bom.parquet`` and returns
a lazy DataFrame with the default settings of the matching operator. Queries
that must write (reports, snapshots, stores, streams) write under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamitrace.operators import bom as B
from lamitrace.operators import consumed as C
from lamitrace.operators import explore as E
from lamitrace.operators import lineage as L
from lamitrace.operators import lots as LT
from lamitrace.operators import orders as O
from lamitrace.operators import products as P
from lamitrace.operators.normalize import normalize_movements as _normalize
from lamitrace.operators.prepack import order_product_map as _product_map
from lamitrace.operators.prepack import prepack_status as _status
from lamitrace.plans import reports as R
from lamitrace.session import new_work_path
from lamitrace.sources.tables import load_bom, load_movements, load_prepack, load_product_header, table_path


def _mov(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize(load_movements(spark, data_dir))


def _bom_report(spark: SparkSession, data_dir: str) -> R.BomReport:
    return R.bom_report(_mov(spark, data_dir), load_prepack(spark, data_dir),
                        load_product_header(spark, data_dir), load_bom(spark, data_dir))


# Preparation and lineage

def normalize_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mov(spark, data_dir)


def movements_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable quantity, amount or date rows, written to a quarantine folder and read back."""
    from lamitrace.plans.store import write_parse_rejects

    out = new_work_path(spark, "quarantine")
    write_parse_rejects(load_movements(spark, data_dir), out)
    return spark.read.parquet(out)


def prepack_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _status(load_prepack(spark, data_dir))


def order_product_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product_map(load_prepack(spark, data_dir))


def trace_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.trace_origin(_mov(spark, data_dir))


def trace_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.trace_consumption(_mov(spark, data_dir))


def trace_any(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.trace_any(_mov(spark, data_dir))


def family_seed_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.family_seed_lots(_mov(spark, data_dir))


def family_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.family_orders(L.trace_origin(_mov(spark, data_dir)))


# Lot report

def lot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.lot_summary(L.trace_origin(_mov(spark, data_dir)))


def lot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.lot_orders(L.trace_origin(_mov(spark, data_dir)), _status(load_prepack(spark, data_dir)))


def companion_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    mov = _mov(spark, data_dir)
    return LT.companion_materials(mov, L.trace_origin(mov))


def companion_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.companion_top10(companion_materials(spark, data_dir))


def lot_receipt_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.lot_receipt_gaps(_mov(spark, data_dir))


def order_unit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_unit_mix(L.trace_origin(_mov(spark, data_dir)))


def lot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.lot_kpis(_mov(spark, data_dir))


# Order report

def _detail(mov: DataFrame) -> DataFrame:
    return O.order_material_detail(mov, L.trace_consumption(mov))


def order_material_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(_mov(spark, data_dir)).orderBy("ORDEN", "MATERIAL", "TEXTO_MATE", "UNIDAD")


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_summary(_detail(_mov(spark, data_dir)), _status(load_prepack(spark, data_dir)))


def order_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_recipes(_detail(_mov(spark, data_dir)))


def recipe_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.recipe_frequency(O.order_recipes(_detail(_mov(spark, data_dir))))


def recipe_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.recipe_top10(recipe_frequency(spark, data_dir))


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    mov = _mov(spark, data_dir)
    traced = L.trace_consumption(mov)
    detail = O.order_material_detail(mov, traced)
    summary = O.order_summary(detail, _status(load_prepack(spark, data_dir)))
    return O.order_kpis(traced, detail, summary)


# Bill-of-materials report

def order_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.order_consumption(L.trace_origin(_mov(spark, data_dir)))


def family_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).products


def family_product_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).headers


def family_product_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).family_bom


def order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).order_products


def product_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).product_bom


def bom_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).bom_summary


def order_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).order_bom


def layer_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).layer_composition


def product_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).product_composition


def order_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bom_report(spark, data_dir).order_composition


def composition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.composition_rollup(_bom_report(spark, data_dir).order_composition)


def bom_coverage_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's totals; movements are read once and traced once."""
    mov = R.checkpointed(spark, L.origin_trace_rows(_mov(spark, data_dir)))
    prepack = load_prepack(spark, data_dir)
    report = R.bom_report(mov, prepack, load_product_header(spark, data_dir), load_bom(spark, data_dir),
                          traced=R.checkpointed(spark, L.trace_origin(mov)))
    return R.bom_coverage_kpis(report, mov, prepack)


def product_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_header_conflicts(load_product_header(spark, data_dir))


def _written_product_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product composition table as the report does and read it back."""
    out = new_work_path(spark, "bom-report")
    R.write_tables({"composicion_sl_pc": _bom_report(spark, data_dir).product_composition}, out)
    return spark.read.parquet(f"{out}/composicion_sl_pc")


def composition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.composition_counts(_written_product_composition(spark, data_dir))


def filter_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.filter_compositions(_written_product_composition(spark, data_dir))


# Exploration

def explore_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.explore_movements(_mov(spark, data_dir))


def explore_movements_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel of totals and sketches, and explore that instead of the movements."""
    from lamitrace.plans.store import write_movement_panel

    out = new_work_path(spark, "movement-panel")
    write_movement_panel(_mov(spark, data_dir), out)
    return E.explore_panel(spark.read.parquet(out))


def explore_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.explore_family(L.trace_any(_mov(spark, data_dir)))


def busiest_family_order(mov: DataFrame) -> str | None:
    """The family order (origin rule, blank order aside) with the most traced rows."""
    traced = L.trace_origin(mov).where(F.col("ORDEN") != F.lit("000000000000"))
    row = traced.groupBy("ORDEN").count().orderBy(F.desc("count"), "ORDEN").first()
    return row["ORDEN"] if row else None


def busiest_seed_lot(mov: DataFrame) -> str | None:
    """The non-blank seed lot (origin rule) with the most issue movements."""
    seeds = L.origin_seed_lots(mov).where(F.col("LOTE").isNotNull() & (F.trim("LOTE") != ""))
    issues = mov.where(L.consumption()).join(seeds, "LOTE", "left_semi")
    row = issues.groupBy("LOTE").count().orderBy(F.desc("count"), "LOTE").first()
    return row["LOTE"] if row else None


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order drill-down for the busiest family order."""
    mov = _mov(spark, data_dir)
    return E.order_lookup(mov, _status(load_prepack(spark, data_dir)), busiest_family_order(mov))


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.monthly_pivot(_mov(spark, data_dir))


def lot_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receiving evidence of the busiest seed lot."""
    mov = _mov(spark, data_dir)
    return E.lot_origin(mov, busiest_seed_lot(mov))


def lot_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumption summary of the busiest seed lot."""
    mov = _mov(spark, data_dir)
    return E.lot_consumption(mov, busiest_seed_lot(mov))


def lot_recent_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest issue movements of the busiest seed lot."""
    mov = _mov(spark, data_dir)
    return E.lot_recent_movements(mov, busiest_seed_lot(mov))


def lot_audit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.lot_audit_all(_mov(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter choices; the movements are read once, into a narrow copy that all steps share."""
    mov = R.checkpointed(spark, _mov(spark, data_dir).select(
        "ANIO", "TEXTO_MATE", "ALMACEN", "CLASE_MOV", "LOTE", "ORDEN"))
    report = R.bom_report(mov, load_prepack(spark, data_dir), load_product_header(spark, data_dir), load_bom(spark, data_dir))
    return E.dimension_values(mov, report.product_composition)


def profile_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.profile_movements(_mov(spark, data_dir))


def class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.class_comparison(_mov(spark, data_dir))


def top_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_materials(_mov(spark, data_dir))


def consumption_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.consumption_trend(_mov(spark, data_dir), "day")


def consumption_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.consumption_trend(_mov(spark, data_dir), "month")


# Products and lots against what orders consumed

def composition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.composition_drift(_mov(spark, data_dir), _product_map(load_prepack(spark, data_dir)), load_bom(spark, data_dir))


def product_actual_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.product_actual_recipe(_mov(spark, data_dir), _product_map(load_prepack(spark, data_dir)))


def lot_trace_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return LT.lot_trace_timeline(L.trace_any(_mov(spark, data_dir)))


def material_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring material sets; the orders' materials are checkpointed, as mining reads them several times."""
    mov = _mov(spark, data_dir)
    detail = O.order_material_detail(mov, L.trace_consumption(mov)).select("ORDEN", "MATERIAL", "TEXTO_MATE").distinct()
    return C.material_combinations(R.checkpointed(spark, detail))


# SQL over the cleaned movements

def material_monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    from lamitrace.operators.sql import material_monthly_amount as run

    return run(spark, _mov(spark, data_dir))


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    from lamitrace.operators.sql import adhoc_sql as run

    return run(spark, _mov(spark, data_dir))



# End-to-end jobs that write

def lot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole lot report into a fresh folder; returns its lotes table."""
    from lamitrace.plans.jobs import run_lot_report

    result = run_lot_report(spark, table_path(data_dir, "movements"), table_path(data_dir, "prepack"),
                            new_work_path(spark, "lot-report"))
    return spark.read.parquet(f"{result.run_dir}/lotes").orderBy(F.desc("ordenes"), "LOTE", "MATERIAL", "TEXTO_MATE", "tipo_y3")


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole order report into a fresh folder; returns its resumen_ordenes table."""
    from lamitrace.plans.jobs import run_order_report

    result = run_order_report(spark, table_path(data_dir, "movements"), table_path(data_dir, "prepack"),
                              new_work_path(spark, "order-report"))
    return spark.read.parquet(f"{result.run_dir}/resumen_ordenes").orderBy(F.desc_nulls_last("fecha_orden"), "ORDEN")


def bom_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole bill-of-materials report into a fresh folder; returns ordenes_composicion."""
    from lamitrace.plans.jobs import run_bom_report

    result = run_bom_report(spark, table_path(data_dir, "movements"), table_path(data_dir, "prepack"),
                            table_path(data_dir, "product_header"), table_path(data_dir, "bom"), new_work_path(spark, "bom-report"))
    return spark.read.parquet(f"{result.run_dir}/ordenes_composicion").orderBy(F.asc_nulls_last("composicion"), "ORDEN")


def lot_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recall table of all consumed lots into a fresh folder; returns it."""
    from lamitrace.plans.jobs import run_lot_recall

    result = run_lot_recall(spark, table_path(data_dir, "movements"), table_path(data_dir, "prepack"),
                            table_path(data_dir, "product_header"), new_work_path(spark, "lot-recall"))
    return spark.read.parquet(f"{result.run_dir}/retiro_lotes")


def source_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four sources into fresh snapshots published together; returns their audit."""
    from lamitrace.plans.refresh import refresh_sources

    return refresh_sources(spark, data_dir, new_work_path(spark, "sources"))


def movements_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the movements source into a fresh folder; returns the load audit."""
    from lamitrace.sources.snapshot import movements_snapshot

    return movements_snapshot(spark, table_path(data_dir, "movements"), new_work_path(spark, "movements-snapshot"))


def prepack_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the pre-packing notifications; returns the written snapshot, newest first."""
    from lamitrace.sources.snapshot import prepack_snapshot

    out = new_work_path(spark, "prepack-snapshot")
    prepack_snapshot(spark, table_path(data_dir, "prepack"), out)
    return spark.read.parquet(out).orderBy(F.col("DATE_NOTIF").desc_nulls_last())


def normalized_movements_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned movements partitioned by ANIO and return the table as read back."""
    from lamitrace.plans.store import read_normalized_store, write_normalized_store

    out = new_work_path(spark, "movements-clean")
    write_normalized_store(load_movements(spark, data_dir), out)
    return read_normalized_store(spark, out)


# Streaming jobs, run until the input present now is consumed

def _movement_files(data_dir: str) -> str:
    """The movements table as a stream source, be it one file or a folder of part files."""
    return table_path(data_dir, "movement[s]")


def _run_stream(start) -> None:
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def movements_stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movements through cleaning into a table; returns the table."""
    from lamitrace.schemas import NORMALIZED_COLUMNS
    from lamitrace.streaming.movements import normalize_stream

    out = new_work_path(spark, "stream-normalize")
    _run_stream(lambda: normalize_stream(spark, _movement_files(data_dir), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(*NORMALIZED_COLUMNS)


def material_monthly_amount_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movements into the amount per material and month; returns the result table."""
    from lamitrace.streaming.movements import material_monthly_amount_stream as stream

    out = new_work_path(spark, "stream-monthly-amount")
    _run_stream(lambda: stream(spark, _movement_files(data_dir), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").orderBy(F.desc_nulls_last("importe"), "MATERIAL", "mes")


def trace_origin_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the movements through the origin trace; returns the traced table."""
    from lamitrace.streaming.movements import read_traced
    from lamitrace.streaming.movements import trace_origin_stream as stream

    out = new_work_path(spark, "stream-trace-origin")
    _run_stream(lambda: stream(spark, _movement_files(data_dir), f"{out}/state", f"{out}/checkpoint"))
    return read_traced(spark, f"{out}/state")
