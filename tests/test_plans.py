"""Physical plan checks: built-in functions only, no cartesian joins, pushdown, few shuffles."""

from __future__ import annotations

import os

import pytest

from lamitrace import queries
from lamitrace.operators import bom as B
from lamitrace.operators import explore as E
from lamitrace.operators import lineage as L
from lamitrace.plans.store import read_normalized_store, write_normalized_store
from lamitrace.sources.tables import load_movements
from tests import builders

BATCH_QUERIES = [
    "trace_origin", "trace_consumption", "trace_any", "lot_summary", "lot_orders", "companion_materials",
    "companion_top10", "lot_kpis", "order_material_detail", "order_summary", "recipe_frequency",
    "order_kpis", "order_products", "order_bom", "layer_composition", "order_composition",
    "composition_rollup", "bom_coverage_kpis", "explore_movements", "explore_family", "lot_audit_all",
    "dimension_values", "profile_movements", "top_materials", "material_monthly_amount",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cartesian_operators(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                 "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_filters_reach_the_stored_table_scan(spark, tmp_path, data_root):
    out = str(tmp_path / "store")
    write_normalized_store(load_movements(spark, os.path.join(data_root, "sf0.001")), out)
    df = E.explore_movements(read_normalized_store(spark, out), years=(2024, 2025))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(ANIO" in plan
    assert "PushedFilters: [In(CLASE_MOV" in plan
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("USUARIO" not in line for line in scans)


def test_layer_composition_shuffles_once(spark):
    plan = B.layer_composition(builders.golden_bom(spark))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1


def test_seed_join_is_null_safe_hash_join(spark):
    from lamitrace.operators.normalize import normalize_movements

    plan = _plan(L.trace_origin(normalize_movements(builders.golden_movements(spark))))
    assert "<=>" in plan or "isnull" in plan.lower()
    assert "Join" in plan
