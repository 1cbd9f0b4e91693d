"""Results stay whole and equal when joins run as sort-merge joins with skew splitting.

On large inputs the seed-lot and family-order sets outgrow the broadcast limit,
and the blank order and blank lot become hot partitions that AQE splits. These
tests force that plan on the odd-rows tables and compare with the default plan.
"""

from __future__ import annotations

import pytest

from lamitrace import queries
from tests.compare import same_rows

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}

NAMES = ["trace_origin", "trace_any", "companion_materials", "lot_summary", "order_material_detail",
         "order_consumption", "order_products", "lot_audit_all", "family_products"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def baseline(spark, odd_dir):
    return {name: _rows(getattr(queries, name)(spark, odd_dir)) for name in NAMES}


@pytest.mark.parametrize("name", NAMES)
def test_sort_merge_with_skew_splits_gives_same_rows(spark, odd_dir, baseline, name):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = getattr(queries, name)(spark, odd_dir)
        got = _rows(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan
    problem = same_rows(got, baseline[name])
    assert problem is None, problem
