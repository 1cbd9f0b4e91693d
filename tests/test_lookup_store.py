"""Looking up one lot or order in the stored movements reads few of its rows."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lamitrace.operators import explore
from lamitrace.operators.normalize import normalize_movements
from lamitrace.operators.prepack import prepack_status
from lamitrace.plans import cli
from lamitrace.plans.store import read_normalized_store, write_normalized_store
from lamitrace.sources.tables import load_movements, load_prepack


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def store(spark, data, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("store") / "movements")
    write_normalized_store(load_movements(spark, data), out, row_group_bytes=32 * 1024, keys_per_row_group=1000)
    return out


@pytest.fixture
def settings(spark):
    """Sets session options for one test. Without adaptive planning, a plan's scan node keeps its row count."""
    changed = []

    def put(key, value):
        changed.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, value)

    put("spark.sql.adaptive.enabled", "false")
    yield put
    for key, value in reversed(changed):
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def rows_read(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def busy_key(store_rows, key: str, blank: str) -> str:
    counts = store_rows.where(F.col(key).isNotNull() & ~F.trim(key).isin("", blank)).groupBy(key).count()
    return counts.orderBy(F.desc("count"), key).first()[key]


def test_lookups_read_few_row_groups(spark, store, settings):
    groups = [pq.ParquetFile(f).metadata.num_row_groups for f in glob.glob(f"{store}/*/*.parquet")]
    rows = read_normalized_store(spark, store)
    total = rows.count()
    assert sum(groups) > 40
    assert rows_read(explore.lot_recent_movements(rows, busy_key(rows, "LOTE", ""))) < 0.1 * total
    order = busy_key(rows, "ORDEN", "0" * 12)
    assert rows_read(rows.where(F.col("ORDEN") == order)) < 0.5 * total
    assert rows_read(rows.where(F.col("ORDEN") == "999999999998")) == 0


def test_bloom_filters_alone_skip_row_groups(spark, data, settings, tmp_path):
    # Orders too many for a dictionary, as in row groups of full size, are what the filters are for.
    settings("parquet.enable.dictionary#ORDEN", "false")
    out = str(tmp_path / "store")
    write_normalized_store(load_movements(spark, data), out, row_group_bytes=32 * 1024, keys_per_row_group=1000)
    for kind in ("stats", "dictionary", "columnindex"):
        settings(f"parquet.filter.{kind}.enabled", "false")
    rows = read_normalized_store(spark, out)
    inside = rows.where("ORDEN > '000000000000'").agg(F.min("ORDEN")).first()[0] + "x"
    assert rows_read(rows.where(F.col("ORDEN") == inside)) < 0.1 * rows.count()
    settings("parquet.filter.bloom.enabled", "false")
    assert rows_read(rows.where(F.col("ORDEN") == inside)) == rows.count()


def test_lookups_in_the_store_equal_those_in_raw_movements(spark, store, data, capsys):
    raw, stored = normalize_movements(load_movements(spark, data)), read_normalized_store(spark, store)
    lot, order = busy_key(stored, "LOTE", ""), busy_key(stored, "ORDEN", "0" * 12)
    status = prepack_status(load_prepack(spark, data))
    for look in (lambda mov: explore.lot_origin(mov, lot), lambda mov: explore.lot_recent_movements(mov, lot)):
        assert look(raw).collect() == look(stored).collect()
    of_order = lambda mov: explore.order_lookup(mov, status, order).drop("m2").collect()
    assert sorted(map(str, of_order(raw))) == sorted(map(str, of_order(stored)))
    cli.main(["lot", "--store", store, lot])
    assert lot in capsys.readouterr().out
