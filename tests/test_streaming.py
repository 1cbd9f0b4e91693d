"""Streaming jobs: restarts lose or repeat nothing, and late seeds are honoured."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from lamitrace.operators import lineage as L
from lamitrace.operators.normalize import normalize_movements
from lamitrace.operators.sql import material_monthly_amount
from lamitrace.schemas import MOVEMENTS_SCHEMA, NORMALIZED_COLUMNS
from lamitrace.streaming import movements as S
from tests import builders

# Receipt of lot L1 (ID 1) arrives in the last file, after L1's consumption rows.
FILES = [[2, 3, 4, 5], [6, 7, 8, 8], [9, 10, 11], [12, 13, 1]]


def _write_piece(spark, folder: str, k: int, ids: list[int]) -> None:
    by_id = {r[0]: r for r in builders.GOLDEN_MOVEMENTS}
    df = builders.movements(spark, [by_id[i] for i in ids])
    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"movements_{k:03d}.parquet"), coerce_timestamps="us")


def _all_rows(spark):
    return builders.movements(spark, [r for ids in FILES for r in
                                      [{x[0]: x for x in builders.GOLDEN_MOVEMENTS}[i] for i in ids]])


def _sorted(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_trace_origin_stream_with_late_seed_and_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    for k in (0, 1):
        _write_piece(spark, landing, k, FILES[k])
    _run(S.trace_origin_stream(spark, landing, state, checkpoint, max_files_per_trigger=1))
    before = {r["ID"] for r in S.read_traced(spark, state).collect()}
    assert 4 not in before and 2 in before
    for k in (2, 3):
        _write_piece(spark, landing, k, FILES[k])
    _run(S.trace_origin_stream(spark, landing, state, checkpoint, max_files_per_trigger=1))
    expected = L.trace_origin(normalize_movements(_all_rows(spark)))
    cols = NORMALIZED_COLUMNS + ["tipo_y3"]
    got = S.read_traced(spark, state)
    assert _sorted(got, cols) == _sorted(expected, cols)


def test_trace_origin_batch_replay_is_idempotent(spark, tmp_path):
    state = str(tmp_path / "state")
    first = builders.movements(spark, [r for r in builders.GOLDEN_MOVEMENTS if r[0] != 1])
    seed = builders.movements(spark, [r for r in builders.GOLDEN_MOVEMENTS if r[0] == 1])
    S.trace_origin_batch(spark, first, 0, state)
    S.trace_origin_batch(spark, seed, 1, state)
    once = _sorted(S.read_traced(spark, state), ["ID", "tipo_y3"])
    S.trace_origin_batch(spark, seed, 1, state)
    assert _sorted(S.read_traced(spark, state), ["ID", "tipo_y3"]) == once
    assert [i for i, _ in once] == [2, 4, 5, 6, 9]


def test_one_large_lot_is_written_by_several_tasks(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    rows = builders.movements(spark, [(i, str(i), "M1", "PU Y3", "PP04", "", "261", f"{i}-", "5", "20240102") for i in range(20_000)])
    rows.repartition(6).write.parquet(f"{landing}/movements")
    # Spark joins tasks that would each handle less than this.
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    saved = spark.conf.get(smallest)
    spark.conf.set(smallest, "1k")
    try:
        _run(S.trace_origin_stream(spark, f"{landing}/movements", state, str(tmp_path / "checkpoint")))
    finally:
        spark.conf.set(smallest, saved)
    files = [f for f in os.listdir(next((tmp_path / "state").glob("batch/epoch=0/state=emitted/lot_bucket=*"))) if f.endswith(".parquet")]
    assert len(files) >= 3
    assert sorted(r["ID"] for r in S.read_traced(spark, state).collect()) == list(range(20_000))


def test_normalize_stream_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    _write_piece(spark, landing, 0, FILES[0])
    _run(S.normalize_stream(spark, landing, out, checkpoint))
    for k in (1, 2, 3):
        _write_piece(spark, landing, k, FILES[k])
    _run(S.normalize_stream(spark, landing, out, checkpoint, max_files_per_trigger=2))
    _run(S.normalize_stream(spark, landing, out, checkpoint))
    got = spark.read.parquet(out)
    assert _sorted(got, NORMALIZED_COLUMNS) == _sorted(normalize_movements(_all_rows(spark)), NORMALIZED_COLUMNS)


def test_monthly_amount_stream_restart_and_late_month(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for k in (0, 1):
        _write_piece(spark, landing, k, FILES[k])
    _run(S.material_monthly_amount_stream(spark, landing, out, checkpoint))
    for k in (2, 3):
        _write_piece(spark, landing, k, FILES[k])
    _run(S.material_monthly_amount_stream(spark, landing, out, checkpoint, max_files_per_trigger=1))
    expected = material_monthly_amount(spark, normalize_movements(_all_rows(spark)))
    cols = ["MATERIAL", "mes", "importe"]
    assert _sorted(spark.read.parquet(out), cols) == _sorted(expected, cols)


def test_stream_reads_declared_schema(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _write_piece(spark, landing, 0, FILES[0])
    stream = S.movement_stream(spark, landing)
    assert stream.schema == MOVEMENTS_SCHEMA
    assert stream.isStreaming
