"""Inputs as they arrive: folders of part files, changed files, odd numbers and free SQL."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lamitrace import queries as q
from lamitrace.functions.lists import number_text
from lamitrace.functions.numbers import parse_erp_number
from lamitrace.operators.sql import run_sql
from lamitrace.sources.snapshot import movements_snapshot
from lamitrace.sources.tables import SchemaMismatch, read_table
from tests.compare import same_rows


@pytest.mark.parametrize("stream, batch", [
    (q.movements_stream_normalize, q.normalize_movements),
    (q.material_monthly_amount_stream, q.material_monthly_amount),
    (q.trace_origin_stream, q.trace_origin),
])
def test_streams_read_one_file_and_part_files_alike(spark, data_root, tmp_path, stream, batch):
    one = f"{data_root}/sf0.001"
    spark.read.parquet(f"{one}/movements.parquet").repartition(4).write.parquet(str(tmp_path / "movements.parquet"))
    want = batch(spark, one)
    rows = [tuple(r) for r in want.collect()]
    for folder in (one, str(tmp_path)):
        assert same_rows([tuple(r) for r in stream(spark, folder).select(*want.columns).collect()], rows) is None


def test_a_replaced_file_is_checked_again(spark, data_root, tmp_path):
    path = str(tmp_path / "movements.parquet")
    whole = spark.read.parquet(f"{data_root}/sf0.001/movements.parquet")
    whole.write.parquet(path)
    read_table(spark, path, "movements")
    whole.drop("IMPORTE").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="IMPORTE"):
        read_table(spark, path, "movements")
    with pytest.raises(SchemaMismatch, match="IMPORTE"):
        movements_snapshot(spark, path, str(tmp_path / "copy"))


def test_load_time_is_the_start_of_the_load(spark, data_root, tmp_path):
    before = datetime.datetime.now(datetime.timezone.utc).timestamp()
    audit = movements_snapshot(spark, f"{data_root}/sf0.001/movements.parquet", str(tmp_path / "copy"))
    loaded = audit.select(F.unix_micros("loaded_at")).first()[0] / 1e6
    assert before - 1 <= loaded <= before + 60


def test_numbers_as_plain_text(spark):
    values = [1e-19, 1.23456789e-12, 1e21, -2.5e-7, 12345678.912, 0.38, 10.0, 0.0, 1.5e300, 123456789012.0, None]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(number_text("v")).collect()]
    assert [t and float(t) for t in texts] == values and not any("E" in t for t in texts if t)
    assert texts[0] == format(Decimal("1e-19"), "f") and texts[2] == "1" + "0" * 21 + ".0" and texts[4:7] == ["12345678.912", "0.38", "10.0"]


def test_line_feed_inside_a_number_is_unreadable(spark):
    assert spark.createDataFrame([("12\n-",)], "t string").select(parse_erp_number("t")).first()[0] is None


def test_sql_may_contain_braces(spark, data_root):
    mov = q.normalize_movements(spark, f"{data_root}/sf0.001")
    found = run_sql(spark, mov, "SELECT count(*) AS n FROM {view} WHERE MATERIAL RLIKE '^[0-9]{7}$'").first()["n"]
    assert found == mov.where(F.length("MATERIAL") == 7).count()
