"""Cleaning rules for numbers, order keys, dates, product keys and thickness text."""

from __future__ import annotations

import datetime
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lamitrace.functions import canonical_product_key, exact_abs_sum, number_text, pad_order, parse_entry_date, parse_erp_number


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("text,expected", [
    ("123.45-", -123.45), (" 1,234.50 ", 1234.5), ("-5", -5.0), ("5--", -5.0), ("-5-", 5.0),
    ("1.234,56", 1.23456), ("abc", None), ("-", None), ("", None), (None, None), ("N/A", None),
    ("1.298.586,95", None), ("5.", 5.0), (".5", 0.5), ("+7", 7.0), ("1e5", None), ("5 -", None),
    (" 12.5-\t", -12.5),
])
def test_number_text(spark, text, expected):
    assert _one(spark, parse_erp_number, [text]) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("11265325", "000011265325"), ("1234567890123", "1234567890123"), ("", "000000000000"),
    (None, "000000000000"), ("  0001 ", "000000000001"), ("000011265325", "000011265325"),
])
def test_order_key(spark, text, expected):
    assert _one(spark, pad_order, [text]) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("20240229", datetime.date(2024, 2, 29)), ("20240230", None), ("00000000", None), ("", None),
    (None, None), ("20230231", None), ("2024022", None), (" 20240229", None), ("99991231", datetime.date(9999, 12, 31)),
])
def test_entry_date(spark, text, expected):
    assert _one(spark, parse_entry_date, [text]) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("20000050", "20000050"), ("000000000020000050", "20000050"), (" 20000050 ", "20000050"),
    ("None", None), ("", None), (None, None), ("-0", "0"), ("+12", "12"), ("12a", None), ("0", "0"),
])
def test_product_key(spark, text, expected):
    assert _one(spark, canonical_product_key, [text]) == [expected]


@pytest.mark.parametrize("value,expected", [
    (10.0, "10.0"), (0.38, "0.38"), (1e7, "10000000.0"), (0.0001, "0.0001"), (2.54, "2.54"), (None, None),
    (2e23, "2" + "0" * 23 + ".0"), (2.0 ** -44, "0.00000000000005684341886080802"), (-0.1 - 0.2, "-0.30000000000000004"),
])
def test_thickness_text(spark, value, expected):
    assert _one(spark, number_text, [value], "double") == [expected]


def test_thickness_text_has_the_fewest_digits(spark):
    rng = random.Random(8)
    values = [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randrange(-30, 30) for _ in range(3000)] + [2.0 ** n for n in range(-90, 90)]
    digits = lambda text: text.lower().split("e")[0].replace("-", "").replace(".", "").strip("0")
    for value, text in zip(values, _one(spark, number_text, values, "double")):
        assert float(text) == value and len(digits(text)) <= len(digits(repr(value))) and "E" not in text


def test_exact_sum_ignores_the_order_of_rows(spark):
    rng = random.Random(7)
    cents = [0.1, 0.2, 0.3, 0.7, 1234.56, 99999999.99, 1e-7] * 40
    rows = []
    for group in range(30):
        rng.shuffle(cents)
        rows += [(group, rng.choice([-1, 1]) * v) for v in cents] + [(group, None)]
    rows += [(100, None), (101, 1e40), (101, 1.5), (102, 1e-20)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    sums = {r["g"]: r["s"] for r in df.groupBy("g").agg(exact_abs_sum("v").alias("s")).collect()}
    assert {sums[g] for g in range(30)} == {float(sum(Fraction(str(v)) for v in cents))}
    assert (sums[100], sums[101], sums[102]) == (0.0, 1e40, 1e-20)
