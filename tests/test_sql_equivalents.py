"""Every query with a SQL statement gives the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import os

import pytest

from lamitrace import queries
from lamitrace.operators.sql_equivalents import BY_QUERY
from tests.compare import duckdb_rows, same_rows

NAMES = sorted(BY_QUERY)


def _check(spark, data_dir: str, name: str) -> None:
    df = getattr(queries, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, BY_QUERY[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    problem = same_rows(actual, expected)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
