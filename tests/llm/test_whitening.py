"""Whitening against plain numpy on small tables, and eigenvectors of hard matrices."""

from __future__ import annotations

import numpy as np
import pytest

from lamitrace.llm import whitening


def spread_matrix(values: list[float], seed: int = 0) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    return turn @ (turn * np.array(values, np.longdouble)).T


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5 - 1e-12, 1e-3], [1e6, 1, 1e-3, 1e-9], [2, 2, 2, 1], [3], [1, 0, 0],
    np.linspace(1, 2, 60).tolist(), (1 + 1e-8 * np.arange(30)).tolist()])
def test_eigenvectors_to_full_precision(values):
    matrix = spread_matrix(values)
    found, x = whitening.eigenvectors(matrix)
    scale, unit = max(values), np.eye(len(values))
    assert np.abs(x.T @ x - unit).max() < 1e-17
    inner = x.T @ matrix @ x
    off = np.abs(inner - np.diag(inner.diagonal()))
    assert off.max() < 1e-17 * scale and np.all(np.diff(found) <= 1e-18 * scale)
    # A vector leans towards another by their product over their gap.
    gaps = np.abs(found[:, None] - found[None])
    assert (off[gaps > 1e-10 * scale] / gaps[gaps > 1e-10 * scale]).max(initial=0) < 1e-9


def test_whole_numbers_far_from_zero(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(5000, 12)) @ rng.normal(size=(12, 12)) * 50).astype(int) + 10_000_000
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, v array<bigint>, whitened_col string").repartition(7)
    n, sums, found = whitening.covariance(df, "v")
    centred = x - x.mean(axis=0, dtype=np.longdouble)
    want = centred.T @ centred / len(x)
    assert n == 5000 and (sums == x.sum(axis=0)).all() and np.abs(found - want).max() < 1e-13 * np.abs(want).max()
    model = whitening.fit(df, "v")
    white = whitening.whiten(df, "v", model)
    assert white.columns == [*df.columns, "whitened"] and whitening.identity_error(white) < 1e-12
    values, vectors = np.linalg.eigh(want.astype(float))
    row = white.where("vec_id = 17").first()
    assert np.allclose(np.abs(row.whitened), np.abs(centred[17].astype(float) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])), rtol=1e-8)
    assert np.allclose(model.explained, values[::-1][:8] / values.sum())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 2.0, 3.0]),
            (None, [3.0, 2.0]), (1, [1.0, 2.0])]
    df = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v")
    model = whitening.fit(df, "v")
    # Only one direction varies, so there is one component.
    assert sorted((r.vec_id or 0, [round(abs(v), 6) for v in r.whitened]) for r in whitening.whiten(df, "v", model).collect()) == [
        (0, [1.414214]), (1, [0.707107]), (1, [0.707107])]
    none = df.limit(0)
    assert whitening.whiten(none, "v", whitening.fit(none, "v")).count() == 0 and whitening.identity_error(whitening.whiten(none, "v", model)) == 0
