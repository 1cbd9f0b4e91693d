"""Whitening embeddings: new coordinates that are uncorrelated and vary equally.

The covariance is summed over the cluster, block by block. Its eigenvectors are found in
32-bit floats and then refined to full double precision by a few matrix products in
extended precision (the iteration of Ogita and Aishima), each of which about doubles the
right digits. Eigenvalues too close for that are told apart by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

Wide = np.longdouble


def usable_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has no null or non-finite entry and the commonest number of entries (the larger of several)."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    usable = df.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    size = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(vector) == (size["size"] if size else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(df: DataFrame, vector_col: str, of_block: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of rows of of_block's matrix, which has one size for all blocks.

    Partitions add up their blocks, then tasks add up one row of the matrix each. Only
    the sum reaches the driver.
    """
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_block(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "total"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, part in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)) if batch.num_rows else []):
                totals[row] = totals[row] + part if row in totals else part
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.from_numpy_dtype(kind)))],
                                         names=["row", "total"])

    schema = f"row int, total array<{ {'int64': 'bigint', 'float64': 'double'}[kind] }>"
    rows = df.select(vector_col).mapInArrow(within, schema).repartition("row").mapInArrow(across, schema).collect()
    return np.array([r["total"] for r in sorted(rows, key=lambda r: r["row"])], kind)


def covariance(df: DataFrame, vector_col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, covariance) of the usable vectors in a column, with divisor n.

    Vectors are centred before they are multiplied. Those of whole numbers are centred at the
    whole number next to the mean: products and sums are then exact, and the rest of the mean
    is taken off afterwards.
    """
    whole = isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
    kind = "int64" if whole else "float64"
    counted = _summed(df, vector_col, lambda x: np.concatenate([[len(x)], x.astype(kind).sum(axis=0)])[None].astype(kind), kind)
    if not len(counted):
        return 0, np.zeros(0, kind), np.zeros((0, 0), Wide)
    n, sums = int(counted[0, 0]), counted[0, 1:]
    centre = np.rint(sums / n).astype(np.int64) if whole else sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(np.float64)
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    moments = _summed(df, vector_col, products, "float64").astype(Wide) / n
    return n, sums, moments[1:] - np.outer(moments[0], moments[0])


def eigenvectors(matrix: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, largest first, in extended precision."""
    a, identity, norm = matrix.astype(Wide), np.eye(len(matrix), dtype=Wide), lambda m: np.sqrt((m * m).sum())
    scale = norm(a)
    if not scale:
        return np.zeros(len(a), Wide), identity
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(Wide)
    for _ in range(steps):
        short, turned = identity - x.T @ x, x.T @ (a @ x)
        values = turned.diagonal() / (1 - short.diagonal())
        # Eigenvalues nearer to each other than the error of the vectors cannot be divided by their gap.
        error = 2 * (norm(turned - np.diag(values)) + norm(short))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= error
        move = np.where(close, short / 2, (turned + values * short) / np.where(close, 1, gaps))
        x = x + x @ move
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        clusters = np.split(np.arange(len(values)), np.flatnonzero(values[:-1] - values[1:] > error) + 1)
        for cluster in clusters:
            if len(cluster) > 1:
                # Seen from their common centre, near eigenvalues lie far apart.
                part = x[:, cluster]
                inner = part.T @ (a @ part - values[cluster].mean() * part)
                if (size := norm(inner)) > 64 * np.finfo(Wide).eps:
                    x[:, cluster] = part @ np.linalg.eigh(-(inner / size).astype(np.float64))[1].astype(Wide)
        if np.abs(move).max() < np.finfo(np.float64).eps / 64 and error < np.finfo(np.float64).eps / 8:
            break
    # Clusters were turned in double precision, which leaves their vectors not quite at right angles.
    for _ in range(2):
        x = x + x @ (identity - x.T @ x) / 2
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    return values[order] * scale, x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(x))] < 0, -1, 1)


@dataclass
class Whitening:
    """n vectors with these sums; unit components as columns, their variances and shares of all variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(df: DataFrame, vector_col: str, components: int = 8) -> Whitening:
    """The leading components of all usable vectors; fewer if the vectors do not vary in so many directions."""
    n, sums, matrix = covariance(df, vector_col)
    values, vectors = eigenvectors(matrix)
    total = values.sum()
    real = min(components, int((values > 1e-15 * total).sum()))
    return Whitening(n, sums, vectors[:, :real].astype(float), values[:real].astype(float), (values[:real] / (total or 1)).astype(float))


def whiten(df: DataFrame, vector_col: str, model: Whitening, whitened_col: str = "whitened") -> DataFrame:
    """df with the vectors' coordinates on the components, each with mean 0 and variance 1, in a new last column."""
    names = [*df.columns, whitened_col]
    at, scaled = names.index(vector_col), model.components / np.sqrt(model.variances)
    centre = model.sums // max(model.n, 1)
    rest = (model.sums - model.n * centre) / max(model.n, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (_matrix(batch.column(at)) - centre - rest) @ scaled if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(made), pa.list_(pa.float64()))], names=names)

    return df.mapInArrow(run, df.select("*", F.array().cast("array<double>").alias(whitened_col)).schema)


def identity_error(df: DataFrame, whitened_col: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, in its worst entry."""
    matrix = covariance(df, whitened_col)[2]
    return float(np.abs(matrix - np.eye(len(matrix))).max(initial=0))
