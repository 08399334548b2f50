"""Whitening embeddings: uncorrelated components of unit variance, the strongest first.

The covariance is summed up by all tasks in whole numbers, so it is exact. Its eigenvectors are first found in single precision and then
corrected by matrix products in extended precision (the iteration of Ogita and Aishima), which roughly squares the
error each time. Where eigenvalues lie too close together to be told apart that way, the vectors of
the cluster are settled by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptrail.sources.tables import read_table

SCALE = 1024
OFFSET = 100_000
EXTENDED = np.longdouble


def fixed_point(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as whole numbers, one row each."""
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64).reshape(-1, size) + OFFSET


def _summed(vectors: DataFrame, size: int, entries: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all vectors of the array that ``entries`` makes of a batch. Each task sends one partial sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(entries(fixed_point(b.column(0), size)).ravel() for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = vectors.select("vector").mapInArrow(add, f"at bigint, value {kind}")
    exact = F.sum(F.col("value").cast("decimal(38,0)")) if kind == "bigint" else F.sum("value")
    return [r["value"] for r in parts.groupBy("at").agg(exact.alias("value")).orderBy("at").collect()]


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exactly; in floating point, which is faster, where that loses nothing."""
    largest = int(np.abs(x).max(initial=0))
    return (x.T.astype(np.float64) @ x).astype(np.int64) if largest * largest * len(x) < 1 << 53 else x.T @ x


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Indices of eigenvalues, in order, that follow each other at no more than ``gap``: the groups of two or more."""
    order = np.argsort(-values)
    return [g for g in np.split(order, np.flatnonzero(-np.diff(values[order]) > gap) + 1) if len(g) > 1]


def refine(a: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One correction of approximate eigenvectors of ``a``: the eigenvalues, the new vectors, and the spread below which
    eigenvalues count as equal."""
    # Vectors that are not quite orthogonal would upset close eigenvalues: mend that first.
    vectors = vectors + vectors @ (np.eye(len(a), dtype=EXTENDED) - vectors.T @ vectors) / 2
    excess = np.eye(len(a), dtype=EXTENDED) - vectors.T @ vectors
    seen = vectors.T @ (a @ vectors)
    excess, seen = (excess + excess.T) / 2, (seen + seen.T) / 2  # rounding differs between the halves
    values = np.diag(seen) / (1 - np.diag(excess))
    norm = lambda m: np.sqrt((m * m).sum())
    gap = 2 * (norm(seen - np.diag(values)) + norm(a) * norm(excess))
    apart = values[None, :] - values[:, None]
    far = np.abs(apart) > gap
    change = np.where(far, (seen + values[None, :] * excess) / np.where(far, apart, 1), excess / 2)
    return values, vectors + vectors @ change, gap


def eigenvectors(a: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns, to double precision."""
    a = a.astype(EXTENDED)
    size = np.abs(a).max(initial=0)
    if size == 0:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(EXTENDED)
    for _ in range(steps):
        values, vectors, gap = refine(a, vectors)
        for group in clusters(values, gap):
            # Within a cluster only the space is settled. Its own small matrix, less the common part, tells the vectors apart.
            basis = vectors[:, group]
            small = basis.T @ (a @ basis) - values[group].mean() * (basis.T @ basis)
            spread = np.abs(small).max()
            if spread > 0:
                vectors[:, group] = basis @ np.linalg.eigh((small / spread).astype(np.float64))[1].astype(EXTENDED)
    values, vectors, _ = refine(a, vectors)
    order = np.argsort(-values)
    return (values[order] * size).astype(np.float64), vectors[:, order].astype(np.float64)


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors used), ``deviation``,
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.

    Vectors are taken in steps of 1/1024. ``deviation`` is the squared distance of a vector from the mean, in steps and times ``n`` squared; it is null
    where it exceeds a long. ``identity_error`` is the largest difference between the covariance of all whitened rows and the identity.
    Vectors that are null or empty, or hold null or non-finite entries, are left out. If lengths differ, those of the commonest length
    are used (the greatest of equals). Repeated rows count one by one. Components without variance are left out: equal vectors,
    a single one or an empty table give no rows.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = embeddings.select("vec_id", F.col("embedding").alias("vector")).filter(finite & (F.size("embedding") > 0))
    kind = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}"
    schema = f"{kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    commonest = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if commonest is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size, n = commonest["size"], commonest["n"]
    vectors = usable.filter(F.size("vector") == size)

    sums = [int(v) for v in _summed(vectors, size, lambda x: x.sum(axis=0), "bigint")]
    middle = np.array([s // n for s in sums])
    rest = np.array([EXTENDED(s % n) / n for s in sums], EXTENDED)
    squares = np.array([EXTENDED(int(v)) for v in _summed(vectors, size, lambda x: products(x - middle), "bigint")], EXTENDED).reshape(size, size)
    covariance = squares / n - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    kept = min(components, int((values > 1e-12 * values.sum()).sum()))
    explained = values[:kept] / float(np.trace(covariance))
    axes, offsets = axes[:, :kept] / np.sqrt(values[:kept]), rest.astype(np.float64)
    project = lambda x: (x - middle - offsets) @ axes

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([np.ones(len(x)), project(x)])
        return w.T @ w

    white = np.array(_summed(vectors, size, moments, "double")).reshape(kept + 1, kept + 1) / n if kept else np.ones((1, 1))
    error = float(np.abs(white[1:, 1:] - np.outer(white[0, 1:], white[0, 1:]) - np.eye(kept)).max(initial=0))
    total = np.array([s - n * int(m) for s, m in zip(sums, middle)], np.int64)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = fixed_point(batch.column(1), size)
            from_mean = n * (x - middle) - total
            # Whole numbers wrap around without harm if the sum fits; whether it does, floating point tells well enough.
            fits = (from_mean.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
            deviation = pa.array((from_mean * from_mean).sum(axis=1), mask=~fits)
            row, component = np.divmod(np.arange(len(x) * kept), max(1, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array((component + 1).astype(np.int32)), pa.array(np.full(len(row), n)), deviation.take(pa.array(row)),
                 pa.array(project(x).ravel()), pa.array(explained[component] if kept else np.zeros(0)), pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(emit, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest whitened components of every vector of ``embeddings``."""
    return whiten(read_table(spark, root, "embeddings"))
