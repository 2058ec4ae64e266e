"""Whitening of embedding vectors along their main directions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Vectors in one stored block.
BLOCK_ROWS = 4096


def quantised(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """Entries as whole numbers, ``floor(steps * c) + shift``; null for vectors with null or non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + shift))


def _sum(blocks: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over all blocks of vectors, which it gets as rows of whole numbers.

    Tasks hand on one array each; a second, much smaller set of tasks adds these up, so that the
    driver gets about the square root of their number.
    """

    def add(batches: Iterator[pa.RecordBatch], of: Callable[[pa.StructScalar], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                part = of(row)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.dtype.str]), pa.array([total.tobytes()])], names=["kind", "total"])

    def blocked(row: dict) -> np.ndarray:
        return measure(np.frombuffer(row["vectors"], np.int64).reshape(row["n"], -1))

    def summed(row: dict) -> np.ndarray:
        return np.frombuffer(row["total"], row["kind"])

    parts = blocks.mapInArrow(lambda batches: add(batches, blocked), "kind string, total binary")
    groups = parts.repartition(max(1, math.isqrt(blocks.rdd.getNumPartitions())))
    found = groups.mapInArrow(lambda batches: add(batches, summed), "kind string, total binary").collect()
    return np.sum([np.frombuffer(row.total, row.kind) for row in found], axis=0)


def _cleaned(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the rows of ``basis``; twice, for rounding."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Golub-Kahan-Lanczos bidiagonalisation of a tall matrix X with ``size`` columns.

    ``product(w)`` gives X'(Xw) in one pass over the rows. The long left vectors u = Xw are known by
    their short ``w`` alone, so their inner products with each other need no pass of their own: that of two is
    w'X'Xw. Both sets of vectors are fully reorthogonalised. ``scale`` is the norm of X; what is below its
    rounding error counts as zero, and a chain that ends early goes on from a new direction.
    Returned are the right vectors as rows and the upper bidiagonal matrix.
    """
    random = np.random.default_rng(0)
    tiny = scale * size * np.finfo(float).eps
    right = np.zeros((size, size))
    short, images = np.zeros((size, size)), np.zeros((size, size))
    b = np.zeros((size, size))
    beta, follow = 0.0, random.standard_normal(size)
    right[0] = follow / np.linalg.norm(follow)
    for k in range(size):
        w = right[k] - (beta * short[k - 1] if k else 0.0)
        image = product(w)
        for _ in range(2):
            along = short[:k] @ image
            w, image = w - along @ short[:k], image - along @ images[:k]
        alpha = math.sqrt(max(float(w @ image), 0.0))
        if alpha > tiny:
            b[k, k], short[k], images[k] = alpha, w / alpha, image / alpha
        if k + 1 < size:
            follow = _cleaned(images[k] - b[k, k] * right[k], right[: k + 1])
            beta = float(np.linalg.norm(follow))
            if beta > tiny:
                b[k, k + 1] = beta
            else:
                beta, follow = 0.0, _cleaned(random.standard_normal(size), right[: k + 1])
            right[k + 1] = follow / np.linalg.norm(follow)
    return right, b


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project vectors of whole numbers on their main directions, scaled to unit variance.

    The directions are those of the distinct vectors, so copies don't weigh more. One row per row of
    ``vectors`` and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (sum of squares of n times the distance from the mean, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of the whitened distinct vectors is from the identity at most).

    Each step of the bidiagonalisation is one pass over blocks of rows that stay where they are; only
    arrays as long as a vector move. There are as many passes as a vector has entries.

    Rows with a null or empty vector, a null entry, or another length than most vectors have
    no rows in the result (of two lengths equally frequent the longer one counts). Components without
    variance are left out, so a table of equal vectors gives no rows. Null ids stay null and repeated
    rows are repeated. Other columns are not read.
    """
    whole = F.col(vector_col).cast("array<long>")
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(id_col).alias("vec_id"), whole.alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", F.isnull)
    )
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common:
        return rows.sparkSession.createDataFrame([], schema)
    size = common["size"]
    rows = rows.where(F.size("vector") == size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                own = batch.column(0).slice(at, BLOCK_ROWS)
                data = own.flatten().to_numpy().tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([len(own)], pa.int32()), pa.array([data])], names=["n", "vectors"])

    blocks = materialize(rows.select("vector").distinct().mapInArrow(pack, "n int, vectors binary"), "vectors")
    *sums, n = _sum(blocks, lambda x: np.append(x.sum(axis=0), len(x))).tolist()
    # The mean is a whole number and a rest below 1, so that subtracting it loses no digits.
    whole_mean = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole_mean) - rest / n

    total = float(_sum(blocks, lambda x: np.square(centred(x)).sum(keepdims=True).ravel())[0])

    def product(w: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return (c @ w) @ c

        return _sum(blocks, both)

    right, b = bidiagonalise(product, size, math.sqrt(total))
    _, spread, turned = np.linalg.svd(b)
    kept = min(components, int((spread > math.sqrt(total) * size * np.finfo(float).eps).sum()))
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    axes = turned[:kept] @ right
    axes *= np.sign(axes[np.arange(kept), np.abs(axes).argmax(axis=1)])[:, None]
    scaled = (axes / spread[:kept, None] * math.sqrt(n)).T
    explained = spread[:kept] ** 2 / total

    def covariance(x: np.ndarray) -> np.ndarray:
        own = centred(x) @ scaled
        return (own.T @ own).ravel() / n

    error = float(np.abs(_sum(blocks, covariance) - np.eye(kept).ravel()).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy().reshape(-1, size)
            near = x - whole_mean
            if float(np.abs(near).max() + 1) ** 2 * float(n) ** 2 * size >= 2.0**63:
                near = near.astype(object)
            squares = np.square(near * n - rest).sum(axis=1).tolist()
            row = pa.array(np.repeat(np.arange(len(x)), kept))
            columns = [
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)),
                pa.array(map(Decimal, squares), pa.decimal128(38, 0)).take(row),
                pa.array((centred(x) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *columns], names=names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(project, schema)
