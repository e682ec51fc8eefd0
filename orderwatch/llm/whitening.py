"""Turns embedding vectors into uncorrelated components of unit variance.

Components become integers, floor(scale * c), so sums and deviations are exact. Each partition centres its
rows block by block and keeps only the triangle of their QR factorisation; triangles of several
partitions are stacked and factorised again until one is left. Its singular values and right singular vectors
(see ``bidiagonal``) give variances and directions. No product of the data with itself is formed, so
small variances keep their digits. Spark's driver sees sums, and one square matrix as wide as a vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.bidiagonal import right_singular
from orderwatch.session import materialize

SCALE = 64
COMPONENTS = 32
TRIANGLES_PER_TASK = 64
_LARGEST = 2.0 ** 52


class Whitening(NamedTuple):
    """How to whiten: number of rows fitted, sums by dimension, directions as columns, and all variances in falling order."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray


def _integers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = np.floor(column.flatten().to_numpy().astype(float) * scale)
    return out


def _sound(vectors: DataFrame, scale: int) -> DataFrame:
    fits = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) * scale < _LARGEST))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(fits)


def _added(partial: DataFrame) -> np.ndarray:
    """The sum of arrays of numbers, one for each row of the column ``part``."""
    sums = partial.select(F.posexplode("part").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    return np.array([r["x"] for r in sorted(sums, key=lambda r: r["at"])])


def _triangle(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    left = np.zeros((0, width))
    for block in blocks:
        left = np.linalg.qr(np.concatenate([left, block]), mode="r")
    return left


def fit_whitening(vectors: DataFrame, scale: int = SCALE) -> Whitening | None:
    """Fits all usable vectors (see ``whiten``); None if there are none."""
    rows = _sound(vectors, scale)
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return None

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _integers(batch["embedding"], width, scale)
            yield pa.record_batch({"part": pa.array([np.append(own.sum(axis=0), len(own))], pa.list_(pa.int64()))})

    total = _added(rows.select("embedding").mapInArrow(sums, "part array<long>")).astype(np.int64)
    n, total = int(total[-1]), total[:-1]

    def triangles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = _triangle((_integers(b["embedding"], width, scale) - total / n for b in batches), width)
        yield pa.record_batch({"triangle": pa.array([left.tobytes()], pa.binary())})

    def merged(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(t, float).reshape(-1, width) for t in table["triangle"].to_pylist()]
        return pa.table({"triangle": pa.array([_triangle([np.concatenate(parts)], width).tobytes()], pa.binary())})

    found = materialize(rows.select("embedding").mapInArrow(triangles, "triangle binary"), "triangles")
    while (count := found.count()) > 1:
        tasks = -(-count // TRIANGLES_PER_TASK)
        found = materialize(found.groupBy(F.pmod(F.xxhash64("triangle"), F.lit(tasks))).applyInArrow(merged, "triangle binary"), "triangles")
    top = np.zeros((width, width))
    last = np.frombuffer(found.first()["triangle"], float).reshape(-1, width)
    top[:len(last)] = last
    squares, directions = right_singular(top)
    return Whitening(n, total, directions, squares / n)


def apply_whitening(vectors: DataFrame, model: Whitening, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Per usable row: vec_id, deviation (exact; null beyond 64 bits) and whitened, an array of components."""
    n, sums, directions, variances = model
    # Directions in which the fitted rows don't vary beyond rounding cannot be brought to unit variance.
    kept = int(np.count_nonzero(variances[:components] > 1e-22 * variances[0]))
    turn = directions[:, :kept] / np.sqrt(variances[:kept])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _integers(batch["embedding"], len(sums), scale)
            about = ((own.astype(float) * n - sums) ** 2).sum(axis=1)
            with np.errstate(over="ignore"):
                exact = ((own * n - sums) ** 2).sum(axis=1)
            white = (own - sums / n) @ turn
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "deviation": pa.array(exact, mask=about > 9.2e18),
                "whitened": pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * kept, pa.int32()), pa.array(white.ravel()))})

    return _sound(vectors, scale).mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, rows: int) -> float:
    """The largest absolute entry of the whitened components' covariance minus the identity."""
    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = batch["whitened"].flatten().to_numpy().reshape(len(batch["whitened"]), -1)
            yield pa.record_batch({"part": pa.array([np.append((w.T @ w).ravel(), w.sum(axis=0))], pa.list_(pa.float64()))})

    total = _added(whitened.select("whitened").mapInArrow(products, "part array<double>"))
    width = int(np.sqrt(len(total)))
    if not width:
        return 0.0
    # The rows were centred before whitening, so the means left are rounding.
    mean = total[width * width:] / rows
    return float(np.abs(total[:width * width].reshape(width, width) / rows - np.outer(mean, mean) - np.eye(width)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Per usable row and component: vec_id, component (from 1, by falling variance), n, deviation, whitened, explained
    and identity_error.

    ``deviation`` is the sum over dimensions of (n * x - sum of x)^2, ``explained`` the component's share of
    all variance. Rows take no part if their vector is null or holds a null or non-finite component, or one too large to scale
    into 52 bits. Missing components of shorter vectors count as zero. Repeated rows and null ids are rows like any other.
    Components without variance are left out, so equal vectors and an empty table give no rows. Other columns are ignored.
    """
    model = fit_whitening(vectors, scale)
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not model.variances[0]:
        return vectors.sparkSession.createDataFrame([], names)
    rows = materialize(apply_whitening(vectors, model, components, scale), "whitened-vectors")
    shares = F.array(*[F.lit(float(v)) for v in (model.variances / model.variances.sum())[:components]])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(rows, model.rows)).alias("identity_error"))
