"""Compares the items that share a key, in tasks of bounded size.

Most keys hold few items, so many are handled in one task. A key with more than ``most`` items
is cut into parts, and each pair of parts becomes a cell of its own, so that all of its pairs
are still compared while no task holds the whole key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.session import materialize

MOST = 4096
ROWS_PER_TASK = 60_000


def in_cells(items: DataFrame, key: str, item: str, most: int = MOST) -> DataFrame:
    """The items with cell (compare within it) and task."""
    large = materialize(items.groupBy(F.col(key).alias("large_key")).count().where(F.col("count") > most).select(
        "large_key", F.ceil(F.col("count") / most).alias("parts")), "large-keys")
    parts = F.coalesce("parts", F.lit(1))
    cut = items.join(large, F.col(key) == F.col("large_key"), "left").withColumn(
        "part", F.pmod(F.xxhash64(F.lit("part"), item), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    tasks = -(-items.count() // ROWS_PER_TASK) or 1
    cell = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    return cut.select(*items.columns, cell.alias("cell"), "part", (F.col("part") != F.col("other")).alias("moved")).withColumn(
        "task", F.pmod("cell", F.lit(tasks)))


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of a[i] and b[i]; parent[i] is the least member of i's set, before and after."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every range low[i]:high[i]: i repeated, and the positions in it."""
    size = high - low
    begin = np.cumsum(size) - size
    return np.repeat(np.arange(len(size)), size), np.arange(size.sum()) + np.repeat(low - begin, size)
