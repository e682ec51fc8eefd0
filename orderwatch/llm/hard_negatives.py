"""Mines hard negatives: vectors of another label that score just below an anchor's positives.

Scores are exact integer inner products. The anchors are dealt into blocks, each with a spanning tree
of short edges. A candidate's score at a parent anchor, plus or minus the edge's length times the candidate's
norm, bounds its score at the child. Only candidates whose bounds reach into the window that the
child asks about are scored again; all others pass their bounds on.

Every anchor meets every candidate once for the positives and once for the negatives, in cells of one
anchor block and one candidate block. A cell passes on a few rows for each anchor, and these are ranked across cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# Negatives score between these shares of the positive's score, in percent.
WINDOW = (50, 95)
ANCHORS_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 8192

_TREE = "vec_id long, label long, vector array<double>, place int, parent int, edge double, anchors long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of one width; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def _width(*tables: pa.Table) -> int:
    return max([int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables])


def _unique(table: pa.Table) -> pa.Table:
    """One row for each id, in the order of ids; of rows that share an id, the one with the least label and vector."""
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        labels, vectors = table["label"].to_pylist(), table["vector"].to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], vectors[i])))
    first = np.append(True, np.diff(ids[order]) != 0)[:len(order)]
    return table.take(pa.array(order[first]))


def _span(table: pa.Table) -> pa.Table:
    """A minimum spanning tree over a block of anchors, each listed after its parent (the first has none)."""
    table = _unique(table)
    x = _matrix(table["vector"], _width(table))
    square = np.einsum("ij,ij->i", x, x)
    n = len(x)
    near, parent, waits = np.full(n, np.inf), np.zeros(n, np.int64), np.ones(n, dtype=bool)
    order, at = [], 0
    for _ in range(n):
        order.append(at)
        waits[at] = False
        distance = np.maximum(square + square[at] - 2 * (x @ x[at]), 0)
        closer = waits & (distance < near)
        near[closer], parent[closer] = distance[closer], at
        at = int(np.where(waits, near, np.inf).argmin())
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    edge = np.sqrt(np.where(np.arange(n) == order[0], 0, near))
    out = table.select(["vec_id", "label", "vector", "anchors"]).append_column("place", pa.array(place, pa.int32())).append_column(
        "parent", pa.array(np.where(np.arange(n) == order[0], -1, place[parent]), pa.int32())).append_column("edge", pa.array(edge))
    return out.select(["vec_id", "label", "vector", "place", "parent", "edge", "anchors"])


def _walk(tree: pa.Table, x: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of a tree sorted by place: the anchor, candidates and their exact scores.

    ``wanted`` gets an anchor and bounds of every candidate's score there, and tells which candidates matter.
    """
    anchors = _matrix(tree["vector"], x.shape[1])
    parents, edges = tree["parent"].to_numpy(), tree["edge"].to_numpy()
    norm = np.sqrt(np.einsum("ij,ij->i", x, x))
    children: list[list[int]] = [[] for _ in parents]
    size = np.ones(len(parents), np.int64)
    for child in range(len(parents) - 1, 0, -1):
        children[parents[child]].append(child)
        size[parents[child]] += size[child]
    wide = np.full(len(x), np.inf)
    waits = [(0, -wide, wide)]
    while waits:
        anchor, low, high = waits.pop()
        # Rounding in the length of an edge stays far below this allowance.
        reach = norm * (edges[anchor] * (1 + 1e-9) + 1e-6)
        low, high = low - reach, high + reach
        chosen = np.flatnonzero(wanted(anchor, low, high))
        scores = (x if len(chosen) == len(x) else x[chosen]) @ anchors[anchor]
        low[chosen] = high[chosen] = scores
        # The largest branch comes last, so the bounds of few anchors are held at once.
        waits += [(child, low, high) for child in sorted(children[anchor], key=lambda c: -size[c])]
        yield anchor, chosen, scores


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores, ties by smaller id."""
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        at = np.flatnonzero(scores >= least)
        return at[np.lexsort((ids[at], -scores[at]))[:most]]
    return np.lexsort((ids, -scores))


def _positives(most: int, tree: pa.Table, table: pa.Table) -> pa.Table:
    """The best candidates of each anchor's own label in this block."""
    if not len(tree) or not len(table):
        return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score")})
    tree, table = tree.sort_by("place"), _unique(table)
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    own_id, own_label = tree["vec_id"].to_numpy(), tree["label"].to_numpy()

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        fits = (labels == own_label[anchor]) & (ids != own_id[anchor])
        count = int(np.count_nonzero(fits))
        if count <= most:
            return fits
        # At least ``most`` candidates reach this score, so none below it counts.
        return fits & (high >= np.partition(low[fits], count - most)[count - most])

    found = [np.zeros((0, 3), np.int64)]
    for anchor, chosen, scores in _walk(tree, _matrix(table["vector"], _width(tree, table)), wanted):
        best = _best(ids[chosen], scores, most)
        found.append(np.stack([np.full(len(best), own_id[anchor]), ids[chosen[best]], scores[best].astype(np.int64)], axis=1))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found).T, strict=True)))


def _negatives(most: int, share: tuple[int, int], tree: pa.Table, table: pa.Table) -> pa.Table:
    """For each positive of each anchor: the best candidates of other labels within its window in this block."""
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
    if not len(tree) or not len(table):
        return pa.table({c: pa.array([], pa.int64()) for c in names})
    tree, table = tree.sort_by("place"), _unique(table)
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    own_id, own_label, positives = tree["vec_id"].to_numpy(), tree["label"].to_numpy(), tree["positives"].to_pylist()
    windows = [[(p["id"], p["score"], -(-share[0] * p["score"] // 100), share[1] * p["score"] // 100) for p in of or []] for of in positives]

    def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        out, fits = np.zeros(len(ids), dtype=bool), labels != own_label[anchor]
        for _, _, least, greatest in windows[anchor]:
            if least <= greatest:
                inside = fits & (low >= least) & (high <= greatest)
                count = int(np.count_nonzero(inside))
                floor = np.partition(low[inside], count - most)[count - most] if count >= most else least
                out |= fits & (high >= floor) & (low <= greatest)
        return out

    found = [np.zeros((0, 5), np.int64)]
    for anchor, chosen, scores in _walk(tree, _matrix(table["vector"], _width(tree, table)), wanted):
        for positive, score, least, greatest in windows[anchor]:
            inside = np.flatnonzero((scores >= least) & (scores <= greatest))
            inside = inside[_best(ids[chosen[inside]], scores[inside], most)]
            same = np.full(len(inside), 1)
            found.append(np.stack([same * own_id[anchor], same * positive, same * score, ids[chosen[inside]],
                                   scores[inside].astype(np.int64)], axis=1))
    return pa.table(dict(zip(names, np.concatenate(found).T, strict=True)))


def _ranked(rows: DataFrame, keys: list[str], name: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW, scale: int = SCALE, anchors_per_block: int = ANCHORS_PER_BLOCK,
                        candidates_per_block: int = CANDIDATES_PER_BLOCK) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label: up to ``negatives`` hard negatives.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. Components become
    floor(scale * x) and a score is the integer inner product with the anchor, exact up to 2^53. A negative has another
    label and a score within ``window``, in percent of the positive's score. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; higher scores come first, ties by smaller id.

    Rows with a null id, label, vector or component, or a non-finite one, take no part. Of rows that share an id one
    takes part. Where vectors differ in length, missing components count as zero. Other columns are ignored.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("vector"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    trees, blocks = (max(1, -(-size[n] // per)) for n, per in (("anchors", anchors_per_block), ("rows", candidates_per_block)))

    def dealt(into: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(into))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    tree = materialize(rows.where(is_anchor).withColumn("anchors", dealt(trees)).groupBy("anchors").applyInArrow(_span, _TREE), "anchor-trees")
    candidates = rows.withColumn("candidates", dealt(blocks)).withColumn("anchors", every(trees)).groupBy("anchors", "candidates")

    def cells(of: DataFrame) -> object:
        return of.withColumn("candidates", every(blocks)).groupBy("anchors", "candidates").cogroup(candidates)

    best = cells(tree).applyInArrow(lambda t, c: _positives(positives, t, c), "anchor_id long, positive_id long, positive_score long")
    chosen = _ranked(best, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asking = materialize(tree.join(chosen, "vec_id", "left").select(*tree.columns, "positives"), "anchor-positives")
    found = cells(asking).applyInArrow(
        lambda t, c: _negatives(negatives, window, t, c),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
