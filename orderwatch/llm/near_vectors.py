"""Links embedding vectors of one label that point nearly the same way.

Vectors are rotated by random signs and fast Hadamard transforms; the axis nearest to a rotated
vector, with its sign, is its cross-polytope hash. Hashes of several rotations make a key, and
there are several keys for each vector, among them the next best ones of each key (probes).
Vectors that share a key are compared by their exact cosine. A pair that shares several keys
counts under the least of them, so links can be counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.cells import in_cells, merge
from orderwatch.llm.components import components
from orderwatch.llm.words import mix
from orderwatch.session import materialize

COSINE = 0.98
TABLES = 8
ROTATIONS = 2
MOST = 2048
_BLOCK = 512


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def hash_keys(vectors: np.ndarray, tables: int = TABLES, rotations: int = ROTATIONS) -> np.ndarray:
    """Per row, tables * (rotations + 1) keys: of each table the key itself and one probe for each rotation."""
    n, width = vectors.shape
    padded = np.zeros((n, 1 << (width - 1).bit_length()))
    padded[:, :width] = vectors
    signs = np.random.default_rng(11).choice([-1.0, 1.0], size=(tables, rotations, 3, padded.shape[1]))
    keys = []
    for table in range(tables):
        best, second = [], []
        for rotation in range(rotations):
            turned = padded
            for flip in signs[table, rotation]:
                turned = _hadamard(turned * flip)
            size = np.abs(turned)
            for hashes in (best, second):
                axis = size.argmax(axis=1)
                hashes.append((2 * axis + (turned[np.arange(n), axis] < 0)).astype(np.uint64))
                size[np.arange(n), axis] = -1
        for probe in range(-1, rotations):
            key = np.full(n, table + 1, dtype=np.uint64)
            for rotation in range(rotations):
                key = mix(key * np.uint64(1 << 20) + (second if rotation == probe else best)[rotation])
            keys.append(key)
    return np.stack(keys, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _keyed(tables: int, rotations: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = np.array([len(v) for v in batch["vector"]], dtype=np.int64)
        for w in np.unique(width).tolist():
            own = batch.filter(pa.array(width == w))
            keys = hash_keys(_matrix(own["vector"], w), tables, rotations)
            salt = mix(own["label"].to_numpy().astype(np.int64).view(np.uint64) * np.uint64(1 << 20) + np.uint64(w))
            keys = mix(keys ^ salt[:, None]).view(np.int64)
            yield pa.record_batch({"node": own["node"], "size": own["size"], "vector": own["vector"], "keys": pa.array(list(keys))})


def _compare(cosine: float, table: pa.Table) -> pa.Table:
    """Per linked node of a task: how many vectors it is linked to here, and the first node it reaches."""
    table = table.take(np.argsort(table["cell"].to_numpy(), kind="stable"))
    cell, key, size = table["cell"].to_numpy(), table["key"].to_numpy(), table["size"].to_numpy()
    part, moved = table["part"].to_numpy(), table["moved"].to_numpy(zero_copy_only=False)
    nodes, place = np.unique(table["node"].to_numpy(), return_inverse=True)
    keys = _matrix(table["keys"], len(table["keys"][0]))
    links, parent = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    begin = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    end = np.append(begin[1:], len(cell))
    for low, high in zip(begin[end - begin > 1].tolist(), end[end - begin > 1].tolist(), strict=True):
        vectors = table["vector"].slice(low, high - low)
        width = len(vectors[0])
        if any(len(v) != width for v in vectors):
            continue
        x = _matrix(vectors, width)
        for at in range(low, high, _BLOCK):
            to = min(at + _BLOCK, high)
            a, b = np.nonzero(x[at - low:to - low] @ x.T >= cosine)
            a, b = a + at, b + low
            ok = (a < b) & (key[a] == key[b]) & (~moved[a] | (part[a] != part[b]))
            a, b = a[ok], b[ok]
            for k in range(0, len(a), 1 << 12):
                i, j = a[k:k + (1 << 12)], b[k:k + (1 << 12)]
                both = (keys[i][:, :, None] == keys[j][:, None, :]).any(axis=2)
                least = np.where(both, keys[i], np.iinfo(np.int64).max).min(axis=1) == key[i]
                i, j = i[least], j[least]
                np.add.at(links, place[i], size[j])
                np.add.at(links, place[j], size[i])
                merge(parent, place[i], place[j])
    linked = np.flatnonzero(links)
    return pa.table({"a": nodes[linked], "b": nodes[parent[linked]], "links": links[linked]})


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES, rotations: int = ROTATIONS) -> DataFrame:
    """Per row: vec_id, n_links (vectors linked directly), component_id (least vec_id reachable) and kept.

    Only vectors of one length and label are compared. Null labels, and vectors that are null,
    empty or zero or hold a null or non-finite component, link with nothing. Equal vectors are
    compared once and counted each. Other columns are ignored.
    """
    infinite = F.lit(float("inf"))
    sound = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding").withColumn("sound", F.coalesce(sound, F.lit(False)))
    groups = materialize(rows.where("sound").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("size")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    wide = F.transform("embedding", lambda x: x.cast("double"))
    top = F.array_max(F.transform(wide, F.abs))
    scaled = F.transform(wide, lambda x: x / top)
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    unit = groups.select("node", "size", "label", scaled.alias("scaled")).select(
        "node", "size", "label", F.transform("scaled", lambda x: x / norm).alias("vector"))
    keyed = unit.mapInArrow(lambda batches: _keyed(tables, rotations, batches), "node long, size long, vector array<double>, keys array<long>")
    cells = in_cells(keyed.withColumn("key", F.explode(F.array_distinct("keys"))), "key", "node", MOST)
    found = materialize(cells.groupBy("task").applyInArrow(lambda t: _compare(cosine, t), "a long, b long, links long"), "vector-links")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    group = components(found).withColumnRenamed("node", "member")
    named = groups.join(group, F.col("node") == F.col("member"), "left")
    named = named.select("node", "label", "embedding", "least", "size", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = materialize(named.join(least, "component").join(links, F.col("node") == F.col("a"), "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_vector"), "component_id",
        (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vector-groups")
    same = F.col("sound") & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_vector"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(labels, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
