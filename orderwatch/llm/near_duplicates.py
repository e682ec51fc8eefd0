"""Finds documents with nearly the same words by 64-bit SimHash fingerprints.

Fingerprints within ``bits`` differing bits are linked, and linked documents form groups. Cut
into bits + 2 blocks, two such fingerprints agree in at least two blocks, so each fingerprint
is dealt to the shards of its pairs of blocks. Every shard is a BK-tree, searched for each of
its fingerprints. Equal fingerprints are searched once, and a shard passes on one link for each
fingerprint that has a neighbour, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.llm.bk_tree import Forest
from orderwatch.llm.cells import in_cells, merge
from orderwatch.llm.components import components
from orderwatch.llm.words import slices, split
from orderwatch.session import materialize

SHINGLE = 4
BITS = 4
_SEED = 42
# The eight bits of a byte, each in a byte of its own.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _majority(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Per text with ``count`` hashes: the bits set in over half of them."""
    has = count > 0
    out = np.zeros(len(count), dtype=np.uint64)
    if not has.any():
        return out
    number = count[has]
    blocks = -(-number // 255)
    first = np.cumsum(number) - number
    begin = np.cumsum(blocks) - blocks
    inner = np.arange(blocks.sum()) - np.repeat(begin, blocks)
    sums = np.add.reduceat(_LANES[hashes.view(np.uint8).reshape(-1, 8)], np.repeat(first, blocks) + inner * 255, axis=0)
    ones = np.add.reduceat(np.ascontiguousarray(sums).view(np.uint8).reshape(-1, 64), begin, axis=0, dtype=np.int64)
    out[has] = np.packbits(2 * ones > number[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    w = split(texts, lower=True)
    size = np.diff(w.first)
    # All words joined by single blanks: word i starts at start[i] and ends at end[i].
    length = w.end - w.start
    end = np.cumsum(length + 1) - 1
    start = end - length
    joined = b" ".join(np.insert(w.data, w.start[w.first[:-1][size > 0]], 32).tobytes().split())
    count = np.where(size >= shingle, size - shingle + 1, np.minimum(size, 1))
    at = np.repeat(w.first[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    last = at + np.repeat(np.minimum(size, shingle), count) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(start[at].tolist(), end[last].tolist(), strict=True)),
                         np.uint64, len(at))
    return _majority(hashes, count)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per row: doc_id and print, the SimHash of its lower-cased word shingles; 0 without words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(texts, shingle) for texts in slices(batch["text"])]
            prints = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "print": pa.array(prints)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def _shard_links(bits: int, table: pa.Table) -> pa.Table:
    """Links each fingerprint that has a neighbour in its cell to the first of those it reaches there."""
    cell, prints = table["cell"].to_numpy(), table["print"].to_numpy()
    order = np.lexsort((prints, cell))
    cell, prints = cell[order], prints[order]
    parent = np.arange(len(prints))
    for a, b in Forest(cell, prints.view(np.uint64)).near(bits):
        merge(parent, a, b)
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return pa.table({"a": prints[linked], "b": prints[parent[linked]]})


def _masks(bits: int) -> list[int]:
    """Masks over each pair of the bits + 2 blocks; as signed 64-bit values."""
    edges = [64 * k // (bits + 2) for k in range(bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(blocks, 2)]


def near_groups(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """Per input row: doc_id, fingerprint (16 hex digits) and component_id, the least doc_id it is linked to.

    Null and empty texts have fingerprint zero, which is linked like any other. Rows with a null
    doc_id keep their row; their group is null if it has no other id. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(_masks(bits))])
    shards = in_cells(distinct.select("print", F.explode(keys).alias("key")), "key", "print")
    links = shards.groupBy("task").applyInArrow(lambda t: _shard_links(bits, t), "a long, b long")
    group = components(links)
    named = distinct.join(group, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = materialize(named.join(least, "component").select(F.col("print").alias("value"), "component_id"), "fingerprint-groups")
    return prints.join(labels, F.col("print") == F.col("value")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """The documents without near duplicates: of each group the row with the least doc_id stays.

    Of rows that share that doc_id one stays. Rows with a null doc_id stay.
    """
    group = near_groups(docs, shingle, bits)
    stays = group.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.where("doc_id is not null").select(F.struct(*docs.columns).alias("row"))
    first = Window.partitionBy("row.doc_id").orderBy(F.xxhash64("row.text"))
    known = rows.join(stays, F.col("row.doc_id") == F.col("kept_id"), "left_semi").withColumn("place", F.row_number().over(first))
    return known.where("place = 1").select("row.*").unionByName(docs.where("doc_id is null"))
