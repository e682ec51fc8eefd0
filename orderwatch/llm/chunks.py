"""Questions from groups of documents to shards of keys, and the answers back.

Documents are dealt by id and text into chunks of bounded size, so missing ids spread too. Rows of a
chunk come in any order, which may change from one reading to the next. A chunk asks about each of its
distinct keys once, however often they occur, so a passage or word that fills a third of
the corpus still sends one row for each chunk. Rows hold packed arrays, not single keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BYTES_PER_CHUNK = 6_000_000
DOCUMENTS_PER_CHUNK = 3000
CHUNKS_PER_SHARD = 3


def in_chunks(docs: DataFrame, per_chunk: int = BYTES_PER_CHUNK) -> tuple[DataFrame, int]:
    """The documents with a ``chunk`` number, and how many shards suit their number and the length of their texts."""
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    chunks = max(1, -(-rows // DOCUMENTS_PER_CHUNK), -(-(size or 0) // per_chunk))
    shards = -(-chunks // CHUNKS_PER_SHARD)
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))), shards


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each shard that some key belongs to: the positions of its keys, in order."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    found, at = np.unique(shard[order], return_index=True)
    for k, positions in zip(found.tolist(), np.split(order, at)[1:], strict=True):
        yield k, positions


def rows(schema: pa.Schema, found: list[tuple]) -> pa.Table:
    """A table of the rows; NumPy arrays become binary values."""
    columns = list(zip(*found, strict=True)) or [()] * len(schema)
    return pa.table([pa.array([x.tobytes() if isinstance(x, np.ndarray) else x for x in c], f.type)
                     for c, f in zip(columns, schema, strict=True)], schema=schema)


def arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The reverse of ``rows`` for one binary column."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]
