"""Encodes text to byte-pair tokens of a given vocabulary, and decodes it.

Each text is split into pieces by the vocabulary's pattern. In every partition DuckDB holds the
merge table; a recursive query starts from one row for each byte of a piece, joins neighbouring
tokens with the merges, contracts the leftmost pair of least rank, and goes on until no pair can
merge. Decoding joins token rows with the vocabulary and aggregates their bytes in order.
A worker keeps the pieces it encoded lately, up to a bound, so common words are encoded once.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.words import SLICE_BYTES, slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 400_000
_LONG = 256

_CONTRACT_ONE = """
WITH RECURSIVE parts(piece, pos, token) USING KEY (piece, pos) AS (
  SELECT piece, pos, token FROM start
  UNION ALL
  SELECT piece, pos, CASE WHEN pos = spot THEN merged WHEN pos = gone THEN NULL ELSE token END
  FROM (SELECT piece, pos, token FROM parts WHERE token IS NOT NULL)
  JOIN (
    SELECT piece, min(place) % 4294967296 AS spot, min(place) // 4294967296 AS merged, arg_min(next, place) AS gone
    FROM (SELECT piece, next, merged * 4294967296 + pos AS place
          FROM (SELECT piece, pos, token, lead(token) OVER o AS follower, lead(pos) OVER o AS next
                FROM parts WHERE token IS NOT NULL WINDOW o AS (PARTITION BY piece ORDER BY pos))
          JOIN merges ON pair = token * 65536 + follower)
    GROUP BY piece) USING (piece)
)
SELECT piece, list(token ORDER BY pos) AS ids FROM parts WHERE token IS NOT NULL GROUP BY piece ORDER BY piece
"""

# For long pieces: all places of the pair of least rank at once, leftmost first. A merge marked
# ``single`` can make room for one of lower rank, so only its leftmost place is contracted.
_CONTRACT_ALL = """
WITH RECURSIVE parts(piece, pos, token) USING KEY (piece, pos) AS (
  SELECT piece, pos, token FROM start
  UNION ALL
  SELECT piece, pos, CASE WHEN lag(pick) OVER (PARTITION BY piece ORDER BY pos) THEN NULL WHEN pick THEN merged ELSE token END
  FROM (
    SELECT *, coalesce(merged = best AND CASE WHEN single THEN place = 1 ELSE
      (spot - min(spot) OVER (PARTITION BY piece, merged = best, spot - place)) % 2 = 0 END, false) AS pick
    FROM (
      SELECT *, row_number() OVER (PARTITION BY piece, merged = best ORDER BY pos) AS place
      FROM (
        SELECT *, min(merged) OVER (PARTITION BY piece) AS best
        FROM (SELECT piece, pos, token, lead(token) OVER o AS follower, row_number() OVER o AS spot
              FROM parts WHERE token IS NOT NULL WINDOW o AS (PARTITION BY piece ORDER BY pos))
        LEFT JOIN merges ON pair = token * 65536 + follower)
      WHERE best IS NOT NULL))
)
SELECT piece, list(token ORDER BY pos) AS ids FROM parts WHERE token IS NOT NULL GROUP BY piece ORDER BY piece
"""

_DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes
FROM (SELECT text, token, row_number() OVER () AS pos FROM ids) JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of a base64 token, a blank and its rank."""
    return {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Coder:
    """Encodes and decodes with one vocabulary of fewer than 65,536 tokens that holds every single byte."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN, kept_pieces: int = KEPT_PIECES) -> None:
        self.ranks, self.find, self.kept = ranks, regex.compile(pattern).findall, {}
        self.earlier: dict[str, bytes] = {}
        self.most = kept_pieces
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = np.array([(ranks[t[:i]] << 16 | ranks[t[i:]], rank) for t, rank in ranks.items()
                          for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], dtype=np.int64).reshape(-1, 2)
        used = np.full(1 << 16, 1 << 16)
        np.minimum.at(used, np.concatenate([pairs[:, 0] >> 16, pairs[:, 0] & 0xFFFF]), np.tile(pairs[:, 1], 2))
        self.base = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._query("CREATE TABLE merges AS SELECT * FROM rows", rows=pa.table(
            {"pair": pairs[:, 0], "merged": pairs[:, 1], "single": used[pairs[:, 1]] < pairs[:, 1]}))
        self._query("CREATE TABLE vocabulary AS SELECT * FROM rows", rows=pa.table(
            {"token": pa.array(ranks.values(), pa.int64()), "hex": [t.hex() for t in ranks]}))

    def _query(self, sql: str, **tables: pa.Table) -> duckdb.DuckDBPyRelation | None:
        for name, table in tables.items():
            self.base.register(name, table)
        return self.base.sql(sql)

    def _contract(self, pieces: list[str], sql: str) -> None:
        if not pieces:
            return
        raw = [p.encode() for p in pieces]
        size = np.array([len(r) for r in raw])
        start = pa.table({"piece": np.repeat(np.arange(len(raw)), size), "token": self.bytes[np.frombuffer(b"".join(raw), np.uint8)],
                          "pos": np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)})
        ids = self._query(sql, start=start).to_arrow_table()["ids"].combine_chunks()
        packed, at = ids.flatten().to_numpy().astype("<u4").tobytes(), (4 * (ids.offsets.to_numpy() - ids.offsets[0].as_py())).tolist()
        self.kept.update((p, packed[a:b]) for p, a, b in zip(pieces, at, at[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.find(t) for t in texts]
        if len(self.kept) > self.most:
            self.earlier, self.kept = self.kept, {}
        new, missing = [], {p for found in pieces for p in found} - self.kept.keys()
        # Pieces in use move on from the earlier ones; the others are dropped with the next change.
        known = missing & self.earlier.keys()
        self.kept.update((p, self.earlier[p]) for p in known)
        for piece in missing - known:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                new.append(piece)
            else:
                self.kept[piece] = whole.to_bytes(4, "little")
        self._contract([p for p in new if len(p) <= _LONG], _CONTRACT_ONE)
        self._contract([p for p in new if len(p) > _LONG], _CONTRACT_ALL)
        return [b"".join(map(self.kept.__getitem__, found)) for found in pieces]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        size = [len(e) // 4 for e in encoded]
        ids = pa.table({"text": np.repeat(np.arange(len(size)), size), "token": np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)})
        out = [b""] * len(encoded)
        for text, found in self._query(_DECODE, ids=ids).fetchall():
            out[text] = found
        return out


@lru_cache(maxsize=1)
def _coder(ranks: tuple[tuple[bytes, int], ...], pattern: str, kept_pieces: int) -> Coder:
    return Coder(dict(ranks), pattern, kept_pieces)


def encode_texts(docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = PATTERN, kept_pieces: int = KEPT_PIECES,
                 slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Per row: doc_id, ids (binary, little-endian unsigned 32-bit) and decoded (the bytes they stand for).

    Null and empty texts have no tokens. Other columns are ignored. ``ranks`` is a vocabulary of
    fixed size, sent to the executors once. A worker encodes about ``slice_bytes`` of text at a time and
    remembers the last ``kept_pieces`` to twice as many pieces; less of both takes less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value, pattern, kept_pieces)
        for batch in batches:
            at = 0
            for texts in slices(batch["text"], slice_bytes):
                ids = coder.encode([t or "" for t in texts.to_pylist()])
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(at, len(texts)), "ids": pa.array(ids, pa.binary()),
                                       "decoded": pa.array(coder.decode(ids), pa.binary())})
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def summarize(encoded: DataFrame) -> DataFrame:
    """Per row of encoded texts: doc_id, n_tokens and SHA-256 digests of the ids and of the decoded bytes."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
