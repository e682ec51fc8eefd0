"""Removes passages that an earlier document already holds.

A window is 13 consecutive words of one document. Words covered by a window that also starts
in a document with a smaller id are removed; windows are judged on the input. Comparing every
document with an index of the whole corpus would grow with the square of the corpus, so windows
are dealt to index shards by content: each window has an anchor (the least hash of its runs of
five words), and equal windows have equal anchors. Three steps follow:

1. chunks of documents ask which of their anchors occur in another chunk, and which are common;
2. stretches of windows with shared anchors go to the shard of their anchor, which builds a
   compressed FM-index over them and searches it backwards for each window. A stock phrase may
   anchor windows in a third of all documents, so windows of common anchors are dealt one by one,
   by all their words: equal ones still meet, and the others spread over all shards;
3. chunks get back the stretches of windows seen earlier, and drop the words these cover.

Null, empty and short texts have no window and lose nothing. Rows that share a doc_id are
judged alone and never against each other. A row without a doc_id is neither before nor after any other,
so it loses nothing and no other row loses words for it. Other columns of the input are ignored.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwatch.llm import chunks
from orderwatch.llm.fm_index import FMIndex
from orderwatch.llm.words import mix, word_hashes

WINDOW = 13
ANCHOR = 5
STRETCHES_PER_ANCHOR = 5000
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

_ASK = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_SEEN = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("seen", pa.binary()), ("common", pa.binary())])
_STRETCHES = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("words", pa.binary()), ("codes", pa.binary()),
                        ("sizes", pa.binary()), ("docs", pa.binary()), ("at", pa.binary()), ("known", pa.binary())])
_SPANS = pa.schema([("chunk", pa.int64()), ("spans", pa.binary())])
_KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def _in_order(table: pa.Table) -> pa.Table:
    """A chunk's rows by id and text, those without an id last: word positions mean the same at every reading."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _stretches(table: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Word hashes, and for each run of windows with one anchor: anchor, doc_id, first window, number of windows."""
    table = _in_order(table)
    table = table.slice(0, len(table) - table["doc_id"].null_count)
    words, first = word_hashes(table["text"])
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return words, none.astype(np.uint64), none, none, none
    short = min(ANCHOR, window)
    grams = words[:len(words) - short + 1]
    for k in range(1, short):
        grams = grams * _FACTOR + words[k:len(words) - short + 1 + k]
    least, width, full = mix(grams), 1, window - short + 1
    while width < full:
        step = min(width, full - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    count = np.diff(first)
    doc = np.repeat(np.arange(len(count)), count)[:len(least)]
    inside = np.arange(len(least)) + window <= first[doc + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
    at = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    ids = table["doc_id"].to_numpy().astype(np.int64)
    return words, least[at], ids[doc[at]], at, ends - at


def _distinct(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, whether each occurs in two documents, and each row's place among the keys."""
    found, place = np.unique(keys, return_inverse=True)
    low, high = np.full(len(found), np.iinfo(np.int64).max), np.full(len(found), np.iinfo(np.int64).min)
    np.minimum.at(low, place, docs)
    np.maximum.at(high, place, docs)
    return found, low < high, place


def _ask(shards: int, window: int, table: pa.Table) -> pa.Table:
    _, anchors, _, _, _ = _stretches(table, window)
    (keys, counts), chunk = np.unique(anchors, return_counts=True), table["chunk"][0].as_py()
    return chunks.rows(_ASK, [(chunk, k, keys[i], counts[i].astype(np.uint32)) for k, i in chunks.by_shard(keys, shards)])


def _answer(most: int, table: pa.Table) -> pa.Table:
    """Two bits for each key asked about: does another chunk have it too, and do more than ``most`` stretches?"""
    asked = chunks.arrays(table["keys"], np.uint64)
    _, place, count = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
    stretches = np.bincount(place, np.concatenate(chunks.arrays(table["counts"], np.uint32)))
    cuts = np.cumsum([len(x) for x in asked])[:-1]
    return chunks.rows(_SEEN, [(c, s, np.packbits(b), np.packbits(m)) for c, s, b, m in
                               zip(table["chunk"].to_pylist(), table["shard"].to_pylist(), np.split(count[place] > 1, cuts),
                                   np.split(stretches[place] > most, cuts), strict=True)])


def _content(words: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of words[at:at + size] for each stretch."""
    out, step = size.astype(np.uint64), 0
    live = np.arange(len(at))
    while len(live):
        out[live] = mix(out[live] * _FACTOR + words[at[live] + step])
        step += 1
        live = live[size[live] > step]
    return out


def _spread(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions at, at + 1, ... at + size - 1 of every stretch, one after another."""
    begin = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(at - begin, size)


def _send(shards: int, window: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    """Stretches that another document may hold, each distinct one once, with its first document here."""
    if not len(table):
        return _STRETCHES.empty_table()
    words, anchors, docs, at, size = _stretches(table, window)
    keys, several, place = _distinct(anchors, docs)
    seen, common = ({s: b for s, b in zip(answers["shard"].to_pylist(), chunks.arrays(answers[name], np.uint8), strict=True)}
                    for name in ("seen", "common"))
    single = np.zeros(len(keys), bool)
    for k, i in chunks.by_shard(keys, shards):
        several[i] |= np.unpackbits(seen[k], count=len(i)).astype(bool)
        single[i] = np.unpackbits(common[k], count=len(i)).astype(bool)
    keep, alone = (several & ~single)[place], (several & single)[place]
    windows = _spread(at[alone], size[alone])
    anchors = np.concatenate([anchors[keep], _content(words, windows, np.full(len(windows), window))])
    docs = np.concatenate([docs[keep], np.repeat(docs[alone], size[alone])])
    at, size = np.concatenate([at[keep], windows]), np.concatenate([size[keep], np.ones(len(windows), np.int64)])
    content = _content(words, at, size + window - 1)
    order = np.lexsort((docs, content))
    head = np.ones(len(order), bool)
    head[1:] = content[order][1:] != content[order][:-1]
    lead = docs[order][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    later = order[~head & (docs[order] > lead)]
    ask = np.sort(order[docs[order] == lead])
    chunk = table["chunk"][0].as_py()
    none = np.zeros(0, np.uint8)
    out = [(chunk, chunk % shards, none, none, none, none, none, np.stack([at[later], size[later]]).astype(np.uint32))]
    for k, i in chunks.by_shard(anchors[ask], shards):
        i = ask[i]
        own, codes = np.unique(words[_spread(at[i], size[i] + window - 1)], return_inverse=True)
        small = np.uint16 if len(own) < 1 << 16 else np.uint32
        out.append((chunk, k, own, codes.astype(small), size[i].astype(np.uint32), docs[i], at[i].astype(np.uint32), none))
    return chunks.rows(_STRETCHES, out)


def _search(window: int, table: pa.Table) -> pa.Table:
    """Indexes a shard's stretches and reports the windows that a smaller doc_id holds."""
    own = chunks.arrays(table["words"], np.uint64)
    codes = [w[np.frombuffer(c.as_buffer(), np.uint16 if len(w) < 1 << 16 else np.uint32)]
             for w, c in zip(own, table["codes"], strict=True)]
    sizes = chunks.arrays(table["sizes"], np.uint32)
    row = np.repeat(np.arange(len(sizes)), [len(x) for x in sizes])
    size, docs = np.concatenate(sizes).astype(np.int64), np.concatenate(chunks.arrays(table["docs"], np.int64))
    at = np.concatenate(chunks.arrays(table["at"], np.uint32))
    found = [[x.reshape(2, -1)] for x in chunks.arrays(table["known"], np.uint32)]
    if len(size):
        words, text = np.unique(np.concatenate(codes), return_inverse=True)
        length = size + window - 1
        begin = np.cumsum(length) - length
        _, one, same = np.unique(_content(words[text], begin, length), return_index=True, return_inverse=True)
        first = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(first, same, docs)
        # The distinct stretches, each followed by a separator (symbol 0).
        space = length[one] + 1
        put = np.cumsum(space) - space
        symbols = np.zeros(int(space.sum()), dtype=np.int64)
        symbols[_spread(put, length[one])] = text[_spread(begin[one], length[one])] + 1
        holder = np.repeat(first, space)
        index = FMIndex(symbols, len(words) + 1, window)
        last = _spread(put, size[one]) + window - 1
        low, high = index.search(symbols, last, window)
        earliest = holder[last]
        many = np.flatnonzero(high - low > 1)
        ranges, which = np.unique(low[many], return_index=True)
        which, place = many[which], np.searchsorted(ranges, low[many])
        if len(many):
            by_suffix = np.append(holder[index.suffixes], np.iinfo(np.int64).max)
            earliest[many] = np.minimum.reduceat(by_suffix, np.stack([low[which], high[which]], 1).ravel())[::2][place]
        begin_one = np.cumsum(size[one]) - size[one]
        hit = earliest[_spread(begin_one[same], size)] < np.repeat(docs, size)
        window_at = _spread(at.astype(np.int64), size)[hit]
        window_row = np.repeat(row, size)[hit]
        new = np.ones(len(window_at), bool)
        new[1:] = (np.diff(window_at) != 1) | (np.diff(window_row) != 0)
        opens = np.flatnonzero(new)
        many_windows = np.diff(np.append(opens, len(window_at)))
        for r, a, n in zip(window_row[opens].tolist(), window_at[opens].tolist(), many_windows.tolist(), strict=True):
            found[r].append((a, n))
    return chunks.rows(_SPANS, [(c, np.concatenate([known[0].T, np.array(more, np.uint32).reshape(-1, 2)]).astype(np.uint32))
                                for c, (known, *more) in zip(table["chunk"].to_pylist(), [[[x[0]], *x[1:]] for x in found],
                                                             strict=True) if known[0].size or more])


def _keep(window: int, table: pa.Table, spans: pa.Table) -> pa.Table:
    """Drops the covered words of each text of a chunk."""
    table = _in_order(table)
    texts = [(x or "").encode().split() for x in table["text"].to_pylist()]
    first = np.cumsum([0, *map(len, texts)])
    change = np.zeros(first[-1] + 1, dtype=np.int64)
    for pairs in chunks.arrays(spans["spans"], np.uint32):
        at, size = pairs.reshape(-1, 2).T.astype(np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + size + window - 1, -1)
    kept = np.cumsum(change)[:-1] == 0
    left, removed = [], []
    for words, a, b in zip(texts, first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = kept[a:b]
        gone = len(own) - int(np.count_nonzero(own))
        removed.append(gone)
        left.append(b" ".join(compress(words, own.tolist()) if gone else words))
    return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(np.diff(first)), "n_removed": pa.array(removed, pa.int64()),
                     "kept_sha256": pa.array([sha256(x).hexdigest() for x in left], pa.string()),
                     "kept_text": pa.array(left, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame, window: int = WINDOW, per_anchor: int = STRETCHES_PER_ANCHOR) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and kept_text (the words left, joined by one blank).

    ``per_anchor`` bounds the stretches that meet by their anchor; it changes where they meet, not the result.
    """
    texts, shards = chunks.in_chunks(docs.select("doc_id", "text"))
    texts = texts.groupBy("chunk")
    asked = texts.applyInArrow(lambda t: _ask(shards, window, t), _ddl(_ASK))
    seen = asked.groupBy("shard").applyInArrow(lambda t: _answer(per_anchor, t), _ddl(_SEEN))
    sent = texts.cogroup(seen.groupBy("chunk")).applyInArrow(lambda t, a: _send(shards, window, t, a), _ddl(_STRETCHES))
    spans = sent.groupBy("shard").applyInArrow(lambda t: _search(window, t), _ddl(_SPANS))
    return texts.cogroup(spans.groupBy("chunk")).applyInArrow(lambda t, s: _keep(window, t, s), _KEPT)
