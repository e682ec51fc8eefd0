"""Scores texts with a class-based bigram language model (Brown clustering).

Every word of the training texts gets a class from the words it stands next to. The most frequent
words, and groups of all others by how they are written, make a start: exchange clustering moves
them between classes as long as the classes predict one another better. Then, round after round,
each single word seen more than once moves to the class whose neighbours are most like its own;
words seen once stay with those written like them. A word's probability
is that of its class after the class before, times its own share of the class, smoothed by its
count in all training texts. Words that no training text has take the class most common among
rare words written like them.

The vocabulary grows with the corpus, so no machine holds it. Chunks of documents ask shards of
words for the counts and classes of their distinct words, and tell them which classes stand next
to these; only statistics of classes, whose number is fixed, reach Spark's driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm import chunks
from orderwatch.llm.words import hasher, mix, slices, split
from orderwatch.session import materialize

FREQUENT = 800
WRITTEN = 128
CLASSES = 64
_END = np.uint64(0x5E17E4CE0E4D0F)
_ADDED = 0.5
_PASSES = 12
# A word moves by its own neighbours once it was seen this often. One sighting says too little:
# the class that fits it best would fit that one place only.
_SEEN = 2

_RISE = 0.01
_BLOCK = 1 << 14

_ASK = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                  ("written", pa.binary()), ("links", pa.binary())])
_ANSWER = "chunk long, shard long, counts binary, places binary, tokens long, types array<long>, top array<struct<place:long,count:long,written:int>>"
_NEXT = pa.schema([("chunk", pa.int64()), ("shard", pa.int64()), ("places", pa.binary()), ("classes", pa.binary()),
                   ("slots", pa.binary()), ("sums", pa.list_(pa.int64()))])
_NEXT_DDL = "chunk long, shard long, places binary, classes binary, slots binary, sums array<long>"
_SCORED = "doc_id long, n_tokens long, n_known long, known_log double, score double"


class ClassModel(NamedTuple):
    """``step[a, b]``: log10 of class b's probability after class a, less that of the total weight of
    b's words. ``unseen``: the class of unknown words for each way of writing."""

    step: np.ndarray
    unseen: np.ndarray
    tokens: int
    types: int


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: their high bytes are mostly alike."""
    return zstandard.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and text ends, how each is written (a number), and where each text begins."""
    hashes, written, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
    for texts in slices(table["text"]):
        w = split(texts, lower=True)
        ending = w.data[w.end - 1].astype(np.uint64) << np.uint64(8) | w.data[np.maximum(w.end - 2, w.start)]
        hashes.append(np.insert(hasher(w.data)(w.start, w.end), w.first[1:], _END))
        written.append(np.insert((mix(ending) % np.uint64(WRITTEN)).astype(np.uint8), w.first[1:], 0))
        size.append(np.diff(w.first) + 1)
    return np.concatenate(hashes), np.concatenate(written), np.cumsum(np.concatenate(size))


def _ask(shards: int, table: pa.Table) -> pa.Table:
    """A chunk's distinct words by shard, how often its training texts have them, and which follow one another there."""
    words, written, first = _tokens(table)
    keys, at, place = np.unique(words, return_index=True, return_inverse=True)
    learn = np.repeat(table["training"].to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
    counts, chunk = np.bincount(place[learn], minlength=len(keys)).astype(np.uint32), table["chunk"][0].as_py()
    parts = list(chunks.by_shard(keys, shards))
    order = np.concatenate([i for _, i in parts])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    place = rank[place]
    end = int(rank[np.searchsorted(keys, _END)])
    pair, n = np.unique((_before(place, first, end) * len(keys) + place)[learn], return_counts=True)
    ahead, word = np.divmod(pair, len(keys))
    links = b"".join(len(x).to_bytes(8, "little") + x for x in map(_pack, (np.diff(ahead, prepend=0), word, n)))
    return chunks.rows(_ASK, [(chunk, k, keys[i], counts[i], written[at[i]], None) for k, i in parts] + [
        (chunk, None, None, counts[order], written[at[order]], links)])


def _answer(table: pa.Table) -> pa.Table:
    """Each chunk's words with their counts in the whole corpus and places in the shard, and a row that sums the shard up."""
    asked = chunks.arrays(table["keys"], np.uint64)
    keys, at, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    total = np.bincount(place, np.concatenate(chunks.arrays(table["counts"], np.uint32)), len(keys)).astype(np.int64)
    written = np.concatenate(chunks.arrays(table["written"], np.uint8))[at]
    top = np.lexsort((keys, -total))[:FREQUENT]
    cuts = np.cumsum([len(a) for a in asked])[:-1]
    n, shard = len(asked), table["shard"][0].as_py()
    return pa.table({
        "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
        "shard": pa.array([shard] * (n + 1), pa.int64()),
        "counts": pa.array([*[_pack(p) for p in np.split(total[place], cuts)], None], pa.binary()),
        "places": pa.array([*[_pack(np.diff(p, prepend=0)) for p in np.split(place, cuts)], None], pa.binary()),
        "tokens": pa.array([*[None] * n, int(total.sum())], pa.int64()),
        "types": pa.array([*[None] * n, np.bincount(written[total > 0], minlength=WRITTEN).tolist()], pa.list_(pa.int64())),
        "top": pa.array([*[None] * n, [{"place": shard << 32 | k, "count": c, "written": w} for k, c, w in zip(
            top.tolist(), total[top].tolist(), written[top].tolist(), strict=True) if c]],
            pa.list_(pa.struct([("place", pa.int64()), ("count", pa.int64()), ("written", pa.int32())]))),
    })


def _before(types: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The type in front of each token; a text starts after a text end."""
    out = np.empty_like(types)
    out[1:] = types[:-1]
    out[first[:-1]] = end
    return out


def _links(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a chunk's words that follow one another, and how often."""
    packed, found = table["links"][0].as_py(), []
    while packed:
        size = 8 + int.from_bytes(packed[:8], "little")
        found.append(_unpack(packed[8:size]))
        packed = packed[size:]
    return np.cumsum(found[0]), found[1], found[2]


def _typed(frequent: np.ndarray, table: pa.Table, answers: pa.Table) -> np.ndarray:
    """Where each of a chunk's words starts: alone if frequent, else with those written like it."""
    places = np.concatenate([s << 32 | np.cumsum(_unpack(p)) for s, p in zip(
        answers["shard"].to_pylist(), answers["places"].to_pylist(), strict=True)])
    written = chunks.arrays(table["written"], np.uint8)[0].astype(np.int64)
    if not len(frequent):
        return written
    at = np.minimum(np.searchsorted(frequent, places), len(frequent) - 1)
    return np.where(frequent[at] == places, at, len(frequent) + written)


def _pairs(frequent: np.ndarray, table: pa.Table, answers: pa.Table) -> pa.Table:
    types, (ahead, word, n) = _typed(frequent, table, answers.sort_by("shard")), _links(table)
    pair, place = np.unique(types[ahead] * (len(frequent) + WRITTEN) + types[word], return_inverse=True)
    return pa.table({"pair": pair, "n": np.bincount(place, n, len(pair)).astype(np.int64)})


def _neighbours(start: tuple[np.ndarray, np.ndarray] | None, table: pa.Table, answers: pa.Table) -> pa.Table:
    """Tells shards how often each class stands after and before a chunk's words; a last row sums the chunk up."""
    answers = answers.sort_by("shard")
    if start:
        own = start[1][_typed(start[0], table, answers)]
    else:
        own = np.concatenate(chunks.arrays(answers["classes"], np.uint8)).astype(np.int64)
    ahead, word, n = _links(table)
    grid = np.bincount(own[ahead] * CLASSES + own[word], n, CLASSES * CLASSES)
    once = chunks.arrays(table["counts"], np.uint32)[0] == 1
    rare = np.bincount(chunks.arrays(table["written"], np.uint8)[0][once] * np.int64(CLASSES) + own[once], minlength=WRITTEN * CLASSES)
    slot, place = np.unique(np.concatenate([ahead * 2 * CLASSES + own[word], (word * 2 + 1) * CLASSES + own[ahead]]), return_inverse=True)
    times = np.bincount(place, np.concatenate([n, n]), len(slot)).astype(np.int64)
    chunk, at, out = table["chunk"][0].as_py(), 0, []
    for shard, places in zip(answers["shard"].to_pylist(), answers["places"].to_pylist(), strict=True):
        to = at + len(_unpack(places))
        a, b = np.searchsorted(slot, [at * 2 * CLASSES, to * 2 * CLASSES])
        steps = np.diff(slot[a:b], prepend=at * 2 * CLASSES)
        out.append((chunk, shard, places, own[at:to].astype(np.uint8), _pack(np.concatenate([steps, times[a:b]])), None))
        at = to
    return chunks.rows(_NEXT, [*out, (chunk, None, None, None, None, np.concatenate([grid, rare]).astype(np.int64).tolist())])


def _move(likeness: np.ndarray, table: pa.Table) -> pa.Table:
    """Moves each word of a shard to the class whose neighbours are most like its own; a last row counts the words of each class."""
    places = [np.cumsum(_unpack(p)) for p in table["places"].to_pylist()]
    size = 1 + max(int(p[-1]) for p in places)
    own = np.zeros(size, np.int64)
    slots, times = [], []
    for place, classes, packed in zip(places, chunks.arrays(table["classes"], np.uint8), table["slots"].to_pylist(), strict=True):
        own[place] = classes
        steps, n = np.split(_unpack(packed), 2)
        word, slot = np.divmod(np.cumsum(steps), len(likeness))
        slots.append(place[word] * len(likeness) + slot)
        times.append(n)
    slots, times = np.concatenate(slots), np.concatenate(times)
    order = np.argsort(slots, kind="stable")
    slots, times = slots[order], times[order]
    # Each time a word occurs, it has a neighbour on either side.
    seen = np.bincount(slots // len(likeness), times, size) / 2
    known, often = seen > 0, seen >= _SEEN
    for at in range(0, size, _BLOCK):
        to = min(size, at + _BLOCK)
        a, b = np.searchsorted(slots, [at * len(likeness), to * len(likeness)])
        near = np.bincount(slots[a:b] - at * len(likeness), times[a:b], (to - at) * len(likeness)).reshape(to - at, -1)
        own[at:to] = np.where(often[at:to], np.argmax(near @ likeness, axis=1), own[at:to])
    return chunks.rows(_NEXT, [(c, s, p, own[i].astype(np.uint8), None, None) for c, s, p, i in zip(
        table["chunk"].to_pylist(), table["shard"].to_pylist(), table["places"].to_pylist(), places, strict=True)] + [
        (None, None, None, None, None, np.bincount(own[known], minlength=CLASSES).tolist())])


def _term(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """A class for each type: types move to the class that raises the classes' mutual information most.

    ``pairs[a, b]`` counts type b after type a. It ends when no type moves, or after a fixed number of passes.
    """
    size = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    own = np.empty(size, np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    grid, leave, enter = member.T @ pairs @ member, pairs @ member, (member.T @ pairs).T
    for _ in range(_PASSES):
        moved = 0
        for t in order.tolist():
            old, to, back, self_ = own[t], leave[t].copy(), enter[t].copy(), pairs[t, t]
            to[old] -= self_
            back[old] -= self_
            grid[old] -= to
            grid[:, old] -= back
            grid[old, old] -= self_
            # Joining class k changes row k, column k and their crossing.
            rows, columns = _term(grid + to) - _term(grid), _term(grid + back[:, None]) - _term(grid)
            corner = np.diagonal(grid)
            gain = rows.sum(1) - np.diagonal(rows) + columns.sum(0) - np.diagonal(columns) + _term(corner + to + back + self_) - _term(corner)
            # Every class keeps its links with the type; all of the type's own count for class k.
            ahead, behind = grid.sum(1) + back, grid.sum(0) + to
            out, into = to.sum() + self_, back.sum() + self_
            gain -= _term(ahead + out) - _term(ahead) + _term(behind + into) - _term(behind)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            grid[new] += to
            grid[:, new] += back
            grid[new, new] += self_
            if new != old:
                leave[:, old] -= pairs[:, t]
                leave[:, new] += pairs[:, t]
                enter[:, old] -= pairs[t]
                enter[:, new] += pairs[t]
                own[t], moved = new, moved + 1
        if not moved:
            break
    return own


def _sums(rows: DataFrame, size: int) -> np.ndarray:
    """The sums of all rows' lists, place by place."""
    out = np.zeros(size)
    for row in rows.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        out[row["pos"]] = row["n"]
    return out


def _information(grid: np.ndarray) -> float:
    return float(_term(grid).sum() - _term(grid.sum(0)).sum() - _term(grid.sum(1)).sum() + _term(grid.sum()))


def _likeness(grid: np.ndarray) -> np.ndarray:
    """For each class after a word, then each before it: its log-probability next to words of every class."""
    after, before = grid.T + _ADDED, grid + _ADDED
    return np.log(np.concatenate([after / after.sum(0), before / before.sum(0)]))


def _start(links: DataFrame, places: DataFrame, sums: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of the most frequent words, and a class for each of them and for each way of writing."""
    top = sums.select(F.inline("top")).orderBy(F.desc("count"), "place").limit(FREQUENT).collect()
    frequent = np.array(sorted(r["place"] for r in top), dtype=np.int64)
    found = links.groupBy("chunk").cogroup(places.groupBy("chunk")).applyInArrow(
        lambda t, a: _pairs(frequent, t, a), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    size = len(frequent) + WRITTEN
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return frequent, exchange(pairs.reshape(size, size), CLASSES)


def _fit(asked: DataFrame, answers: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model, and the classes of each chunk's words."""
    sums = answers.where("chunk is null")
    tokens, types = sums.agg(F.sum("tokens"), F.sum(F.aggregate("types", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    links = asked.where("shard is null").select("chunk", "counts", "written", "links")
    places = answers.where("chunk is not null").select("chunk", "shard", "places")
    start = _start(links, places, sums)

    def told(by: DataFrame, start: tuple[np.ndarray, np.ndarray] | None) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        rows = materialize(links.groupBy("chunk").cogroup(by.groupBy("chunk")).applyInArrow(
            lambda t, a: _neighbours(start, t, a), _NEXT_DDL), "neighbour-classes")
        grid, rare = np.split(_sums(rows.where("shard is null"), (CLASSES + WRITTEN) * CLASSES), [CLASSES * CLASSES])
        return rows.where("shard is not null"), grid.reshape(CLASSES, CLASSES), rare.reshape(WRITTEN, CLASSES)

    def move(near: DataFrame, likeness: np.ndarray) -> DataFrame:
        return materialize(near.groupBy("shard").applyInArrow(lambda t: _move(likeness, t), _NEXT_DDL), "word-classes")

    near, grid, _ = told(places, start)
    best, before = None, _information(grid)
    while True:
        moved = move(near, _likeness(grid))
        classes = moved.where("chunk is not null").select("chunk", "shard", "places", "classes")
        near, grid, rare = told(classes, None)
        now = _information(grid)
        if best is None or now > before:
            best = classes, grid, rare, _sums(moved.where("chunk is null"), CLASSES)
        if now <= before * (1 + _RISE):
            break
        before = now
    classes, grid, rare, kinds = best
    chance = (grid + _ADDED) / (grid.sum(1, keepdims=True) + _ADDED * CLASSES)
    # A class's words weigh their counts plus _ADDED each, and one more stands for unseen words.
    weight = grid.sum(0) + _ADDED * (kinds + 1)
    return ClassModel(np.log10(chance) - np.log10(weight), rare.argmax(1), tokens or 0, types or 0), classes


def _score(model: ClassModel, shards: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    words, written, first = _tokens(table)
    keys, place = np.unique(words, return_inverse=True)
    counts, classes = ({s: x for s, x in zip(answers["shard"].to_pylist(), answers[name].to_pylist(), strict=True) if x is not None}
                       for name in ("counts", "classes"))
    count, own = np.zeros(len(keys)), np.zeros(len(keys), np.int64)
    for k, i in chunks.by_shard(keys, shards):
        count[i], own[i] = _unpack(counts[k]), np.frombuffer(classes[k], np.uint8)
    end = int(own[np.searchsorted(keys, _END)])
    count = count[place]
    own = np.where((count > 0) | (words == _END), own[place], model.unseen[written])
    chance = model.step[_before(own, first, end), own] + np.log10(count + _ADDED)
    sums = [np.add.reduceat(x, first[:-1]) for x in (count > 0, np.log10(count + 1), chance)]
    return pa.table({"doc_id": table["doc_id"], "n_tokens": np.diff(first), "n_known": sums[0].astype(np.int64),
                     "known_log": sums[1], "score": sums[2]})


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity.

    ``training`` picks the documents to learn from. Scores are log10 probabilities of the whole
    text and its end; base_score is that of a unigram model with one added to every count. Null
    and empty texts consist of their end alone.
    """
    texts, shards = chunks.in_chunks(docs.select("doc_id", "text", training.alias("training")))
    asked = materialize(texts.groupBy("chunk").applyInArrow(lambda t: _ask(shards, t), ", ".join(
        f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in _ASK)), "words")
    answers = materialize(asked.where("shard is not null").groupBy("shard").applyInArrow(lambda t: _answer(t), _ANSWER), "word-counts")
    model, classes = _fit(asked, answers)
    known = answers.where("chunk is not null").select("chunk", "shard", "counts").unionByName(
        classes.select("chunk", "shard", "classes"), allowMissingColumns=True)
    scored = texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(lambda t, a: _score(model, shards, t, a), _SCORED)
    whole = float(np.log10(model.tokens + model.types + 1))
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") - F.col("n_tokens") * F.lit(whole)).alias("base_score"), "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
