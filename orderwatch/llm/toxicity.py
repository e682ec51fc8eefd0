"""Tags toxic words with a linear-chain conditional random field and scores documents by them.

Documents, not words, carry labels. So a word is labelled toxic if it, or one of its beginnings,
is found in many toxic documents and hardly any others. The field has two states; its features
are hashes of the word and of its beginnings, so unseen forms of a known stem count too. Forward
and backward passes give each word's probability of being toxic within its neighbourhood, and
a document's score is the probability that at least one of its words is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orderwatch.llm.labelled import labelled_texts
from orderwatch.llm.words import Words, hasher, mix, slices, split

PER_CLASS = 3000
CHAINS = 20_000
_BITS = 22
_UNKNOWN = -3.0
_LUCK = 5e-5
_BEGINNINGS = (4, 5, 6)
_CHAIN = 32
_STEPS = 120
_FLOOR = 1e-3
_EDGE = np.zeros(256, dtype=bool)
_EDGE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


class ToxicityModel(NamedTuple):
    """Feature weights of the toxic state, and weights of staying in or changing state (rows: from)."""

    weights: np.ndarray
    moves: np.ndarray


def _features(w: Words) -> np.ndarray:
    """Per word: numbers of its features, the word without punctuation around it and its beginnings."""
    start, end = w.start.copy(), w.end.copy()
    for _ in range(3):
        start += (start + 1 < end) & _EDGE[w.data[start]]
        end -= (start + 1 < end) & _EDGE[w.data[end - 1]]
    of = hasher(w.data)
    found = [of(start, end)] + [of(start, np.minimum(start + n, end)) + np.uint64(n) for n in _BEGINNINGS]
    return np.stack([(h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BITS)).astype(np.int32) for h in found], axis=1)


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts documents into chains of up to _CHAIN words: the first word and length of each."""
    size = np.diff(first)
    number = -(-size // _CHAIN)
    inner = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    start = np.repeat(first[:-1], number) + inner * _CHAIN
    return start, np.minimum(np.repeat(first[1:], number) - start, _CHAIN)


def _marginals(toxic: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word of each chain (columns) the probability of the toxic state, and the expected moves.

    ``toxic`` holds the words' weights for that state, one row for each place in the chain.
    """
    places, chains = toxic.shape
    lift, step = np.exp(np.clip(toxic, -30, 30)), np.exp(moves)
    inside = np.arange(places)[:, None] < length
    ahead, back = np.empty((places, 2, chains)), np.ones((places, 2, chains))
    ahead[0, 0], ahead[0, 1] = 1, lift[0]
    ahead[0] /= ahead[0].sum(0)
    for k in range(1, places):
        ahead[k] = step.T @ ahead[k - 1]
        ahead[k, 1] *= lift[k]
        ahead[k] /= ahead[k].sum(0)
    for k in range(places - 2, -1, -1):
        after = np.stack([back[k + 1, 0], back[k + 1, 1] * lift[k + 1]])
        found = step @ after
        back[k] = np.where(inside[k + 1], found / found.sum(0), 1.0)
    both = ahead * back
    chance = np.where(inside, both[:, 1] / both.sum(1), 0.0)
    expected = np.zeros((2, 2))
    after = np.stack([back[1:, 0], back[1:, 1] * lift[1:]], axis=1)
    joint = ahead[:-1, :, None] * step[None, :, :, None] * after[:, None]
    joint = joint / joint.sum((1, 2), keepdims=True)
    expected = (joint * inside[1:, None, None]).sum((0, 3))
    return chance, expected


def _words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found, size = [np.zeros((0, 1 + len(_BEGINNINGS)), np.int32)], [np.zeros(1, np.int64)]
    for part in slices(pa.array(texts, pa.string())):
        w = split(part, lower=True)
        found.append(_features(w))
        size.append(np.diff(w.first))
    return np.concatenate(found), np.cumsum(np.concatenate(size))


def _unlike(features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drops near copies of earlier documents, whose every word would else seem to tell the label.

    Documents are near copies if one of three min-hashes over their pairs of words agrees.
    """
    size = np.diff(first)
    has = np.flatnonzero(size > 0)
    if not len(has):
        return features, first
    word = features[:, 0].astype(np.uint64)
    pair = word * np.uint64(1 << _BITS) + np.append(word[1:], np.uint64(0))
    fresh = np.ones(len(has), bool)
    for seed in range(1, 4):
        least = np.minimum.reduceat(mix(pair * np.uint64(2 * seed + 1)), first[has])
        fresh &= np.isin(np.arange(len(has)), np.unique(least, return_index=True)[1])
    kept = np.zeros(len(size), bool)
    kept[has[fresh]] = True
    return features[np.repeat(kept, size)], np.concatenate([[0], np.cumsum(size[kept])])


def _documents_with(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per feature: in how many documents it is found."""
    doc, found = np.repeat(np.arange(len(first) - 1), np.diff(first)), np.zeros(1 << _BITS, np.int64)
    for column in features.T:
        pairs = np.unique(doc << _BITS | column)
        found += np.bincount(pairs & ((1 << _BITS) - 1), minlength=1 << _BITS)
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS,
                 chains: int = CHAINS) -> ToxicityModel:
    """Learns from up to ``per_class`` toxic and as many other texts whose doc_id is ``usable``.

    The field is trained on at most ``chains`` runs of words of these texts; runs with toxic words come
    first, but leave half of the room to others. Without toxic texts every word scores close to zero.
    """
    texts = labelled_texts(docs, labels, "toxic", usable, per_class)
    (clean, clean_first), (toxic, toxic_first) = (_unlike(*_words_of(texts[k])) for k in (0, 1))
    n_clean, n_toxic = max(1, len(clean_first) - 1), max(1, len(toxic_first) - 1)
    rate = _documents_with(clean, clean_first) / n_clean, _documents_with(toxic, toxic_first) / n_toxic
    # So many toxic documents that no word is likely to be in them, and no others, by chance.
    share = min(0.9, max(0.05, n_toxic / (n_clean + n_toxic)))
    least = np.log(_LUCK) / np.log(share) / n_toxic
    telling = (rate[1] >= least) & (rate[1] > 30 * rate[0])
    features = np.concatenate([clean, toxic])
    truth = telling[features].any(axis=1) & (np.arange(len(features)) >= len(clean))
    start, length = _chains(np.concatenate([clean_first, toxic_first[1:] + len(clean)]))
    model = ToxicityModel(np.full(1 << _BITS, _UNKNOWN, dtype=np.float32), np.zeros((2, 2)))
    if not len(start):
        return model
    marked = np.add.reduceat(truth, start) > 0
    order = np.random.default_rng(3).permutation(len(start))
    with_toxic, others = order[marked[order]], order[~marked[order]]
    chosen = np.concatenate([with_toxic[:max(chains // 2, chains - len(others))], others])[:chains]
    start, length = start[chosen], length[chosen]
    place = np.minimum(start + np.arange(_CHAIN)[:, None], len(features) - 1)
    inside = np.arange(_CHAIN)[:, None] < length
    used, seen = np.unique(features[place], return_inverse=True)
    seen = seen.astype(np.int32)
    del features, clean, toxic, rate
    real = truth[place] & inside
    observed = np.array([[np.sum((real[:-1] == a) & (real[1:] == b) & inside[1:]) for b in (0, 1)] for a in (0, 1)], dtype=float)
    # Adagrad on the log-likelihood, with a pull towards the weight of unknown words.
    weights, moves, speed, pace = np.full(len(used), _UNKNOWN), model.moves, np.full(len(used), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(_STEPS):
        chance, expected = _marginals(weights[seen].sum(2), length, moves)
        gap = np.where(inside, real - chance, 0.0)
        slope = np.bincount(seen.ravel(), np.repeat(gap.ravel(), seen.shape[2]), len(used)) - 0.01 * (weights - _UNKNOWN)
        speed += slope ** 2
        weights += 0.5 * slope / np.sqrt(speed)
        turn = observed - expected - 0.01 * moves
        pace += turn ** 2
        moves += 0.1 * turn / np.sqrt(pace)
    model.weights[used] = weights
    return model


def _score(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per text: its score, and start and end bytes of the words more likely toxic than not."""
    w = split(texts, lower=True)
    weight = model.weights[_features(w)].sum(axis=1)
    start, length = _chains(w.first)
    chance = np.zeros(len(weight) + 1)
    if len(start):
        place = start + np.arange(_CHAIN)[:, None]
        inside = np.arange(_CHAIN)[:, None] < length
        place = np.where(inside, place, len(weight))
        chance[place] = _marginals(np.append(weight, 0.0)[place], length, model.moves)[0]
    chance = chance[:-1]
    safe = np.concatenate([[0.0], np.cumsum(np.log1p(-np.where(chance >= _FLOOR, np.minimum(chance, 1 - 1e-9), 0.0)))])
    score = -np.expm1(np.minimum(safe[w.first[1:]] - safe[w.first[:-1]], 0.0))
    bad = np.flatnonzero(chance >= 0.5)
    size = np.concatenate([[0], np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])])
    which = np.searchsorted(w.first, bad, "right") - 1
    spans = np.stack([w.start[bad], w.end[bad]], axis=1) - size[which][:, None]
    cuts = np.searchsorted(which, np.arange(1, len(texts)))
    return score, np.split(spans, cuts)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id, score (0 to 1) and spans, start and end bytes of offending words in the UTF-8 text.

    Null and empty texts score zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(*shared.value)
        kind = pa.list_(pa.list_(pa.int64()))
        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                score, spans = _score(texts, fitted)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(at, len(texts)), "score": pa.array(score),
                                       "spans": pa.array([s.tolist() for s in spans], kind)})
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, spans array<array<long>>")


def keep_harmless(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(*shared.value)
        for batch in batches:
            scores = [_score(texts, fitted)[0] for texts in slices(batch["text"])]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < limit))

    return docs.mapInArrow(run, docs.schema)
