"""Trained operators: probabilities that add up, accuracy on texts held out, exact round trips."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderwatch.llm import byte_pairs, chunks, class_model, quality, toxicity
from orderwatch.llm.fm_index import FMIndex
from orderwatch.llm.jobs import vocabulary
from orderwatch.llm.labelled import in_fold


def _labelled(spark, documents, make):
    rows = [(k, make(k)) for k in range(600)] + [(900, None), (901, ""), (902, "word " * 50_000)]
    return documents(rows), spark.createDataFrame([(k, k % 2, k % 2) for k in range(600)] + [(None, 1, 1), (7, None, None)],
                                                  "doc_id long, quality int, toxic int")


def test_quality_of_held_out_texts(spark, documents):
    r = random.Random(1)

    def text(k):  # good: made-up sentences, bad: shouted noise
        words = [r.choice(["river", "stone", "walks", "green", "under", "the", "a"]) for _ in range(r.randrange(20, 200))]
        return " ".join(words) if k % 2 else " ".join(w.upper() + "!!" for w in words)

    docs, labels = _labelled(spark, documents, text)
    held_out = in_fold(3, 1)
    got = quality.score_quality(docs, quality.fit_quality(docs, labels, ~held_out)).withColumn("held_out", held_out).collect()
    assert len(got) == 603 and all(0 <= x.score <= 1 for x in got)
    assert all((x.score >= 0.5) == (x.doc_id % 2 == 1) for x in got if x.held_out and x.doc_id < 600)
    blank = quality.fit_quality(docs, labels.limit(0), ~held_out)
    assert all(0 <= x.score <= 1 for x in quality.score_quality(docs, blank).collect())


def test_toxic_words_are_found_by_their_stems(spark, documents):
    r = random.Random(2)
    words = ["".join(r.choice("abdegilmnorstu") for _ in range(r.randrange(2, 8))) for _ in range(400)]

    def text(k):  # a made-up stem with changing endings marks toxic texts
        found = [r.choice(words) for _ in range(r.randrange(20, 120))]
        if k % 2:
            found[r.randrange(len(found))] = "zorvk" + r.choice(words) + ","
        return " ".join(found)

    docs, labels = _labelled(spark, documents, text)
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity(docs, labels, ~held_out)
    got = {x.doc_id: x for x in toxicity.score_toxicity(docs, model).where(held_out | (F.col("doc_id") >= 900)).collect()}
    assert all((x.score >= 0.3) == (i % 2 == 1) for i, x in got.items() if i < 600)
    texts = {x.doc_id: x.text for x in docs.collect()}
    assert all(texts[i].encode()[a:b].startswith(b"zorvk") for i, x in got.items() if i < 600 for a, b in x.spans)
    harmless = toxicity.keep_harmless(docs, model, 0.3)
    assert harmless.columns == docs.columns and harmless.where("doc_id in (900, 901, 902)").count() == 3
    assert toxicity.keep_harmless(docs, toxicity.fit_toxicity(docs, labels.limit(0), ~held_out), 0.3).count() == 603


def test_words_seen_once_stay_and_others_move():
    """Word 0 stands once, word 1 twice, each only beside words of class 3."""
    pack = class_model._pack
    width = 2 * class_model.CLASSES
    likeness = np.zeros((width, class_model.CLASSES))
    likeness[3, 5] = likeness[class_model.CLASSES + 3, 5] = 1.0
    slots = np.array([3, class_model.CLASSES + 3, width + 3, width + class_model.CLASSES + 3])
    table = pa.table({"chunk": [0], "shard": [0], "places": [pack(np.array([0, 1]))],
                      "classes": [np.array([7, 7], np.uint8).tobytes()],
                      "slots": [pack(np.concatenate([np.diff(slots, prepend=0), [1, 1, 2, 2]]))]})
    moved = class_model._move(likeness, table).to_pylist()
    assert list(moved[0]["classes"]) == [7, 5]
    assert moved[1]["sums"][7] == moved[1]["sums"][5] == 1


def test_class_model_beats_unigrams_on_held_out_texts_of_a_small_corpus(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    held_out = in_fold(7, 2)
    scores = class_model.score_texts(docs, ~held_out).where(held_out)
    gain = scores.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.15


def test_class_model_counts_and_beats_unigrams(documents):
    r = random.Random(3)
    nouns, verbs = [f"noun{k}" for k in range(40)], [f"verb{k}" for k in range(40)]
    rows = [(k, " ".join(w for _ in range(r.randrange(1, 60)) for w in (r.choice(nouns), r.choice(verbs)))) for k in range(400)]
    rows += [(900, None), (901, "Noun1  unseen-word")]
    learn = {x.doc_id for x in documents(rows).where(~in_fold(7, 2)).collect()} - {901}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    count = Counter(w for i in learn for w in tokens[i])
    total, kinds = sum(count.values()), len(count)
    got = class_model.score_texts(documents(rows), ~in_fold(7, 2) & (F.col("doc_id") != 901)).collect()
    for x in got:
        assert (x.n_tokens, x.n_known) == (len(tokens[x.doc_id]), sum(w in count for w in tokens[x.doc_id]))
        assert math.isclose(x.base_score, sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in tokens[x.doc_id]))
    held_out = [x for x in got if x.doc_id not in learn and x.doc_id < 400]
    assert sum(x.score for x in held_out) > 0.9 * sum(x.base_score for x in held_out)
    assert class_model.score_texts(documents([]), F.lit(True)).collect() == []


def test_rare_words_get_classes_from_their_neighbours(documents, monkeypatch):
    # Made-up words that are all written alike: the rare ones have only their neighbours to go by.
    monkeypatch.setattr(class_model, "FREQUENT", 40)
    r = random.Random(8)
    nouns, verbs = ([f"{k}{i:03}xx" for i in range(170)] for k in "nv")

    def pick(words):
        return r.choice(words[:20] if r.random() < 0.5 else words[20:])

    learn = [(k, " ".join(w for _ in range(20) for w in (pick(nouns), pick(verbs)))) for k in range(300)]
    usual = [(1000 + k, " ".join(w for _ in range(20) for w in (r.choice(nouns[20:]), r.choice(verbs[20:])))) for k in range(20)]
    odd = [(2000 + k, " ".join(r.choice(nouns[20:]) for _ in range(40))) for k in range(20)]
    got = {x.doc_id: x.score for x in class_model.score_texts(documents(learn + usual + odd), F.col("doc_id") < 1000).collect()}
    assert max(got[i] for i, _ in odd) < min(got[i] for i, _ in usual) - 5


def test_documents_without_ids_are_dealt_over_chunks(documents):
    dealt, _ = chunks.in_chunks(documents([(None, f"text {k}") for k in range(400)]), 800)
    assert dealt.groupBy("chunk").count().where("count < 200").count() == 4


def test_exchange_never_lowers_mutual_information():
    pairs = np.random.default_rng(4).integers(0, 9, (30, 30)).astype(float)

    def information(own):
        grid = np.eye(5)[own].T @ pairs @ np.eye(5)[own]
        return class_model._term(grid).sum() - class_model._term(grid.sum(0)).sum() - class_model._term(grid.sum(1)).sum()

    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    start = np.empty(30, int)
    start[order] = np.arange(30) % 5
    own = class_model.exchange(pairs, 5)
    best = information(own)
    assert best > information(start)
    for t in range(30):
        for k in range(5):
            moved = own.copy()
            moved[t] = k
            assert information(moved) <= best + 1e-6


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_tokens_match_the_library_and_decode(documents):
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary(), special_tokens={})
    r = random.Random(5)
    texts = ["".join(r.choice("abcdeé ß\n's9.,-日😀") for _ in range(r.randrange(200))) for _ in range(200)]
    texts += [None, "", " ", "a" * 20_000, "ab" * 3000, "xyzzy" * 80, "<|endoftext|>", "  two\n\n lines "]
    for x in byte_pairs.encode_texts(documents(list(enumerate(texts))), vocabulary()).collect():
        text = texts[x.doc_id] or ""
        assert np.frombuffer(x.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert x.decoded.decode() == text


def test_index_finds_every_window():
    symbols = np.append(np.random.default_rng(6).integers(1, 4, 3000), 0)
    low, high = FMIndex(symbols, 4, 6).search(symbols, np.arange(5, 3000), 6)
    windows = [tuple(symbols[k:k + 6]) for k in range(2995)]
    times = Counter(windows)
    assert (high - low).tolist() == [times[w] for w in windows]


def test_toxic_words_of_few_documents_are_learned(spark, documents):
    r = random.Random(12)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("ra", "ns", "lit", "po", "ked")]

    def text(*more):
        return " ".join([*(r.choice(words) for _ in range(12)), *more])

    # Two made-up insults; one of them is in 16 of 3,000 toxic documents, half a percent.
    rows = [(k, text()) for k in range(3000)] + [(3000 + k, text("quimble" if k < 16 else "zorvex")) for k in range(3000)]
    labels = spark.createDataFrame([(k, int(k >= 3000)) for k in range(6000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(rows), labels, F.lit(True))
    unseen = [(k, text("quimble")) for k in range(20)] + [(100 + k, text()) for k in range(20)]
    got = {x.doc_id: x.score for x in toxicity.score_toxicity(documents(unseen), model).collect()}
    assert min(got[k] for k in range(20)) > 0.3 > max(got[100 + k] for k in range(20))


def test_marginals_match_all_state_sequences():
    r = np.random.default_rng(2)
    toxic, moves, length = r.normal(size=(5, 3)), r.normal(size=(2, 2)), np.array([5, 3, 1])
    chance, expected = toxicity._marginals(toxic, length, moves)
    steps = np.zeros((2, 2))
    for c, n in enumerate(length):
        total, found, walked = 0.0, np.zeros(5), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(n)):
            pairs = list(zip(states, states[1:]))
            weight = np.exp(sum(toxic[k, c] for k in range(n) if states[k]) + sum(moves[p] for p in pairs))
            total += weight
            found[:n] += weight * np.array(states)
            for p in pairs:
                walked[p] += weight
        assert chance[:, c] == pytest.approx(found / total)
        steps += walked / total
    assert expected == pytest.approx(steps)
