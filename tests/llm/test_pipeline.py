"""Each stage of the corpus pipeline on a small made-up corpus, compared with what it should leave."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
import tiktoken

import corpus_pipeline
from orderwatch.llm import jobs
from orderwatch.llm.byte_pairs import PATTERN

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, kept_id long, place int"


@pytest.fixture(scope="module")
def corpus(spark):
    r = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("ra", "ns", "lit", "po")]

    def text(n):
        return " ".join(r.choice(vocabulary) for _ in range(n))

    rows = [(k, text(r.randrange(30, 90))) for k in range(500)]
    # Every fifth text holds a made-up word that stands for an insult.
    rows = [(k, t + " zorvex you zorvex") if k % 5 == 0 else (k, t) for k, t in rows]
    long = text(600)
    rows += [(600, rows[1][1]), (601, rows[1][1]), (602, long), (603, long + " end"), (604, ""), (605, None), (606, "x" * 5000)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([(k, t, "en", "web" if k % 3 else "books", len(t or ""), "a", 1, 2) for k, t in rows], COLUMNS)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(500)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder, dict(rows), docs


def test_stages(spark, corpus):
    folder, texts, docs = corpus
    stage = dict(corpus_pipeline.STAGES)
    harmless = stage["toxicity"](spark, docs, folder)
    clean = {k for k in texts if k >= 500 or k % 5}
    assert harmless.columns == docs.columns and {x.doc_id for x in harmless.collect()} == clean

    single = stage["exact copies"](spark, docs, folder)
    keep = {t or "": k for k, t in sorted(texts.items())}
    got = single.collect()
    assert single.columns == docs.columns and sorted(x.doc_id for x in got) == sorted(keep.values())
    assert all(x.text == texts[x.doc_id] and x.kept == "a" and x.kept_id == 1 for x in got)

    apart = stage["near copies"](spark, docs, folder)
    groups = {x.doc_id: x.component_id for x in jobs.near_duplicate_groups(spark, folder).collect()}
    assert groups[603] == groups[602] == 602 and groups[601] == 1
    assert apart.columns == docs.columns and sorted(x.doc_id for x in apart.collect()) == sorted(set(groups.values()))

    mixed = stage["source mixing"](spark, docs, folder)
    assert mixed.columns == docs.columns and {x.doc_id for x in mixed.collect()} <= set(texts)

    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=jobs.vocabulary(), special_tokens={})
    tokens = {x.doc_id: x for x in stage["token ids"](spark, docs, folder).collect()}
    assert all(tokens[k].n_tokens == len(library.encode_ordinary(t or "")) for k, t in texts.items())


def test_whole_run(spark, corpus):
    folder, texts, _ = corpus
    left = {x.doc_id for x in corpus_pipeline.run(spark, folder).collect()}
    assert left and left <= {k for k in texts if k >= 500 or k % 5} and not {1, 600, 603, 604} & left
