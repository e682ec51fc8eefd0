"""The corpus operators as jobs over a folder of input tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import (
    byte_pairs,
    class_model,
    exact_duplicates,
    hard_negatives,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    quality,
    repeats,
    toxicity,
    url_filter,
    whitening,
)
from orderwatch.llm.labelled import in_fold
from orderwatch.llm.licenses import Template
from orderwatch.llm.url_filter import Rule

TOXIC = 0.3
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

# Short notices, counted apart from longer licence wording.
LICENSE_NOTICES = [
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-pair vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as lines:
        return byte_pairs.read_ranks(lines)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier document holds."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in training order, sources repeated or thinned towards flatter shares."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each document, by identical text."""
    groups = exact_duplicates.group_copies(_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on addresses and their aliases."""
    return url_filter.judge_pages(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which group of nearly equal documents each document belongs to."""
    return near_duplicates.near_groups(_table(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of one label are nearly parallel, and which of each group stays."""
    return near_vectors.near_vector_groups(_table(spark, folder, "embeddings"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-pair tokens each document has, with digests of the ids and of what they decode to."""
    return byte_pairs.summarize(byte_pairs.encode_texts(_table(spark, folder, "documents"), vocabulary()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a third of the documents is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(3, 1)
    model = quality.fit_quality(docs, _table(spark, folder, "labels"), ~held_out)
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and where; a quarter of the documents is held out of training."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(4, 2)
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a class-based language model; a seventh is held out of training."""
    held_out = in_fold(7, 2)
    scored = class_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or quotes: places of short notices, and labels from all templates.

    The score is the share of the document's words that belong to licence wording.
    """
    found = licenses.find_licenses(_table(spark, folder, "documents"), LICENSE_NOTICES + licenses.TEMPLATES)
    notices = F.filter("matches", lambda m: m["template"] < len(LICENSE_NOTICES))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(notices).cast("long").alias("n_base"), F.array_min(notices["begin"]).alias("first_word"),
        F.array_max(notices["begin"]).alias("last_word"), labels(notices).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide("covered", "n_words"), F.lit(0.0)).alias("score"))


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one embedding in fifty; a seventh of the embeddings carries the label after its own."""
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        _table(spark, folder, "embeddings").withColumn("label", relabelled), F.col("vec_id") % 50 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings as uncorrelated components of unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
