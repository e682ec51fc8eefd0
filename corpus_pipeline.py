"""Turns raw documents into token ids ready for training, one stage after another.

Toxic documents go, then exact copies, then near copies; what is left is mixed by source and
encoded. Each stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm import byte_pairs, exact_duplicates, jobs, mixing, near_duplicates, toxicity
from orderwatch.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels of those given."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.keep_harmless(docs, toxicity.fit_toxicity(docs, labels, F.lit(True)), jobs.TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_duplicates.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of nearly equal ones."""
    return near_duplicates.keep_one_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, sources repeated or thinned towards flatter shares."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit), their number, and a digest of what they decode to."""
    # Executors still hold memory of the stages before, so workers remember fewer pieces.
    return byte_pairs.encode_texts(docs, jobs.vocabulary(), kept_pieces=100_000, slice_bytes=1 << 19).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
