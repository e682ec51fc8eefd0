"""Repeats or drops documents so that sources reach their target shares of the text.

Each source has a mean repetition rate. How often a document appears is a Poisson draw with
that mean, inverted from a hash of the document's id, so a rerun gives the same corpus and no
document needs to know of any other. Copies then land in random order across all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.session import materialize

FLATTENING = 0.7


def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to below 1, fixed by the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _poisson_table(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... well past the mean."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24)
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("table"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k)
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["table"], F.array(total)).alias("table"))

    steps = F.transform(F.sequence(F.lit(1), last.cast("int")), lambda k: k.cast("double"))
    return F.when(rate > 0, F.aggregate(steps, start, add, lambda s: s["table"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """Per source: mix_source, rate (mean number of appearances) and the Poisson table for it.

    A source's size is its characters, plus one for each document. Without ``weights`` the
    target weight is size ** 0.7, which lifts small sources. With them, a source without a
    weight gets none. The mixed corpus is ``epochs`` times as large as the input on average.
    """
    sizes = materialize(docs.groupBy(F.col("source").alias("mix_source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size")), "source-sizes")
    weight = F.pow("size", F.lit(FLATTENING))
    if weights is not None:
        weight = F.lit(0.0)
        for source, w in weights.items():
            weight = F.when(F.col("mix_source").eqNullSafe(F.lit(source)), F.lit(float(w))).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total["size"] or 0.0) / (total["weight"] or 1.0)
    rated = weighed.select("mix_source", (F.col("weight") * scale / F.col("size")).alias("rate"))
    return materialize(rated.withColumn("table", _poisson_table(F.col("rate"))), "source-rates")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0,
                seed: int = 0) -> DataFrame:
    """The documents, each repeated by its draw and shuffled; ``copy`` counts a document's appearances from 1.

    Null sources form a source of their own. Rows that share a doc_id share a draw. An input
    column named ``copy`` is replaced. The table of rates is read back from storage, so Spark
    broadcasts it where its size allows and joins by shuffling otherwise.
    """
    kept = [c for c in docs.columns if c != "copy"]
    rates = repetition_rates(docs, weights, epochs)
    row = docs.select(F.struct(*kept).alias("row"))
    drawn = row.join(rates, F.col("row.source").eqNullSafe(F.col("mix_source")))
    below = F.filter("table", lambda p: p <= _uniform(F.lit(seed), F.lit("count"), F.col("row.doc_id")))
    copies = drawn.select("row", F.size(below).alias("copies")).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "row.doc_id", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*", "copy")
