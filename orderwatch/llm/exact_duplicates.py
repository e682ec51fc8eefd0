"""Groups documents whose texts are identical.

One text may make up a third of the corpus, so copies are combined in three stages: within
each input partition, then within salted groups, then across the salts of a text. The salted groups
are stored and numbered: only their winners and counts meet again, with their texts, and the outcome
goes back to the groups by number. Every stage compares the full text next to its SHA-256 digest, so
differing texts never fall together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.session import new_path

ROWS_PER_SALT = 20_000
_ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def _salted(docs: DataFrame, rows_per_salt: int) -> Column:
    # Never null; said so that plans don't check for it.
    salts = max(8, -(-docs.count() // rows_per_salt))
    return F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(salts)), F.lit(0))


def keep_one_copy(docs: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """The rows that ``group_copies`` would keep, with their columns as they are.

    Each stage passes on one row for each text: of an input partition, of a salted group, and of all.
    """
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
        F.col("text").isNull().alias("no_text"), _salted(docs, rows_per_salt).alias("salt")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    for key in (["digest", "text", "salt"], ["digest", "text"]):
        first = Window.partitionBy(*key).orderBy(F.desc_nulls_last("row.doc_id"), "no_text")
        rows = rows.withColumn("place", F.row_number().over(first)).where("place = 1")
    return rows.select(*[F.when(~F.col("no_text"), F.col("text")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def group_copies(docs: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Every input row with keep_id, group_size, kept and text_sha256 added.

    Of equal texts the row with the largest doc_id stays; of rows that share that doc_id too,
    one stays. A null text counts as empty and a null doc_id as smaller than any other. Input
    columns named like an added one are replaced. An empty table gives an empty result.
    """
    other = [c for c in docs.columns if c != "text" and c not in _ADDED]
    rows = docs.select(
        F.struct("doc_id", F.col("text").isNull().alias("no_text"), F.struct(*other).alias("row")).alias("member"),
        F.coalesce("text", F.lit("")).alias("text"),
        _salted(docs, rows_per_salt).alias("salt"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    stored = new_path(docs.sparkSession, "equal-texts")
    rows.groupBy("digest", "text", "salt").agg(
        F.max("member.doc_id").alias("winner"), F.collect_list("member").alias("members")).withColumn(
        "number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(stored)
    salted = docs.sparkSession.read.parquet(stored)
    order = Window.partitionBy("digest", "text").orderBy(F.desc_nulls_last("winner"), "salt")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = salted.select("number", "digest", "text", "salt", "winner", F.size("members").cast("long").alias("size")).select(
        "number", F.row_number().over(order).alias("place"), F.first("winner").over(whole).alias("keep_id"),
        F.sum("size").over(whole).alias("group_size"))
    groups = salted.join(totals, "number")
    holder = F.coalesce(F.array_position("members.doc_id", F.col("winner")), F.lit(1))
    return groups.withColumn("holder", holder).select(
        "*", F.posexplode("members").alias("at", "member")
    ).select(
        *[F.when(~F.col("member.no_text"), F.col("text")).alias("text") if c == "text" else F.col("member.row")[c].alias(c)
          for c in docs.columns if c not in _ADDED],
        "keep_id", "group_size", ((F.col("place") == 1) & (F.col("at") + 1 == F.col("holder"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
