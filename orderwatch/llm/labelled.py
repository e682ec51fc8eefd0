"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 100_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> dict[int, list[str]]:
    """Up to ``per_class`` texts for each of the labels 0 and 1, in an order fixed by a hash of their ids.

    ``usable`` is a condition on doc_id. Ids that carry both labels are left out. At most
    2 * per_class ids are joined with the documents, whatever the number of labels. Texts over
    LONGEST bytes are not used for fitting, which bounds what reaches Spark's driver.
    """
    clear = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & usable).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    order = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = [clear.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]).select("doc_id", "label"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(
        F.octet_length("text") <= LONGEST).join(ids, "doc_id").dropDuplicates(["doc_id"])
    found: dict[int, list[str]] = {0: [], 1: []}
    for row in sorted(rows.collect(), key=lambda r: r["doc_id"]):
        found[row["label"]].append(row["text"])
    return found


def in_fold(parts: int, part: int) -> Column:
    """Whether a document belongs to the given one of ``parts`` folds, by the CRC-32 of its id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))
