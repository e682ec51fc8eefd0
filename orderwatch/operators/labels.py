"""Standard labels of regions, teams, categories and statuses, whatever spelling was delivered."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STANDARD_LABELS = {
    "region": ["North", "South", "East", "West", "Central"],
    "team": ["Team A", "Team B", "Team C", "Team D", "Team E"],
    "category": ["Logistics", "Finance", "Operations", "HR", "Sales"],
    "status": ["Completed", "Delayed", "Pending", "Cancelled", "Escalated"],
}


def letters_and_digits(c: str | Column) -> Column:
    """The ASCII letters, in lower case, and digits of a text: all that tells labels apart."""
    return F.lower(F.regexp_replace(c, "[^A-Za-z0-9]", ""))


def standard_labels(raw: DataFrame, labels: Mapping[str, Sequence[str]] = STANDARD_LABELS) -> DataFrame:
    """One row per field and delivered spelling: its standard label (NULL when none fits) and row count.

    The spellings of all fields are counted in one scan; only distinct ones are then matched.
    """
    cells = raw.select(F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(field).alias("delivered")) for field in labels])))
    counts = cells.where(F.col("delivered").isNotNull()).groupBy("field", "delivered").agg(
        F.count(F.lit(1)).alias("rows"))
    known = F.create_map(*[F.lit(x) for field, names in labels.items() for name in names
                           for x in (f"{field}:{''.join(filter(str.isalnum, name)).lower()}", name)])
    key = F.concat("field", F.lit(":"), letters_and_digits("delivered"))
    return counts.select("field", "delivered", F.try_element_at(known, key).alias("standard"), "rows").orderBy(
        "field", "delivered")
