"""What the newest load changes in clean orders that were reported before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.operators.cleaning import dedupe_first, null_non_finite, parse_timestamps, split_repeats
from orderwatch.plans.etl import CLEAN_COLUMNS, RAW_VALUE_COLUMNS, apply_rules
from orderwatch.session import materialize

# Doubles further apart than this share of the larger one differ.
TOLERANCE = 1e-9


def _differs(before: Column, after: Column, is_double: bool) -> Column:
    if not is_double:
        return ~before.eqNullSafe(after)
    apart = F.abs(before - after) > F.greatest(F.abs(before), F.abs(after)) * F.lit(TOLERANCE)
    return F.coalesce(apart, before.isNull() != after.isNull())


def first_deliveries(raw: DataFrame, reported: Column) -> DataFrame:
    """First delivery of each order among all of ``raw`` (``in_after``) and among its ``reported`` rows (``in_before``).

    Mostly that is one and the same row, so both versions of an order can be derived in place.
    """
    rows = raw.select(*RAW_VALUE_COLUMNS, F.coalesce(reported, F.lit(False)).alias("in_before")).transform(parse_timestamps)
    repeats, others = split_repeats(rows, "order_id")
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("ingest_seq", F.desc("in_before")))
    firsts = dedupe_first(repeats, ["order_id", "in_before"], "ingest_seq").withColumn("in_after", place == 1)
    kept = firsts.where(F.col("in_before") | F.col("in_after")).unionByName(others.withColumn("in_after", F.lit(True)))
    return null_non_finite(kept, ["revenue", "cost", "processing_time_hrs"])


def changed_orders(deliveries: DataFrame) -> DataFrame:
    """Orders on one side only, or with other values: order_id, changed columns, and both versions.

    Takes :func:`first_deliveries`; only orders whose versions come from different rows are joined.

    Orders without an order_id are left out. An order on one side only has ``order_id`` as its
    changed column and no version on the other side.
    """
    values = [c for c in CLEAN_COLUMNS if c != "order_id"]
    sides = ["before", "after"]
    delivered = F.struct(*RAW_VALUE_COLUMNS).alias("delivered")
    rows = deliveries.select("in_before", "in_after", delivered)
    for name in sides:
        clean = apply_rules(rows.select("*", "delivered.*"), over=F.col(f"in_{name}"))
        rows = clean.select(*rows.columns, F.when(F.col(f"in_{name}"), F.struct(*values)).alias(name))
    doubles = {f.name for f in clean.schema.fields if f.dataType.typeName() == "double"}
    rows = rows.select("delivered.order_id", "in_before", "in_after", *sides).where(F.col("order_id").isNotNull())

    def only(name: str, other: str) -> DataFrame:
        return rows.where(F.col(f"in_{name}") & ~F.col(f"in_{other}")).select("order_id", name)

    both = rows.where(F.col("in_before") & F.col("in_after")).select("order_id", *sides).unionByName(
        only("before", "after").join(only("after", "before"), "order_id", "full"))
    old, new = F.col("before"), F.col("after")
    names = F.array(*[F.when(_differs(old[c], new[c], c in doubles), F.lit(c)) for c in values])
    changed = F.when(old.isNull() | new.isNull(), F.array(F.lit("order_id"))).otherwise(
        F.filter(names, lambda x: x.isNotNull()))
    return both.select("order_id", changed.alias("changed"), "before", "after").where(F.size("changed") > 0)


def refresh_impact(raw: DataFrame, reported: Column, path: str) -> DataFrame:
    """Store at ``path`` what ``raw`` changes in the orders of its ``reported`` rows; returns how many change in each column."""
    deliveries = materialize(first_deliveries(raw, reported), "first_deliveries")
    stored = materialize(changed_orders(deliveries), "changed_orders", path)
    counts = stored.agg(*[F.count_if(F.array_contains("changed", c)).alias(c) for c in CLEAN_COLUMNS])
    return counts.unpivot([], CLEAN_COLUMNS, "column_name", "changed")
