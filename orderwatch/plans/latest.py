"""Clean orders as they stand after corrections, from every source that delivers orders.

An order's latest correction wins, else its first delivery. Only corrections and orders delivered
more than once are put in order; all other deliveries are moved once, unsorted, to leave out the
corrected ones. A task's memory so depends on the few changes, not on the many deliveries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import with_parsed_date
from orderwatch.functions.numeric import exact_sum
from orderwatch.operators.cleaning import drop_repeats, null_non_finite
from orderwatch.operators.corrections import VALUE_COLUMNS
from orderwatch.plans.etl import CLEAN_COLUMNS, apply_rules
from orderwatch.session import materialize

CONSOLIDATED_COLUMNS = [*CLEAN_COLUMNS[1:], "source"]


def feed_deliveries(feed: DataFrame) -> DataFrame:
    """Orders as the feed delivers them, dates parsed."""
    return with_parsed_date(feed, "date").select(
        "order_id", *VALUE_COLUMNS, F.lit("feed").alias("source"), F.lit(1).alias("rank"), "ingest_seq")


def file_deliveries(typed_lines: DataFrame) -> DataFrame:
    """Orders as landed files deliver them; they come after all of the feed's."""
    return typed_lines.select(
        "order_id", *VALUE_COLUMNS, F.lit("file").alias("source"), F.lit(2).alias("rank"),
        "landed_at", "file_name", "line_no")


def latest_orders(corrections: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """One row per order that still exists: its latest correction, else its first delivery.

    A date that fits no accepted form fails the run, whichever row carries it; a correction
    may leave the date NULL.
    """
    columns = ["order_id", *VALUE_COLUMNS, "source"]
    changes = with_parsed_date(corrections, "date", nullable=True).where(F.col("order_id").isNotNull())
    w = Window.partitionBy("order_id").orderBy(F.desc("corrected_at"), F.desc("correction_id"))
    latest = changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    latest = latest.withColumn("source", F.lit("correction"))

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deliveries).where(F.col("order_id").isNotNull())
    arrival = [c for c in ("rank", "ingest_seq", "landed_at", "file_name", "line_no") if c in rows.columns]
    first = drop_repeats(rows, "order_id", arrival)
    # Deliveries are the many: they only look their order up among the corrected ones. An anti join
    # would drop corrected orders before their delivered dates are parsed.
    corrected = latest.select("order_id", F.lit(True).alias("_corrected")).hint("shuffle_hash")
    untouched = first.join(corrected, "order_id", "left").where(F.col("_corrected").isNull())
    return untouched.select(*columns).unionByName(
        latest.where(~F.col("change_kind").eqNullSafe("delete")).select(*columns))


def clean_latest(latest: DataFrame, by_month: bool = False) -> DataFrame:
    """The cleaning rules over :func:`latest_orders`, which are stored first for the statistics."""
    kept = materialize(null_non_finite(latest, ["revenue", "cost", "processing_time_hrs"]), "latest_orders")
    return apply_rules(kept, by_month).select(*CONSOLIDATED_COLUMNS)


def monthly_kpi_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month: orders, capped revenue, delays and breaches of two sets of clean orders.

    Rows without an order id or a month are left out. Revenue sums are exact until rounded.
    """
    cols = ["month", "revenue_clean", "is_delayed", "sla_breach"]

    def side(df: DataFrame, corrected: bool) -> DataFrame:
        rows = df.where(F.col("order_id").isNotNull() & F.col("month").isNotNull())
        return rows.select(*cols, F.lit(corrected).alias("corrected"))

    def total(agg, value, corrected: bool):
        return F.coalesce(agg(F.when(F.col("corrected") == corrected, value)), F.lit(0))

    both = side(before, False).unionByName(side(after, True))
    sums = both.groupBy("month").agg(*[
        total(agg, value, corrected).alias(f"{name}_{when}")
        for name, agg, value in [("orders", F.count, F.lit(1)), ("revenue", exact_sum, F.col("revenue_clean")),
                                 ("delayed", F.sum, F.col("is_delayed")), ("breaches", F.sum, F.col("sla_breach"))]
        for when, corrected in [("before", False), ("after", True)]])
    return sums.select(
        "month", "orders_before", "orders_after",
        F.bround("revenue_before", 2).cast("double").alias("revenue_before"),
        F.bround("revenue_after", 2).cast("double").alias("revenue_after"),
        F.bround(F.col("revenue_after") - F.col("revenue_before"), 2).cast("double").alias("revenue_change"),
        "delayed_before", "delayed_after", "breaches_before", "breaches_after",
    ).orderBy("month")
