"""How the raw feed arrives: how long months stay incomplete, and how delivered values drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import with_parsed_date
from orderwatch.functions.numeric import finite_or_null, pct_half_up
from orderwatch.operators.cleaning import dedupe_first
from orderwatch.session import materialize

DAY_MICROS = 86_400 * 1_000_000
DRIFT_TEXT = ["region", "team", "category", "status"]
DRIFT_NUMBERS = ["revenue", "cost", "processing_time_hrs", "units_processed"]


def month_completeness(feed: DataFrame, share_pct: int = 99) -> DataFrame:
    """Per month of order: how many orders arrived after its end, and after how many days most and all were there.

    Each order counts once, by its first delivery. A part of a day counts as a whole one.
    """
    first = dedupe_first(feed.where(F.col("order_id").isNotNull()).select("order_id", "ingest_seq", "date", "loaded_at"))
    dated = with_parsed_date(first)
    month_end = (F.unix_date(F.last_day("date")) + 1).cast("long") * F.lit(DAY_MICROS)
    over = F.unix_micros("loaded_at") - month_end
    days = F.call_function("div", over + F.lit(DAY_MICROS - 1), F.lit(DAY_MICROS))
    waits = dated.select(F.date_format("date", "yyyy-MM").alias("month"),
                         F.when(over > 0, days).otherwise(F.lit(0)).cast("int").alias("wait"))
    counts = waits.groupBy("month", "wait").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("month").orderBy("wait"))
    total = F.sum("n").over(Window.partitionBy("month"))
    reached = counts.withColumn("reached", so_far * 100 >= total * share_pct)
    return reached.groupBy("month").agg(
        F.sum("n").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("wait") > 0, F.col("n"))), F.lit(0)).alias("late"),
        F.min(F.when(F.col("reached"), F.col("wait"))).alias(f"days_to_{share_pct}_pct"),
        F.max("wait").alias("days_to_all"),
    ).orderBy("month")


def _stretch(x: Column) -> Column:
    """A number that never falls as ``x`` rises and is shared by values within about 1% of each other."""
    return F.when(x == 0, F.lit(0)).otherwise(
        F.signum(x) * (F.lit(100_000) + F.floor(F.log2(F.abs(x)) * 64))).cast("int")


def monthly_data_drift(feed: DataFrame) -> DataFrame:
    """Per load month and column: missing values and how far the rest moved since the month before.

    The shift of a text column is the share of rows that would have to change their value; that
    of a number column is the greatest gap between the two cumulative distributions. Rows are
    first counted per month and value. Cumulative counts run within short stretches of values
    and start from the totals of lower stretches, so no task orders a whole column.
    """
    month = F.date_format(F.date_from_unix_date(
        F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int")), "yyyy-MM")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number"))
             for c in DRIFT_TEXT]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"),
                       finite_or_null(F.col(c).cast("double")).alias("number")) for c in DRIFT_NUMBERS]
    counts = materialize(feed.select(month.alias("month"), F.inline(F.array(*cells))).groupBy(
        "month", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("n")), "value_counts")

    value = F.coalesce(F.col("text"), F.col("number").cast("string"))
    months = counts.groupBy("month", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(value.isNotNull(), F.col("n"))), F.lit(0)).alias("present"))
    by_month = Window.partitionBy("column_name").orderBy("month")
    months = months.withColumns({
        "next_month": F.lead("month").over(by_month), "previous_rows": F.lag("rows").over(by_month),
        "previous_present": F.lag("present").over(by_month)})

    # Each count enters the comparison of its own month and, as a loss, that of the month after.
    # The table of months holds one row per month and column, so it is small whatever the feed.
    present = counts.where(value.isNotNull()).join(
        F.broadcast(months.select("month", "column_name", "next_month", "present")), ["month", "column_name"])
    share = F.col("n") / F.col("present")
    changes = present.select(F.inline(F.array(
        F.struct("month", "column_name", "text", "number", share.alias("change")),
        F.struct(F.col("next_month").alias("month"), "column_name", "text", "number", (-share).alias("change")),
    ))).where(F.col("month").isNotNull()).groupBy("month", "column_name", "text", "number").agg(
        F.sum("change").alias("change"))
    texts = changes.where(F.col("text").isNotNull()).groupBy("month", "column_name").agg(
        (F.sum(F.abs("change")) / 2).alias("shift"))

    numbers = changes.where(F.col("number").isNotNull()).select(
        "month", "column_name", "number", "change", _stretch(F.col("number")).alias("stretch"))
    lower = Window.partitionBy("month", "column_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = numbers.groupBy("month", "column_name", "stretch").agg(F.sum("change").alias("change")).select(
        "month", "column_name", "stretch", F.lit(None).cast("double").alias("number"),
        F.coalesce(F.sum("change").over(lower), F.lit(0.0)).alias("change"))
    so_far = Window.partitionBy("month", "column_name", "stretch").orderBy(F.asc_nulls_first("number")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    gaps = numbers.unionByName(carried).withColumn("gap", F.abs(F.sum("change").over(so_far)))
    shifts = texts.unionByName(gaps.groupBy("month", "column_name").agg(F.max("gap").alias("shift")))

    both = (F.col("present") > 0) & (F.col("previous_present") > 0)
    return months.where(F.col("previous_rows").isNotNull()).join(shifts, ["month", "column_name"], "left").select(
        "month", "column_name",
        pct_half_up(F.col("rows") - F.col("present"), "rows").alias("missing_pct"),
        pct_half_up(F.col("previous_rows") - F.col("previous_present"), "previous_rows").alias("previous_missing_pct"),
        F.when(both, F.col("shift")).alias("shift"),
    ).orderBy("month", "column_name")
