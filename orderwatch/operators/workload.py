"""How many orders each team has in process at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An order that takes longer than all four-digit years ends after every month there is.
ENDLESS_SECONDS = 10_000 * 366 * 86_400


def _month_start(c: str) -> Column:
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def peak_workload(ops: DataFrame) -> DataFrame:
    """Per team and month: its orders, the most in process at one moment, and the earliest such moment.

    An order is in process from its date until its date plus its processing time, to the
    second. Starts count +1 and ends -1, added up per team and second before anything is
    ordered, so that a day of a team is at most as long as its seconds, however many orders
    it holds. Orders still open from earlier days enter as one change at the day's start.
    """
    secs = F.round(F.col("processing_time_hrs") * 3600)
    busy = ops.where(secs > 0).select("team", "date", secs.alias("secs"))
    whole = F.least("secs", F.lit(float(ENDLESS_SECONDS))).cast("long")
    span = F.make_dt_interval(F.floor(whole / 86_400).cast("int"), F.lit(0), F.lit(0),
                              F.pmod(whole, F.lit(86_400)).cast("decimal(18,6)"))
    ends = busy.where(F.col("secs") < ENDLESS_SECONDS).select(
        "team", (F.col("date") + span).alias("at"), F.lit(-1).alias("change"))
    starts = busy.select("team", F.col("date").alias("at"), F.lit(1).alias("change"))
    changes = starts.unionByName(ends).groupBy("team", "at").agg(F.sum("change").alias("change"))
    months = ops.groupBy("team", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.min(_month_start("date")).alias("_month"))

    # One row per team and day, and one for the start of each month: what is open when it begins.
    day = F.date_trunc("day", "at").cast("timestamp_ntz").alias("_day")
    net = changes.groupBy("team", day).agg(F.sum("change").alias("net")).unionByName(
        months.select("team", F.col("_month").alias("_day"), F.lit(0).cast("long").alias("net")))
    net = net.groupBy("team", "_day").agg(F.sum("net").alias("net"))
    earlier = Window.partitionBy("team").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = net.select("team", F.col("_day").alias("at"), F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))

    moments = changes.select("team", "at", "change", day).unionByName(
        carried.select("team", "at", F.col("before").alias("change"), F.col("at").alias("_day"))).groupBy(
        "team", "_day", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("team", "_day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = moments.withColumn("open", F.sum("change").over(so_far)).groupBy(
        "team", _month_start("_day").alias("_month")).agg(
        F.max("open").alias("peak_open"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"))
    return months.join(peaks, ["team", "_month"]).select(
        "team", "month", "orders", "peak_open",
        F.when(F.col("peak_open") > 0, F.col("peak_at")).alias("peak_at"),
    ).orderBy("team", "month")
