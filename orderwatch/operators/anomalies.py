"""Statistical anomaly reports: three-sigma tests, delay trends and their changes.

A table-wide threshold is one aggregate job whose single row enters the next
plan as a constant, so the order rows are scanned once for the statistic and
once for the filter, and nothing else is joined to them.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from orderwatch.functions.numeric import EXACT, exact_sum, pct_half_up, round_half_even
from orderwatch.functions.quantiles import null_safe_join

# Ranges whose totals are added up in one scan.
RANGES = 65_536

def table_stats(df: DataFrame, *exprs) -> Row:
    """Evaluate table-wide aggregate expressions in one job and return the row."""
    return df.agg(*exprs).first()


def sigma_threshold(df: DataFrame, col: str, k: float = 3.0, population: bool = True) -> float | None:
    """``mean + k * standard deviation`` of the non-null values of ``col``."""
    sd = F.stddev_pop(col) if population else F.stddev_samp(col)
    row = table_stats(df, (F.avg(col) + F.lit(k) * sd).alias("t"))
    return row["t"]


def revenue_spikes(ops: DataFrame, k: float = 3.0, col: str = "revenue_clean") -> DataFrame:
    """Orders whose ``col`` exceeds mean + k population deviations.

    ``diff_from_avg`` compares each returned order with the mean of the returned
    orders of its region (NULL region is one group); a lone one gets 0.
    """
    t = sigma_threshold(ops, col, k)
    spikes = ops.where(F.col(col) > F.lit(t)).select("order_id", "date", "region", "team", col, "status")
    region_mean = spikes.groupBy("region").agg((exact_sum(col) / F.count(col)).cast("double").alias("_m"))
    out = null_safe_join(spikes, region_mean, ["region"], how="left")
    return out.select(
        "order_id", "date", "region", "team", col, "status",
        round_half_even(F.col(col) - F.col("_m"), 2).alias("diff_from_avg"),
    ).orderBy(F.desc(col), F.asc("order_id"))


def processing_outliers(ops: DataFrame, k: float = 3.0) -> DataFrame:
    """Orders whose processing time exceeds mean + k population deviations."""
    t = sigma_threshold(ops, "processing_time_hrs", k)
    return (
        ops.where(F.col("processing_time_hrs") > F.lit(t))
        .select("order_id", "date", "team", "region", "processing_time_hrs", "status")
        .orderBy(F.desc("processing_time_hrs"), F.asc("order_id"))
    )


def team_month_delays(ops: DataFrame) -> DataFrame:
    """Per (team, month): rows and delayed rows."""
    return ops.groupBy("team", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("is_delayed"), F.lit(0)).alias("delayed"),
    )


def with_delay_trend(per_team_month: DataFrame) -> DataFrame:
    """Add this and the previous present month's delay rate (half up, 1 decimal)."""
    rate = pct_half_up("delayed", "rows")
    w = Window.partitionBy("team").orderBy("month")
    return per_team_month.withColumn("delay_rate_this_month", rate).withColumn(
        "delay_rate_last_month", F.lag(rate).over(w)
    )


def team_delay_trend(ops: DataFrame) -> DataFrame:
    """Each team's monthly delay rate beside its previous month's rate."""
    return (
        with_delay_trend(team_month_delays(ops))
        .select("team", "month", "delay_rate_this_month", "delay_rate_last_month")
        .orderBy("team", "month")
    )


def delay_rate_change(ops: DataFrame) -> DataFrame:
    """Team-months whose rounded delay rate rose over the previous month, with the rise."""
    trend = team_delay_trend(ops)
    change = (F.round(F.col("delay_rate_this_month") * 10) - F.round(F.col("delay_rate_last_month") * 10)) / 10
    return (
        trend.withColumn("change", change)
        .where(F.col("delay_rate_last_month").isNotNull() & (F.col("change") > 0))
        .orderBy(F.desc("change"), "team", "month")
    )


def iterative_outlier_trimming(ops: DataFrame, k: float = 3.0, col: str = "processing_time_hrs") -> DataFrame:
    """Remove values above mean + k population deviations, round by round, until none remain.

    Values are added up once in narrow ranges. A round's threshold follows from the exact count, sum
    and sum of squares (as decimals) of the values up to the previous one, read from those totals; a
    round that keeps every survivor ends the loop. Finally the removed orders are labelled with
    their round in one pass.
    """
    values = ops.where(F.col(col).isNotNull())
    cuts = _trim_rounds(values.select(F.col(col).alias("v")), k)
    if not cuts:
        return ops.sparkSession.createDataFrame(
            [], f"order_id long, {col} double, round int, threshold double"
        )
    # A value is removed in the first round whose threshold it exceeds.
    rnd = F.lit(None).cast("int")
    thr = F.lit(None).cast("double")
    for i in range(len(cuts) - 1, -1, -1):
        cond = F.col(col) > F.lit(cuts[i])
        rnd = F.when(cond, F.lit(i + 1)).otherwise(rnd)
        thr = F.when(cond, F.lit(cuts[i])).otherwise(thr)
    return (
        values.where(F.col(col) > F.lit(cuts[-1]))
        .select("order_id", col, rnd.cast("int").alias("round"), thr.alias("threshold"))
        .orderBy("round", F.desc(col), "order_id")
    )


def _threshold(n: int, s: Decimal, ss: Decimal, k: float) -> float:
    mean = s / n
    var = max(ss / n - mean * mean, Decimal(0))
    return float(mean) + k * math.sqrt(float(var))


def _range_totals(values: DataFrame, low: float, high: float) -> list[Row]:
    """Count, sum, sum of squares, least and greatest value of at most RANGES ranges from ``low`` to ``high``, in order."""
    v = F.col("v").cast(EXACT)
    place = F.floor((F.col("v") / RANGES - low / RANGES) / (high / RANGES - low / RANGES) * (RANGES - 1)) if high > low else F.lit(0)
    totals = values.where(F.col("v").between(low, high)).groupBy(place.alias("place")).agg(
        F.count("*").alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("ss"), F.min("v").alias("low"), F.max("v").alias("high"))
    return sorted(totals.collect(), key=lambda r: r["low"])


def _trim_rounds(values: DataFrame, k: float) -> list[float]:
    """Thresholds of the rounds that remove something.

    Spark's driver holds at most RANGES totals for each scan. A range that a threshold cuts in two is
    scanned alone and replaced by totals of narrower ones.
    """
    ends = table_stats(values, F.min("v").alias("low"), F.max("v").alias("high"))
    if ends["low"] is None:
        return []
    alive, cuts = _range_totals(values, ends["low"], ends["high"]), []
    while True:
        n, s, ss = (sum(Decimal(r[c]) for r in alive) for c in ("n", "s", "ss"))
        cut = _threshold(int(n), s, ss, k)
        if alive[-1]["high"] <= cut:
            return cuts
        cuts.append(cut)
        while (at := next((i for i, r in enumerate(alive) if r["low"] <= cut < r["high"]), None)) is not None:
            alive[at:at + 1] = _range_totals(values, alive[at]["low"], alive[at]["high"])
        alive = [r for r in alive if r["high"] <= cut]


def anomaly_view(ops: DataFrame) -> DataFrame:
    """Orders flagged above the revenue 99th percentile, with original, capped and clipped revenue."""
    return (
        ops.where(F.col("revenue_flag") == 1)
        .select(
            "order_id", "date", "region", "team",
            round_half_even("revenue", 2).alias("original_revenue"),
            round_half_even("revenue_clean", 2).alias("cleaned_revenue"),
            round_half_even(F.col("revenue") - F.col("revenue_clean"), 2).alias("amount_clipped"),
            "profit_margin", "status", "revenue",
        )
        .orderBy(F.desc("revenue"), F.asc("order_id"))
        .drop("revenue")
    )


def monthly_anomaly_counts(ops: DataFrame, k: float = 3.0, p: float = 0.90,
                           slow_threshold: float | None = None) -> DataFrame:
    """Per month: orders caught by each anomaly rule, thresholds taken table-wide."""
    from orderwatch.functions.quantiles import exact_quantile_value

    st = table_stats(
        ops,
        (F.avg("revenue_clean") + F.lit(k) * F.stddev_pop("revenue_clean")).alias("tr"),
        (F.avg("processing_time_hrs") + F.lit(k) * F.stddev_pop("processing_time_hrs")).alias("th"),
    )
    slow = exact_quantile_value(ops, "processing_time_hrs", p) if slow_threshold is None else slow_threshold
    return (
        ops.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("revenue_flag"), F.lit(0)).cast("long").alias("revenue_flagged"),
            F.count_if(F.col("revenue_clean") > F.lit(st["tr"])).cast("long").alias("revenue_spikes"),
            F.count_if(F.col("processing_time_hrs") > F.lit(st["th"])).cast("long").alias("processing_outliers"),
            F.count_if(F.col("processing_time_hrs") > F.lit(slow)).cast("long").alias("slow_orders"),
        )
        .orderBy("month")
    )
