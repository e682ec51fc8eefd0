"""Datasets behind the risk dashboard: filter choices, the selection and its panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.numeric import exact_sum, round_half_even
from orderwatch.operators.cleaning import repair_numeric

SELECT_COLUMNS = [
    "order_id", "ingest_seq", "date", "region", "team", "revenue", "revenue_clean", "revenue_flag",
    "profit_margin", "is_delayed", "sla_breach", "month", "status",
]


def month_positions(ops: DataFrame) -> DataFrame:
    """Distinct months without the latest one, with their 0-based position.

    The window runs over the distinct months only (one row per calendar month).
    """
    months = ops.select("month").where(F.col("month").isNotNull()).distinct()
    w = Window.orderBy("month")
    ranked = months.withColumn("_rev", F.row_number().over(Window.orderBy(F.desc("month"))))
    kept = ranked.where(F.col("_rev") > 1).drop("_rev")
    return kept.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def filter_options(ops: DataFrame) -> DataFrame:
    """Filter choices: every non-null region, and every month except the latest."""
    regions = (
        ops.select(F.col("region").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
        .select(F.lit("region").alias("kind"), "value", F.lit(None).cast("int").alias("position"))
    )
    months = month_positions(ops).select(
        F.lit("month").alias("kind"), F.col("month").alias("value"), "position"
    )
    return regions.unionByName(months).orderBy("kind", "position", "value")


def default_months(ops: DataFrame, before: int = 4, after: int = 8) -> DataFrame:
    """The default month selection: positions ``mid - before`` to ``mid + after`` (clamped)."""
    pos = month_positions(ops)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    mid = F.floor(n / 2)
    with_n = pos.withColumn("_mid", mid).withColumn("_n", n)
    lo = F.greatest(F.lit(0), F.col("_mid") - before)
    hi = F.least(F.col("_n") - 1, F.col("_mid") + after)
    return (
        with_n.where((F.col("position") >= lo) & (F.col("position") <= hi))
        .select("month", "position")
        .orderBy("month")
    )


def select_orders(
    ops: DataFrame,
    regions: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Clean orders inside the selected regions and months (defaults: the dashboard's).

    By default every non-null region and the months of :func:`default_months`; an
    empty list selects nothing. The default months, a few dozen at most, are read first,
    so that they reach the scan as constants and other months' folders are skipped.
    """
    out = ops
    if months is None:
        months = [r["month"] for r in default_months(ops).collect()]
    if regions is None:
        out = out.where(F.col("region").isNotNull())
    else:
        out = out.where(F.col("region").isin(list(regions))) if regions else out.where(F.lit(False))
    out = out.where(F.col("month").isin(list(months))) if months else out.where(F.lit(False))
    return out.select(*SELECT_COLUMNS)


def kpi_snapshot(sel: DataFrame) -> DataFrame:
    """Headline figures of a selection: orders, mean margin, delay rate, breaches."""
    return sel.agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_half_even(F.avg("profit_margin"), 1).alias("avg_profit_margin"),
        round_half_even(F.sum("is_delayed") * 1000.0 / F.count("is_delayed"), 0).alias("_d"),
        F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("sla_breaches"),
    ).select(
        "total_orders",
        "avg_profit_margin",
        (F.col("_d") / 10.0).alias("delay_rate_pct"),
        "sla_breaches",
    )


def delay_by_region(ops: DataFrame, digits: int | None = None) -> DataFrame:
    """Delay rate per non-null region; unrounded unless ``digits`` is given."""
    pct = F.sum("is_delayed") * 100.0 / F.count(F.lit(1))
    if digits is not None:
        # Scaled before the division, so that exact ties are seen as such.
        scale = 10.0**digits
        pct = F.rint(F.sum("is_delayed") * (100.0 * scale) / F.count(F.lit(1))) / scale
    return (
        ops.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(pct.alias("delay_pct"))
        .orderBy("region")
    )


def revenue_trend(sel: DataFrame) -> DataFrame:
    """Capped revenue per selected month, exact and unrounded."""
    return sel.groupBy("month").agg(exact_sum("revenue_clean").cast("double").alias("total_revenue")).orderBy("month")


def flagged_orders(sel: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` revenue-flagged orders of a selection, in delivery order."""
    return (
        sel.where(F.col("revenue_flag") == 1)
        .orderBy("ingest_seq")
        .limit(n)
        .select("order_id", "date", "region", "team", "revenue", "revenue_clean", "status")
    )


def risk_alerts(scores: DataFrame) -> DataFrame:
    """One alert message per team, worded by its risk level."""
    def num(c: str):
        return F.col(c).cast("string")

    dash = "—"
    detail = F.concat(
        F.lit(f" {dash} "), F.col("team"), F.lit(" | Score: "), num("risk_score"), F.lit("/100"),
    )
    rates = F.concat(F.lit(" | Delays: "), num("delay_rate_pct"), F.lit("% | SLA Breach: "),
                     num("sla_breach_pct"), F.lit("%"))
    msg = (
        F.when(F.col("risk_level") == "High", F.concat(F.lit("HIGH RISK"), detail, rates))
        .when(F.col("risk_level") == "Medium", F.concat(F.lit("MEDIUM RISK"), detail, rates))
        .otherwise(F.concat(F.lit("LOW RISK"), detail))
    )
    return scores.select("team", "risk_level", msg.alias("message"))


def risk_ranking(scores: DataFrame, ascending: bool = True) -> DataFrame:
    """Teams in risk-score order (lowest first by default)."""
    order = F.asc("risk_score") if ascending else F.desc("risk_score")
    return scores.select("team", "risk_score", "risk_level").orderBy(order, "team")


def top_bottlenecks(report: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the bottleneck report in its order."""
    return report.orderBy(F.desc("revenue_at_risk"), "region", "team").limit(n)


def repair_efficiency(ops: DataFrame, median: float | None = None) -> DataFrame:
    """Every order's efficiency as a finite number, gaps filled with the median of the rest."""
    return repair_numeric(ops, "efficiency_score", median)


def histogram(df: DataFrame, col: str = "efficiency_score", bins: int = 40) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    The last bin includes the maximum; a constant column is widened by 0.5 each
    way; empty bins count 0. Bins are assigned by arithmetic and corrected
    against the exact bin edges, then counted by a map-side combined aggregate.
    """
    spark = df.sparkSession
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col(col)
    guess = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1

    def start(b):
        return F.lit(lo) + (b - 1) * F.lit(width)

    fixed = (
        F.when(v < start(guess), guess - 1).when(v >= start(guess + 1), guess + 1).otherwise(guess)
    )
    binned = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
    counts = df.where(v.isNotNull()).groupBy(binned.alias("bin")).agg(F.count(F.lit(1)).alias("order_count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        edges.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
            F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        )
        .orderBy("bin")
    )
