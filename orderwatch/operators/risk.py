"""Risk reports: SLA breach rates, efficiency decline, team risk scores, bottlenecks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.numeric import (
    exact_mean,
    exact_sum,
    pct_half_up,
    round_half_even,
    rounded_mean,
    rounded_sum,
)
from orderwatch.functions.quantiles import exact_quantile_value
from orderwatch.operators.anomalies import with_delay_trend
from orderwatch.operators.kpis import efficiency_rank, team_month_efficiency

WARNING_TREND = "WARNING - dropping for 3 months"


def sla_breach_rates(ops: DataFrame, by: tuple[str, ...] = ("team", "region"), with_hours: bool = False) -> DataFrame:
    """Breach counts and rates per group of ``by``, worst rate first."""
    aggs = [
        F.count("order_id").alias("total_orders"),
        F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("total_breaches"),
    ]
    if with_hours:
        aggs.append(rounded_mean("processing_time_hrs").alias("avg_processing_hrs"))
    out = ops.groupBy(*by).agg(*aggs)
    out = out.withColumn("breach_rate_pct", pct_half_up("total_breaches", "total_orders"))
    cols = [*by, "total_orders", "total_breaches", "breach_rate_pct"] + (["avg_processing_hrs"] if with_hours else [])
    return out.select(*cols).orderBy(F.desc("breach_rate_pct"), *by)


def team_breach_rates(ops: DataFrame) -> DataFrame:
    """Breach rate per team from counts (not an average of per-region rates)."""
    return sla_breach_rates(ops, ("team",))


def sla_risk_view(ops: DataFrame) -> DataFrame:
    """:func:`sla_breach_rates` plus the group's average processing hours."""
    return sla_breach_rates(ops, ("team", "region"), with_hours=True)


def _trend(e: Column, prev1: Column, prev2: Column, warning: str, stable: str) -> Column:
    return F.when((e < prev1) & (prev1 < prev2), F.lit(warning)).otherwise(F.lit(stable))


def with_efficiency_trend(per_team_month: DataFrame) -> DataFrame:
    """Add the previous two present months' exact mean efficiency and the trend label."""
    w = Window.partitionBy("team").orderBy("month")
    out = per_team_month.withColumn("_e1", F.lag("e", 1).over(w)).withColumn("_e2", F.lag("e", 2).over(w))
    return out.withColumn("trend", _trend(F.col("e"), F.col("_e1"), F.col("_e2"), WARNING_TREND, "stable"))


def efficiency_decline(ops: DataFrame) -> DataFrame:
    """Team-months whose average efficiency fell twice in a row are flagged."""
    out = with_efficiency_trend(team_month_efficiency(ops))
    return out.select(
        "team",
        "month",
        F.bround("e", 2).cast("double").alias("efficiency"),
        F.bround("_e1", 2).cast("double").alias("last_month"),
        F.bround("_e2", 2).cast("double").alias("two_months_ago"),
        "trend",
    ).orderBy("team", "month")


def early_warning_view(ops: DataFrame) -> DataFrame:
    """:func:`efficiency_decline` without the oldest month, labelled WARNING or Stable."""
    out = with_efficiency_trend(team_month_efficiency(ops))
    return out.select(
        "team",
        "month",
        F.bround("e", 2).cast("double").alias("efficiency"),
        F.bround("_e1", 2).cast("double").alias("last_month"),
        F.when(F.col("trend") == WARNING_TREND, F.lit("WARNING")).otherwise(F.lit("Stable")).alias("trend"),
    ).orderBy("team", "month")


def high_value_delayed(ops: DataFrame, factor: float = 1.5, n: int = 50) -> DataFrame:
    """The ``n`` largest delayed orders above ``factor`` x the mean capped revenue.

    A distributed top-k: each partition keeps its own best ``n`` before the merge.
    """
    avg = ops.agg(exact_mean("revenue_clean").alias("a")).first()["a"]
    if avg is None:
        cand = ops.where(F.lit(False))
    else:
        cand = ops.where((F.col("status") == "Delayed") & (F.col("revenue_clean") > F.lit(factor * avg)))
    return (
        cand.orderBy(F.desc("revenue_clean"), F.asc("order_id"))
        .limit(n)
        .select(
            "order_id", "date", "region", "team",
            round_half_even("revenue_clean", 2).alias("revenue"),
            "processing_time_hrs", "status",
        )
    )


def slow_threshold(ops: DataFrame, p: float = 0.90) -> float | None:
    """Exact ``p`` quantile of processing hours over all orders."""
    return exact_quantile_value(ops, "processing_time_hrs", p)


def bottlenecks(ops: DataFrame, p: float = 0.90, threshold: float | None = None) -> DataFrame:
    """Per (region, team): orders slower than the hours' ``p`` quantile, their hours and revenue."""
    t = slow_threshold(ops, p) if threshold is None else threshold
    slow = ops.where(F.col("region").isNotNull() & (F.col("processing_time_hrs") > F.lit(t)))
    return (
        slow.groupBy("region", "team")
        .agg(
            F.count(F.lit(1)).alias("bottleneck_orders"),
            rounded_mean("processing_time_hrs").alias("avg_delay_hrs"),
            rounded_sum("revenue_clean").alias("revenue_at_risk"),
        )
        .orderBy(F.desc("revenue_at_risk"), "region", "team")
    )


def _score(d: Column, b: Column, below: Column, weights: tuple[float, float, float]) -> Column:
    w_d, w_b, w_e = weights
    raw = F.lit(w_d) * d + F.lit(w_b) * b + F.when(below, F.lit(w_e)).otherwise(F.lit(0.0))
    return round_half_even(raw, 1)


def _level(score: Column, bands: tuple[float, float]) -> Column:
    medium, high = bands
    return F.when(score >= high, "High").when(score >= medium, "Medium").otherwise("Low")


def team_risk_scores(
    repaired: DataFrame,
    weights: tuple[float, float, float] = (40, 35, 25),
    bands: tuple[float, float] = (30, 60),
) -> DataFrame:
    """Score each team: weighted delay share, breach share and below-average efficiency.

    ``repaired`` is the clean orders with efficiency already repaired. The overall
    efficiency baseline is the mean over orders, taken from the group sums.
    """
    g = repaired.groupBy("team").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("is_delayed"), F.lit(0)).alias("dl"),
        F.coalesce(F.sum("sla_breach"), F.lit(0)).alias("br"),
        exact_sum("efficiency_score").alias("es"),
        F.count("efficiency_score").alias("en"),
    )
    everyone = Window.partitionBy()
    g = g.withColumn("E", F.sum("es").over(everyone) / F.sum("en").over(everyone))
    return _scored(g, ["team"], weights, bands).orderBy(F.desc("risk_score"), "team")


def _scored(g: DataFrame, keys: list[str], weights, bands) -> DataFrame:
    d = F.col("dl") / F.col("n")
    b = F.col("br") / F.col("n")
    e = F.col("es") / F.col("en")
    score = _score(d, b, e < F.col("E"), weights)
    out = g.withColumn("risk_score", score)
    return out.select(
        *keys,
        "risk_score",
        _level(F.col("risk_score"), bands).alias("risk_level"),
        round_half_even(d * 100, 1).alias("delay_rate_pct"),
        round_half_even(b * 100, 1).alias("sla_breach_pct"),
        F.bround(e, 2).cast("double").alias("avg_efficiency"),
    )


def monthly_team_risk_scores(
    repaired: DataFrame,
    weights: tuple[float, float, float] = (40, 35, 25),
    bands: tuple[float, float] = (30, 60),
) -> DataFrame:
    """Team risk scores within each month, against that month's mean efficiency."""
    g = repaired.groupBy("team", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("is_delayed"), F.lit(0)).alias("dl"),
        F.coalesce(F.sum("sla_breach"), F.lit(0)).alias("br"),
        exact_sum("efficiency_score").alias("es"),
        F.count("efficiency_score").alias("en"),
    )
    per_month = Window.partitionBy("month")
    g = g.withColumn("E", F.sum("es").over(per_month) / F.sum("en").over(per_month))
    return _scored(g, ["team", "month"], weights, bands).orderBy("team", "month")


def region_team_risk_matrix(ops: DataFrame, p: float = 0.90, threshold: float | None = None) -> DataFrame:
    """Region by team: delay and breach rates, slow orders and revenue at risk."""
    t = slow_threshold(ops, p) if threshold is None else threshold
    slow = F.col("processing_time_hrs") > F.lit(t)
    n = F.count(F.lit(1))
    slow_n = F.count_if(slow)
    at_risk = F.bround(F.sum(F.when(slow, F.col("revenue_clean").cast("decimal(38,10)"))), 2).cast("double")
    return (
        ops.where(F.col("region").isNotNull())
        .groupBy("region", "team")
        .agg(
            n.alias("orders"),
            pct_half_up(F.sum("is_delayed"), n).alias("delay_rate_pct"),
            pct_half_up(F.sum("sla_breach"), n).alias("breach_rate_pct"),
            slow_n.cast("long").alias("slow_orders"),
            F.when(slow_n == 0, F.lit(0.0)).otherwise(at_risk).alias("revenue_at_risk"),
        )
        .orderBy("region", "team")
    )


def team_month_scorecard(ops: DataFrame) -> DataFrame:
    """One row per (team, month): efficiency rank, delay trend, breach rate and warning."""
    g = team_month_efficiency(ops)
    g = efficiency_rank(g)
    g = with_delay_trend(g)
    g = with_efficiency_trend(g)
    return g.select(
        "team",
        "month",
        F.col("rows").cast("long").alias("orders"),
        F.bround("e", 2).cast("double").alias("avg_efficiency"),
        "rank_this_month",
        "delay_rate_this_month",
        "delay_rate_last_month",
        pct_half_up("breaches", "rows").alias("breach_rate_pct"),
        "trend",
    ).orderBy("team", "month")
