"""KPI reports over the clean orders table.

Totals are exact decimal sums rounded half to even; averages are means of
per-order values, not ratios of sums; delay and breach rates of integer counts
round half up at one decimal. Windows only ever run over the (small) grouped
result, never over order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.numeric import exact_sum, pct_half_up, rounded_mean, rounded_sum


def monthly_kpis(ops: DataFrame) -> DataFrame:
    """Per month: orders, capped revenue, profit, average margin and efficiency."""
    return (
        ops.groupBy("month")
        .agg(
            F.count("order_id").alias("total_orders"),
            rounded_sum("revenue_clean").alias("total_revenue"),
            rounded_sum("profit").alias("total_profit"),
            rounded_mean("profit_margin").alias("avg_profit_margin"),
            rounded_mean("efficiency_score").alias("avg_efficiency"),
        )
        .orderBy("month")
    )


def monthly_kpi_view(ops: DataFrame) -> DataFrame:
    """:func:`monthly_kpis` plus each month's earliest order time, ordered by it."""
    return (
        ops.groupBy("month")
        .agg(
            F.min("date").alias("month_start_date"),
            F.count("order_id").alias("total_orders"),
            rounded_sum("revenue_clean").alias("total_revenue"),
            rounded_sum("profit").alias("total_profit"),
            rounded_mean("profit_margin").alias("avg_profit_margin"),
            rounded_mean("efficiency_score").alias("avg_efficiency"),
        )
        .orderBy("month_start_date", "month")
    )


def revenue_month_over_month(ops: DataFrame) -> DataFrame:
    """Capped revenue per month beside the previous month present, and the change."""
    monthly = ops.groupBy("month").agg(exact_sum("revenue_clean").alias("s"))
    prev = F.lag("s").over(Window.orderBy("month"))
    return monthly.select(
        "month",
        F.bround(F.col("s"), 2).cast("double").alias("this_month_revenue"),
        F.bround(prev, 2).cast("double").alias("last_month_revenue"),
        F.bround(F.col("s") - prev, 2).cast("double").alias("revenue_difference"),
    ).orderBy("month")


def regional_kpis(ops: DataFrame) -> DataFrame:
    """Per region: orders, capped revenue, margin, delay rate and breaches."""
    return (
        ops.groupBy("region")
        .agg(
            F.count("order_id").alias("total_orders"),
            rounded_sum("revenue_clean").alias("total_revenue"),
            rounded_mean("profit_margin").alias("avg_margin"),
            pct_half_up(F.sum("is_delayed"), F.count(F.lit(1))).alias("delay_rate_pct"),
            F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("total_sla_breaches"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("region"))
    )


def team_month_efficiency(ops: DataFrame) -> DataFrame:
    """Per (team, month): the exact mean efficiency ``e`` (decimal) and its row counts."""
    return ops.groupBy("team", "month").agg(
        (exact_sum("efficiency_score") / F.count("efficiency_score")).alias("e"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("is_delayed"), F.lit(0)).alias("delayed"),
        F.coalesce(F.sum("sla_breach"), F.lit(0)).alias("breaches"),
    )


def efficiency_rank(per_team_month: DataFrame) -> DataFrame:
    """Add ``rank_this_month``: 1 + teams in the month with a strictly higher mean."""
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("e"))
    return per_team_month.withColumn("rank_this_month", F.rank().over(w).cast("int"))


def team_efficiency_rank(ops: DataFrame) -> DataFrame:
    """Teams ranked by average efficiency within each month, best first."""
    ranked = efficiency_rank(team_month_efficiency(ops))
    return ranked.select(
        "team",
        "month",
        F.bround("e", 2).cast("double").alias("avg_efficiency"),
        "rank_this_month",
    ).orderBy("month", "rank_this_month", "team")


def quarterly_kpis(ops: DataFrame) -> DataFrame:
    """Per quarter: orders, capped revenue, profit, margin, delay rate and breaches."""
    return (
        ops.groupBy("quarter")
        .agg(
            F.count("order_id").alias("total_orders"),
            rounded_sum("revenue_clean").alias("total_revenue"),
            rounded_sum("profit").alias("total_profit"),
            rounded_mean("profit_margin").alias("avg_profit_margin"),
            pct_half_up(F.sum("is_delayed"), F.count(F.lit(1))).alias("delay_rate_pct"),
            F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("total_sla_breaches"),
        )
        .orderBy("quarter")
    )


def category_kpis(ops: DataFrame) -> DataFrame:
    """Per category: orders, capped revenue, margin, delay and breach rates."""
    n = F.count(F.lit(1))
    return (
        ops.groupBy("category")
        .agg(
            n.alias("orders"),
            rounded_sum("revenue_clean").alias("total_revenue"),
            rounded_mean("profit_margin").alias("avg_margin"),
            pct_half_up(F.sum("is_delayed"), n).alias("delay_rate_pct"),
            pct_half_up(F.sum("sla_breach"), n).alias("breach_rate_pct"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("category"))
    )


def weekly_breach_trend(ops: DataFrame) -> DataFrame:
    """SLA breach rate per calendar week starting Monday."""
    week_start = F.date_trunc("week", F.col("date")).cast("date")
    return (
        ops.groupBy(week_start.alias("week_start"))
        .agg(
            F.min("week").cast("int").alias("iso_week"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("breaches"),
        )
        .withColumn("breach_rate", F.col("breaches") / F.col("orders"))
        .orderBy("week_start")
    )


def customer_order_summary(ops: DataFrame) -> DataFrame:
    """Per customer: orders, capped revenue, delays, breaches, first and last order time.

    A hash aggregate with map-side combining: a customer holding a large share of
    all orders is reduced to one partial row per map task before the shuffle.
    """
    return ops.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_sum("revenue_clean").alias("total_revenue"),
        F.coalesce(F.sum("is_delayed"), F.lit(0)).cast("long").alias("delayed"),
        F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("breaches"),
        F.min("date").alias("first_order"),
        F.max("date").alias("last_order"),
    )


def monthly_breach_rate(ops: DataFrame) -> DataFrame:
    """Share of orders breaching SLA per month, as an unrounded fraction."""
    return (
        ops.groupBy("month")
        .agg((F.sum("sla_breach").cast("double") / F.count(F.lit(1))).alias("breach_rate"))
        .orderBy("month")
    )


def revenue_change_drivers(ops: DataFrame) -> DataFrame:
    """Each month's change in capped revenue, split by region and team, beside their delay rates.

    A month is compared with the previous month present. The order rows are aggregated once;
    each group then counts towards its own month and, as the earlier side, towards the next.
    """
    groups = ops.groupBy("month", "region", "team").agg(
        F.coalesce(exact_sum("revenue_clean"), F.lit(0)).alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.sum("is_delayed").alias("d"),
    )
    by_month = Window.orderBy("month")
    months = groups.select("month").distinct().select(
        "month", F.lag("month").over(by_month).alias("previous"), F.lead("month").over(by_month).alias("next"))
    both = groups.join(F.broadcast(months), "month")
    sides = both.where(F.col("previous").isNotNull()).select("month", "region", "team", F.lit(1).alias("now"), "s", "n", "d")
    sides = sides.unionByName(both.where(F.col("next").isNotNull()).select(
        F.col("next").alias("month"), "region", "team", F.lit(0).alias("now"), "s", "n", "d"))

    def side(c: str, now: int):
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(c))), F.lit(0))

    out = sides.groupBy("month", "region", "team").agg(*[
        side(c, now).alias(f"{c}{now}") for c in ("s", "n", "d") for now in (1, 0)])
    out = out.select(
        "month", "region", "team",
        F.bround("s1", 2).cast("double").alias("revenue"),
        F.bround("s0", 2).cast("double").alias("previous_revenue"),
        F.bround(F.col("s1") - F.col("s0"), 2).cast("double").alias("change"),
        pct_half_up("d1", "n1").alias("delay_rate_pct"),
        pct_half_up("d0", "n0").alias("previous_delay_rate_pct"),
    )
    rank = F.rank().over(Window.partitionBy("month").orderBy("change")).cast("int")
    return out.withColumn("rank_in_month", rank).orderBy("month", "rank_in_month", "region", "team")
