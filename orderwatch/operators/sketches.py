"""Approximate summaries for screening at scale, and a repeatable sample.

Quantile and distinct-count sketches are built per partition and merged, so
their cost does not depend on how skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy of the quantile reports: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_revenue_percentiles(ops: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null region: exact count and approximate p50, p90, p99 of capped revenue."""
    q = F.percentile_approx("revenue_clean", [0.5, 0.9, 0.99], accuracy)
    return (
        ops.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count("revenue_clean").alias("n"), q.alias("_q"))
        .select("region", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])
        .orderBy("region")
    )


def approx_hours_quantiles(ops: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (region, team), non-null region: row count and approximate hour quartiles and p90."""
    q = F.percentile_approx("processing_time_hrs", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        ops.where(F.col("region").isNotNull())
        .groupBy("region", "team")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("region", "team", "n",
                *[F.col("_q")[i].alias(c) for i, c in enumerate(["q25", "q50", "q75", "q90"])])
        .orderBy("region", "team")
    )


def approx_distinct_customers(ops: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: estimated number of distinct customers (HyperLogLog++)."""
    return (
        ops.groupBy("month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("distinct_customers"))
        .orderBy("month")
    )


def heavy_customers(ops: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all orders, with their order counts.

    Counting is a hash aggregate with map-side combining, so a customer holding a
    third of all orders is one partial row per map task. The table total is one
    global count that enters the filter as a constant.
    """
    n = ops.count()
    counts = ops.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        counts.where(F.col("orders") >= F.lit(share * n))
        .select("customer_id", "orders", (F.col("orders") / F.lit(float(n))).alias("share"))
        .orderBy(F.desc("orders"), "customer_id")
    )


def stratified_sample(ops: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each order with probability ``fraction``, decided by a hash of (seed, order_id).

    The same seed keeps the same orders however the work is split, and every
    region is sampled at the same rate.
    """
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("sample"), F.col("order_id")), F.lit(1 << 40)) / float(1 << 40)
    return ops.where(u < F.lit(fraction)).select(
        "order_id", "date", "region", "team", "revenue_clean", "processing_time_hrs", "status", "sla_breach"
    )
