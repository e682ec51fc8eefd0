"""A synthetic orders table of any size, generated as a Spark job.

Every value is drawn from a hash of (seed, order id, column), so the table is the
same at any partition count. The shape follows the raw order schema: ids from
1001, one order per 51 minutes from 2023-01-01, weighted categorical columns,
normal revenue and cost, exponential hours, uniform units and customers.
Spikes and missing values are added afterwards by ``synth.inject_faults``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Region shares, as listed for the raw orders.
REGIONS = [("North", 0.25), ("South", 0.20), ("East", 0.22), ("West", 0.18), ("Central", 0.15)]
TEAMS = ["Team A", "Team B", "Team C", "Team D", "Team E"]
CATEGORIES = ["Logistics", "Finance", "Operations", "HR", "Sales"]
# Status shares, as listed for the raw orders.
STATUSES = [("Completed", 0.60), ("Delayed", 0.15), ("Pending", 0.12), ("Cancelled", 0.08), ("Escalated", 0.05)]


def uniform(seed: int, key: Column, name: str) -> Column:
    """A repeatable uniform draw in (0, 1) from (seed, key, name)."""
    h = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(name), key), F.lit(1 << 52))
    return (h.cast("double") + 0.5) / float(1 << 52)


def weighted(u: Column, choices: list[tuple[str, float]]) -> Column:
    out, acc = None, 0.0
    for value, w in choices[:-1]:
        acc += w
        out = F.when(u < acc, F.lit(value)) if out is None else out.when(u < acc, F.lit(value))
    return out.otherwise(F.lit(choices[-1][0]))


def normal(seed: int, key: Column, name: str) -> Column:
    """Box-Muller standard normal from two repeatable uniforms."""
    u1, u2 = uniform(seed, key, name + ":1"), uniform(seed, key, name + ":2")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def generate_orders(spark: SparkSession, n: int = 55000, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` raw orders (order id, date text, region, team, category, revenue, cost, hours, ...)."""
    ids = spark.range(n, numPartitions=partitions) if partitions else spark.range(n)
    k = F.col("id")
    start = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")
    date = F.timestamp_add("MINUTE", k * 51, start)
    return ids.select(
        k.alias("ingest_seq"),
        (k + 1001).alias("order_id"),
        F.date_format(date, "yyyy-MM-dd HH:mm:ss").alias("date"),
        weighted(uniform(seed, k, "region"), REGIONS).alias("region"),
        weighted(uniform(seed, k, "team"), [(t, 0.2) for t in TEAMS]).alias("team"),
        weighted(uniform(seed, k, "category"), [(c, 0.2) for c in CATEGORIES]).alias("category"),
        F.round(3200.0 + 800.0 * normal(seed, k, "revenue"), 2).alias("revenue"),
        F.round(1800.0 + 500.0 * normal(seed, k, "cost"), 2).alias("cost"),
        F.round(-4.0 * F.log(uniform(seed, k, "hours")), 2).alias("processing_time_hrs"),
        (F.floor(uniform(seed, k, "units") * 195) + 5).cast("long").alias("units_processed"),
        (F.floor(uniform(seed, k, "customer") * 89999) + 10000).cast("long").alias("customer_id"),
        weighted(uniform(seed, k, "status"), STATUSES).alias("status"),
        F.when(uniform(seed, k, "breach") < 0.18, 1).otherwise(0).cast("int").alias("sla_breach"),
    )
