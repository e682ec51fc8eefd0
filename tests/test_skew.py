"""One key holding a third of all rows: results stay whole and exact."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from orderwatch.operators import kpis
from orderwatch.operators.cleaning import dedupe_first
from orderwatch.operators.generate import generate_orders


def _skewed(spark, n=30000):
    # Made-up orders: every third row repeats order 5 and belongs to customer 77777.
    base = generate_orders(spark, n, seed=11, partitions=6)
    hot = (F.col("ingest_seq") % 3) == 0
    return base.withColumns({
        "order_id": F.when(hot, F.lit(5)).otherwise(F.col("order_id")),
        "customer_id": F.when(hot, F.lit(77777)).otherwise(F.col("customer_id")),
        "batch_id": F.floor(F.col("ingest_seq") / 500),
        "loaded_at": F.lit("2024-01-01 00:00:00").cast("timestamp"),
    })


def test_first_delivery_with_a_hot_order(spark):
    df = _skewed(spark)
    kept = dedupe_first(df)
    hot = kept.where(F.col("order_id") == 5).collect()
    assert len(hot) == 1 and hot[0]["ingest_seq"] == 0
    assert kept.count() == df.select("order_id").distinct().count()


def test_customer_totals_with_a_hot_customer(spark):
    df = _skewed(spark).withColumns({
        "revenue_clean": F.col("revenue"), "is_delayed": (F.col("status") == "Delayed").cast("int"),
        "date": F.col("date").cast("timestamp_ntz")})
    got = kpis.customer_order_summary(df).where(F.col("customer_id") == 77777).first()
    assert got["orders"] == df.where(F.col("customer_id") == 77777).count()
    exact = sum(Decimal(repr(r["revenue"])) for r in df.where(F.col("customer_id") == 77777).select("revenue").collect())
    assert got["total_revenue"] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
