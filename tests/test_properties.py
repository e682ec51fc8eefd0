"""Properties that hold whatever the data: partitioning, conservation, bounds, agreement of totals."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import compare_rows
from orderwatch.operators import dashboard, kpis, risk
from orderwatch.plans import jobs
from orderwatch.plans.etl import clean_orders
from orderwatch.sources.tables import read_order_feed


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_orders_do_not_depend_on_partitioning(spark, root):
    raw = read_order_feed(spark, os.path.join(root, "odd"))
    a = clean_orders(raw)
    b = clean_orders(raw.repartition(7, "customer_id"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        m3 = _rows(kpis.monthly_kpis(a))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        m13 = _rows(kpis.monthly_kpis(b))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert m3 == m13


def test_conservation_and_bounds(spark, root):
    base = os.path.join(root, "sf0.01")
    summary = {r["metric"]: r["value"] for r in jobs.full_refresh_run(spark, base).collect()}
    assert summary["rows_in"] == summary["rows_out"] + summary["duplicates_removed"]
    ops = jobs._ops(spark, base)
    assert ops.where(F.col("revenue_clean") > F.col("revenue")).count() == 0
    assert ops.where(F.col("revenue").isNotNull() & F.col("revenue_clean").isNull()).count() == 0
    assert ops.select("order_id").distinct().count() == ops.count()
    hist = jobs.efficiency_histogram(spark, base).agg(F.sum("order_count")).first()[0]
    assert hist == ops.count()
    scores = jobs.team_scores(spark, base).collect()
    assert all(0 <= r["risk_score"] <= 100 for r in scores)


def test_totals_agree(spark, root):
    ops = jobs._ops(spark, os.path.join(root, "sf0.01"))
    monthly = kpis.monthly_kpis(ops).agg(F.sum("total_orders")).first()[0]
    regional = kpis.regional_kpis(ops).agg(F.sum("total_orders")).first()[0]
    assert monthly == regional == ops.where(F.col("order_id").isNotNull()).count()
    by_quarter = {r["quarter"]: r["total_orders"] for r in kpis.quarterly_kpis(ops).collect()}
    from_months = {}
    for r in kpis.monthly_kpis(ops).collect():
        y, m = r["month"].split("-")
        q = f"{y}Q{(int(m) - 1) // 3 + 1}"
        from_months[q] = from_months.get(q, 0) + r["total_orders"]
    assert by_quarter == from_months
    pivot = risk.sla_breach_rates(ops, ("region",)).agg(F.sum("total_breaches")).first()[0]
    assert pivot == ops.agg(F.sum("sla_breach")).first()[0]
    sel = dashboard.select_orders(ops)
    assert not compare_rows(_rows(dashboard.revenue_trend(sel).select("month")),
                            _rows(dashboard.default_months(ops).select("month")))
