"""Physical plans: no Python evaluation, map-side reduction before shuffles, pruned scans."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderwatch.operators import cleaning
from orderwatch.plans import etl, jobs
from orderwatch.sources.tables import read_order_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = [
    "monthly_kpis", "revenue_month_over_month", "regional_kpis", "team_efficiency_rank", "monthly_kpi_view",
    "monthly_breach_rate", "revenue_trend", "kpi_snapshot", "delay_by_region", "revenue_spikes",
    "processing_outliers", "team_delay_trend", "sla_breach_rates", "efficiency_decline", "high_value_delayed",
    "bottleneck_report", "anomaly_view", "sla_risk_view", "early_warning_view", "filter_options",
    "select_orders", "flagged_orders", "regional_status_pivot", "team_breach_rates", "quarterly_kpis",
    "weekly_breach_trend", "category_kpis", "customer_order_summary", "monthly_anomaly_counts",
    "region_team_risk_matrix", "batch_quality_audit", "delay_rate_change", "team_month_scorecard",
    "duplicate_order_conflicts", "correction_activity", "upsert_order_corrections",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plans(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_first_delivery_limits_each_map_task(spark, root):
    kept = etl.kept_orders(read_order_feed(spark, os.path.join(root, "sf0.001")))
    plan = _plan(kept)
    # Printed top down: the final group limit, the shuffle, then the partial limit on the map side.
    assert plan.count("WindowGroupLimit") == 2
    assert plan.index("Final") < plan.index("Exchange hashpartitioning(order_id") < plan.index("Partial")


def test_keyed_aggregates_combine_before_shuffle(spark, root):
    plan = _plan(jobs.customer_order_summary(spark, os.path.join(root, "sf0.001")))
    assert plan.index("Exchange hashpartitioning(customer_id") < plan.index("partial_count")


def test_reports_read_only_needed_columns(spark, root):
    df = jobs.monthly_breach_rate(spark, os.path.join(root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "sla_breach" in scan and "revenue" not in scan and "customer_id" not in scan


def test_only_orders_delivered_twice_are_put_in_order(spark):
    # Made-up rows: orders 1 and NULL come twice, order 3 twice with the same ingest_seq.
    rows = [(1, 5, "late"), (1, 2, "first"), (2, 3, "only"), (None, 4, "first"), (None, 9, "late"), (3, 7, "same"), (3, 7, "same")]
    kept = cleaning.drop_repeats(spark.createDataFrame(rows, "order_id long, ingest_seq long, note string"))
    assert sorted(tuple(r) for r in kept.where("order_id IS NOT NULL").collect()) == [
        (1, 2, "first"), (2, 3, "only"), (3, 7, "same")]
    assert [tuple(r) for r in kept.where("order_id IS NULL").collect()] == [(None, 4, "first")]
    plan = _plan(kept)
    assert "Exchange" not in plan[plan.rindex("LeftAnti"):].replace("BroadcastExchange", "")


@pytest.mark.parametrize("sent", [10, 0])
def test_rows_of_other_orders_are_never_sorted(spark, monkeypatch, sent):
    monkeypatch.setattr(cleaning, "SENT_KEYS", sent)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Made-up rows: orders 1 and NULL come twice.
        rows = [(1, 5), (1, 2), (2, 3), (None, 4), (None, 9), (3, 7)]
        kept = cleaning.drop_repeats(spark.createDataFrame(rows, "order_id long, ingest_seq long"))
        assert {tuple(r) for r in kept.collect()} == {(1, 2), (2, 3), (None, 4), (3, 7)} and kept.count() == 4
        plan = _plan(kept)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin" if sent else "ShuffledHashJoin") >= 2


def test_deliveries_are_not_sorted_to_apply_corrections(spark):
    from orderwatch.plans import latest
    from orderwatch.sources.tables import ORDER_CORRECTIONS_SCHEMA, ORDER_FEED_SCHEMA

    def rows(schema, *given):
        return spark.createDataFrame([tuple(g.get(f.name) for f in schema) for g in given], schema)

    # Made-up orders: 1 comes twice, 2 is corrected twice, 3 is deleted and 4 was never delivered.
    day, at = "2024-01-0{} 00:00:00", datetime(2024, 2, 1)
    feed = rows(ORDER_FEED_SCHEMA, *[{"ingest_seq": i, "order_id": o, "date": day.format(i), "status": f"delivery {i}"}
                                     for i, o in [(2, 1), (1, 1), (3, 2), (4, 3), (5, None)]])
    corrections = rows(ORDER_CORRECTIONS_SCHEMA, *[
        {"correction_id": i, "order_id": o, "corrected_at": at, "change_kind": kind, "status": f"correction {i}"}
        for i, o, kind in [(1, 2, "delete"), (2, 2, "update"), (3, 3, "delete"), (4, 4, "update")]])
    found = latest.latest_orders(corrections, latest.feed_deliveries(feed))
    assert sorted(tuple(r) for r in found.select("order_id", "status", "source").collect()) == [
        (1, "delivery 1", "feed"), (2, "correction 2", "correction"), (4, "correction 4", "correction")]
    plan = _plan(found)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    passed_on = plan[plan.rindex("LeftAnti"):].splitlines()
    assert not any("Sort [" in line and "ingest_seq" in line for line in passed_on)

    # The date of a corrected order's delivery is still checked.
    broken = feed.withColumn("date", F.when(F.col("order_id") == 2, "no date").otherwise(F.col("date")))
    with pytest.raises(Exception, match="unparseable order date: 'no date'"):
        latest.latest_orders(corrections, latest.feed_deliveries(broken)).collect()


def test_clean_orders_move_to_their_month_before_columns_are_derived(spark, root, monkeypatch):
    monkeypatch.setattr(etl, "ROWS_PER_TASK", 500)
    kept = etl.kept_orders(read_order_feed(spark, os.path.join(root, "sf0.001")))
    plan = _plan(etl.apply_rules(kept, by_month=True))
    assert plan.index("profit_margin") < plan.index("Exchange rangepartitioning")
    assert "profit_margin" not in plan[plan.index("Exchange rangepartitioning"):]


def test_running_workload_starts_anew_each_day(spark, root):
    plan = _plan(jobs.peak_workload(spark, os.path.join(root, "sf0.001")))
    assert "hashpartitioning(team" in plan and any(
        "Exchange hashpartitioning(team" in line and "_day" in line and "at#" not in line for line in plan.splitlines())


def test_orders_move_once_to_their_customer(spark, root):
    from orderwatch.operators import breaches

    ops = jobs._ops(spark, os.path.join(root, "sf0.001"))
    plan = _plan(breaches._ordered_after(ops.repartition("customer_id"), F.expr("INTERVAL 90 DAYS")))
    assert plan.count("Exchange") == 1
    usual, by_day = ([tuple(r)[:-1] for r in breaches.return_after_breach(ops, busy=busy).collect()] for busy in (100_000, 0))
    assert usual == by_day and usual
