"""Outputs are checked by writing them and reading them back."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest

from orderwatch.plans import jobs
from orderwatch.plans.views import VIEWS


def test_etl_outputs_round_trip(spark, root):
    base = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = jobs.clean_orders_etl(spark, base, out_dir=out)
    n = table.count()
    docs = [json.loads(line) for f in glob.glob(os.path.join(out, "quality_report", "*.json"))
            for line in open(f) if line.strip()]
    assert len(docs) == 1
    assert docs[0]["total_records"] == spark.read.parquet(os.path.join(base, "order_feed.parquet")).count()
    assert set(docs[0]["checks"]) == {"null_fields", "negative_revenue", "duplicate_orders",
                                      "processing_time_outliers", "sla_breach_pct"}
    csv = spark.read.option("header", True).csv(os.path.join(out, "clean_orders_csv"))
    assert csv.count() == n and csv.columns == table.columns
    assert spark.sql("SELECT count(*) FROM risk_monitoring.operations").first()[0] == n


def test_views_answer_sql_and_follow_the_table(spark, root):
    base = os.path.join(root, "sf0.001")
    published = {r["name"]: r["row_count"] for r in jobs.publish_risk_views(spark, base).collect()}
    assert set(published) == {"operations", *VIEWS}
    for name in VIEWS:
        assert spark.sql(f"SELECT * FROM risk_monitoring.{name}").count() == published[name]
    got = spark.sql("SELECT * FROM risk_monitoring.regional_kpi_view").collect()
    want = jobs.regional_kpis(spark, base).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_score_outputs_round_trip(spark, root):
    base = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scores = jobs.score_teams_and_bottlenecks(spark, base, out_dir=out)
    back = spark.read.option("header", True).csv(os.path.join(out, "team_risk_scores"))
    assert back.count() == scores.count()
    report = spark.read.option("header", True).csv(os.path.join(out, "bottleneck_report"))
    assert report.count() == jobs.bottleneck_report(spark, base).count()


def test_missing_input_is_reported(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "nowhere")
    with pytest.raises(FileNotFoundError, match="order_feed"):
        jobs.audit_raw_orders(spark, missing)


def test_rerun_replaces_outputs_when_the_feed_grows(spark, root):
    feed = spark.read.parquet(os.path.join(root, "sf0.001", "order_feed.parquet"))
    base, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    first = feed.orderBy("ingest_seq").limit(1000)
    path = os.path.join(base, "order_feed.parquet")
    first.write.parquet(path)
    before = jobs.clean_orders_etl(spark, base, out_dir=out).count()
    feed.join(first, "ingest_seq", "left_anti").select(*feed.columns).write.mode("append").parquet(path)
    after = jobs.clean_orders_etl(spark, base, out_dir=out).count()
    csv = spark.read.option("header", True).csv(os.path.join(out, "clean_orders_csv"))
    assert before < after == csv.count() == spark.sql("SELECT * FROM risk_monitoring.operations").count()


def test_bad_date_of_a_repeated_delivery_fails_the_run(spark, root):
    from pyspark.sql import functions as F

    feed = spark.read.parquet(os.path.join(root, "sf0.001", "order_feed.parquet")).orderBy("ingest_seq").limit(50)
    again = feed.withColumns({"ingest_seq": F.col("ingest_seq") + 10**9, "date": F.lit("junk")})  # made-up bad date
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed.unionByName(again).write.parquet(os.path.join(base, "order_feed.parquet"))
    with pytest.raises(Exception, match="junk"):
        jobs.clean_orders_etl(spark, base)


def test_corrections_merge_into_the_stored_orders(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.upsert_order_corrections(spark, os.path.join(root, "odd"), out)
    again = jobs.upsert_order_corrections(spark, os.path.join(root, "odd"), out)
    assert first.count() and first.exceptAll(again).count() == again.exceptAll(first).count() == 0


def test_orders_that_the_feed_gains_are_added_to_the_stored_ones(spark, root):
    feed = spark.read.parquet(os.path.join(root, "sf0.001", "order_feed.parquet"))
    base, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.read.parquet(os.path.join(root, "sf0.001", "order_corrections.parquet")).write.parquet(os.path.join(base, "order_corrections.parquet"))
    path = os.path.join(base, "order_feed.parquet")
    first = feed.orderBy("ingest_seq").limit(1000)
    first.write.parquet(path)
    before = jobs.upsert_order_corrections(spark, base, out).count()
    feed.join(first, "ingest_seq", "left_anti").select(*feed.columns).write.mode("append").parquet(path)
    grown, fresh = jobs.upsert_order_corrections(spark, base, out), jobs.upsert_order_corrections(spark, base)
    assert before < grown.count() and grown.exceptAll(fresh).count() == fresh.exceptAll(grown).count() == 0


def test_total_of_nulls_left_matches_the_clean_orders(spark, root):
    base, out = os.path.join(root, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_column = {r["column_name"]: r["nulls"] for r in jobs.remaining_nulls(spark, base, out).collect()}
    clean = jobs.clean_orders_stored(spark, base).toPandas()
    assert by_column == {c: int(clean[c].isna().sum()) for c in by_column}
    total = spark.read.json(os.path.join(out, "null_report")).first()["remaining_nulls"]
    assert total == sum(by_column.values()) > 0


def test_dashboard_datasets_follow_the_chosen_regions_and_months(spark, root):
    base = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    options = jobs.filter_options(spark, base).collect()
    months = [r["value"] for r in options if r["kind"] == "month"][:3]
    region = next(r["value"] for r in options if r["kind"] == "region")
    jobs.dashboard_refresh(spark, base, out_dir=out)
    delays = jobs.dashboard_refresh(spark, base, [region, region], months, out_dir=out)
    assert [r["region"] for r in delays.collect()] == [region]
    trend = spark.read.option("header", True).csv(os.path.join(out, "revenue_trend"))
    assert {r["month"] for r in trend.collect()} <= set(months)
    ranking = spark.read.option("header", True).csv(os.path.join(out, "risk_ranking"))
    assert ranking.count() == jobs.risk_ranking(spark, base).count()
    assert jobs.dashboard_refresh(spark, base, [], months, out_dir=out).count() == 0


def test_workbook_sheets_hold_the_reports(spark, root):
    base = os.path.join(root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = jobs.reconciliation_workbook(spark, base, out_dir=out)
    for sheet, want in {"quality_log": jobs.quality_log(spark, base), "kpi_summary": jobs.regional_status_pivot(spark, base),
                        "insights": found}.items():
        got = spark.read.option("header", True).csv(os.path.join(out, sheet))
        assert got.columns == want.columns and got.count() == want.count()
