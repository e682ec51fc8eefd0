"""Queries without reference SQL, checked against brute force, exact counts, round trips or accuracy bounds."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re
import tempfile

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderwatch.operators import models, sketches
from orderwatch.operators.synth import inject_faults
from orderwatch.plans.etl import clean_orders_stored
from orderwatch.plans.incremental import incremental_load
from orderwatch.sources.landed_csv import landed_file_summary, parse_lines
from orderwatch.sources.tables import read_feed_lines, read_order_feed


def _brute_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2}):(\d{2})", text)
    try:
        if m:
            return dt.datetime(*map(int, m.groups()))
        m = re.fullmatch(r"(\d{1,2})[-/](\d{1,2})[-/](\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", text)
        if not m:
            return None
        a, b, y = int(m[1]), int(m[2]), int(m[3])
        h, mi, s = int(m[4] or 0), int(m[5] or 0), int(m[6] or 0)
        try:
            return dt.datetime(y, b, a, h, mi, s)
        except ValueError:
            return dt.datetime(y, a, b, h, mi, s)
    except ValueError:
        return None


def _brute_line(line):
    fields = next(csv.reader([line]))
    if len(fields) != 12:
        return None
    vals = [None if f in ("", "NA", "NaN", "null") else f for f in fields]
    out = []
    for i, v in enumerate(vals):
        if v is None:
            out.append(None)
        elif i in (0, 8, 9, 11):
            if not re.fullmatch(r"[+-]?\d+", v):
                return None
            out.append(int(v))
        elif i in (5, 6, 7):
            if v in ("inf", "Inf"):
                out.append(math.inf)
            elif v == "-inf":
                out.append(-math.inf)
            elif re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", v):
                out.append(float(v))
            else:
                return None
        elif i == 1:
            d = _brute_date(v)
            if d is None:
                return None
            out.append(d)
        else:
            out.append(v)
    if out[1] is None:
        return None
    return out


def test_landed_lines_match_brute_force(spark, root):
    for scale in ["odd", "sf0.01"]:
        lines = read_feed_lines(spark, os.path.join(root, scale))
        got = {(r["file_name"], r["line_no"]): r for r in parse_lines(lines).collect()}
        want = {}
        for r in lines.collect():
            if r["line_no"] == 1 or r["line"] == "":
                continue
            want[(r["file_name"], r["line_no"])] = _brute_line(r["line"])
        assert set(got) == set(want)
        for k, w in want.items():
            g = got[k]
            if w is None:
                assert g["reason"] is not None, (k, g)
            else:
                assert g["reason"] is None, (k, g["reason"])
                assert [g[c] for c in ["order_id", "date", "region", "team", "category", "revenue", "cost",
                                       "processing_time_hrs", "units_processed", "customer_id", "status",
                                       "sla_breach"]] == w
        summary = landed_file_summary(lines).collect()
        assert sum(r["accepted"] for r in summary) == sum(1 for w in want.values() if w is not None)
        assert all(r["accepted"] + r["rejected"] == r["data_lines"] for r in summary)


def test_inject_faults_exact_and_repeatable(spark, root):
    feed = read_order_feed(spark, os.path.join(root, "sf0.001"))
    n = feed.count()
    out = inject_faults(feed, seed=7, spikes=800, fraction=0.03)
    j = out.alias("o").join(feed.alias("r"), "ingest_seq")
    rev_spiked = j.where(F.col("o.revenue").isNotNull() & F.col("r.revenue").isNotNull()
                         & ~F.isnan("r.revenue") & (F.col("o.revenue") != F.col("r.revenue"))).count()
    assert rev_spiked <= 400
    again = inject_faults(feed.repartition(5), seed=7, spikes=800, fraction=0.03)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0
    # Exactly floor(fraction * n) rows are chosen for each null: choose on a table with no nulls.
    full = feed.fillna({"team": "T"}).withColumn("revenue", F.lit(1.0)).withColumn("processing_time_hrs", F.lit(1.0))
    o2 = inject_faults(full, seed=7, spikes=800, fraction=0.03)
    counts = o2.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ["team", "revenue", "processing_time_hrs"]]).first()
    assert counts["team"] == counts["revenue"] == counts["processing_time_hrs"] == int(0.03 * n)
    spiked = o2.agg(F.count_if(F.col("revenue") == 4.5).alias("r"), F.count_if(F.col("processing_time_hrs") == 8.0).alias("h")).first()
    nulled_spikes_r = 400 - spiked["r"]
    assert 0 <= nulled_spikes_r <= int(0.03 * n) and spiked["h"] <= 400


def test_incremental_load_survives_stops(spark, root, monkeypatch):
    from orderwatch.plans import incremental

    feed = read_order_feed(spark, os.path.join(root, "odd"))
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "raw")

    def stop(*_):
        raise RuntimeError("stopped on purpose")

    publish = incremental._publish
    batches = sorted(r["batch_id"] for r in feed.select("batch_id").distinct().collect())
    for share, stopped in [(0.1, False), (0.1, False), (0.4, True), (0.6, False), (0.8, True)]:
        last_batch = batches[int(share * len(batches))]
        # A stop after the rows are written and before they are published leaves no trace.
        monkeypatch.setattr(incremental, "_publish", stop if stopped else publish)
        arrived = feed.where(F.col("batch_id") <= last_batch)
        try:
            loaded = incremental_load(arrived, table)
            assert not stopped and loaded.count() == arrived.count()
        except RuntimeError:
            assert stopped
    monkeypatch.setattr(incremental, "_publish", publish)
    out = incremental_load(feed, table)
    assert out.count() == feed.count()
    assert out.exceptAll(feed).count() == 0 and feed.exceptAll(out).count() == 0


def test_version_history_adds_only_what_is_new(spark, root):
    from orderwatch.operators.corrections import order_version_history
    from orderwatch.plans.history import store_version_history
    from orderwatch.sources.tables import read_order_corrections
    from orderwatch.streaming.store import BatchStore

    base = os.path.join(root, "odd")
    feed, corrections = read_order_feed(spark, base), read_order_corrections(spark, base)
    where = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "versions")
    # Corrections arrive by id, not by time, so some earlier versions are numbered anew.
    store_version_history(feed.where("ingest_seq < 20000"), corrections.where("correction_id % 3 = 0"), where)
    store_version_history(feed, corrections, where)
    out = store_version_history(feed, corrections, where)
    assert len(BatchStore(spark, where).paths()) == 2
    want = order_version_history(feed, corrections).select(*out.columns)
    assert out.count() == want.count() and out.exceptAll(want).count() == 0
    second = spark.read.parquet(BatchStore(spark, where).latest())
    assert second.count() < want.count()


def test_sketch_bounds(spark, root):
    ops = clean_orders_stored(spark, os.path.join(root, "sf0.01"))
    # Quantiles: each value's rank lies within 0.005 n + 1 of q n.
    for r in sketches.approx_revenue_percentiles(ops).collect():
        vals = sorted(x["revenue_clean"] for x in ops.where(F.col("region") == r["region"])
                      .where("revenue_clean is not null").select("revenue_clean").collect())
        n = len(vals)
        assert n == r["n"]
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.005 * n + 1
    exact = {r["month"]: r["c"] for r in ops.groupBy("month").agg(F.countDistinct("customer_id").alias("c")).collect()}
    for r in sketches.approx_distinct_customers(ops).collect():
        assert abs(r["distinct_customers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
    n = ops.count()
    heavy = {r["customer_id"]: r["orders"] for r in sketches.heavy_customers(ops).collect()}
    counts = {r["customer_id"]: r["count"] for r in ops.groupBy("customer_id").count().collect()}
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in heavy and abs(heavy[c] - k) <= 0.001 * n
        if k < 0.009 * n:
            assert c not in heavy
    sample = sketches.stratified_sample(ops, 0.01, 42)
    per = {r["region"]: r["count"] for r in sample.groupBy("region").count().collect()}
    for r in ops.groupBy("region").count().collect():
        k = per.get(r["region"], 0)
        assert abs(k - 0.01 * r["count"]) <= 4 * math.sqrt(0.0099 * r["count"]) + 1
    again = sketches.stratified_sample(ops.repartition(3), 0.01, 42)
    assert sample.exceptAll(again).count() == 0


def test_models_meet_quality(spark, root):
    ops = clean_orders_stored(spark, os.path.join(root, "sf0.01"))
    scored = models.breach_risk_model(ops).join(ops.select("order_id", "sla_breach"), "order_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="breach_probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("sla_breach").cast("double")))
    m = scored.agg(F.avg("breach_probability").alias("p"), F.avg("sla_breach").alias("b")).first()
    assert auc >= 0.60 and abs(m["p"] - m["b"]) <= 0.02
    fc = models.delay_forecast(ops).collect()
    assert fc and all(r["forecast_pct"] is not None for r in fc)
