"""Hand-computed edge cases on small rows built here, including odd ones (NULLs, ties, junk)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwatch.functions.dates import parse_order_date, try_parse_order_date, with_parsed_date
from orderwatch.functions.numeric import pct_half_up
from orderwatch.functions.quantiles import exact_quantile_value, exact_quantiles, rank_select
from orderwatch.operators import anomalies, cleaning, dashboard, features, kpis, risk


def test_flag_and_cap_interpolates_and_keeps_null(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, None)], "k long, revenue double")
    out = cleaning.flag_and_cap(df, "revenue", 0.9).orderBy("k").collect()
    assert [r["revenue_clean"] for r in out][:4] == pytest.approx([1, 2, 3, 3.7])
    assert out[4]["revenue_clean"] is None
    assert [r["revenue_flag"] for r in out] == [0, 0, 0, 1, 0]


def test_lone_spike_gets_zero_gap(spark):
    rows = [(i, "R", 1.0) for i in range(20)] + [(99, "R", 100.0)]
    ops = spark.createDataFrame(rows, "order_id long, region string, revenue_clean double").withColumns(
        {"date": F.lit(None).cast("timestamp_ntz"), "team": F.lit("T"), "status": F.lit("Completed")})
    out = anomalies.revenue_spikes(ops).collect()
    assert len(out) == 1 and out[0]["order_id"] == 99 and out[0]["diff_from_avg"] == 0.0


def test_efficiency_zero_hours_and_repair(spark):
    df = spark.createDataFrame([(1, 10, 4.0), (2, 1, 8.0), (3, 10, 0.0)],
                               "order_id long, units_processed long, processing_time_hrs double")
    eff = features.add_efficiency(df).orderBy("order_id").collect()
    assert [r["efficiency_score"] for r in eff] == [2.5, 0.12, None]
    fixed = dashboard.repair_efficiency(features.add_efficiency(df)).orderBy("order_id").collect()
    assert [r["efficiency_score"] for r in fixed] == [2.5, 0.12, 1.31]


def test_group_median_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, "North", 10.0), (2, "North", 20.0), (3, "North", None), (4, "South", None), (5, None, 7.0)],
        "k long, region string, revenue double",
    )
    out = cleaning.fill_group_median(df).orderBy("k").collect()
    assert [r["revenue"] for r in out] == [10.0, 20.0, 15.0, None, 7.0]


def test_profit_margin_rules(spark):
    df = spark.createDataFrame([(100.0, 60.0), (0.0, 60.0), (100.0, None), (-100.0, 60.0)],
                               "revenue_clean double, cost double")
    assert [r["profit_margin"] for r in features.add_profit(df).collect()] == [40.0, 0.0, 0.0, 160.0]


def test_two_rounding_rules(spark):
    assert spark.range(1).select(pct_half_up(F.lit(1), F.lit(16)).alias("p")).first()["p"] == 6.3
    sel = spark.createDataFrame([(1 if i == 0 else 0, 0, 0.0) for i in range(16)],
                                "is_delayed int, sla_breach int, profit_margin double")
    assert dashboard.kpi_snapshot(sel).first()["delay_rate_pct"] == 6.2


def test_two_drops_in_present_months_warn(spark):
    rows = [("T", m, e) for m, e in [("2023-01", 9.0), ("2023-02", 8.0), ("2023-04", 7.0), ("2023-05", 7.0),
                                     ("2023-06", 6.0)]]
    ops = spark.createDataFrame(rows, "team string, month string, efficiency_score double").withColumns(
        {"is_delayed": F.lit(0), "sla_breach": F.lit(0)})
    out = risk.efficiency_decline(ops).collect()
    assert [r["month"] for r in out if r["trend"] != "stable"] == ["2023-04"]


def test_rank_uses_unrounded_mean_with_gaps(spark):
    rows = [("A", 5.004), ("B", 5.001), ("C", 5.001), ("D", 4.0)]
    ops = spark.createDataFrame([(t, "2023-01", e) for t, e in rows],
                                "team string, month string, efficiency_score double").withColumns(
        {"is_delayed": F.lit(0), "sla_breach": F.lit(0)})
    got = {r["team"]: r["rank_this_month"] for r in kpis.team_efficiency_rank(ops).collect()}
    assert got == {"A": 1, "B": 2, "C": 2, "D": 4}


def test_risk_bands(spark):
    # Team X: 1000 orders, 124 delayed, none breached, low efficiency -> 30.0 Medium.
    # Team Y: all breached, low efficiency -> 60.0 High. Team Z: half delayed, high efficiency -> 20.0 Low.
    rows = [("X", 1 if i < 124 else 0, 0, 1.0) for i in range(1000)]
    rows += [("Y", 0, 1, 1.0) for _ in range(10)]
    rows += [("Z", 1 if i < 500 else 0, 0, 100.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "team string, is_delayed int, sla_breach int, efficiency_score double")
    got = {r["team"]: (r["risk_score"], r["risk_level"]) for r in risk.team_risk_scores(df).collect()}
    assert got == {"X": (30.0, "Medium"), "Y": (60.0, "High"), "Z": (20.0, "Low")}


def test_equal_hours_give_no_bottleneck(spark):
    ops = spark.createDataFrame([(i, "R", "T", 2.0, 5.0) for i in range(10)],
                                "order_id long, region string, team string, processing_time_hrs double, "
                                "revenue_clean double")
    assert risk.bottlenecks(ops).count() == 0


def test_date_forms(spark):
    # The last value is junk made up for the test.
    texts = ["2023-01-02 00:51:00", "02-01-2023 00:51", "2/1/2023", "01/13/2023", "2023-01-02T00:51:00", "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r["d"] for r in df.select(try_parse_order_date("date").alias("d")).collect()]
    assert got[0] == dt.datetime(2023, 1, 2, 0, 51) and got[1] == dt.datetime(2023, 1, 2, 0, 51)
    assert got[2] == dt.datetime(2023, 1, 2) and got[3] == dt.datetime(2023, 1, 13)
    assert got[4] == dt.datetime(2023, 1, 2, 0, 51) and got[5] is None
    with pytest.raises(Exception, match="junk"):
        df.select(parse_order_date("date")).collect()
    with pytest.raises(Exception, match="junk"):
        with_parsed_date(df).collect()


def test_calendar_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 5, 0),)], "date timestamp_ntz")
    r = features.add_calendar(df).first()
    assert (r["month"], r["quarter"], r["week"]) == ("2023-01", "2023Q1", 52)


def _months(spark, n):
    ms = [f"{2023 + (i // 12)}-{(i % 12) + 1:02d}" for i in range(n)]
    return spark.createDataFrame([(m, "R") for m in ms], "month string, region string")


def test_default_months_slice_and_clamp(spark):
    got = [r["month"] for r in dashboard.default_months(_months(spark, 66)).collect()]
    assert got[0] == "2025-05" and got[-1] == "2026-05" and len(got) == 13
    # Seven months present: the latest is dropped and the other six are all selected.
    got = [r["month"] for r in dashboard.default_months(_months(spark, 7)).collect()]
    assert got == ["2023-01", "2023-02", "2023-03", "2023-04", "2023-05", "2023-06"]


def test_empty_selection_snapshot(spark):
    sel = spark.createDataFrame([], "is_delayed int, sla_breach int, profit_margin double")
    r = dashboard.kpi_snapshot(sel).first()
    assert (r["total_orders"], r["avg_profit_margin"], r["delay_rate_pct"], r["sla_breaches"]) == (0, None, None, 0)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "efficiency_score double")
    counts = {r["bin"]: r["order_count"] for r in dashboard.histogram(df).collect()}
    assert len(counts) == 40 and sum(counts.values()) == 3
    assert counts[1] == counts[21] == counts[40] == 1
    const = spark.createDataFrame([(3.0,), (3.0,)], "efficiency_score double")
    h = dashboard.histogram(const).collect()
    assert sum(r["order_count"] for r in h) == 2 and h[0]["bin_start"] == 2.5 and h[-1]["bin_end"] == 3.5


def test_exact_quantiles_match_percentile(spark):
    # Heavy ties, NULLs and a group too small for its own sketch bracket.
    rows = [(g, float(v) if v is not None else None) for g in ["a", "b"] for v in
            ([None, 1, 1, 1, 2, 3, 50] + list(range(500)))]
    rows += [("c", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q0"], r["q1"]) for r in exact_quantiles(df, "v", [0.5, 0.99], ["g"]).collect()}
    want = {r["g"]: tuple(r["p"]) for r in df.groupBy("g").agg(F.percentile("v", [0.5, 0.99]).alias("p")).collect()}
    for g in want:
        assert got[g] == pytest.approx(want[g])
    assert exact_quantile_value(df, "v", 0.9) == pytest.approx(df.agg(F.percentile("v", 0.9)).first()[0])
    # A short list forces the search to narrow several times, past values repeated very often.
    narrowed = {r["g"]: (r["q0"], r["q1"]) for r in exact_quantiles(df, "v", [0.5, 0.99], ["g"], list_limit=3).collect()}
    assert narrowed == got
    tied = spark.range(20000).select(F.when(F.col("id") % 3 > 0, F.lit(5.0)).otherwise(F.sqrt("id")).alias("v"))
    qs = [0.0, 0.1, 0.33, 0.5, 0.9, 1.0]
    found = exact_quantiles(tied, "v", qs, list_limit=10).first()
    assert list(found)[1:] == pytest.approx(tied.agg(F.percentile("v", qs)).first()[0])
    vals = sorted(r["v"] for r in df.where("v is not null").collect())
    assert rank_select(df, "v", [0, 10, len(vals) - 1]) == [vals[0], vals[10], vals[-1]]


def test_generated_orders_repeat_and_follow_shares(spark):
    from orderwatch.operators.generate import generate_orders

    a = generate_orders(spark, 20000, seed=3, partitions=2)
    b = generate_orders(spark, 20000, seed=3, partitions=7)
    assert a.exceptAll(b).count() == 0
    st = a.agg(F.avg("revenue").alias("r"), F.avg("processing_time_hrs").alias("h"),
               F.avg((F.col("status") == "Completed").cast("int")).alias("c"), F.min("units_processed").alias("u")).first()
    assert abs(st["r"] - 3200) < 40 and abs(st["h"] - 4) < 0.2 and abs(st["c"] - 0.6) < 0.02 and st["u"] >= 5


def test_numbering_spreads_a_hot_key(spark):
    from pyspark.sql import Window

    from orderwatch.operators.corrections import number_within_key

    # Order 1 holds most rows; orders 2 and 3 are ordinary; two rows of order 1 tie on time.
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i // 2), i) for i in range(3000)]
    rows += [(2, dt.datetime(2023, 1, 1), 4000), (2, dt.datetime(2023, 2, 1), 4001), (3, dt.datetime(2023, 3, 1), 4002)]
    df = spark.createDataFrame(rows, "order_id long, at timestamp, id long")
    got = number_within_key(df, "order_id", ["at", "id"], "at", partitions=6)
    assert got.where(F.col("order_id") == 1).select("_p").distinct().count() > 1
    w = Window.partitionBy("order_id").orderBy("at", "id")
    want = df.select("order_id", "id", F.row_number().over(w).cast("long").alias("_rn"), F.lead("at").over(w).alias("_next"))
    g = got.select("order_id", "id", "_rn", "_next")
    assert g.count() == want.count() and g.exceptAll(want).count() == 0


def test_kth_smallest_long_is_exact(spark):
    from orderwatch.functions.quantiles import kth_smallest_long

    vals = [-(2**63), -5, -5, 0, 7, 2**40, 2**40 + 1, 2**62, 2**63 - 1, None]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    ordered = sorted(v for v in vals if v is not None)
    for k in range(1, len(ordered) + 1):
        value, below = kth_smallest_long(df, "v", k)
        assert value == ordered[k - 1] and below == ordered.index(value)


def test_outlier_trimming_agrees_with_brute_force(spark, root):
    import os

    from orderwatch.plans.etl import clean_orders_stored

    ops = clean_orders_stored(spark, os.path.join(root, "sf0.001"))
    fast = [tuple(r) for r in anomalies.iterative_outlier_trimming(ops).collect()]
    assert fast
    # Brute force over the rows themselves.
    alive = {r["order_id"]: r["processing_time_hrs"] for r in ops.select("order_id", "processing_time_hrs").collect()
             if r["processing_time_hrs"] is not None}
    removed, rnd = {}, 0
    while alive:
        vals = list(alive.values())
        m = sum(vals) / len(vals)
        t = m + 3 * (sum((v - m) ** 2 for v in vals) / len(vals)) ** 0.5
        out = [o for o, v in alive.items() if v > t]
        if not out:
            break
        rnd += 1
        for o in out:
            removed[o] = rnd
            del alive[o]
    assert {r[0]: r[2] for r in fast} == removed
