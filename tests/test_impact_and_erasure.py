"""Refresh impact and customer erasure against plain Python over the same rows."""

from __future__ import annotations

import csv
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import duckdb_conn
from orderwatch.plans import erasure, impact, jobs
from orderwatch.plans.etl import RAW_VALUE_COLUMNS
from orderwatch.plans.reference import reference_sql
from orderwatch.sources.tables import read_table


def _clean_rows(base: str, condition: str) -> dict:
    con = duckdb_conn(base)
    con.sql(f"CREATE OR REPLACE VIEW order_feed AS SELECT * FROM read_parquet('{base}/order_feed.parquet') WHERE {condition}")
    rel = con.sql(reference_sql("clean_orders_etl"))
    return {d["order_id"]: d for r in rel.fetchall() if (d := dict(zip(rel.columns, r)))["order_id"] is not None}


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def test_an_order_delivered_once_gives_both_versions_from_one_row(spark):
    # Made-up deliveries: order 1 comes once, 2 again in the new batch, 3 only there, 4 there with an earlier place.
    raw = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (5, 2, 2), (6, 3, 2), (4, 4, 1), (3, 4, 2)],
                                "ingest_seq long, order_id long, batch_id long").withColumn("date", F.lit("2024-01-02 03:04:05"))
    for c in [c for c in RAW_VALUE_COLUMNS if c not in raw.columns]:
        raw = raw.withColumn(c, F.lit(None).cast("double"))
    found = impact.first_deliveries(raw, F.col("batch_id") < 2).select("order_id", "ingest_seq", "in_before", "in_after")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, True, True), (2, 2, True, True), (3, 6, False, True), (4, 3, False, True), (4, 4, True, False)]


def _data_lines(content: str) -> list[str]:
    return [line for line in re.split(r"\r?\n", content)[1:] if line]


def _customer(line: str) -> str | None:
    fields = next(csv.reader([line]))
    return fields[9] if len(fields) > 9 else None


def test_erasure_leaves_nothing_of_a_customer_and_all_else(spark, root, tmp_path):
    base = os.path.join(root, "sf0.001")
    out = str(tmp_path / "kept")
    files = read_table(spark, base, "landed_files").toPandas()
    in_files = [_customer(line) for c in files["content"] for line in _data_lines(c)]
    other = int(next(c for c in in_files if c and c.isdigit() and c != "77777"))
    listed = [77777, other]
    report = {r["table_name"]: (r["entries"], r["erased"]) for r in jobs.erase_customers(spark, base, listed, out).collect()}

    feed, corrections = (read_table(spark, base, t).toPandas() for t in erasure.ORDER_TABLES)
    theirs = set(feed[feed.customer_id.isin(listed)].order_id.dropna()) | set(
        corrections[corrections.customer_id.isin(listed)].order_id.dropna())
    for name, rows in {"order_feed": feed, "order_corrections": corrections}.items():
        gone = rows.order_id.isin(theirs) | (rows.order_id.isna() & rows.customer_id.isin(listed))
        assert report[name] == (len(rows), gone.sum())
        key = rows.columns[0]
        assert sorted(read_table(spark, out, name).toPandas()[key]) == sorted(rows[~gone][key])

    names = {str(c) for c in listed}
    assert report["landed_files"] == (len(in_files), sum(c in names for c in in_files))
    assert report["landed_files"][1] > 0
    kept = read_table(spark, out, "landed_files").toPandas().set_index("landing_id")["content"]
    for landing, content in zip(files["landing_id"], files["content"]):
        pieces = re.findall(r"[^\n]*\n|[^\n]+\Z", content)
        want = "".join(p for i, p in enumerate(pieces) if i == 0 or not p.strip("\r\n") or _customer(p.strip("\r\n")) not in names)
        assert kept[landing] == want

    lines = read_table(spark, base, "feed_lines").toPandas()
    data = (lines.line_no > 1) & (lines.line != "")
    gone = data & lines.line.map(lambda x: bool(x) and _customer(x) in names)
    assert report["feed_lines"] == (data.sum(), gone.sum())

    again = jobs.erase_customers(spark, out, listed, str(tmp_path / "again")).collect()
    assert {r["erased"] for r in again} == {0}


def test_erasure_of_odd_lines(spark):
    header = "order_id,date,region,team,category,revenue,cost,processing_time_hrs,units_processed,customer_id,status,sla_breach"
    # Made-up lines: a quoted comma, too few fields, a customer in another field, and a rejected line.
    lines = ['1,d,"No, rth",T,C,1,1,1,1,7,S,0', "7,7,7", "7,d,N,T,C,1,1,1,7,8,S,0", "x,y,N,T,C,1,1,1,1,7,S,0,extra"]
    content = "\r\n".join([header, lines[0], "", *lines[1:]])
    df = spark.createDataFrame([(1, content), (2, header), (3, f"{header}\n{lines[0]}"), (4, "")], "landing_id long, content string")
    got = {r["landing_id"]: r["content"] for r in erasure.without_content(df, [7]).collect()}
    assert got == {1: "\r\n".join([header, "", lines[1], lines[2], ""]), 2: header, 3: header + "\n", 4: ""}
    assert erasure.entries(df).first()["n"] == 5


def test_largest_customer_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(5,), (5,), (3,), (3,), (None,), (None,), (None,)], "customer_id long")
    assert erasure.largest_customer(df) == [3]
    assert erasure.largest_customer(df.where(F.lit(False))) == []
