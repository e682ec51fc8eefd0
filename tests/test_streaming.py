"""Streams give the same final tables whatever the micro-batch sizes and after a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import compare_rows
from orderwatch.operators.corrections import upsert_order_corrections
from orderwatch.sources.tables import ORDER_CORRECTIONS_SCHEMA, ORDER_FEED_SCHEMA, read_order_corrections, read_order_feed
from orderwatch.streaming.merges import CorrectionStream
from orderwatch.streaming.orders import OrderStream
from orderwatch.streaming.store import run_to_end, stream_table


class Stop(RuntimeError):
    pass


def _split_by(df, col, parts, folder):
    """Write ``df`` as ``parts`` files in ascending ``col`` order (the arrival order)."""
    edges = df.approxQuantile(col, [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for i, hi in enumerate(edges + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(col) <= F.lit(hi))
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))
        lo = hi


def _run_with_stop(stream, out, checkpoint, stop_at):
    def failing(df, bid):
        if bid == stop_at:
            raise Stop("stopped on purpose")
        out.process(df, bid)

    with pytest.raises(Exception):
        run_to_end(stream, failing, checkpoint)
    run_to_end(stream, out.process, checkpoint)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_stream_keeps_no_copy_of_a_micro_batch(spark, root, monkeypatch):
    feed = read_order_feed(spark, os.path.join(root, "sf0.001"))

    def cached(*_):
        raise AssertionError("a micro-batch was cached")

    monkeypatch.setattr(type(feed), "persist", cached)
    out = OrderStream(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    out.process(feed, 0)
    assert out.deduped().count() == feed.where("order_id IS NOT NULL").select("order_id").distinct().count()


def test_order_stream_batches_and_restart(spark, root):
    base = os.path.join(root, "odd")
    feed = read_order_feed(spark, base)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = os.path.join(work, "landing")
    _split_by(feed, "batch_id", 6, src_dir)
    files = sorted(p for p in os.listdir(src_dir))
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    for i, p in enumerate(files):
        part = [f for f in os.listdir(os.path.join(src_dir, p)) if f.endswith(".parquet")][0]
        os.link(os.path.join(src_dir, p, part), os.path.join(flat, f"{i:03d}.parquet"))

    one = OrderStream(spark, os.path.join(work, "one"))
    run_to_end(stream_table(spark, os.path.join(base, "order_feed.parquet"), ORDER_FEED_SCHEMA),
               one.process, os.path.join(work, "one", "_ck"))

    many = OrderStream(spark, os.path.join(work, "many"))
    stream = stream_table(spark, flat, ORDER_FEED_SCHEMA, files_per_batch=1)
    _run_with_stop(stream, many, os.path.join(work, "many", "_ck"), stop_at=3)

    assert len(many.passed.paths()) == 6
    for a, b in [(one.deduped(), many.deduped()), (one.monthly_counts(), many.monthly_counts()),
                 (one.team_breach_rates(), many.team_breach_rates()), (one.late_rows(), many.late_rows()),
                 (one.breach_alarms(), many.breach_alarms())]:
        assert not compare_rows(_rows(a), _rows(b))
    # The stream passes on each order once: its first delivery.
    firsts = feed.where("order_id is not null").groupBy("order_id").agg(F.min("ingest_seq").alias("s"))
    got = many.deduped().select("order_id", F.col("ingest_seq").alias("s"))
    assert got.count() == firsts.count() == got.select("order_id").distinct().count()
    assert got.exceptAll(firsts).count() == 0


def test_correction_stream_matches_batch_merge(spark, root):
    base = os.path.join(root, "odd")
    feed = read_order_feed(spark, base)
    corr = read_order_corrections(spark, base)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src_dir = os.path.join(work, "landing")
    # Arrival in correction_id order, which is not corrected_at order.
    _split_by(corr, "correction_id", 5, src_dir)
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    for i, p in enumerate(sorted(os.listdir(src_dir))):
        part = [f for f in os.listdir(os.path.join(src_dir, p)) if f.endswith(".parquet")][0]
        os.link(os.path.join(src_dir, p, part), os.path.join(flat, f"{i:03d}.parquet"))
    out = CorrectionStream(spark, os.path.join(work, "state"), feed)
    stream = stream_table(spark, flat, ORDER_CORRECTIONS_SCHEMA, files_per_batch=1)
    _run_with_stop(stream, out, os.path.join(work, "_ck"), stop_at=2)
    expected = upsert_order_corrections(feed, corr)
    assert not compare_rows(_rows(out.current()), _rows(expected))
    # Applying every correction again changes nothing.
    from orderwatch.operators.corrections import current_orders, merge_corrections

    again = current_orders(merge_corrections(out.merged(), corr))
    assert not compare_rows(_rows(again), _rows(expected))


def test_landing_folder_reads_each_file_once(spark, root):
    from orderwatch.sources.landed_csv import accepted, parse_lines
    from orderwatch.streaming.merges import LandedFileStream, landing_folder_stream

    base = os.path.join(root, "odd")
    lines = spark.read.parquet(os.path.join(base, "feed_lines.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(r["line"])
    names = sorted(by_file)
    for i, name in enumerate(names):
        with open(os.path.join(landing, f"extract_{i:03d}.csv"), "w") as fh:
            fh.write("\n".join(by_file[name]))
    out = LandedFileStream(spark, os.path.join(work, "out"))
    stream = landing_folder_stream(spark, landing, files_per_batch=1)
    _run_with_stop(stream, out, os.path.join(work, "_ck"), stop_at=1)
    run_to_end(stream, out.process, os.path.join(work, "_ck"))
    got = out.rows()
    want = accepted(parse_lines(lines))
    assert got.count() == want.count()
    cols = [c for c in want.columns if c not in ("file_name", "landed_at")]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_merge_joins_agree(spark, root):
    from orderwatch.operators import corrections

    base = os.path.join(root, "odd")
    feed = read_order_feed(spark, base)
    corr = read_order_corrections(spark, base)
    broadcast = _rows(corrections.upsert_order_corrections(feed, corr))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _rows(corrections.upsert_order_corrections(feed, corr))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not compare_rows(broadcast, shuffled)


def test_lines_of_one_file_in_two_micro_batches(spark, root):
    from orderwatch.sources.landed_csv import accepted, parse_lines
    from orderwatch.sources.tables import FEED_LINES_SCHEMA
    from orderwatch.streaming.merges import run_landed_file_stream

    lines = spark.read.parquet(os.path.join(root, "odd", "feed_lines.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for odd in (0, 1):
        lines.where(f"pmod(line_no, 2) = {odd}").coalesce(1).write.mode("append").parquet(os.path.join(work, "in"))
    stream = stream_table(spark, os.path.join(work, "in"), FEED_LINES_SCHEMA, files_per_batch=1)
    got, want = run_landed_file_stream(stream, os.path.join(work, "out")).rows(), accepted(parse_lines(lines))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_a_load_batch_over_two_micro_batches_is_not_late_against_itself(spark, root):
    feed = read_order_feed(spark, os.path.join(root, "odd"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_by(feed, "ingest_seq", 5, os.path.join(work, "in"))
    one, many = OrderStream(spark, os.path.join(work, "one")), OrderStream(spark, os.path.join(work, "many"))
    one.process(feed, 0)
    parts = sorted(os.listdir(os.path.join(work, "in")))
    for k, part in enumerate(parts):
        many.process(spark.read.schema(ORDER_FEED_SCHEMA).parquet(os.path.join(work, "in", part)), k)
    assert len(parts) == 5 and not compare_rows(_rows(one.late_rows()), _rows(many.late_rows()))
