"""The ETL: raw order feed to the clean ``operations`` table.

Order of steps: parse dates, scrub NaN and infinity, keep the first delivery of
each order, fill revenue with its region's median, fill hours with the table
median, label missing teams, flag and cap revenue at p99, then derive profit,
calendar keys, the delay flag and efficiency.

Each fill and the cap need a statistic of the rows before them. The kept rows
are therefore written once to the shared work folder, so that every statistic
reads a pruned Parquet column instead of repeating the de-duplication shuffle.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.operators.cleaning import (
    drop_repeats,
    fill_constant,
    fill_medians,
    flag_and_cap,
    null_counts,
    null_non_finite,
    parse_timestamps,
)
from orderwatch.operators.features import add_calendar, add_delay_flag, add_efficiency, add_profit
from orderwatch.session import input_key, materialize, new_path, session_key
from orderwatch.sources.tables import read_order_feed, table_path

# Columns of the clean orders table, in order.
CLEAN_COLUMNS = [
    "ingest_seq", "order_id", "date", "region", "team", "category", "revenue", "cost",
    "processing_time_hrs", "units_processed", "customer_id", "status", "sla_breach",
    "revenue_flag", "revenue_clean", "profit", "profit_margin", "month", "quarter", "week",
    "is_delayed", "efficiency_score",
]

RAW_VALUE_COLUMNS = [
    "ingest_seq", "order_id", "date", "region", "team", "category", "revenue", "cost",
    "processing_time_hrs", "units_processed", "customer_id", "status", "sla_breach",
]

# Rows that one task sorts and writes when orders are stored by month.
ROWS_PER_TASK = 500_000

Stage = Callable[[DataFrame, str], DataFrame]


def kept_orders(raw: DataFrame) -> DataFrame:
    """First delivery of each order, dates parsed and NaN or infinity scrubbed (lazy).

    Dates are parsed before repeats are dropped, so a date that fits no accepted
    form fails the run wherever it was delivered.
    """
    parsed = raw.select(*RAW_VALUE_COLUMNS).transform(parse_timestamps)
    kept = drop_repeats(parsed, "order_id", "ingest_seq")
    return null_non_finite(kept, ["revenue", "cost", "processing_time_hrs"])


def apply_rules(kept: DataFrame, by_month: bool = False, over: Column | None = None) -> DataFrame:
    """Fill, flag, cap and derive over orders that are already one row each.

    Medians and the cap are taken over the given orders, or those where ``over`` holds. Other columns pass through. With
    ``by_month`` rows of a month lie together, moved before the derived columns widen them.
    """
    filled = fill_medians(kept, "revenue", "region", "processing_time_hrs", over)
    filled = fill_constant(filled, "team", "Unassigned")
    flagged = flag_and_cap(filled, "revenue", 0.99, over=over)
    if by_month:
        # Large months are split by order id, so every task has as few rows to sort as it writes.
        tasks = kept.count() // ROWS_PER_TASK + 1
        flagged = flagged.repartitionByRange(tasks, F.date_format("date", "yyyy-MM"), "order_id")
    return (
        flagged.transform(add_profit)
        .transform(add_calendar)
        .transform(add_delay_flag)
        .transform(add_efficiency)
    )


def clean_orders(raw: DataFrame, stage: Stage | None = None, by_month: bool = False) -> DataFrame:
    """The whole transform from raw order rows to clean orders.

    ``stage(df, name)`` may write an intermediate result and return a reader of
    it; :func:`clean_orders_stored` passes :func:`orderwatch.session.materialize`.
    Without it the result is one lazy plan. ``by_month`` is that of :func:`apply_rules`.
    """
    kept = kept_orders(raw)
    if stage is not None:
        kept = stage(kept, "kept_orders")
    return apply_rules(kept, by_month).select(*CLEAN_COLUMNS)


_cache: dict[tuple, tuple[DataFrame, DataFrame, str]] = {}
_lock = threading.Lock()


def _stored(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, str]:
    key = (session_key(spark), input_key(spark, table_path(base_dir, "order_feed")))
    with _lock:
        hit = _cache.get(key)
        if hit is not None:
            return hit
        raw = read_order_feed(spark, base_dir)
        kept: list[DataFrame] = []

        def stage(df: DataFrame, name: str) -> DataFrame:
            out = materialize(df, name)
            kept.append(out)
            return out

        path = new_path(spark, "clean_orders")
        # Stored by month: month-filtered reports skip whole folders.
        clean = materialize(clean_orders(raw, stage=stage, by_month=True), "clean_orders", path,
                            partition_by=["month"])
        _cache[key] = (kept[0], clean, path)
        return _cache[key]


def clean_orders_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean orders of ``base_dir``'s order feed, stored, and built again once its files change.

    The result is a Parquet table in the shared work folder, so every report
    reads pruned columns of it rather than rerunning the ETL.
    """
    return _stored(spark, base_dir)[1]


def clean_orders_location(spark: SparkSession, base_dir: str) -> str:
    """Folder of the stored clean orders table of ``base_dir``."""
    return _stored(spark, base_dir)[2]


def nulls_left(spark: SparkSession, base_dir: str) -> int:
    """Delivered values still missing in the stored clean orders."""
    # Not observed while the table is written: a session that has observed anything can no longer
    # send fitted models to executors.
    return sum(clean_orders_stored(spark, base_dir).agg(*null_counts()).first())


def kept_orders_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored first deliveries of each order, before imputation."""
    return _stored(spark, base_dir)[0]


def forget_stored(spark: SparkSession | None = None) -> None:
    """Drop remembered clean tables (all, or those of one session)."""
    with _lock:
        for k in list(_cache):
            if spark is None or k[0] == session_key(spark):
                del _cache[k]
