"""Deliberate, repeatable corruption of an orders table, to exercise the checks downstream.

Rows are chosen by a 64-bit hash of (seed, purpose, ``ingest_seq``): the same
seed picks the same rows however the table is split. Picking exactly ``k``
rows means keeping the ``k`` smallest hashes; the cut is found by an exact radix
select over the hash's 16-bit digits (ties on the hash are broken by
``ingest_seq``), so nothing is sorted globally and no row list passes through
the Spark driver.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.quantiles import kth_smallest_long, kth_smallest_longs

OUTPUT_COLUMNS = ["ingest_seq", "order_id", "date", "region", "team", "revenue",
                  "processing_time_hrs", "status", "sla_breach"]


def row_hash(seed: int, purpose: str, key: str = "ingest_seq") -> Column:
    """A repeatable 64-bit hash of (seed, purpose, key)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), F.col(key))


def first_k(df: DataFrame, h: Column, k: int, n: int, key: str = "ingest_seq") -> Column:
    """Condition true for exactly the ``k`` rows with the smallest (hash, key)."""
    return first_k_many(df, [(h, k)], n, key)[0]


def first_k_many(df: DataFrame, picks: list[tuple[Column, int]], n: int, key: str = "ingest_seq") -> list[Column]:
    """For each (hash, k): a condition true for exactly the ``k`` rows with the smallest (hash, key).

    All cuts are found together: one radix select shares its four passes between
    the hashes, and one aggregate counts the rows tied on each cut hash.
    """
    out: list[Column | None] = [None] * len(picks)
    todo = []
    for i, (h, k) in enumerate(picks):
        if k <= 0:
            out[i] = F.lit(False)
        elif k >= n:
            out[i] = F.lit(True)
        else:
            todo.append(i)
    if not todo:
        return out
    tagged = df.select(F.col(key).alias("_key"), *[picks[i][0].alias(f"_h{i}") for i in todo])
    cuts = dict(zip(todo, kth_smallest_longs(tagged, [(f"_h{i}", picks[i][1]) for i in todo])))
    tie_counts = tagged.agg(*[F.count_if(F.col(f"_h{i}") == F.lit(cuts[i][0])).alias(f"t{i}") for i in todo]).first()
    for i in todo:
        h, k = picks[i]
        cut, below = cuts[i]
        need = k - below
        if tie_counts[f"t{i}"] == need:
            out[i] = h <= F.lit(cut)
        else:
            # Rows sharing the cut hash are ordered by key; take as many as still needed.
            ties = tagged.where(F.col(f"_h{i}") == F.lit(cut))
            key_cut, _ = kth_smallest_long(ties, "_key", need)
            out[i] = (h < F.lit(cut)) | ((h == F.lit(cut)) & (F.col(key) <= F.lit(key_cut)))
    return out


def inject_faults(orders: DataFrame, seed: int = 42, spikes: int = 800, fraction: float = 0.03,
                  revenue_factor: float = 4.5, hours_factor: float = 8.0) -> DataFrame:
    """Spike revenue on ``spikes / 2`` rows and hours on ``spikes / 2`` others, then null
    ``floor(fraction * rows)`` rows each of revenue, hours and team, independently."""
    n = orders.count()
    half = spikes // 2
    hs = row_hash(seed, "spike")
    k = int(Decimal(str(fraction)) * n)
    rev_spike, any_spike, null_rev, null_hrs, null_team = first_k_many(orders, [
        (hs, min(half, n)),
        (hs, min(2 * half, n)),
        (row_hash(seed, "null_revenue"), k),
        (row_hash(seed, "null_hours"), k),
        (row_hash(seed, "null_team"), k),
    ], n)
    hrs_spike = any_spike & ~rev_spike
    revenue = F.when(rev_spike, F.col("revenue") * F.lit(revenue_factor)).otherwise(F.col("revenue"))
    hours = F.when(hrs_spike, F.col("processing_time_hrs") * F.lit(hours_factor)).otherwise(
        F.col("processing_time_hrs"))
    return orders.select(
        "ingest_seq", "order_id", "date", "region",
        F.when(null_team, F.lit(None)).otherwise(F.col("team")).alias("team"),
        F.when(null_rev, F.lit(None)).otherwise(revenue).alias("revenue"),
        F.when(null_hrs, F.lit(None)).otherwise(hours).alias("processing_time_hrs"),
        "status", "sla_breach",
    )


def inject_spikes(orders: DataFrame, seed: int = 42, spikes: int = 800, revenue_factor: float = 4.5,
                  hours_factor: float = 8.0) -> DataFrame:
    """Multiply revenue on ``spikes / 2`` rows and hours on ``spikes / 2`` other rows (not re-rounded)."""
    n = orders.count()
    half = spikes // 2
    hs = row_hash(seed, "spike")
    rev, anyk = first_k_many(orders, [(hs, min(half, n)), (hs, min(2 * half, n))], n)
    return orders.withColumns({
        "revenue": F.when(rev, F.col("revenue") * F.lit(revenue_factor)).otherwise(F.col("revenue")),
        "processing_time_hrs": F.when(anyk & ~rev, F.col("processing_time_hrs") * F.lit(hours_factor))
        .otherwise(F.col("processing_time_hrs")),
    })


def inject_nulls(orders: DataFrame, cols: tuple[str, ...] = ("revenue", "processing_time_hrs", "team"),
                 seed: int = 42, fraction: float = 0.03) -> DataFrame:
    """Set ``floor(fraction * rows)`` rows to NULL in each of ``cols``, chosen independently."""
    n = orders.count()
    k = int(Decimal(str(fraction)) * n)
    names = {"revenue": "null_revenue", "processing_time_hrs": "null_hours", "team": "null_team"}
    conds = first_k_many(orders, [(row_hash(seed, names.get(c, f"null_{c}")), k) for c in cols], n)
    return orders.withColumns({c: F.when(cond, F.lit(None)).otherwise(F.col(c)) for c, cond in zip(cols, conds)})
