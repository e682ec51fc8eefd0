"""Order corrections: latest version per order, and the full version history.

A correction either replaces all value columns of an order (``update``) or
removes it (``delete``). The winner for an order is the correction with the
greatest ``corrected_at``, ties going to the greatest ``correction_id``;
redelivered copies of one ``correction_id`` count once.

The merged state keeps a tombstone for each deleted order and the version key
of every row, so applying corrections again, in any order or in any split into
batches, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import with_parsed_date
from orderwatch.functions.numeric import count_where
from orderwatch.operators.cleaning import dedupe_first
from orderwatch.session import materialize

VALUE_COLUMNS = [
    "date", "region", "team", "category", "revenue", "cost", "processing_time_hrs",
    "units_processed", "customer_id", "status", "sla_breach",
]
STATE_COLUMNS = ["order_id", *VALUE_COLUMNS, "version_at", "version_id", "source", "deleted"]
OUTPUT_COLUMNS = ["order_id", *VALUE_COLUMNS, "version_at", "source"]


def initial_state(feed: DataFrame) -> DataFrame:
    """Merge state from the order feed: each non-null order's first delivery."""
    first = dedupe_first(feed.where(F.col("order_id").isNotNull()), "order_id", "ingest_seq")
    return first.select(
        "order_id", *VALUE_COLUMNS,
        F.lit(None).cast("timestamp").alias("version_at"),
        F.lit(None).cast("long").alias("version_id"),
        F.lit("feed").alias("source"),
        F.lit(False).alias("deleted"),
    )


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Per order, the correction that wins: latest ``corrected_at``, then greatest id.

    Copies of one ``correction_id`` are identical, so de-duplicating them is a
    map-side combined aggregate; the winner per order is a row-number window,
    which Spark plans with a partial group limit before the shuffle, so an order
    with very many corrections leaves each map task as one row.
    """
    w = Window.partitionBy("order_id").orderBy(F.desc("corrected_at"), F.desc("correction_id"))
    ranked = corrections.dropDuplicates(["correction_id"]).withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def merge_corrections(state: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply a batch of corrections to a merge state; returns the new state.

    A correction replaces the state's row only when its version key
    (``corrected_at``, ``correction_id``) is greater than the row's. The batch's
    winners are stored first, so Spark knows their size: it broadcasts them to the
    state where they are small and shuffles both sides otherwise.
    """
    win = materialize(winning_corrections(corrections).select(
        "order_id",
        *[F.col(c).alias(f"_c_{c}") for c in VALUE_COLUMNS],
        F.col("corrected_at").alias("_c_at"),
        F.col("correction_id").alias("_c_id"),
        (F.col("change_kind") == "delete").alias("_c_del"),
    ), "winning_corrections")
    present = state.join(win, "order_id", "left")
    known = state.select("order_id").join(win.select("order_id"), "order_id", "left_semi")
    new = win.join(known, "order_id", "left_anti")
    absent = new.select(
        "order_id",
        *[F.lit(None).cast(state.schema[c].dataType).alias(c) for c in VALUE_COLUMNS],
        F.lit(None).cast("timestamp").alias("version_at"),
        F.lit(None).cast("long").alias("version_id"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("boolean").alias("deleted"),
        *[c for c in new.columns if c.startswith("_c_")],
    )
    joined = present.unionByName(absent)
    newer = F.col("_c_at").isNotNull() & (
        F.col("version_at").isNull()
        | (F.col("_c_at") > F.col("version_at"))
        | ((F.col("_c_at") == F.col("version_at")) & (F.col("_c_id") > F.col("version_id")))
    )
    take = F.col("source").isNull() | newer
    return joined.select(
        "order_id",
        *[F.when(take, F.when(F.col("_c_del"), F.lit(None)).otherwise(F.col(f"_c_{c}"))).otherwise(F.col(c))
          .cast(state.schema[c].dataType).alias(c) for c in VALUE_COLUMNS],
        F.when(take, F.col("_c_at")).otherwise(F.col("version_at")).alias("version_at"),
        F.when(take, F.col("_c_id")).otherwise(F.col("version_id")).alias("version_id"),
        F.when(take, F.lit("correction")).otherwise(F.col("source")).alias("source"),
        F.when(take, F.col("_c_del")).otherwise(F.col("deleted")).alias("deleted"),
    )


def current_orders(state: DataFrame) -> DataFrame:
    """The orders that exist in a merge state, in the published columns."""
    return state.where(~F.col("deleted")).select(*OUTPUT_COLUMNS)


def upsert_order_corrections(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each order's latest version after all corrections (deleted orders absent)."""
    return current_orders(merge_corrections(initial_state(feed), corrections))


HISTORY_COLUMNS = ["order_id", "version", "change_kind", "valid_from", "valid_to", "is_current",
                   "status", "revenue", "processing_time_hrs", "sla_breach"]


def order_version_history(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every version of every order with its validity interval, and the correction that made it.

    Version 0 is the first delivery (``insert``, valid from ``loaded_at``) and ends with the
    order's first correction; each distinct correction is a further version, from 1, ordered by
    ``corrected_at`` then ``correction_id``. Only corrections are numbered, so the orders
    themselves are never sorted. The result is not sorted: it is as large as the order table.
    """
    first = dedupe_first(feed.where(F.col("order_id").isNotNull()), "order_id", "ingest_seq")
    begins = corrections.groupBy("order_id").agg(F.min("corrected_at").alias("valid_to"))
    delivered = first.join(begins, "order_id", "left").withColumns({
        "version": F.lit(0), "change_kind": F.lit("insert"), "valid_from": F.col("loaded_at"),
        "is_current": F.col("valid_to").isNull(), "correction_id": F.lit(None).cast("long")})
    numbered = number_within_key(corrections.dropDuplicates(["correction_id"]), "order_id",
                                 ["corrected_at", "correction_id"], "corrected_at")
    corrected = numbered.withColumns({
        "version": F.col("_rn").cast("int"), "valid_from": F.col("corrected_at"), "valid_to": F.col("_next"),
        "is_current": F.col("_next").isNull() & (F.col("change_kind") != "delete")})
    columns = [*HISTORY_COLUMNS, "correction_id"]
    return delivered.select(*columns).unionByName(corrected.select(*columns))


def number_within_key(df: DataFrame, key: str, order: list[str], carry: str, partitions: int | None = None) -> DataFrame:
    """Number rows within each ``key`` by ``order``, however many rows a key has.

    Adds ``_rn`` (1-based position) and ``_next`` (``carry`` of the key's next row, NULL after
    the last). Rows are range-partitioned on (key, order), so a key holding a large share of
    all rows is spread over several tasks in sorted runs. Each run is numbered locally; a
    summary with one row per (partition, key) supplies each run's offset and the first row of
    the next run.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so the run assignment is stored once and both the
    # local numbering and the run summary read the same stored assignment.
    ranged = materialize(df.repartitionByRange(n, key, *order).withColumn("_p", F.spark_partition_id()),
                         "version_runs")
    local = Window.partitionBy("_p", key).orderBy(*order)
    rows = ranged.withColumn("_local", F.row_number().over(local)).withColumn("_follows", F.lead(carry).over(local))
    summary = ranged.groupBy("_p", key).agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(carry, F.struct(*order)).alias("_first"))
    runs = Window.partitionBy(key).orderBy("_p")
    summary = summary.select(
        "_p", key,
        F.coalesce(F.sum("_rows").over(runs.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(runs).alias("_next_run"),
    )
    return rows.join(summary, ["_p", key]).select(
        *df.columns, (F.col("_before") + F.col("_local")).alias("_rn"),
        F.coalesce("_follows", "_next_run").alias("_next"), "_p")


def order_status_transitions(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per team and month of first deliveries: how many orders were corrected, changed status or deleted.

    An order's latest correction decides. A NULL status differs from every other status.
    """
    first = dedupe_first(feed.where(F.col("order_id").isNotNull()), "order_id", "ingest_seq")
    first = with_parsed_date(first.select("order_id", "team", "date", "status"), "date")
    last = winning_corrections(corrections).select(
        "order_id", "change_kind", F.col("status").alias("_status"))
    changed = (F.col("change_kind") == "update") & ~F.col("status").eqNullSafe(F.col("_status"))
    return (
        first.join(last, "order_id", "left")
        .groupBy(F.coalesce("team", F.lit("Unassigned")).alias("team"), F.date_format("date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            count_where(F.col("change_kind").isNotNull()).alias("corrected_orders"),
            count_where(changed).alias("status_changed"),
            count_where(F.col("change_kind") == "delete").alias("deleted_orders"),
        )
        .orderBy(F.desc("status_changed"), "team", "month")
    )


def correction_activity(feed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per month of ``corrected_at`` (UTC): how corrections arrive and what they touch.

    ``corrections`` counts distinct correction ids, split into ``updates`` and
    ``deletes``; ``orders_touched`` is the number of distinct orders corrected;
    ``for_unknown_orders`` counts corrections of orders never delivered by the
    feed; ``redelivered_copies`` counts extra copies of a correction message.
    """
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("corrected_at").cast("timestamp_ntz"))
    msgs = corrections.groupBy("correction_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("order_id").alias("order_id"),
        F.first("change_kind").alias("change_kind"),
        F.first(F.date_format(utc, "yyyy-MM")).alias("month"),
    )
    known = feed.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_known", F.lit(True))
    tagged = msgs.join(known, "order_id", "left")
    return (
        tagged.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("corrections"),
            F.count_if(F.col("change_kind") == "update").cast("long").alias("updates"),
            F.count_if(F.col("change_kind") == "delete").cast("long").alias("deletes"),
            F.count_distinct("order_id").alias("orders_touched"),
            F.count_if(F.col("_known").isNull()).cast("long").alias("for_unknown_orders"),
            (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("redelivered_copies"),
        )
        .orderBy("month")
    )
