"""Continuous processing of the raw order stream.

Each micro-batch of raw order rows is handled once, in ``foreachBatch``:

1. rows without an order id go to a quarantine;
2. each order is passed on only the first time it arrives: the batch's first
   delivery of each order, minus orders passed on by earlier micro-batches
   (a scan of the stored order ids, semi-joined with the batch's broadcast ids);
3. monthly order, delay, breach and revenue counts, and breach counts per team
   and region, are updated from the rows passed on (late rows count in their
   own month, whatever their lateness);
4. rows whose order time lies more than seven days behind the greatest order
   time of all earlier load batches are reported as late (and still counted);
5. each load batch's SLA breaches per team are judged against the team's record so far.

The running counts are small tables keyed by month or by team and region; each
micro-batch writes the new version next to the old, so a replay after a stop
rebuilds exactly the same version. Exact revenue sums are kept as decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwatch.functions.dates import with_parsed_date
from orderwatch.functions.numeric import EXACT, pct_half_up
from orderwatch.operators.cleaning import drop_repeats
from orderwatch.session import materialize
from orderwatch.sources.tables import ORDER_FEED_SCHEMA
from orderwatch.streaming.store import BatchStore, run_to_end

MONTH_COUNTS = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("delayed", T.LongType()),
    T.StructField("breaches", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 10)),
])
TEAM_COUNTS = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_breaches", T.LongType()),
])
LATE_ROWS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("watermark", T.TimestampNTZType()),
])
# Per team: its totals before its latest load batch, and the counts of that batch so far.
TEAM_RECORD = "team string, batch_id long, n long, b long, n_before long, b_before long"
LOAD_MAXIMA = "batch_id long, latest timestamp_ntz"

LATE_AFTER_DAYS = 7


def _add_counts(prev: DataFrame | None, inc: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    if prev is None:
        return inc
    joined = prev.alias("p").join(inc.alias("i"), [prev[k].eqNullSafe(inc[k]) for k in keys], "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"p.{k}"), F.col(f"i.{k}")).alias(k) for k in keys],
        *[(F.coalesce(F.col(f"p.{s}"), F.lit(0)) + F.coalesce(F.col(f"i.{s}"), F.lit(0)))
          .cast(prev.schema[s].dataType).alias(s) for s in sums],
    )


class OrderStream:
    """Outputs of the raw order stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.passed = BatchStore(spark, f"{root}/passed")
        self.quarantine = BatchStore(spark, f"{root}/quarantine")
        self.months = BatchStore(spark, f"{root}/month_counts")
        self.teams = BatchStore(spark, f"{root}/team_counts")
        self.late = BatchStore(spark, f"{root}/late_rows")
        self.max_date = BatchStore(spark, f"{root}/max_date")
        self.judged = BatchStore(spark, f"{root}/judged_batches")
        self.records = BatchStore(spark, f"{root}/team_records")

    # -- one micro-batch ---------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is not cached: each step reads the few columns it needs from the source's files.
        self.quarantine.write(batch.where(F.col("order_id").isNull()), batch_id)
        if not self.passed.has(batch_id):
            self.passed.write(self._unseen(batch.where(F.col("order_id").isNotNull()), batch_id), batch_id)
        new = self.spark.read.schema(ORDER_FEED_SCHEMA).parquet(self.passed.latest(batch_id + 1))
        self._count(new, batch_id)
        self._late(batch, batch_id)
        self._judge(new, batch_id)

    def _unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """First delivery of each order that no earlier micro-batch passed on.

        The history of passed ids is only scanned (one pruned column), never
        shuffled, while the micro-batch's own ids are small enough in bytes for Spark to
        broadcast; their size is known once they are stored.
        """
        firsts = drop_repeats(rows, "order_id", "ingest_seq")
        if not self.passed.paths(before=batch_id):
            return firsts
        keys = materialize(rows.select("order_id").distinct(), "arrived_ids")
        history = self.passed.read(ORDER_FEED_SCHEMA, before=batch_id).select("order_id")
        return firsts.join(materialize(history.join(keys, "order_id", "left_semi"), "seen_ids"), "order_id", "left_anti")

    def _count(self, new: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_date(new, "date", "_d")
        revenue = F.when(~(F.isnan("revenue") | (F.abs("revenue") == F.lit(float("inf")))), F.col("revenue"))
        inc = parsed.groupBy(F.date_format("_d", "yyyy-MM").alias("month")).agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.count_if(F.col("status") == "Delayed").cast("long").alias("delayed"),
            F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("breaches"),
            F.coalesce(F.sum(revenue.cast(EXACT)), F.lit(0).cast(EXACT)).alias("revenue"),
        )
        prev = self.months.read_latest(MONTH_COUNTS, before=batch_id)
        self.months.write(_add_counts(prev, inc, ["month"], ["orders", "delayed", "breaches", "revenue"]), batch_id)

        tinc = new.groupBy(F.coalesce(F.col("team"), F.lit("Unassigned")).alias("team"), "region").agg(
            F.count(F.lit(1)).cast("long").alias("total_orders"),
            F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long").alias("total_breaches"),
        )
        tprev = self.teams.read_latest(TEAM_COUNTS, before=batch_id)
        self.teams.write(_add_counts(tprev, tinc, ["team", "region"], ["total_orders", "total_breaches"]), batch_id)

    def _late(self, batch: DataFrame, batch_id: int) -> None:
        # Stored, as both the maxima and the late rows need the parsed times.
        parsed = materialize(with_parsed_date(batch.select("ingest_seq", "order_id", "batch_id", "date"), "date", "_d")
                             .drop("date"), "order_times")
        # The greatest order time of each load batch so far; a load batch may span micro-batches.
        maxima = parsed.groupBy("batch_id").agg(F.max("_d").alias("latest"))
        before = self.max_date.read_latest(LOAD_MAXIMA, before=batch_id)
        if before is not None:
            maxima = maxima.unionByName(before).groupBy("batch_id").agg(F.max("latest").alias("latest"))
        self.max_date.write(maxima, batch_id)
        maxima = self.spark.read.schema(LOAD_MAXIMA).parquet(self.max_date.latest(batch_id + 1))
        earlier = F.max("latest").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
        marks = maxima.select(
            "batch_id", (earlier - F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")).alias("watermark"))
        late = parsed.join(marks, "batch_id").where(F.col("_d") < F.col("watermark")).select(
            "ingest_seq", "order_id", "batch_id", F.col("_d").alias("date"), "watermark"
        )
        self.late.write(late, batch_id)

    def _judge(self, new: DataFrame, batch_id: int) -> None:
        """Counts of each load batch and team beside the team's totals in all earlier load batches.

        Load batches arrive in order. One that spans micro-batches is judged again with all its
        rows; the last judgement of it holds.
        """
        counts = new.groupBy(F.coalesce("team", F.lit("Unassigned")).alias("team"), "batch_id").agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sla_breach"), F.lit(0)).alias("b"))
        counts = counts.withColumns({"n_before": F.lit(0).cast("long"), "b_before": F.lit(0).cast("long")})
        record = self.records.read_latest(TEAM_RECORD, before=batch_id)
        if record is not None:
            counts = counts.unionByName(record)
        counts = counts.groupBy("team", "batch_id").agg(*[F.sum(c).alias(c) for c in ("n", "b", "n_before", "b_before")])
        in_order = Window.partitionBy("team").orderBy("batch_id")
        # The record's own row comes first, and carries the team's earlier totals.
        base, earlier = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)
        judged = counts.select(
            "team", "batch_id", "n", "b",
            *[(F.sum(f"{c}_before").over(base) + F.coalesce(F.sum(c).over(earlier), F.lit(0))).alias(f"{c}_before")
              for c in ("n", "b")],
            F.row_number().over(Window.partitionBy("team").orderBy(F.desc("batch_id"))).alias("_rn"),
        )
        self.judged.write(judged.drop("_rn").withColumn("micro_batch", F.lit(batch_id).cast("long")), batch_id)
        self.records.write(judged.where(F.col("_rn") == 1).drop("_rn"), batch_id)

    # -- results -------------------------------------------------------------------------
    def deduped(self) -> DataFrame:
        return self.passed.read(ORDER_FEED_SCHEMA)

    def monthly_counts(self) -> DataFrame:
        counts = self.months.read_latest(MONTH_COUNTS)
        if counts is None:
            counts = self.spark.createDataFrame([], MONTH_COUNTS)
        return counts.select(
            "month", "orders", "delayed", "breaches",
            F.bround("revenue", 2).cast("double").alias("raw_revenue"),
        ).orderBy("month")

    def team_breach_rates(self) -> DataFrame:
        counts = self.teams.read_latest(TEAM_COUNTS)
        if counts is None:
            counts = self.spark.createDataFrame([], TEAM_COUNTS)
        return counts.select(
            "team", "region", "total_orders", "total_breaches",
            pct_half_up("total_breaches", "total_orders").alias("breach_rate_pct"),
        ).orderBy(F.desc("breach_rate_pct"), "team", "region")

    def breach_alarms(self) -> DataFrame:
        """Load batches that brought a team more breaches than its record explains.

        With ``p`` the team's earlier breach rate, ``n`` orders are expected to bring ``n p``
        breaches; an alarm needs more than three standard deviations above that.
        """
        judged = self.judged.read(f"{TEAM_RECORD}, micro_batch long")
        last = judged.groupBy("batch_id", "team").agg(
            F.max_by(F.struct("n", "b", "n_before", "b_before"), "micro_batch").alias("j")).select("batch_id", "team", "j.*")
        # b > n p + 3 sqrt(n p (1 - p)), times the earlier orders N: with x = b N - n B that is
        # x > 0 and x * x > 9 n B (N - B). Whole numbers tell exact equality from an excess;
        # where they would need over 38 digits, doubles decide.
        n, b, total, breaches = (F.col(c).cast("decimal(38,0)") for c in ("n", "b", "n_before", "b_before"))
        excess = F.try_subtract(F.try_multiply(b, total), F.try_multiply(n, breaches))
        spread = F.try_multiply(F.try_multiply(n, breaches), F.try_multiply(total - breaches, F.lit(9)))
        rough = F.pow(F.col("b") * F.col("n_before").cast("double") - F.col("n") * F.col("b_before").cast("double"), F.lit(2))
        rough_spread = F.lit(9.0) * F.col("n") * F.col("b_before") * (F.col("n_before") - F.col("b_before"))
        above = F.coalesce(F.try_multiply(excess, excess) > spread, rough > rough_spread)
        return last.where((F.col("n_before") > 0) & (excess > 0) & above).select(
            "batch_id", "team", F.col("n").alias("orders"), F.col("b").alias("breaches"),
            pct_half_up("b", "n").alias("breach_rate_pct"),
            pct_half_up("b_before", "n_before").alias("earlier_rate_pct"),
        ).orderBy("batch_id", "team")

    def late_rows(self) -> DataFrame:
        return self.late.read(LATE_ROWS)


def run_order_stream(stream: DataFrame, root: str) -> OrderStream:
    """Process everything ``stream`` has now; resumes from ``root``'s checkpoint after a stop."""
    out = OrderStream(stream.sparkSession, root)
    run_to_end(stream, out.process, f"{root}/_checkpoint")
    return out
