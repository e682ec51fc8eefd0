"""The stored history of order versions, to which each run adds what is new.

A run appends the versions of the orders that changed since the last one: their new versions,
and their earlier ones as they stand now, closed where a new version follows. Other orders are
not written again. Readers take the latest row of each version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.operators.corrections import order_version_history
from orderwatch.session import materialize
from orderwatch.streaming.store import BatchStore


def read_version_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored versions, each as the latest run that touched it left it."""
    runs = BatchStore(spark, root).paths()
    rows = spark.read.parquet(*runs)
    if len(runs) > 1:
        newest = Window.partitionBy("order_id", "version").orderBy(F.desc("run"))
        rows = rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")
    return rows.drop("run")


def store_version_history(feed: DataFrame, corrections: DataFrame, root: str) -> DataFrame:
    """Bring the history under ``root`` up to date; nothing is written when nothing is new."""
    spark = feed.sparkSession
    store = BatchStore(spark, root)
    run = len(store.paths())
    if run:
        known = read_version_history(spark, root)
        corrected = corrections.join(known.where(F.col("version") > 0).select("correction_id"), "correction_id", "left_anti")
        delivered = feed.where(F.col("order_id").isNotNull()).join(
            known.where(F.col("version") == 0).select("order_id"), "order_id", "left_anti")
        changed = materialize(corrected.select("order_id").unionByName(delivered.select("order_id")).distinct(),
                              "changed_orders")
        if changed.isEmpty():
            return known
        feed = feed.join(changed, "order_id", "left_semi")
        corrections = corrections.join(changed, "order_id", "left_semi")
    store.write(order_version_history(feed, corrections).withColumn("run", F.lit(run)), run)
    return read_version_history(spark, root)
