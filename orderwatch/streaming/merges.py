"""Streams that maintain stored tables: landed CSV files and order corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.operators.corrections import current_orders, initial_state, merge_corrections, winning_corrections
from orderwatch.session import materialize
from orderwatch.sources.landed_csv import accepted, parse_lines, rejected
from orderwatch.sources.tables import ORDER_CORRECTIONS_SCHEMA
from orderwatch.streaming.store import BatchStore, run_to_end


class LandedFileStream:
    """Typed rows and quarantine of the landed-file stream.

    A file's lines may arrive over several micro-batches. Each line of the source reaches one
    micro-batch, and a replayed micro-batch replaces its own output, so no line is lost or doubled.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.typed = BatchStore(spark, f"{root}/typed")
        self.quarantine = BatchStore(spark, f"{root}/quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            self.typed.write(accepted(parsed), batch_id)
            self.quarantine.write(rejected(parsed), batch_id)
        finally:
            parsed.unpersist()

    def rows(self) -> DataFrame:
        paths = self.typed.paths()
        if not paths:
            return parse_lines(self.spark.createDataFrame([], "file_name string, line_no long, line string, "
                                                              "landed_at timestamp")).transform(accepted)
        return self.spark.read.parquet(*paths)


def run_landed_file_stream(stream: DataFrame, root: str) -> LandedFileStream:
    out = LandedFileStream(stream.sparkSession, root)
    run_to_end(stream, out.process, f"{root}/_checkpoint")
    return out


class CorrectionStream:
    """Orders with their corrections merged in.

    Each order is stored once, by its first delivery; a run adds the orders that are new in the feed.
    Beside them lies a table with each corrected order's winning correction; only that one is
    written anew as corrections arrive, one version per batch.
    """

    def __init__(self, spark: SparkSession, root: str, feed: DataFrame):
        self.spark = spark
        self.winners = BatchStore(spark, f"{root}/winning_corrections")
        self.orders = BatchStore(spark, f"{root}/orders")
        self._add_orders(initial_state(feed))

    def _add_orders(self, delivered: DataFrame) -> None:
        runs = self.orders.paths()
        if runs:
            known = self.spark.read.parquet(*runs).select("order_id")
            delivered = materialize(delivered.join(known, "order_id", "left_anti"), "new_orders")
            if delivered.isEmpty():
                return
        self.orders.write(delivered, len(runs))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = ORDER_CORRECTIONS_SCHEMA.fieldNames()
        arrived = batch.select(*columns)
        earlier = self.winners.read_latest(ORDER_CORRECTIONS_SCHEMA, before=batch_id)
        if earlier is not None:
            arrived = arrived.unionByName(earlier)
        self.winners.write(winning_corrections(arrived), batch_id)

    def merged(self) -> DataFrame:
        orders = self.spark.read.parquet(*self.orders.paths())
        winners = self.winners.read_latest(ORDER_CORRECTIONS_SCHEMA)
        return orders if winners is None else merge_corrections(orders, winners)

    def current(self) -> DataFrame:
        return current_orders(self.merged())


def run_correction_stream(stream: DataFrame, feed: DataFrame, root: str) -> CorrectionStream:
    out = CorrectionStream(stream.sparkSession, root, feed)
    run_to_end(stream, out.process, f"{root}/_checkpoint")
    return out



def landing_folder_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of CSV files as they land in ``folder``: each file is read whole, once.

    The file source records every file it has read in the query's checkpoint,
    so after a restart no file is read twice. Each file becomes one row before it
    is split into numbered lines, so line numbers are exact.
    """
    from orderwatch.sources.landed_csv import file_lines

    reader = spark.readStream.format("text").option("wholetext", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(folder).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    return file_lines(files)
