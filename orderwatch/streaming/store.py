"""Stream sources and an idempotent per-micro-batch output store.

Structured Streaming calls ``foreachBatch`` at least once per micro-batch id and
replays the last uncommitted id, with the same data, after a restart. Every
output here is therefore written into a folder named by the micro-batch id and
counted only once it carries Spark's ``_SUCCESS`` marker: a replay finds the
finished folder and skips the write, and a folder left half-written by a stop
is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_table(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not os.path.isdir(path) and "://" not in path:
        # A single file: a one-character glob keeps the parent as the source's base.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


class BatchStore:
    """Folders ``<root>/b=<batch id>-<token>`` holding one output per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _done(self) -> dict[int, str]:
        fs, jvm = _fs(self.spark, self.root)
        Path = jvm.org.apache.hadoop.fs.Path
        root = Path(self.root)
        if not fs.exists(root):
            return {}
        out = {}
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if not name.startswith("b=") or not st.isDirectory():
                continue
            if not fs.exists(Path(st.getPath(), "_SUCCESS")):
                continue
            bid = int(name[2:].split("-")[0])
            out.setdefault(bid, f"{self.root}/{name}")
        return out

    def has(self, batch_id: int) -> bool:
        return batch_id in self._done()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as micro-batch ``batch_id``'s output unless it is already complete."""
        if self.has(batch_id):
            return
        df.write.mode("errorifexists").parquet(f"{self.root}/b={batch_id:020d}-{uuid.uuid4().hex}")

    def paths(self, before: int | None = None) -> list[str]:
        done = self._done()
        return [p for b, p in sorted(done.items()) if before is None or b < before]

    def latest(self, before: int | None = None) -> str | None:
        ps = self.paths(before)
        return ps[-1] if ps else None

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Union of the completed outputs (of micro-batches before ``before``)."""
        ps = self.paths(before)
        if not ps:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*ps)

    def read_latest(self, schema: StructType, before: int | None = None) -> DataFrame | None:
        p = self.latest(before)
        return None if p is None else self.spark.read.schema(schema).parquet(p)


def run_to_end(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process(batch_df, batch_id)`` over everything available now, then stop.

    Progress is kept in ``checkpoint``: a later run resumes after the last
    committed micro-batch.
    """
    q = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
