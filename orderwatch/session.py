"""Where intermediate tables go, and how they are written.

Long chains of statistics (medians feed a cap, the cap feeds every report) are
cut by writing a Parquet table into the shared folder the cluster names in
``spark.checkpoint.dir``. A written Parquet table keeps column pruning and
predicate pushdown for every later reader, survives the loss of executors, and
is never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    The session's checkpoint directory (``spark.checkpoint.dir``); when none is
    set, a folder inside the session's table warehouse, which is shared storage
    wherever the session's catalog tables live.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        wh = spark.conf.get("spark.sql.warehouse.dir", None)
        if not wh:
            raise RuntimeError(
                "No shared work folder: set spark.checkpoint.dir to a folder every executor can reach."
            )
        d = f"{wh.rstrip('/')}/_orderwatch_work"
    return d.rstrip("/")


def input_key(spark: SparkSession, path: str) -> tuple[str, int, int, int]:
    """What tells a changed input from an unchanged one: its path, bytes, number of files and latest change."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(at)
    changed = max([fs.getFileStatus(at).getModificationTime(), *(f.getModificationTime() for f in fs.listStatus(at))])
    return str(fs.makeQualified(at)), size.getLength(), size.getFileCount(), changed


def session_key(spark: SparkSession) -> str:
    """An identifier of the running Spark application, unique across sessions."""
    sc = spark.sparkContext
    return f"{sc.applicationId}-{sc.startTime}"


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/orderwatch/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, path: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    This cuts the lineage: readers of the result no longer recompute ``df``'s plan.
    With ``partition_by`` the table is stored in one folder per value, so filters
    on those columns skip whole folders; it is read back with ``df``'s schema and
    column order. Such rows should already lie together by these columns, for few files in each folder.
    """
    spark = df.sparkSession
    target = path or new_path(spark, name)
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(target)
    if partition_by:
        return spark.read.schema(df.schema).parquet(target).select(*df.columns)
    return spark.read.parquet(target)
