"""Restartable batch-by-batch load of raw orders into a stored table.

Batches arrive by ``batch_id`` ascending. Each run writes the batches that are not stored yet
into a fresh folder and then publishes a small commit record naming the folder and the batch
range, written to a temporary name and renamed, so the record appears whole or not at all.
Readers see only folders named by commit records. A restart reads the records, resumes after
the last committed batch, and ignores any folder a stop left without a record; nothing is lost
and nothing is repeated.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _committed(spark: SparkSession, table_dir: str) -> list[dict]:
    fs, root, jvm = _fs(spark, f"{table_dir}/_commits")
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.endswith(".json"):
            continue
        stream = fs.open(st.getPath())
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        out.append(json.loads(text))
    return sorted(out, key=lambda r: r["first_batch"])


def _publish(spark: SparkSession, table_dir: str, record: dict) -> None:
    fs, _, jvm = _fs(spark, f"{table_dir}/_commits")
    Path = jvm.org.apache.hadoop.fs.Path
    name = f"{record['first_batch']:020d}-{record['last_batch']:020d}"
    tmp = Path(f"{table_dir}/_commits/.{name}.{uuid.uuid4().hex}.tmp")
    final = Path(f"{table_dir}/_commits/{name}.json")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(record).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish commit record {final}")


def read_loaded(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The stored table: the union of every committed folder."""
    recs = _committed(spark, table_dir)
    if not recs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_dir}/{r['folder']}" for r in recs])


def incremental_load(source: DataFrame, table_dir: str, batch_col: str = "batch_id") -> DataFrame:
    """Append the batches of ``source`` that the table at ``table_dir`` lacks; returns the table.

    All pending batches are written by one job and published by one record, so each of them
    appears whole or not at all.
    """
    spark = source.sparkSession
    done = max((r["last_batch"] for r in _committed(spark, table_dir)), default=None)
    pending = source if done is None else source.where(F.col(batch_col) > F.lit(done))
    first, last = pending.agg(F.min(batch_col), F.max(batch_col)).first()
    if first is not None:
        folder = f"data/{first}-{last}-{uuid.uuid4().hex}"
        # Batches that arrive while this runs wait for the next run.
        pending.where(F.col(batch_col) <= F.lit(last)).write.mode("errorifexists").parquet(f"{table_dir}/{folder}")
        _publish(spark, table_dir, {"first_batch": first, "last_batch": last, "folder": folder})
    return read_loaded(spark, table_dir, source.schema)
