"""Declared schemas of the order tables and readers for them.

Tables are read with their schema declared, never inferred, so a changed
extract fails at the scan instead of silently retyping a column downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve order value columns, in the order a landed CSV extract carries them.
ORDER_VALUE_COLUMNS = [
    "order_id", "date", "region", "team", "category", "revenue", "cost",
    "processing_time_hrs", "units_processed", "customer_id", "status", "sla_breach",
]

ORDER_VALUE_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("processing_time_hrs", T.DoubleType()),
    T.StructField("units_processed", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("sla_breach", T.IntegerType()),
]

ORDER_FEED_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType())]
    + ORDER_VALUE_FIELDS
    + [T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
)

ORDER_CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("corrected_at", T.TimestampType()),
        T.StructField("change_kind", T.StringType()),
    ]
    + [f for f in ORDER_VALUE_FIELDS if f.name != "order_id"]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "order_feed": ORDER_FEED_SCHEMA,
    "order_corrections": ORDER_CORRECTIONS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the order tables with its declared schema."""
    path = table_path(base_dir, name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def read_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders, one row per delivered record."""
    return read_table(spark, base_dir, "order_feed")


def read_order_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later versions and deletions of orders."""
    return read_table(spark, base_dir, "order_corrections")


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text lines of landed CSV extract files."""
    return read_table(spark, base_dir, "feed_lines")
