"""Erasing customers from every stored source when they ask for deletion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.session import materialize
from orderwatch.sources.landed_csv import customer_of_line
from orderwatch.sources.tables import read_table, table_path

ORDER_TABLES = ["order_feed", "order_corrections"]
# A line with its line break; the last line of a file may lack one.
AFTER_LINE_BREAK = r"(?<=\n)"
LINE_BREAK = r"\r?\n\z"


def _listed(customers: Iterable[int], customer: Column) -> Column:
    return F.coalesce(customer.isin(list(customers)), F.lit(False))


def largest_customer(feed: DataFrame) -> list[int]:
    """The customer with most delivered rows, the smallest of several; none for an empty feed."""
    top = feed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    return [r["customer_id"] for r in top.orderBy(F.desc("count"), "customer_id").limit(1).collect()]


def without_orders(df: DataFrame, theirs: DataFrame, customers: list[int]) -> DataFrame:
    """``df`` without the orders in ``theirs`` and without listed customers' rows that name no order."""
    unnamed = F.col("order_id").isNull() & _listed(customers, F.col("customer_id"))
    return df.where(~unnamed).join(theirs, "order_id", "left_anti").select(*df.columns)


def _is_data(number: Column, line: Column) -> Column:
    return (number > 1) & (line != "")


def without_lines(lines: DataFrame, customers: list[int]) -> DataFrame:
    """Landed lines without the data lines of listed customers; line numbers stay as they are."""
    theirs = _is_data(F.col("line_no"), F.col("line")) & _listed(customers, customer_of_line(F.col("line")))
    return lines.where(~theirs)


def _text(line: Column) -> Column:
    return F.regexp_replace(line, LINE_BREAK, "")


def without_content(files: DataFrame, customers: list[int]) -> DataFrame:
    """Whole landed files without the data lines of listed customers, everything else byte for byte.

    A file that loses all its data lines stays, with its header.
    """
    def keep(line: Column, i: Column) -> Column:
        return ~(_is_data(i + 1, _text(line)) & _listed(customers, customer_of_line(_text(line))))

    kept = F.array_join(F.filter(F.split("content", AFTER_LINE_BREAK), keep), "")
    return files.withColumn("content", kept)


def entries(df: DataFrame) -> DataFrame:
    """How many rows an order table, or data lines a table of files, holds."""
    if "line_no" in df.columns:
        return df.agg(F.count_if(_is_data(F.col("line_no"), F.col("line"))).alias("n"))
    if "content" in df.columns:
        lines = F.filter(F.split("content", AFTER_LINE_BREAK), lambda x, i: _is_data(i + 1, _text(x)))
        return df.agg(F.coalesce(F.sum(F.size(lines)), F.lit(0)).cast("long").alias("n"))
    return df.agg(F.count(F.lit(1)).alias("n"))


def erase_customers(spark: SparkSession, base_dir: str, out_dir: str, customers: list[int] | None = None) -> DataFrame:
    """Write all four source tables under ``out_dir`` without the given customers' data; returns what went.

    An order is theirs if any delivery or correction of it names one of them; then all its rows
    go, deletions included. ``out_dir`` then serves as an input folder in place of ``base_dir``,
    which is not touched. Of what goes, only order ids are written, to the work folder.
    """
    tables = {t: read_table(spark, base_dir, t) for t in [*ORDER_TABLES, "feed_lines", "landed_files"]}
    customers = largest_customer(tables["order_feed"]) if customers is None else list(customers)
    named = [tables[t].where(_listed(customers, F.col("customer_id"))).select("order_id") for t in ORDER_TABLES]
    theirs = materialize(named[0].unionByName(named[1]).where(F.col("order_id").isNotNull()).distinct(), "erased_order_ids")

    kept = {t: without_orders(tables[t], theirs, customers) for t in ORDER_TABLES}
    kept["feed_lines"] = without_lines(tables["feed_lines"], customers)
    kept["landed_files"] = without_content(tables["landed_files"], customers)
    report = None
    for name, df in kept.items():
        stored = materialize(df, name, table_path(out_dir, name))
        row = entries(tables[name]).crossJoin(entries(stored).withColumnRenamed("n", "left")).select(
            F.lit(name).alias("table_name"), F.col("n").alias("entries"), (F.col("n") - F.col("left")).alias("erased"))
        report = row if report is None else report.unionByName(row)
    return report
