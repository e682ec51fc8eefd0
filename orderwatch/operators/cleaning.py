"""Cleaning operators: first-delivery de-duplication, imputation, flag and cap.

Each operator is a DataFrame-to-DataFrame function. Group statistics are small
aggregate tables joined back to the rows; a table-wide statistic is computed by
a distributed job and enters the next plan as a constant. No rows travel
through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import with_parsed_date
from orderwatch.functions.numeric import finite_or_null
from orderwatch.functions.quantiles import exact_quantile, exact_quantile_value, null_safe_join
from orderwatch.session import materialize

# Repeated keys that every task may hold in memory, so that only their own rows have to move.
SENT_KEYS = 2_000_000


def parse_timestamps(df: DataFrame, col: str = "date") -> DataFrame:
    """Replace the mixed-format text column ``col`` with a ``timestamp_ntz``.

    Text that fits no accepted form fails the job with the offending value.
    """
    return with_parsed_date(df, col)


def null_non_finite(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN and plus or minus infinity into NULL in the float columns ``cols``.

    With ``cols`` omitted every float and double column is scrubbed.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: finite_or_null(c) for c in cols})


def dedupe_first(df: DataFrame, keys: str | Sequence[str] = "order_id",
                 order_by: str | Sequence[str] = "ingest_seq") -> DataFrame:
    """Keep the first row of each key by ``order_by``; NULL keys form one key.

    Written as ``row_number() == 1`` so Spark plans a map-side group limit before
    the shuffle: a key held by a third of all rows leaves each map task as one row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def split_repeats(df: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """The rows of keys held by several rows, and all others; only keys are shuffled to find them.

    Up to ``SENT_KEYS`` repeated keys are sent to the rows. Beyond, the rows move to the keys, but are not sorted.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(counts.where(F.col("_n") > 1).select("_key"), "repeated_keys")
    repeated = repeated.hint("broadcast" if repeated.count() <= SENT_KEYS else "shuffle_hash")
    same = df[key].eqNullSafe(repeated["_key"])
    return df.join(repeated, same, "left_semi"), df.join(repeated, same, "left_anti")


def drop_repeats(df: DataFrame, key: str = "order_id", order_by: str | Sequence[str] = "ingest_seq") -> DataFrame:
    """:func:`dedupe_first` for wide tables: only the rows of repeated keys are put in order.

    All others pass through, as :func:`split_repeats` finds them.
    """
    repeats, others = split_repeats(df, key)
    return dedupe_first(repeats, key, order_by).unionByName(others)


def fill_group_median(df: DataFrame, col: str = "revenue", by: str = "region") -> DataFrame:
    """Fill NULLs in ``col`` with the exact median of ``col`` within the row's ``by`` group.

    A row whose group is NULL, or whose group has no value, stays NULL.
    """
    med = exact_quantile(df.where(F.col(by).isNotNull()), col, 0.5, [by], name="_median")
    joined = null_safe_join(df, med, [by], how="left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_median"))).drop("_median").select(*df.columns)


def fill_median(df: DataFrame, col: str = "processing_time_hrs", median: float | None = None) -> DataFrame:
    """Fill NULLs in ``col`` with the exact median of the whole column.

    The median is computed by a distributed job (unless given) and enters the
    plan as a constant.
    """
    med = exact_quantile_value(df, col, 0.5) if median is None else median
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(med).cast(df.schema[col].dataType)))


def fill_medians(df: DataFrame, group_col: str = "revenue", by: str = "region",
                 table_col: str = "processing_time_hrs", over: Column | None = None) -> DataFrame:
    """:func:`fill_group_median` of ``group_col`` and :func:`fill_median` of ``table_col`` at once.

    Both medians come from one quantile computation; each of its passes reads the rows once
    and takes both columns from them. With ``over`` they are those of the rows where it holds.
    """
    nothing = F.lit(None).cast(df.schema[by].dataType)
    stacked = (df if over is None else df.where(over)).select(F.inline(F.array(
        F.struct(F.lit("group").alias("_stat"), F.col(by).alias("_g"), F.col(group_col).cast("double").alias("_v")),
        F.struct(F.lit("table").alias("_stat"), nothing.alias("_g"), F.col(table_col).cast("double").alias("_v")),
    ))).where((F.col("_stat") == "table") | F.col("_g").isNotNull())
    # Stored, so Spark sees how small the table of medians is and joins it without a shuffle.
    med = exact_quantile(stacked, "_v", 0.5, ["_stat", "_g"], name="_median")
    groups = med.where(F.col("_stat") == "group").select(F.col("_g").alias(by), "_median")
    table = med.where(F.col("_stat") == "table").first()
    table_med = None if table is None else table["_median"]
    joined = null_safe_join(df, groups, [by], how="left")
    return joined.withColumns({
        group_col: F.coalesce(F.col(group_col), F.col("_median")),
        table_col: F.coalesce(F.col(table_col), F.lit(table_med).cast(df.schema[table_col].dataType)),
    }).drop("_median").select(*df.columns)


def fill_constant(df: DataFrame, col: str = "team", value: str = "Unassigned") -> DataFrame:
    """Fill NULLs in ``col`` with a constant label."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def flag_and_cap(
    df: DataFrame, col: str = "revenue", p: float = 0.99, flag: str = "revenue_flag", capped: str = "revenue_clean",
    over: Column | None = None,
) -> DataFrame:
    """Flag values above the exact ``p`` quantile and cap them at it.

    ``flag`` is 1 above the quantile, else 0 (also for NULL); ``capped`` is the
    value limited from above, NULL staying NULL. There is no lower cap. With ``over`` the
    quantile is that of the rows where it holds.
    """
    cap = F.lit(exact_quantile_value(df if over is None else df.where(over), col, p)).cast("double")
    above = F.col(col) > cap
    return df.withColumns(
        {
            flag: F.when(above, F.lit(1)).otherwise(F.lit(0)).cast("int"),
            capped: F.when(above, cap).otherwise(F.col(col)),
        }
    )


def repair_numeric(df: DataFrame, col: str = "efficiency_score", median: float | None = None) -> DataFrame:
    """Coerce ``col`` to a finite double and fill gaps with the median of the rest."""
    value = F.col(col).try_cast("double") if df.schema[col].dataType.typeName() == "string" else F.col(col).cast("double")
    typed = df.withColumn(col, finite_or_null(value))
    return fill_median(typed, col, median)


DELIVERED = ["order_id", "date", "region", "team", "category", "revenue", "cost", "processing_time_hrs",
             "units_processed", "customer_id", "status", "sla_breach"]


def null_counts(columns: Sequence[str] = DELIVERED) -> list[Column]:
    """Aggregates that count the nulls of each column under its name."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


def nulls_by_column(df: DataFrame, columns: Sequence[str] = DELIVERED) -> DataFrame:
    """One row per column: ``column_name`` and ``nulls``, from a single pass over the rows."""
    return df.agg(*null_counts(columns)).unpivot([], list(columns), "column_name", "nulls")
