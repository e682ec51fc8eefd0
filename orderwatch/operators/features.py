"""Derived order features: profit, calendar keys, delay flag and efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.numeric import round_half_even


def add_profit(df: DataFrame, revenue: str = "revenue_clean", cost: str = "cost") -> DataFrame:
    """``profit = revenue - cost``; ``profit_margin = 100 * profit / revenue``.

    The margin is 0 when revenue is 0 or the ratio is missing; neither is rounded.
    """
    profit = F.col(revenue) - F.col(cost)
    margin = F.try_divide(profit * F.lit(100.0), F.col(revenue))
    return df.withColumns(
        {
            "profit": profit,
            "profit_margin": F.when(F.col(revenue) == 0, F.lit(0.0)).otherwise(F.coalesce(margin, F.lit(0.0))),
        }
    )


def add_calendar(df: DataFrame, col: str = "date", month_date: bool = False) -> DataFrame:
    """``month`` (``yyyy-MM``), ``quarter`` (``yyyyQn``) and ISO ``week`` of ``col``."""
    out = df.withColumns(
        {
            "month": F.date_format(col, "yyyy-MM"),
            "quarter": F.concat(F.date_format(col, "yyyy"), F.lit("Q"), F.quarter(col).cast("string")),
            "week": F.weekofyear(col).cast("int"),
        }
    )
    if month_date:
        out = out.withColumn("month_date", F.trunc(F.col(col).cast("date"), "month"))
    return out


def add_delay_flag(df: DataFrame, status: str = "Delayed") -> DataFrame:
    """``is_delayed`` = 1 for exactly that status (case and blanks matter), else 0."""
    return df.withColumn("is_delayed", F.when(F.col("status") == F.lit(status), 1).otherwise(0).cast("int"))


def add_efficiency(df: DataFrame, units: str = "units_processed", hours: str = "processing_time_hrs") -> DataFrame:
    """``efficiency_score`` = units / hours, half to even at 2 decimals; NULL at zero hours."""
    ratio = F.try_divide(F.col(units).cast("double"), F.col(hours))
    return df.withColumn("efficiency_score", round_half_even(F.when(F.col(hours) != 0, ratio), 2))
