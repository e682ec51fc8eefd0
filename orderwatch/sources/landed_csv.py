"""Typed orders from the raw lines of landed CSV extract files.

A file's line 1 is its header and empty lines carry nothing; every other line
must split (on commas outside double quotes) into exactly the twelve order
fields. The tokens ``''``, ``NA``, ``NaN`` and ``null`` mean a missing value;
``inf`` and ``Inf`` are plus infinity and ``-inf`` minus infinity. Integer and
number fields must parse, and the order time must be present and parse in one
of the accepted forms. Lines that fail are kept with the first reason found.

Fields are split by Spark's CSV parser (``from_csv``, doubled quotes inside a
quoted field stand for one quote); the field count is the number of commas
outside quoted sections plus one. Everything is column expressions over the
lines, so a file's lines are typed in parallel wherever they lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.dates import with_parsed_date
from orderwatch.sources.tables import ORDER_VALUE_COLUMNS

# Field tokens that mean a missing value (exact case).
NULL_TOKENS = ["", "NA", "NaN", "null"]
# Number tokens for plus and minus infinity.
POS_INF_TOKENS = ["inf", "Inf"]
NEG_INF_TOKENS = ["-inf"]

INTEGER_FIELDS = ["order_id", "units_processed", "customer_id", "sla_breach"]
NUMBER_FIELDS = ["revenue", "cost", "processing_time_hrs"]
TEXT_FIELDS = ["region", "team", "category", "status"]

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

TYPED_COLUMNS = ["file_name", "line_no"] + ORDER_VALUE_COLUMNS
# Every field read as text first; typing and token mapping follow.
CSV_FIELDS = ", ".join(f"{c} STRING" for c in ORDER_VALUE_COLUMNS)
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _number(tok: Column) -> Column:
    return (
        F.when(tok.isin(POS_INF_TOKENS), F.lit(float("inf")))
        .when(tok.isin(NEG_INF_TOKENS), F.lit(float("-inf")))
        .when(tok.rlike(_NUMBER), tok.try_cast("double"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line typed, with ``reason`` NULL when it passes, else why it was rejected.

    Columns: file_name, line_no, line, landed_at, the twelve typed order fields, reason.
    Line 1 of each file and empty lines are left out.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    # Field count: commas left once quoted sections are removed, plus one.
    unquoted = F.regexp_replace(F.col("line"), '"[^"]*"', "")
    n_fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
    fields = F.from_csv(F.col("line"), CSV_FIELDS, {"escape": '"', "mode": "PERMISSIVE"})
    raw = data.withColumn("_f", fields).select(
        "file_name", "line_no", "line", "landed_at",
        n_fields.alias("_n"),
        *[F.col("_f").getField(c).alias(f"_r_{c}") for c in ORDER_VALUE_COLUMNS],
    )
    toks = raw.select(
        "file_name", "line_no", "line", "landed_at", "_n",
        *[F.when(F.col(f"_r_{c}").isin(NULL_TOKENS), F.lit(None)).otherwise(F.col(f"_r_{c}")).alias(f"_t_{c}")
          for c in ORDER_VALUE_COLUMNS],
    )
    typed = toks.select(
        "file_name", "line_no", "line", "landed_at", "_n",
        *[F.col(f"_t_{c}") for c in ORDER_VALUE_COLUMNS],
        *[F.when(F.col(f"_t_{c}").rlike(_INTEGER), F.col(f"_t_{c}").try_cast("long")).alias(c)
          for c in INTEGER_FIELDS],
        *[_number(F.col(f"_t_{c}")).alias(c) for c in NUMBER_FIELDS],
        *[F.col(f"_t_{c}").alias(c) for c in TEXT_FIELDS],
        F.col("_t_date").alias("_date_text"),
    )
    typed = with_parsed_date(typed, "_date_text", "date", strict=False)

    checks = [(F.col("_n") != len(ORDER_VALUE_COLUMNS), F.concat(F.lit("expected 12 fields, found "),
                                                                  F.col("_n").cast("string")))]
    for c in INTEGER_FIELDS:
        checks.append((F.col(f"_t_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"{c} is not an integer")))
    checks.append((F.col("sla_breach").isNotNull() & F.col("sla_breach").try_cast("int").isNull(),
                   F.lit("sla_breach is out of range")))
    for c in NUMBER_FIELDS:
        checks.append((F.col(f"_t_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"{c} is not a number")))
    checks.append((F.col("_t_date").isNull(), F.lit("date is missing")))
    checks.append((F.col("date").isNull(), F.lit("date does not parse")))
    reason = reduce(lambda acc, cr: acc.when(cr[0], cr[1]), checks[1:], F.when(checks[0][0], checks[0][1]))
    return typed.select(
        "file_name", "line_no", "line", "landed_at",
        F.col("order_id"), F.col("date"), *[F.col(c) for c in ["region", "team", "category"]],
        *[F.col(c) for c in NUMBER_FIELDS],
        F.col("units_processed"), F.col("customer_id"), F.col("status"),
        F.col("sla_breach").try_cast("int").alias("sla_breach"),
        reason.alias("reason"),
    )


def customer_of_line(line: Column) -> Column:
    """The customer a data line names, read as in :func:`parse_lines`, whether or not the line fits otherwise."""
    text = F.from_csv(line, CSV_FIELDS, {"escape": '"', "mode": "PERMISSIVE"}).getField("customer_id")
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def accepted(parsed: DataFrame) -> DataFrame:
    """The typed order rows of lines that passed."""
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """The quarantine: lines that failed, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_lines(lines: DataFrame, typed_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Type landed lines, append accepted rows to ``typed_path`` and rejects to ``quarantine_path``.

    The lines are typed once into a stored table split by outcome, so both
    outputs come from one pass over the lines.
    """
    parsed = parse_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    spark = lines.sparkSession
    from orderwatch.session import new_path

    staged_path = new_path(spark, "landed_lines")
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    good = accepted(staged.where(F.col("outcome") == "accepted"))
    bad = rejected(staged.where(F.col("outcome") == "rejected"))
    good.write.mode("append").parquet(typed_path)
    bad.write.mode("append").parquet(quarantine_path)
    return good, bad


def landed_file_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: its landing time, lines, data lines, accepted and rejected lines."""
    parsed = parse_lines(lines).groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).cast("long").alias("accepted")
    )
    per_file = lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).cast("long").alias("data_lines"),
    )
    out = per_file.join(parsed, "file_name", "left").withColumn("accepted", F.coalesce("accepted", F.lit(0)))
    return out.select(
        "file_name", "landed_at", "lines", "data_lines", "accepted",
        (F.col("data_lines") - F.col("accepted")).alias("rejected"),
    ).orderBy("landed_at", "file_name")


def read_order_csv(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read order CSV files (header line first) with the landed-line rules.

    Returns (typed rows, quarantine). Every field is read as text and typed by the
    same rules as landed lines, so missing-value tokens and infinities mean the
    same thing whatever the file. A missing path raises ``FileNotFoundError``.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(f"CSV input not found: {path}")
    # Whole files keep their line order, so line numbers are exact; a file is one task.
    files = spark.read.text(path, wholetext=True).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    parsed = parse_lines(file_lines(files))
    return accepted(parsed), rejected(parsed)


def file_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of whole text files read with ``wholetext`` (columns value, file_name, landed_at)."""
    exploded = files.select(
        "file_name", "landed_at", F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line")
    )
    return exploded.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "landed_at")
