"""Parsing of order times delivered as text in mixed formats.

Accepted forms (no time zone is applied):

* ISO: a four-digit year first, ``yyyy-MM-dd`` then a blank or ``T`` then
  ``HH:mm:ss``;
* two numbers and a four-digit year separated by ``-`` or ``/``, optionally
  followed by a blank and ``HH:mm`` or ``HH:mm:ss``. The numbers are read day
  then month when that is a valid date, otherwise month then day.

A missing time means midnight and missing seconds mean 0. The parse is built
from two anchored pattern checks, one ``split`` and ``try_make_timestamp_ntz``,
so it stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Year-first text: yyyy-MM-dd, then a blank or T, then HH:mm:ss.
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2}):(\d{2})$"
# Day or month, day or month, four-digit year, optional HH:mm or HH:mm:ss.
NUMERIC_PATTERN = r"^(\d{1,2})[-/](\d{1,2})[-/](\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
# Characters between the numeric parts of either form.
SEPARATORS = r"[-/ T:]"


def _part(parts: Column, idx: int, default: int | None = None) -> Column:
    v = F.try_element_at(parts, F.lit(idx)).try_cast("int")
    return F.coalesce(v, F.lit(default)) if default is not None else v


def _parse_from_parts(t: Column, parts: Column) -> Column:
    iso = F.try_make_timestamp_ntz(
        _part(parts, 1), _part(parts, 2), _part(parts, 3), _part(parts, 4), _part(parts, 5), _part(parts, 6)
    )
    a, b, year = _part(parts, 1), _part(parts, 2), _part(parts, 3)
    hour, minute, second = _part(parts, 4, 0), _part(parts, 5, 0), _part(parts, 6, 0)
    day_first = F.try_make_timestamp_ntz(year, b, a, hour, minute, second)
    month_first = F.try_make_timestamp_ntz(year, a, b, hour, minute, second)
    return F.when(t.rlike(ISO_PATTERN), iso).when(t.rlike(NUMERIC_PATTERN), F.coalesce(day_first, month_first))


def try_parse_order_date(text: str | Column) -> Column:
    """Parse mixed-format order time text to ``timestamp_ntz``; NULL when it fits no rule.

    The text is checked against the two accepted forms, then split into its
    numeric parts; no per-part regular expression is evaluated. On a DataFrame
    :func:`with_parsed_date` is faster: it splits each value only once.
    """
    t = F.col(text) if isinstance(text, str) else text
    return _parse_from_parts(t, F.split(t, SEPARATORS))


def fail_unparsed(parsed: Column, text: Column, what: str = "order date") -> Column:
    """``parsed``, or a job failure naming ``text`` where ``parsed`` is NULL."""
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), F.coalesce(text, F.lit("NULL")), F.lit("'"))),
    ).otherwise(parsed).cast("timestamp_ntz")


def parse_order_date(text: str | Column, what: str = "order date") -> Column:
    """Like :func:`try_parse_order_date`, but a value that does not parse fails the job.

    The error message carries the offending text.
    """
    t = F.col(text) if isinstance(text, str) else text
    return fail_unparsed(try_parse_order_date(t), t, what)


def with_parsed_date(df: DataFrame, col: str = "date", out: str | None = None, strict: bool = True,
                     nullable: bool = False) -> DataFrame:
    """Parse ``col`` into ``out`` (default: replace ``col``).

    With ``strict`` a value that does not parse fails the job; otherwise it
    becomes NULL. With ``nullable`` a missing text stays NULL and does not fail. The split into parts and the parse are separate projections,
    so Spark evaluates each once per row instead of once per use.
    """
    out = out or col
    parts, tmp = f"__parts_{col}", f"__parsed_{col}"
    step = df.withColumn(parts, F.split(F.col(col), SEPARATORS))
    step = step.withColumn(tmp, _parse_from_parts(F.col(col), F.col(parts)))
    value = fail_unparsed(F.col(tmp), F.col(col)) if strict else F.col(tmp)
    if nullable:
        value = F.when(F.col(col).isNotNull(), value)
    return step.withColumn(out, value).drop(parts, tmp)
