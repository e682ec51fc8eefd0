"""Exact, linearly interpolated quantiles that stay distributed.

Spark's ``percentile`` is exact but merges every distinct value of a group in a
single task. This module reads the values twice instead:

1. per group, a sketch gives about a thousand values in order, and so the two around each rank;
2. the values below these two are counted, and only the few between them are put in order.

Where more values lie between the two than ``LIST_LIMIT``, step 1 is repeated inside that range,
which holds under one percent of the values before. The sketch only picks where to look, with ten
times its error to spare, so its error never reaches the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.session import materialize

# The sketch's relative accuracy, one part in this many, and the number of steps of its grid.
ACCURACY = 10_000
STEPS = 1_000
# The largest share of the values that may lie between the two values around a rank.
BETWEEN = 4 / STEPS + 4 / ACCURACY
# Values of a group that one task may put in order.
LIST_LIMIT = 100_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the key columns appear once.

    With no keys, ``right`` must be a single-row table and is broadcast.
    """
    if not keys:
        return left.crossJoin(F.broadcast(right)) if how == "inner" else left.join(F.broadcast(right), how=how)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def _grid(values: str) -> Column:
    """About STEPS + 1 of the values in order."""
    steps = ",".join(str(i / STEPS) for i in range(STEPS + 1))
    return F.expr(f"percentile_approx({values}, cast(split('{steps}', ',') AS array<double>), {ACCURACY})")


def _around(low: str, high: str, inside: str, x: str = "null", y: str = "null") -> list[str]:
    """SQL for the two values of ``_grid`` around the ranks ``low`` to ``high`` of the ``inside`` values between ``x`` and
    ``y``, and how many values lie between the two; a rank outside the range is at ``x`` or ``y``."""
    def side(rank: str, step: str) -> str:
        return f"CASE WHEN {rank} < 0 THEN {x} WHEN {rank} >= {inside} THEN {y} ELSE get(_grid, int({step})) END"

    return [f"{side(low, f'greatest(floor(({low}) * {STEPS} / {inside}) - 1, 0)')} AS _x",
            f"{side(high, f'least(ceil(({high}) * {STEPS} / {inside}) + 1, {STEPS})')} AS _y",
            f"{inside} * {BETWEEN} AS _between"]


def values_at_ranks(data: DataFrame, by: Sequence[str], ranks: Sequence[tuple[str, str]],
                    list_limit: int = LIST_LIMIT) -> DataFrame:
    """Per group of ``by``, the values of the double column ``_v`` at pairs of neighbouring or equal 0-based ``ranks``.

    Each rank is SQL over ``n``, the group's number of values, and lies within the group. ``_v`` must
    not be NULL. Returns the ``by`` columns, ``n`` and ``low0``, ``high0``, ``low1`` and so on.
    """
    by = list(by)
    keys = [f"`{c}`" for c in by]

    def stored(known: DataFrame) -> DataFrame:
        # One row for each group and pair of ranks: a table, or without groups the rows themselves.
        return materialize(known, "quantile-ranks") if by else data.sparkSession.createDataFrame(known.collect(), known.schema)

    pairs = ", ".join(f"named_struct('_pair', {j}, '_low', bigint({a}), '_high', bigint({b}))" for j, (a, b) in enumerate(ranks))
    known = stored(data.groupBy(*by).agg(F.count("_v").alias("n"), _grid("_v").alias("_grid")).where("n > 0").selectExpr(
        *keys, "n", "_grid", f"inline(array({pairs}))").selectExpr(*keys, "n", "_pair", "_low", "_high", *_around("_low", "_high", "n")))
    while not known.where(f"_between > {list_limit}").isEmpty():
        known = stored(null_safe_join(data, known, by).groupBy(*by, "n", "_pair", "_low", "_high", "_x", "_y").agg(
            F.expr("count_if(_v <= _x)").alias("_upto"), F.expr("count_if(_v > _x AND _v < _y)").alias("_inside"),
            _grid("CASE WHEN _v > _x AND _v < _y THEN _v END").alias("_grid"),
        ).selectExpr(*keys, "n", "_pair", "_low", "_high", *_around("_low - _upto", "_high - _upto", "_inside", "_x", "_y")))
    counts = null_safe_join(data, known, by).where("_v <= _y").selectExpr(
        *keys, "n", "_pair", "_low", "_high", "CASE WHEN _v >= _x THEN _v END AS _v").groupBy(
        *by, "n", "_pair", "_low", "_high", "_v").agg(F.count("*").alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*by, "_pair").orderBy(F.asc_nulls_first("_v")))
    return counts.withColumn("_upto", upto).groupBy(*by, "n").agg(*[
        F.expr(f"min(CASE WHEN _pair = {j} AND _upto > _{side} THEN _v END)").alias(f"{side}{j}")
        for j in range(len(ranks)) for side in ("low", "high")])


def exact_quantiles(
    df: DataFrame,
    column: str | Column,
    qs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    list_limit: int = LIST_LIMIT,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``column`` per group of ``by``.

    NULL values are ignored. Returns one row per group that has a value, with the ``by``
    columns, ``n`` (the count of values) and one column per quantile. With groups the result
    is stored, so that Spark knows its size when it is joined.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(qs))]
    value = F.col(column) if isinstance(column, str) else column
    data = df.select(*by, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    places = [f"{float(q)!r}D * (n - 1)" for q in qs]
    found = values_at_ranks(data, by, [(f"floor({p})", f"ceil({p})") for p in places], list_limit).selectExpr(
        *[f"`{c}`" for c in by], "n", *[
            f"if(low{i} = high{i}, low{i}, low{i} + (high{i} - low{i}) * ({p} - floor({p}))) AS `{name}`"
            for i, (p, name) in enumerate(zip(places, names))])
    return materialize(found, "quantiles") if by else found


def exact_quantile(df: DataFrame, column: str | Column, q: float, by: Sequence[str] = (), name: str = "q") -> DataFrame:
    """One exact quantile per group, as a small stored table; see :func:`exact_quantiles`."""
    return exact_quantiles(df, column, [q], by, [name]).drop("n")


def exact_quantile_values(df: DataFrame, column: str | Column, qs: Sequence[float]) -> list[float | None]:
    """Table-wide exact quantiles as plain numbers (``None`` when there is no value)."""
    res = exact_quantiles(df, column, qs, (), [f"q{i}" for i in range(len(qs))]).first()
    if res is None:
        return [None] * len(qs)
    return [res[f"q{i}"] for i in range(len(qs))]


def exact_quantile_value(df: DataFrame, column: str | Column, q: float) -> float | None:
    """One table-wide exact quantile as a plain number (``None`` when there is no value)."""
    return exact_quantile_values(df, column, [q])[0]


def rank_select(df: DataFrame, column: str, ranks: Sequence[int]) -> list[float]:
    """Exact values at 0-based ``ranks`` of a number column in ascending order (NULLs ignored)."""
    if not ranks:
        return []
    data = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    row = values_at_ranks(data, (), [(str(int(r)), str(int(r))) for r in ranks]).first()
    found = [row and row[f"low{j}"] for j in range(len(ranks))]
    if None in found or min(ranks) < 0:
        raise ValueError("ranks must lie between 0 and the number of values")
    return found


def kth_smallest_long(df: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The ``k``-th smallest (1-based) value of a 64-bit integer column, exactly.

    A radix select over four 16-bit digits, most significant first: each pass
    counts the rows per digit among the rows whose higher digits are already
    fixed, so each read-back table has at most 65,536 rows whatever the table
    size. Returns the value and the number of rows strictly below it.
    NULLs are ignored; ``k`` must lie between 1 and the count of values.
    """
    v = F.col(column)
    data = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    prefix_cond = F.lit(True)
    below = 0
    need = k
    value = 0
    for level in range(4):
        shift = 48 - 16 * level
        if level == 0:
            digit = F.shiftright(F.col("_v"), shift)  # signed top digit keeps the order of negatives
        else:
            digit = F.shiftright(F.col("_v"), shift).bitwiseAND(F.lit(0xFFFF))
        hist = data.where(prefix_cond).groupBy(digit.alias("d")).agg(F.count(F.lit(1)).alias("c")).collect()
        acc = 0
        chosen = None
        for row in sorted(hist, key=lambda r: r["d"]):
            if acc + row["c"] >= need:
                chosen = row["d"]
                break
            acc += row["c"]
        if chosen is None:
            raise ValueError(f"k={k} exceeds the number of values")
        below += acc
        need -= acc
        prefix_cond = prefix_cond & (digit == F.lit(chosen))
        value = chosen if level == 0 else (value << 16) | chosen
    return value, below


def kth_smallest_longs(df: DataFrame, specs: Sequence[tuple[str, int]]) -> list[tuple[int, int]]:
    """:func:`kth_smallest_long` for several (column, k) pairs, sharing each pass.

    Every level of the radix select counts the digits of all columns in one job
    over a stacked view (column index, value), so the table is read four times
    in all, and each read-back has at most 65,536 rows per column.
    """
    m = len(specs)
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.col(c).cast("long").alias("_v")) for i, (c, _) in enumerate(specs)])))
    stacked = stacked.where(F.col("_v").isNotNull())
    need = [k for _, k in specs]
    below = [0] * m
    value = [0] * m
    fixed: list[list[int]] = [[] for _ in range(m)]
    for level in range(4):
        shift = 48 - 16 * level
        digit = F.shiftright(F.col("_v"), shift)
        if level:
            digit = digit.bitwiseAND(F.lit(0xFFFF))
        cond = F.lit(False)
        for i in range(m):
            ci = F.col("_i") == F.lit(i)
            for lv, d in enumerate(fixed[i]):
                sh = 48 - 16 * lv
                dg = F.shiftright(F.col("_v"), sh)
                if lv:
                    dg = dg.bitwiseAND(F.lit(0xFFFF))
                ci = ci & (dg == F.lit(d))
            cond = cond | ci
        hist = stacked.where(cond).groupBy("_i", digit.alias("d")).agg(F.count(F.lit(1)).alias("c")).collect()
        for i in range(m):
            acc, chosen = 0, None
            for row in sorted((r for r in hist if r["_i"] == i), key=lambda r: r["d"]):
                if acc + row["c"] >= need[i]:
                    chosen = row["d"]
                    break
                acc += row["c"]
            if chosen is None:
                raise ValueError(f"k={specs[i][1]} exceeds the number of values of {specs[i][0]}")
            below[i] += acc
            need[i] -= acc
            fixed[i].append(chosen)
            value[i] = chosen if level == 0 else (value[i] << 16) | chosen
    return list(zip(value, below))
