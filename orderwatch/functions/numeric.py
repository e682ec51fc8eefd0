"""Column helpers for exact money arithmetic and the two rounding rules.

Float sums depend on the order of addition, so sums that are reported are taken
as decimals and only turned back into doubles after rounding. Two rounding
rules are in use:

* floats are rounded half to even (``rint(x * 10^d) / 10^d``);
* percentages of two integer counts are rounded half up from the exact ratio,
  using integer arithmetic only, so ``1 in 16`` gives ``6.3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to add doubles exactly; 28 integer digits leave room for any total.
EXACT = "decimal(38,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round a double half to even at ``digits`` decimals."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def finite_or_null(c: str | Column) -> Column:
    """NaN and plus or minus infinity become NULL; other values pass through."""
    x = _col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def is_missing(c: str | Column) -> Column:
    """True for NULL, NaN and plus or minus infinity."""
    x = _col(c)
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of a double column, as a decimal."""
    return F.sum(_col(c).cast(EXACT))


def rounded_sum(c: str | Column, digits: int = 2) -> Column:
    """Exact sum, rounded half to even at ``digits`` decimals, as a double."""
    return F.bround(exact_sum(c), digits).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Order-independent mean of a double column, as a double (NULL when empty)."""
    x = _col(c)
    return (exact_sum(x) / F.count(x)).cast("double")


def rounded_mean(c: str | Column, digits: int = 2) -> Column:
    """Exact mean rounded half to even at ``digits`` decimals."""
    x = _col(c)
    return F.bround(exact_sum(x) / F.count(x), digits).cast("double")


def pct_half_up(hits: str | Column, total: str | Column) -> Column:
    """``100 * hits / total`` rounded half up at one decimal, from integers.

    ``((2000 * hits + total) div (2 * total)) / 10``; NULL when total is 0.
    """
    h = _col(hits).cast("long")
    n = _col(total).cast("long")
    a = F.lit(2000) * h + n
    b = F.lit(2) * n
    # a - (a mod b) is a multiple of b, so the division below is exact.
    return F.when(n > 0, ((a - F.pmod(a, b)) / b) / F.lit(10.0))


def pct(hits: str | Column, total: str | Column) -> Column:
    """Unrounded ``100 * hits / total`` as a double; NULL when total is 0."""
    return F.try_divide(_col(hits).cast("double") * F.lit(100.0), _col(total).cast("double"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long (0 on no rows)."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long")
