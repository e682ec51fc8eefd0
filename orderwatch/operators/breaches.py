"""Where SLA breaches concentrate, whether warnings foretold them, and what customers do after them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.numeric import EXACT, exact_sum, pct_half_up
from orderwatch.session import materialize

BREACHES = F.coalesce(F.sum("sla_breach"), F.lit(0)).cast("long")
# Attributes whose combinations are searched for hotspots, in the order they are named.
ATTRIBUTES = ["region", "team", "category", "quarter"]
# Orders that count together when looking for what follows them.
SAME_MOMENT = ["customer_id", "date", "team", "sla_breach"]
# The most orders of one customer that a single task puts in order.
BUSY_CUSTOMER = 100_000
# Orders that one task holds, of all its customers together.
ORDERS_PER_TASK = 500_000


def _whole(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def early_warning_backtest(ops: DataFrame, warnings: DataFrame, risk_scores: DataFrame) -> DataFrame:
    """Per signal and label: how often a team's breach rate rose in its next month, and that month's rate.

    ``warnings`` has the ``trend`` and ``risk_scores`` the ``risk_level`` of each team and month.
    A team's next month is its next one with orders; its last month is not judged.
    """
    per_team = Window.partitionBy("team").orderBy("month")
    months = ops.groupBy("team", "month").agg(F.count(F.lit(1)).alias("n"), BREACHES.alias("b"))
    judged = months.withColumns({"next_n": F.lead("n").over(per_team), "next_b": F.lead("b").over(per_team)}).where(
        F.col("next_n").isNotNull())
    signals = warnings.select("team", "month", F.lit("efficiency").alias("signal"), F.col("trend").alias("label")).unionByName(
        risk_scores.select("team", "month", F.lit("risk").alias("signal"), F.col("risk_level").alias("label")))
    worse = _whole("next_b") * _whole("n") > _whole("b") * _whole("next_n")
    return judged.join(signals, ["team", "month"]).groupBy("signal", "label").agg(
        F.count(F.lit(1)).alias("team_months"),
        F.count_if(worse).alias("worsened"),
        pct_half_up(F.count_if(worse), F.count(F.lit(1))).alias("worsened_pct"),
        pct_half_up(F.sum("next_b"), F.sum("next_n")).alias("next_breach_rate_pct"),
    ).orderBy("signal", "label")


def _exceeds(sigmas: int = 3) -> Column:
    """True where ``b`` of ``n`` orders lies over ``sigmas`` deviations above the parent's rate ``pb / pn``.

    ``b > n p + s sqrt(n p (1 - p))`` is ``d > 0`` and ``d^2 > s^2 n pb (pn - pb)`` with
    ``d = b pn - n pb``, all whole numbers. The right side stays below the square of the limit for
    ``d``, so limiting ``d`` keeps its square within 38 digits and changes no outcome.
    """
    d = _whole("b") * _whole("pn") - _whole("n") * _whole("pb")
    limited = F.least(d, F.lit(9 * 10**18).cast("decimal(38,0)")).cast("decimal(19,0)")
    spread = (_whole("n") * _whole("pb")).cast("decimal(38,0)") * (_whole("pn") - _whole("pb")) * F.lit(sigmas**2)
    return F.when(d > 0, limited * limited > spread).otherwise(F.lit(False))


def breach_hotspots(ops: DataFrame) -> DataFrame:
    """Groups of one to four attributes that breach more than each wider group around them explains.

    Orders are counted once per full combination; every wider group adds these counts up. A
    group's parents are the groups with one of its attributes left out.
    """
    finest = ops.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), BREACHES.alias("b"))
    # Bit i of ``unused`` is set where the i-th attribute from the right is left out.
    groups = finest.cube(*ATTRIBUTES).agg(
        F.sum("n").alias("n"), F.sum("b").alias("b"), F.grouping_id().cast("long").alias("unused"))
    bits = {a: 1 << (len(ATTRIBUTES) - 1 - i) for i, a in enumerate(ATTRIBUTES)}

    def used(a: str) -> Column:
        return F.col("unused").bitwiseAND(F.lit(bits[a])) == 0

    widened = groups.withColumn("_drop", F.explode(F.filter(
        F.array(*[F.when(used(a), F.lit(a)) for a in ATTRIBUTES]), lambda x: x.isNotNull())))
    left_out = reduce(lambda acc, a: acc.when(F.col("_drop") == a, F.lit(bits[a])), ATTRIBUTES, F)
    widened = widened.select(
        *ATTRIBUTES, "n", "b", "unused", (F.col("unused") + left_out).alias("p_unused"),
        *[F.when(F.col("_drop") != a, F.col(a)).alias(f"p_{a}") for a in ATTRIBUTES])
    parents = groups.select(F.col("n").alias("pn"), F.col("b").alias("pb"), F.col("unused").alias("q_unused"),
                            *[F.col(a).alias(f"q_{a}") for a in ATTRIBUTES])
    same = reduce(lambda acc, a: acc & F.col(f"p_{a}").eqNullSafe(F.col(f"q_{a}")), ATTRIBUTES,
                  F.col("p_unused") == F.col("q_unused"))
    judged = widened.join(parents, same).groupBy("unused", *ATTRIBUTES, "n", "b").agg(
        F.bool_and(_exceeds()).alias("hot"), F.max(pct_half_up("pb", "pn")).alias("parent_rate_pct"))
    return judged.where("hot").select(
        F.concat_ws(",", *[F.when(used(a), F.lit(a)) for a in ATTRIBUTES]).alias("attributes"),
        *ATTRIBUTES, F.col("n").alias("orders"), F.col("b").alias("breaches"),
        pct_half_up("b", "n").alias("breach_rate_pct"), "parent_rate_pct",
    ).orderBy("attributes", *ATTRIBUTES)


def return_after_breach(ops: DataFrame, days: int = 90, busy: int = BUSY_CUSTOMER) -> DataFrame:
    """Per team and breach: how many customers order again within ``days``, and for how much.

    An order is judged if all its following ``days`` lie within the table. A customer's orders
    are moved once and judged where they lie; those of customers with over ``busy`` orders
    spread over tasks by day.
    """
    latest = ops.agg(F.max("date")).first()[0]
    span = F.make_dt_interval(F.lit(days))
    orders = ops.select(*SAME_MOMENT, "revenue_clean")
    counts = orders.groupBy(F.col("customer_id").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    # Stored, so Spark sees how small the table of busy customers is and joins it without a shuffle.
    large = materialize(counts.where(F.col("_n") > busy).select("_key"), "busy_customers")
    same = orders["customer_id"].eqNullSafe(large["_key"])
    tasks = orders.count() // ORDERS_PER_TASK + 1
    after = _ordered_after(orders.join(large, same, "left_anti").repartition(tasks, "customer_id"), span).unionByName(
        _ordered_after(orders.join(large, same, "left_semi"), span, by_day=True)).where(
        F.col("date") + span <= F.lit(latest).cast("timestamp_ntz"))
    returned = F.coalesce(F.sum(F.when(F.col("followed") > 0, F.col("orders"))), F.lit(0))
    return after.groupBy("team", "sla_breach").agg(
        F.sum("orders").alias("orders"),
        returned.alias("returned"),
        pct_half_up(returned, F.sum("orders")).alias("return_rate_pct"),
        (F.sum(F.col("revenue").cast("double") * F.col("orders")) / F.sum("orders")).alias("revenue_after"),
    ).orderBy("team", "sla_breach")


def _ordered_after(orders: DataFrame, span: Column, by_day: bool = False) -> DataFrame:
    """Orders added up per customer and moment, with the number and revenue of those in the ``span`` after it.

    That is the customer's running total at the end of the span less that at the moment itself.
    With ``by_day`` each day of a customer has a running total of its own that starts from the days before.
    """
    moments = orders.groupBy(*SAME_MOMENT).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(exact_sum("revenue_clean"), F.lit(0).cast(EXACT)).alias("revenue"))
    points = moments.select(*SAME_MOMENT, "orders", F.inline(F.array(
        F.struct(F.col("date").alias("at"), F.lit(-1).alias("sign"),
                 F.col("orders").alias("more"), F.col("revenue").alias("more_revenue")),
        F.struct((F.col("date") + span).alias("at"), F.lit(1).alias("sign"),
                 F.lit(0).cast("long").alias("more"), F.lit(0).cast(EXACT).alias("more_revenue")))))
    keys = ["customer_id"]
    if by_day:
        keys.append("day")
        points = points.withColumn("day", F.to_date("at"))
        earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        carried = points.groupBy("customer_id", "day").agg(
            F.sum("more").alias("more"), F.sum("more_revenue").cast(EXACT).alias("more_revenue")).select(
            "customer_id", "day", F.col("day").cast("timestamp_ntz").alias("at"),
            F.coalesce(F.sum("more").over(earlier), F.lit(0)).alias("more"),
            F.coalesce(F.sum("more_revenue").over(earlier), F.lit(0)).cast(EXACT).alias("more_revenue"))
        points = points.unionByName(carried, allowMissingColumns=True)
    # Orders of the same moment count together, whatever their order in the window.
    so_far = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = points.select(
        *SAME_MOMENT, "orders", "sign", F.sum("more").over(so_far).alias("total"),
        F.sum("more_revenue").over(so_far).alias("total_revenue")).where(F.col("sign").isNotNull())
    return totals.groupBy(*SAME_MOMENT).agg(
        F.first("orders").alias("orders"), F.sum(F.col("sign") * F.col("total")).alias("followed"),
        F.sum(F.when(F.col("sign") > 0, F.col("total_revenue")).otherwise(-F.col("total_revenue"))).alias("revenue"))
