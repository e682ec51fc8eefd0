"""The five reporting views, published by name over the stored ``operations`` table.

The views are Spark SQL over the catalog table, so they always reflect its
current contents. Their rules match the DataFrame reports of the same names:
exact decimal sums rounded half to even, half-up rates from integer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


DATABASE = "risk_monitoring"

# 100 * hits / n rounded half up at one decimal, from integers.
_HALF_UP = "(((2000 * {h} + {n}) - pmod(2000 * {h} + {n}, 2 * {n})) / (2 * {n})) / 10.0"

MONTHLY_KPI_VIEW = """
SELECT month,
       min(date) AS month_start_date,
       count(order_id) AS total_orders,
       CAST(bround(sum(CAST(revenue_clean AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue,
       CAST(bround(sum(CAST(profit AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_profit,
       CAST(bround(sum(CAST(profit_margin AS DECIMAL(38,10))) / count(profit_margin), 2) AS DOUBLE)
         AS avg_profit_margin,
       CAST(bround(sum(CAST(efficiency_score AS DECIMAL(38,10))) / count(efficiency_score), 2) AS DOUBLE)
         AS avg_efficiency
FROM {db}.operations
GROUP BY month
ORDER BY month_start_date, month
"""

REGIONAL_KPI_VIEW = """
SELECT region,
       count(order_id) AS total_orders,
       CAST(bround(sum(CAST(revenue_clean AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue,
       CAST(bround(sum(CAST(profit_margin AS DECIMAL(38,10))) / count(profit_margin), 2) AS DOUBLE) AS avg_margin,
       """ + _HALF_UP.format(h="sum(is_delayed)", n="count(1)") + """ AS delay_rate_pct,
       CAST(coalesce(sum(sla_breach), 0) AS BIGINT) AS total_sla_breaches
FROM {db}.operations
GROUP BY region
ORDER BY total_revenue DESC, region
"""

ANOMALY_VIEW = """
SELECT order_id, date, region, team,
       rint(revenue * 100) / 100 AS original_revenue,
       rint(revenue_clean * 100) / 100 AS cleaned_revenue,
       rint((revenue - revenue_clean) * 100) / 100 AS amount_clipped,
       profit_margin,
       status
FROM {db}.operations
WHERE revenue_flag = 1
ORDER BY revenue DESC, order_id
"""

SLA_RISK_VIEW = """
SELECT team, region, total_orders, total_breaches,
       CASE WHEN total_orders > 0 THEN """ + _HALF_UP.format(h="total_breaches", n="total_orders") + """ END
         AS breach_rate_pct,
       avg_processing_hrs
FROM (
  SELECT team, region,
         count(order_id) AS total_orders,
         CAST(coalesce(sum(sla_breach), 0) AS BIGINT) AS total_breaches,
         CAST(bround(sum(CAST(processing_time_hrs AS DECIMAL(38,10))) / count(processing_time_hrs), 2) AS DOUBLE)
           AS avg_processing_hrs
  FROM {db}.operations
  GROUP BY team, region
)
ORDER BY breach_rate_pct DESC, team, region
"""

EARLY_WARNING_VIEW = """
SELECT team, month,
       CAST(bround(e, 2) AS DOUBLE) AS efficiency,
       CAST(bround(e1, 2) AS DOUBLE) AS last_month,
       CASE WHEN e < e1 AND e1 < e2 THEN 'WARNING' ELSE 'Stable' END AS trend
FROM (
  SELECT team, month, e,
         lag(e, 1) OVER (PARTITION BY team ORDER BY month) AS e1,
         lag(e, 2) OVER (PARTITION BY team ORDER BY month) AS e2
  FROM (
    SELECT team, month,
           sum(CAST(efficiency_score AS DECIMAL(38,10))) / count(efficiency_score) AS e
    FROM {db}.operations
    GROUP BY team, month
  )
)
ORDER BY team, month
"""

VIEWS = {
    "monthly_kpi_view": MONTHLY_KPI_VIEW,
    "regional_kpi_view": REGIONAL_KPI_VIEW,
    "anomaly_view": ANOMALY_VIEW,
    "sla_risk_view": SLA_RISK_VIEW,
    "early_warning_view": EARLY_WARNING_VIEW,
}


def publish_views(spark: SparkSession, database: str = DATABASE) -> None:
    """Create or replace the five reporting views over ``{database}.operations``."""
    for name, sql in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(db=database)}")


def published_objects(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Name, kind and current row count of the table and views in ``database``."""
    parts = [
        spark.table(f"{database}.operations").agg(
            F.lit("operations").alias("name"), F.lit("table").alias("kind"), F.count(F.lit(1)).alias("row_count")
        )
    ]
    for name in VIEWS:
        parts.append(
            spark.table(f"{database}.{name}").agg(
                F.lit(name).alias("name"), F.lit("view").alias("kind"), F.count(F.lit(1)).alias("row_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
