"""orderwatch: finds where order handling goes wrong, as Spark DataFrame jobs.

It audits and cleans raw order feeds, derives profit, calendar and efficiency
features, and reports KPIs, anomalies, SLA risk, declining teams, team risk
scores and revenue held up in bottlenecks.
"""

__version__ = "0.1.0"
