"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Reports read the clean orders table, which is built once per session and input
folder by :func:`orderwatch.plans.etl.clean_orders_stored`. Jobs that write
outputs put them in a fresh folder under the session's shared work folder
unless the caller names one.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.operators import anomalies, cleaning, dashboard, kpis, quality, risk
from orderwatch.plans.etl import clean_orders_location, clean_orders_stored, kept_orders_stored, nulls_left
from orderwatch.plans.views import DATABASE
from orderwatch.session import input_key, materialize, new_path, session_key
from orderwatch.sources.sinks import ensure_database, point_table, write_csv, write_json_report
from orderwatch.sources.tables import read_order_feed, table_path


def _ops(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_orders_stored(spark, base_dir)


_stats: dict = {}


def _stat(spark: SparkSession, base_dir: str, name: str) -> float | None:
    """A table-wide statistic of the stored clean orders, computed once per session and input.

    The stored table never changes once written, so its statistics can be reused.
    """
    from orderwatch.functions.quantiles import exact_quantile_value
    from orderwatch.functions.numeric import finite_or_null

    key = (session_key(spark), input_key(spark, table_path(base_dir, "order_feed")), name)
    if key not in _stats:
        ops = _ops(spark, base_dir)
        if name == "hours_p90":
            _stats[key] = exact_quantile_value(ops, "processing_time_hrs", 0.90)
        elif name == "efficiency_median":
            _stats[key] = exact_quantile_value(ops.select(finite_or_null("efficiency_score").alias("e")), "e", 0.5)
        else:
            raise KeyError(name)
    return _stats[key]


def _require_input(base_dir: str, name: str = "order_feed") -> None:
    path = table_path(base_dir, name)
    if not os.path.exists(path) and "://" not in path:
        raise FileNotFoundError(f"input table {name} not found at {path}")


# ---- audit and ETL -------------------------------------------------------------------------


def audit_raw_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality report of the raw order feed, written as one JSON document."""
    _require_input(base_dir)
    raw = read_order_feed(spark, base_dir)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    report = quality.quality_report(raw, as_of=stamp)
    write_json_report(report, os.path.join(out_dir or new_path(spark, "audit"), "quality_report"))
    return report


def clean_orders_etl(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     database: str = DATABASE) -> DataFrame:
    """The ETL: audit, clean, store table ``operations``, write the clean orders as CSV and report the nulls left."""
    out_dir = out_dir or new_path(spark, "etl")
    audit_raw_orders(spark, base_dir, out_dir)
    ops = _ops(spark, base_dir)
    ensure_database(spark, database)
    # The clean table is already stored once as Parquet: the catalog table points at it.
    point_table(spark, f"{database}.operations", clean_orders_location(spark, base_dir), ops.schema, ["month"])
    write_csv(ops, os.path.join(out_dir, "clean_orders_csv"))
    report_nulls_left(spark, base_dir, out_dir)
    return spark.table(f"{database}.operations").select(*ops.columns)


def report_nulls_left(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write how many delivered values are still missing after cleaning."""
    total = nulls_left(spark, base_dir)
    write_json_report(spark.range(1).select(F.lit(total).alias("remaining_nulls")), os.path.join(out_dir, "null_report"))


def parse_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw order's delivered date text beside its parsed time."""
    from orderwatch.functions.dates import with_parsed_date

    raw = read_order_feed(spark, base_dir).select("ingest_seq", F.col("date").alias("date_text"))
    return with_parsed_date(raw, "date_text", "date")


def publish_risk_views(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       database: str = DATABASE) -> DataFrame:
    """Store the clean orders as ``operations`` and publish the five views."""
    from orderwatch.plans.views import publish_views, published_objects

    ops = _ops(spark, base_dir)
    ensure_database(spark, database)
    point_table(spark, f"{database}.operations", clean_orders_location(spark, base_dir), ops.schema, ["month"])
    publish_views(spark, database)
    return published_objects(spark, database)


def repaired_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.repair_efficiency(_ops(spark, base_dir), _stat(spark, base_dir, "efficiency_median"))


def score_teams_and_bottlenecks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team risk scores and the bottleneck report, each written as CSV; returns the scores."""
    out_dir = out_dir or new_path(spark, "scores")
    ops = _ops(spark, base_dir)
    scores = risk.team_risk_scores(repaired_orders(spark, base_dir))
    write_csv(scores, os.path.join(out_dir, "team_risk_scores"))
    write_csv(risk.bottlenecks(ops, threshold=_stat(spark, base_dir, "hours_p90")),
              os.path.join(out_dir, "bottleneck_report"))
    return scores


def team_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team risk scores without writing them."""
    return risk.team_risk_scores(repaired_orders(spark, base_dir))


def full_refresh_run(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     database: str = DATABASE) -> DataFrame:
    """The whole refresh: audit, ETL, views and scoring; returns the run summary."""
    out_dir = out_dir or new_path(spark, "refresh")
    clean_orders_etl(spark, base_dir, out_dir, database)
    publish_risk_views(spark, base_dir, os.path.join(out_dir, "views"), database)
    score_teams_and_bottlenecks(spark, base_dir, os.path.join(out_dir, "scores"))
    raw = read_order_feed(spark, base_dir)
    from orderwatch.operators.reconcile import run_summary

    return run_summary(raw, kept_orders_stored(spark, base_dir), _ops(spark, base_dir))


# ---- KPIs ------------------------------------------------------------------------------------


def monthly_kpis(spark, base_dir):
    return kpis.monthly_kpis(_ops(spark, base_dir))


def revenue_month_over_month(spark, base_dir):
    return kpis.revenue_month_over_month(_ops(spark, base_dir))


def regional_kpis(spark, base_dir):
    return kpis.regional_kpis(_ops(spark, base_dir))


def team_efficiency_rank(spark, base_dir):
    return kpis.team_efficiency_rank(_ops(spark, base_dir))


def monthly_kpi_view(spark, base_dir):
    return kpis.monthly_kpi_view(_ops(spark, base_dir))


def regional_kpi_view(spark, base_dir):
    return kpis.regional_kpis(_ops(spark, base_dir))


def monthly_breach_rate(spark, base_dir):
    return kpis.monthly_breach_rate(_ops(spark, base_dir))


def quarterly_kpis(spark, base_dir):
    return kpis.quarterly_kpis(_ops(spark, base_dir))


def weekly_breach_trend(spark, base_dir):
    return kpis.weekly_breach_trend(_ops(spark, base_dir))


def category_kpis(spark, base_dir):
    return kpis.category_kpis(_ops(spark, base_dir))


def customer_order_summary(spark, base_dir):
    return kpis.customer_order_summary(_ops(spark, base_dir))


def revenue_change_drivers(spark, base_dir):
    return kpis.revenue_change_drivers(_ops(spark, base_dir))


def peak_workload(spark, base_dir):
    """The most orders each team has in process at one moment of each month."""
    from orderwatch.operators.workload import peak_workload as peak

    return peak(_ops(spark, base_dir))


# ---- anomalies -------------------------------------------------------------------------------


def revenue_spikes(spark, base_dir):
    return anomalies.revenue_spikes(_ops(spark, base_dir))


def processing_outliers(spark, base_dir):
    return anomalies.processing_outliers(_ops(spark, base_dir))


def team_delay_trend(spark, base_dir):
    return anomalies.team_delay_trend(_ops(spark, base_dir))


def delay_rate_change(spark, base_dir):
    return anomalies.delay_rate_change(_ops(spark, base_dir))


def anomaly_view(spark, base_dir):
    return anomalies.anomaly_view(_ops(spark, base_dir))


def monthly_anomaly_counts(spark, base_dir):
    return anomalies.monthly_anomaly_counts(_ops(spark, base_dir), slow_threshold=_stat(spark, base_dir, "hours_p90"))


def iterative_outlier_trimming(spark, base_dir):
    return anomalies.iterative_outlier_trimming(_ops(spark, base_dir))


# ---- risk ------------------------------------------------------------------------------------


def sla_breach_rates(spark, base_dir):
    return risk.sla_breach_rates(_ops(spark, base_dir))


def sla_risk_view(spark, base_dir):
    return risk.sla_risk_view(_ops(spark, base_dir))


def team_breach_rates(spark, base_dir):
    return risk.team_breach_rates(_ops(spark, base_dir))


def efficiency_decline(spark, base_dir):
    return risk.efficiency_decline(_ops(spark, base_dir))


def early_warning_view(spark, base_dir):
    return risk.early_warning_view(_ops(spark, base_dir))


def high_value_delayed(spark, base_dir):
    return risk.high_value_delayed(_ops(spark, base_dir))


def bottleneck_report(spark, base_dir):
    return risk.bottlenecks(_ops(spark, base_dir), threshold=_stat(spark, base_dir, "hours_p90"))


def monthly_team_risk_scores(spark, base_dir):
    return risk.monthly_team_risk_scores(repaired_orders(spark, base_dir))


def region_team_risk_matrix(spark, base_dir):
    return risk.region_team_risk_matrix(_ops(spark, base_dir), threshold=_stat(spark, base_dir, "hours_p90"))


def team_month_scorecard(spark, base_dir):
    return risk.team_month_scorecard(_ops(spark, base_dir))


def early_warning_backtest(spark, base_dir):
    """Whether past warnings and risk levels foretold more breaches in the month after."""
    from orderwatch.operators.breaches import early_warning_backtest as backtest

    return backtest(_ops(spark, base_dir), early_warning_view(spark, base_dir), monthly_team_risk_scores(spark, base_dir))


def breach_hotspots(spark, base_dir):
    """Groups of orders that breach more than any wider group explains."""
    from orderwatch.operators.breaches import breach_hotspots as hotspots

    return hotspots(_ops(spark, base_dir))


def return_after_breach(spark, base_dir, days: int = 90):
    """How often and for how much customers order again after breached and other orders."""
    from orderwatch.operators.breaches import return_after_breach as returns

    return returns(_ops(spark, base_dir), days)


# ---- dashboard -------------------------------------------------------------------------------


def filter_options(spark, base_dir):
    return dashboard.filter_options(_ops(spark, base_dir))


def default_months(spark, base_dir):
    return dashboard.default_months(_ops(spark, base_dir))


def select_orders(spark, base_dir, regions=None, months=None):
    """Clean orders of the given regions and months (by default those the dashboard opens with)."""
    return dashboard.select_orders(_ops(spark, base_dir), regions, months)


def selected_delay_by_region(spark, base_dir, regions=None, months=None):
    """Delay rate of each region over the selection, rounded to one decimal."""
    return dashboard.delay_by_region(select_orders(spark, base_dir, regions, months), digits=1)


def remaining_nulls(spark, base_dir, out_dir: str | None = None):
    """How many values are still missing after cleaning, for each delivered column; their total goes to a report."""
    report_nulls_left(spark, base_dir, out_dir or new_path(spark, "nulls"))
    return cleaning.nulls_by_column(_ops(spark, base_dir))


def kpi_snapshot(spark, base_dir, regions=None, months=None):
    return dashboard.kpi_snapshot(select_orders(spark, base_dir, regions, months))


def delay_by_region(spark, base_dir):
    return dashboard.delay_by_region(_ops(spark, base_dir))


def revenue_trend(spark, base_dir, regions=None, months=None):
    return dashboard.revenue_trend(select_orders(spark, base_dir, regions, months))


def flagged_orders(spark, base_dir, regions=None, months=None):
    return dashboard.flagged_orders(select_orders(spark, base_dir, regions, months))


def risk_alerts(spark, base_dir):
    return dashboard.risk_alerts(team_scores(spark, base_dir).orderBy(F.desc("risk_score"), "team"))


def risk_ranking(spark, base_dir):
    return dashboard.risk_ranking(team_scores(spark, base_dir))


def top_bottlenecks(spark, base_dir):
    return dashboard.top_bottlenecks(bottleneck_report(spark, base_dir))


def dashboard_refresh(spark, base_dir, regions=None, months=None, out_dir: str | None = None):
    """Write every dataset of the dashboard as CSV; returns the selection's delay rate by region.

    Filter choices, alerts, ranking and bottlenecks cover all orders, the rest the selection.
    """
    out_dir = out_dir or new_path(spark, "dashboard")
    selected = select_orders(spark, base_dir, regions, months)
    scores = materialize(team_scores(spark, base_dir), "team_scores")
    delays = dashboard.delay_by_region(selected, digits=1)
    for name, data in {
        "filter_options": filter_options(spark, base_dir),
        "kpi_snapshot": dashboard.kpi_snapshot(selected),
        "revenue_trend": dashboard.revenue_trend(selected),
        "flagged_orders": dashboard.flagged_orders(selected),
        "selected_delay_by_region": delays,
        "risk_alerts": dashboard.risk_alerts(scores.orderBy(F.desc("risk_score"), "team")),
        "risk_ranking": dashboard.risk_ranking(scores),
        "top_bottlenecks": top_bottlenecks(spark, base_dir),
    }.items():
        write_csv(data, os.path.join(out_dir, name))
    return delays


def repair_efficiency(spark, base_dir):
    return repaired_orders(spark, base_dir).select("order_id", "efficiency_score")


def efficiency_histogram(spark, base_dir):
    return dashboard.histogram(repaired_orders(spark, base_dir), "efficiency_score", 40)


# ---- quality and reconciliation --------------------------------------------------------------


def quality_log(spark, base_dir):
    return quality.quality_log(quality.quality_report(read_order_feed(spark, base_dir)))


def batch_quality_audit(spark, base_dir):
    return quality.batch_quality_audit(read_order_feed(spark, base_dir))


def month_completeness(spark, base_dir):
    """How long after a month's end its orders keep arriving."""
    from orderwatch.operators.arrivals import month_completeness as completeness

    return completeness(read_order_feed(spark, base_dir))


def monthly_data_drift(spark, base_dir):
    """Each load month's delivered data against the month before, column by column."""
    from orderwatch.operators.arrivals import monthly_data_drift as drift

    return drift(read_order_feed(spark, base_dir))


def duplicate_order_conflicts(spark, base_dir):
    return quality.duplicate_order_conflicts(read_order_feed(spark, base_dir))


def regional_status_pivot(spark, base_dir):
    from orderwatch.operators.reconcile import regional_status_pivot as pivot

    return pivot(_ops(spark, base_dir))


def standard_labels(spark, base_dir):
    from orderwatch.operators.labels import standard_labels as labels

    return labels(read_order_feed(spark, base_dir))


def reconciliation_workbook(spark, base_dir, out_dir: str | None = None):
    """Write the four sheets of the reconciliation workbook as CSV; returns the insights."""
    from orderwatch.operators import reconcile

    out_dir = out_dir or new_path(spark, "workbook")
    ops = _ops(spark, base_dir)
    found = materialize(reconcile.insights(
        ops, kpis.regional_kpis(ops), risk.efficiency_decline(ops), bottleneck_report(spark, base_dir)), "insights")
    for sheet, data in {
        "data_summary": reconcile.run_summary(read_order_feed(spark, base_dir), kept_orders_stored(spark, base_dir), ops),
        "quality_log": quality_log(spark, base_dir),
        "kpi_summary": reconcile.regional_status_pivot(ops),
        "insights": found,
    }.items():
        write_csv(data, os.path.join(out_dir, sheet))
    return found


# ---- landed CSV files ------------------------------------------------------------------------


def ingest_raw_csv(spark, base_dir, out_dir: str | None = None):
    """Type the landed CSV lines, quarantine rejects, append accepted rows to the raw orders table."""
    from orderwatch.sources.landed_csv import ingest_lines
    from orderwatch.sources.tables import read_feed_lines

    out_dir = out_dir or new_path(spark, "landed")
    good, _ = ingest_lines(read_feed_lines(spark, base_dir), os.path.join(out_dir, "raw_orders"),
                           os.path.join(out_dir, "quarantine"))
    return good


def landed_file_summary(spark, base_dir):
    from orderwatch.sources.landed_csv import landed_file_summary as summary
    from orderwatch.sources.tables import read_feed_lines

    return summary(read_feed_lines(spark, base_dir))


# ---- corrections -----------------------------------------------------------------------------


def upsert_order_corrections(spark, base_dir, out_dir: str | None = None):
    """Merge all corrections into the orders stored under ``out_dir``; returns the current orders.

    The first run stores the feed's orders. Later runs merge into what is stored, so the same
    corrections change nothing when they come again.
    """
    from orderwatch.sources.tables import read_order_corrections
    from orderwatch.streaming.merges import CorrectionStream

    merged = CorrectionStream(spark, out_dir or new_path(spark, "orders_state"), read_order_feed(spark, base_dir))
    merged.process(read_order_corrections(spark, base_dir), len(merged.winners.paths()))
    return merged.current()


def monthly_kpi_restatement(spark, base_dir):
    """Monthly figures as first reported beside those after corrections."""
    from orderwatch.plans import latest
    from orderwatch.sources.tables import read_order_corrections

    corrected = latest.latest_orders(read_order_corrections(spark, base_dir),
                                     latest.feed_deliveries(read_order_feed(spark, base_dir)))
    return latest.monthly_kpi_restatement(_ops(spark, base_dir), latest.clean_latest(corrected))


def consolidated_orders_refresh(spark, base_dir, out_dir: str | None = None, database: str = DATABASE):
    """Store one clean orders table from the feed, landed files and corrections; returns it.

    The deliveries are audited first, and file lines that do not fit are kept with a reason.
    """
    from orderwatch.plans import latest
    from orderwatch.sources.landed_csv import parse_lines, rejected
    from orderwatch.sources.tables import ORDER_VALUE_COLUMNS, read_feed_lines, read_order_corrections

    out_dir = out_dir or new_path(spark, "consolidated")
    lines = materialize(parse_lines(read_feed_lines(spark, base_dir)), "landed_lines")
    write_csv(rejected(lines), os.path.join(out_dir, "quarantine"))
    feed = latest.feed_deliveries(read_order_feed(spark, base_dir))
    files = latest.file_deliveries(lines.where(F.col("reason").isNull()))
    delivered = feed.select(*ORDER_VALUE_COLUMNS).unionByName(files.select(*ORDER_VALUE_COLUMNS))
    write_json_report(quality.quality_report(delivered), os.path.join(out_dir, "quality_report"))

    clean = latest.clean_latest(latest.latest_orders(read_order_corrections(spark, base_dir), feed, files),
                                by_month=True)
    path = new_path(spark, "consolidated_orders")
    stored = materialize(clean, "consolidated_orders", path, partition_by=["month"])
    ensure_database(spark, database)
    point_table(spark, f"{database}.consolidated_orders", path, clean.schema, ["month"])
    return stored


def order_status_transitions(spark, base_dir):
    from orderwatch.operators.corrections import order_status_transitions as transitions
    from orderwatch.sources.tables import read_order_corrections

    return transitions(read_order_feed(spark, base_dir), read_order_corrections(spark, base_dir))


def order_version_history(spark, base_dir, out_dir: str | None = None):
    """Bring the version history stored under ``out_dir`` up to date; returns all versions."""
    from orderwatch.operators.corrections import HISTORY_COLUMNS
    from orderwatch.plans.history import store_version_history
    from orderwatch.sources.tables import read_order_corrections

    history = store_version_history(read_order_feed(spark, base_dir), read_order_corrections(spark, base_dir),
                                    f"{out_dir or new_path(spark, 'order_history')}/versions")
    return history.select(*HISTORY_COLUMNS)


def inject_faults(spark, base_dir, seed: int = 42, spikes: int = 800, fraction: float = 0.03):
    """The order feed with ``spikes`` outliers and a ``fraction`` of missing values injected repeatably."""
    from orderwatch.operators.synth import inject_faults as inject

    return inject(read_order_feed(spark, base_dir), seed, spikes, fraction)


def restart_incremental_load(spark, base_dir, table_dir: str | None = None):
    """Load the order feed batch by batch into a stored raw table, resuming after any stop."""
    from orderwatch.plans.incremental import incremental_load

    return incremental_load(read_order_feed(spark, base_dir), table_dir or new_path(spark, "raw_orders"))


def refresh_impact(spark, base_dir, batch: int | None = None, out_dir: str | None = None):
    """How many already reported orders a load batch (by default the newest) changes, column by column.

    Each changed order is written with its old and new values to ``changed_orders`` under ``out_dir``.
    """
    from orderwatch.plans import impact

    raw = read_order_feed(spark, base_dir)
    newest = raw.agg(F.max("batch_id")).first()[0]
    batch = newest if batch is None else batch
    delivered = raw if batch == newest else raw.where(F.col("batch_id") <= F.lit(batch))
    return impact.refresh_impact(delivered, F.col("batch_id") < F.lit(batch),
                                 os.path.join(out_dir or new_path(spark, "impact"), "changed_orders"))


def erase_customers(spark, base_dir, customers: list[int] | None = None, out_dir: str | None = None):
    """Write every source table without the given customers (by default the largest); returns what was erased."""
    from orderwatch.plans.erasure import erase_customers as erase

    return erase(spark, base_dir, out_dir or new_path(spark, "erased"), customers)


# ---- sketches, samples and models ------------------------------------------------------------


def approx_revenue_percentiles(spark, base_dir):
    from orderwatch.operators.sketches import approx_revenue_percentiles as f

    return f(_ops(spark, base_dir))


def approx_hours_quantiles(spark, base_dir):
    from orderwatch.operators.sketches import approx_hours_quantiles as f

    return f(_ops(spark, base_dir))


def approx_distinct_customers(spark, base_dir):
    from orderwatch.operators.sketches import approx_distinct_customers as f

    return f(_ops(spark, base_dir))


def heavy_customers(spark, base_dir):
    from orderwatch.operators.sketches import heavy_customers as f

    return f(_ops(spark, base_dir))


def stratified_sample_orders(spark, base_dir, fraction: float = 0.01, seed: int = 42):
    from orderwatch.operators.sketches import stratified_sample

    return stratified_sample(_ops(spark, base_dir), fraction, seed)


def breach_risk_model(spark, base_dir):
    from orderwatch.operators.models import breach_risk_model as f

    return f(_ops(spark, base_dir))


def delay_forecast(spark, base_dir):
    from orderwatch.operators.models import delay_forecast as f

    return f(_ops(spark, base_dir))


# ---- streams ---------------------------------------------------------------------------------

_streams: dict = {}


def _order_stream(spark, base_dir, out_dir=None):
    """The raw order stream, run over all that has arrived.

    With ``out_dir`` it resumes from what an earlier run left there. Without, the reports of a
    session share one run for as long as the input stays the same.
    """
    from orderwatch.sources.tables import ORDER_FEED_SCHEMA
    from orderwatch.streaming.orders import run_order_stream
    from orderwatch.streaming.store import stream_table

    if out_dir:
        return run_order_stream(stream_table(spark, table_path(base_dir, "order_feed"), ORDER_FEED_SCHEMA), out_dir)
    key = ("orders", session_key(spark), input_key(spark, table_path(base_dir, "order_feed")))
    if key not in _streams:
        src = stream_table(spark, table_path(base_dir, "order_feed"), ORDER_FEED_SCHEMA)
        _streams[key] = run_order_stream(src, new_path(spark, "order_stream"))
    return _streams[key]


def stream_dedupe_orders(spark, base_dir, out_dir=None):
    return _order_stream(spark, base_dir, out_dir).deduped()


def stream_monthly_order_counts(spark, base_dir, out_dir=None):
    return _order_stream(spark, base_dir, out_dir).monthly_counts()


def stream_team_breach_rates(spark, base_dir, out_dir=None):
    return _order_stream(spark, base_dir, out_dir).team_breach_rates()


def stream_breach_alarms(spark, base_dir, out_dir=None):
    return _order_stream(spark, base_dir, out_dir).breach_alarms()


def stream_late_rows(spark, base_dir, out_dir=None):
    return _order_stream(spark, base_dir, out_dir).late_rows()


def stream_ingest_landed_files(spark, base_dir, out_dir=None):
    from orderwatch.sources.tables import FEED_LINES_SCHEMA
    from orderwatch.streaming.merges import run_landed_file_stream
    from orderwatch.streaming.store import stream_table

    src = stream_table(spark, table_path(base_dir, "feed_lines"), FEED_LINES_SCHEMA)
    return run_landed_file_stream(src, out_dir or new_path(spark, "landed_stream")).rows()


def stream_correction_merge(spark, base_dir, out_dir=None):
    from orderwatch.sources.tables import ORDER_CORRECTIONS_SCHEMA
    from orderwatch.streaming.merges import run_correction_stream
    from orderwatch.streaming.store import stream_table

    src = stream_table(spark, table_path(base_dir, "order_corrections"), ORDER_CORRECTIONS_SCHEMA)
    out_dir = out_dir or new_path(spark, "correction_stream")
    return run_correction_stream(src, read_order_feed(spark, base_dir), out_dir).current()


def correction_activity(spark, base_dir):
    """Monthly arrival of order corrections: kinds, orders touched, unknown orders, copies."""
    from orderwatch.operators.corrections import correction_activity as activity
    from orderwatch.sources.tables import read_order_corrections

    return activity(read_order_feed(spark, base_dir), read_order_corrections(spark, base_dir))
