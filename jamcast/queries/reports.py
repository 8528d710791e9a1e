"""Queries that compute individual dashboard reports and publish the full set."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import reports
from jamcast.operators.demand import peak_demand
from jamcast.plans import analytics
from jamcast.plans.register import Register
from jamcast.plans.serving import Snapshot
from jamcast.queries import inputs
from jamcast.session import run_concurrently
from jamcast.sources.tables import read_table, table_path
from jamcast.storage.scratch import scratch_path


def events_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents per cause, most frequent first."""
    return reports.events_by_cause(inputs.load_with_positive_duration(spark, data_dir))


def events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents per hour of the day."""
    return reports.events_by_hour(inputs.load_with_positive_duration(spark, data_dir))


def events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents per day of the week."""
    return reports.events_by_day(inputs.load_with_positive_duration(spark, data_dir))


def closure_rate_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank causes by road closure rate."""
    return reports.closure_rate_by_cause(
        inputs.load_with_positive_duration(spark, data_dir)
    )


def events_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents per zone, most frequent first."""
    return reports.events_by_zone(inputs.load_with_positive_duration(spark, data_dir))


def median_duration_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank causes by median incident duration."""
    return reports.median_duration_by_cause(
        inputs.load_with_positive_duration(spark, data_dir)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents per calendar month."""
    return reports.monthly_trend(inputs.load_with_positive_duration(spark, data_dir))


def planned_vs_unplanned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents per event type."""
    return reports.planned_vs_unplanned(
        inputs.load_with_positive_duration(spark, data_dir)
    )


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-priority road closures shown on the map."""
    return reports.hotspots(inputs.load_with_positive_duration(spark, data_dir))


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hotspots by map grid cell: count, total duration and main cause."""
    return reports.hotspot_grid(inputs.load_with_positive_duration(spark, data_dir))


def congestion_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank corridors by the proportion of incidents labelled High."""
    return reports.congestion_by_corridor(inputs.labelled(spark, data_dir, "corridor"))


def events_by_corporation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents per municipal corporation."""
    return reports.events_by_corporation(
        inputs.load_with_positive_duration(spark, data_dir)
    )


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's seven summary metrics."""
    return reports.dashboard_summary(
        inputs.load_with_positive_duration(spark, data_dir)
    )


def analytics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twelve reports and return their stored values as a metrics table."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return reports.to_metrics_table(
        analytics.publish_reports(incidents_df, scratch_path(spark, "reports"))
    )


def analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, merge the updates and republish, returning each metric before and after."""
    incidents_df = read_table(spark, data_dir, "incidents")
    output_dir = scratch_path(spark, "reports")
    register = Register(spark, scratch_path(spark, "register"))

    def merge_updates() -> None:
        register.start_from(incidents_df)
        register.merge(read_table(spark, data_dir, "incident_updates"))

    run_concurrently(
        lambda: analytics.publish_reports(incidents_df, output_dir), merge_updates
    )
    return analytics.refresh_reports(register.read(), output_dir)


def serving_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, load them into a serving snapshot and return its status."""
    return _load_snapshot(spark, data_dir).status()


def dashboard_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the response to each dashboard request and logged search as a JSON document."""
    searches_df = read_table(spark, data_dir, "event_searches")
    return _load_snapshot(spark, data_dir).export_documents(
        searches_df, scratch_path(spark, "documents")
    )


def station_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each police station's peak concurrent incidents and peak demand for personnel and barricades."""
    columns = ("id", "police_station", "event_cause", "start_datetime", "actual_end")
    return peak_demand(inputs.labelled(spark, data_dir, *columns).distinct())


def _load_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    output_dir = scratch_path(spark, "reports")
    analytics.publish_reports(read_table(spark, data_dir, "incidents"), output_dir)
    return Snapshot.load(spark, table_path(data_dir, "incidents"), output_dir)
