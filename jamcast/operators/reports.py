"""The twelve dashboard reports. Each takes labelled incidents and does not deduplicate them."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_format, desc, expr, lit, trunc, weekday

from jamcast.functions.levels import HIGH
from jamcast.functions.times import DAY_NAMES, utc_date, utc_hour
from jamcast.functions.values import lookup_by_index, round_half_up
from jamcast.operators.labelling import History
from jamcast.operators.quantiles import exact_quantiles
from jamcast.operators.ranking import with_sort_order
from jamcast.storage.scratch import stage

# Incident columns that the reports read, in addition to duration, closure flag and target.
REPORT_COLUMNS = (
    "event_type",
    "event_cause",
    "priority",
    "corridor",
    "zone",
    "police_station",
    "gba_identifier",
    "latitude",
    "longitude",
    "start_datetime",
)

# Each grid cell is about one kilometre wide.
MAP_CELLS_PER_DEGREE = 100


def events_by_cause(labelled: DataFrame) -> DataFrame:
    """Count incidents per cause, most frequent first."""
    return _rank_descending(_count_by(labelled, "event_cause"))


def events_by_hour(labelled: DataFrame) -> DataFrame:
    """Count incidents per UTC hour of the day."""
    return _count_by(labelled, utc_hour("start_datetime").alias("hour"))


def events_by_day(labelled: DataFrame) -> DataFrame:
    """Count incidents per UTC weekday; ``dow`` starts at Monday = 0."""
    counts_df = _count_by(labelled, weekday(utc_date("start_datetime")).alias("dow"))
    return counts_df.select(
        lookup_by_index(DAY_NAMES, "dow").alias("day"), "dow", "events"
    )


def closure_rate_by_cause(labelled: DataFrame) -> DataFrame:
    """Compute the road closure rate per cause, highest first."""
    rate = expr("count_if(requires_road_closure) / count(1) AS closure_rate")
    return _rank_descending(labelled.groupBy("event_cause").agg(rate))


def events_by_zone(labelled: DataFrame) -> DataFrame:
    """Count incidents per zone, busiest first."""
    return _rank_descending(_count_by(labelled, "zone"))


def median_duration_by_cause(
    labelled: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Compute the exact median duration per cause, longest first.

    Pass ``max_rows`` if the input is already materialized.
    """
    medians_df = exact_quantiles(
        labelled, ["event_cause"], "duration_mins", {"median_mins": 0.5}, max_rows
    )
    return _rank_descending(medians_df.drop("events"))


def monthly_trend(labelled: DataFrame) -> DataFrame:
    """Count incidents per UTC calendar month."""
    counts_df = _count_by(
        labelled, trunc(utc_date("start_datetime"), "month").alias("month")
    )
    return counts_df.select(date_format("month", "yyyy-MM").alias("ym"), "events")


def planned_vs_unplanned(labelled: DataFrame) -> DataFrame:
    """Count incidents per non-null event type, most frequent first."""
    return _rank_descending(
        _count_by(labelled.where("event_type IS NOT NULL"), "event_type")
    )


def congestion_by_corridor(labelled: DataFrame) -> DataFrame:
    """Compute the fraction of incidents labelled High per corridor, highest first."""
    rate = expr(f"count_if(target = {HIGH}) / count(1) AS high_rate")
    return _rank_descending(labelled.groupBy("corridor").agg(rate))


def events_by_corporation(labelled: DataFrame) -> DataFrame:
    """Count incidents per municipal corporation."""
    return _count_by(labelled, "gba_identifier")


def hotspots(labelled: DataFrame) -> DataFrame:
    """Return the high-priority road closures that have coordinates."""
    has_coordinates = "latitude IS NOT NULL AND longitude IS NOT NULL"
    return labelled.where(
        f"requires_road_closure AND priority = 'High' AND {has_coordinates}"
    ).select(
        "event_cause",
        "corridor",
        "zone",
        "police_station",
        "start_datetime",
        round_half_up("duration_mins", 1).alias("duration_mins"),
        "latitude",
        "longitude",
    )


def hotspot_grid(
    labelled: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate hotspots by grid cell, for when there are too many to plot individually.

    Each cell is identified by its south-west corner. Out-of-range coordinates are dropped.
    """
    corner_columns = [
        expr(f"floor({coordinate} * {cells_per_degree}) / {cells_per_degree} AS {edge}")
        for coordinate, edge in (("latitude", "south"), ("longitude", "west"))
    ]
    return (
        hotspots(labelled)
        .where("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .groupBy(*corner_columns, "event_cause")
        .agg(expr("count(1) AS of_cause"), expr("sum(duration_mins) AS minutes"))
        .groupBy("south", "west")
        .agg(
            expr("sum(of_cause) AS closures"),
            expr("round(sum(minutes), 1) AS closed_mins"),
            expr("min_by(event_cause, (-of_cause, event_cause)) AS main_cause"),
        )
    )


def dashboard_summary(labelled: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return the seven summary metrics as a single row.

    Pass ``max_rows`` if the input is already materialized; otherwise it is staged first.
    """
    if max_rows is None:
        required_columns = (
            "priority",
            "requires_road_closure",
            "event_type",
            "duration_mins",
            "corridor",
            "zone",
        )
        staged = stage(labelled.select(*required_columns))
        labelled, max_rows = staged.frame, staged.rows
    median_rows = exact_quantiles(
        labelled, [], "duration_mins", {"median": 0.5}, max_rows
    ).collect()
    median = lit(median_rows[0].median if median_rows else None).cast("double")
    return labelled.agg(
        expr("count(1) AS total_events"),
        expr("count_if(priority = 'High') AS high_priority"),
        expr("count_if(requires_road_closure) AS road_closures"),
        expr("count_if(event_type = 'planned') AS planned"),
        round_half_up(median, 1).alias("median_duration"),
        expr("count(DISTINCT corridor) AS corridors"),
        expr("count(DISTINCT zone) AS zones"),
    )


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        dashboard_summary,
        median_duration_by_cause,
        events_by_cause,
        events_by_hour,
        events_by_day,
        closure_rate_by_cause,
        events_by_zone,
        monthly_trend,
        planned_vs_unplanned,
        congestion_by_corridor,
        events_by_corporation,
        hotspots,
    )
}


def build_report(name: str, history: History) -> DataFrame:
    """Build the named report from a labelled history, which is already materialized and counted."""
    report_fn = REPORTS[name]
    needs_median = report_fn in (dashboard_summary, median_duration_by_cause)
    return (
        report_fn(history.rows, history.count)
        if needs_median
        else report_fn(history.rows)
    )


def to_metrics_table(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one table of ``report``, ``label`` and ``value``; hotspots are only counted."""

    def to_long_format(name: str, report_df: DataFrame) -> DataFrame:
        if name == "hotspots":
            metrics_df = report_df.selectExpr("'rows'", "count(1)")
        elif name == "dashboard_summary":
            metrics_df = report_df.unpivot([], report_df.columns, "label", "value")
        else:
            key_column, *_, metric_column = report_df.drop("sort_order").columns
            metrics_df = report_df.selectExpr(key_column, metric_column)
        return metrics_df.toDF("label", "value").selectExpr(
            f"'{name}' AS report", "string(label) AS label", "double(value) AS value"
        )

    return reduce(
        DataFrame.union,
        [to_long_format(name, report_df) for name, report_df in reports.items()],
    )


def _count_by(labelled: DataFrame, key: Column | str) -> DataFrame:
    return labelled.groupBy(key).agg(expr("count(1) AS events"))


def _rank_descending(report_df: DataFrame) -> DataFrame:
    """Rank a two-column (key, metric) report by descending metric, breaking ties by key."""
    key_column, metric_column = report_df.columns
    return with_sort_order(report_df, [desc(metric_column), key_column])
