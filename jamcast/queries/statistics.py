"""Queries for the group statistics and category codes fitted on labelled incidents."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import group_statistics as stats
from jamcast.operators.fitted_state import CLASS_RATE_EXPRS, HIGH_RATE_EXPR
from jamcast.plans import preparation
from jamcast.queries import inputs
from jamcast.sources.tables import read_table
from jamcast.storage.scratch import scratch_path, stage

_COLUMN_AND_VALUE = ("grouping AS column_name", "key1 AS value")


def group_median_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median duration by cause, by corridor, and by cause and priority."""
    required_columns = ("event_cause", "corridor", "priority", "duration_mins")
    staged = stage(
        inputs.load_with_positive_duration(spark, data_dir).select(*required_columns)
    )
    medians = stats.group_medians(staged.frame, stats.MEDIAN_GROUPINGS, staged.rows)
    return medians.withColumnRenamed("grouping", "grouped_by")


def group_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``group_median_durations`` using single-pass quantile sketches."""
    medians = stats.approx_group_medians(
        inputs.load_with_positive_duration(spark, data_dir), stats.MEDIAN_GROUPINGS
    )
    return medians.withColumnRenamed("grouping", "grouped_by")


def group_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents for each zone, corridor and police station."""
    sizes = stats.group_sizes(
        inputs.load_with_positive_duration(spark, data_dir),
        stats.single_column_groupings(stats.LOAD_COLUMNS),
    )
    return sizes.selectExpr(*_COLUMN_AND_VALUE, "events")


def cause_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution for each incident cause."""
    labelled = inputs.labelled(spark, data_dir, "event_cause")
    rate_exprs = [f"{expr} AS {name}" for name, expr in CLASS_RATE_EXPRS.items()]
    class_counts = stats.group_class_counts(
        labelled, stats.single_column_groupings(["event_cause"])
    )
    return class_counts.selectExpr("key1 AS event_cause", "events", *rate_exprs)


def group_high_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of High incidents for each zone, corridor, police station and corporation."""
    labelled = inputs.labelled(spark, data_dir, *stats.HIGH_RATE_COLUMNS)
    class_counts = stats.group_class_counts(
        labelled, stats.single_column_groupings(stats.HIGH_RATE_COLUMNS)
    )
    return class_counts.selectExpr(
        *_COLUMN_AND_VALUE, "events", "high_events", f"{HIGH_RATE_EXPR} AS high_rate"
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer code for each value of the nine categorical columns."""
    value_counts = stats.group_sizes(
        inputs.load_with_positive_duration(spark, data_dir),
        stats.single_column_groupings(stats.CATEGORY_COLUMNS),
    )
    return stats.with_codes(value_counts).selectExpr(*_COLUMN_AND_VALUE, "code")


def fitted_state_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish thresholds, feature order, codes and statistics, then reload and return the entries."""
    output_dir = scratch_path(spark, "state")
    preparation.publish_state(read_table(spark, data_dir, "incidents"), output_dir)
    return preparation.load_state(spark, output_dir).entries()
