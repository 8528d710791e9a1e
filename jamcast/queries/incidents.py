"""Queries that ingest, clean, upsert and label incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from jamcast.functions.levels import level_label
from jamcast.operators import audits, labelling
from jamcast.operators.labelling import DEFAULT_THRESHOLDS, THRESHOLDS_FILE, Thresholds
from jamcast.plans import ingest, preparation
from jamcast.plans.register import Register
from jamcast.queries import inputs
from jamcast.sources import csv_exports
from jamcast.sources.tables import read_table
from jamcast.storage.scratch import scratch_path


def incident_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into a single typed table, quarantining invalid records."""
    output_dir = scratch_path(spark, "ingest")
    ingest.ingest_exports(read_table(spark, data_dir, "incident_exports"), output_dir)
    return ingest.accepted_records(spark, output_dir)


def incident_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV export's missing and unknown columns and its accepted and rejected record counts."""
    return csv_exports.audit_exports(read_table(spark, data_dir, "incident_exports"))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the CSV exports and flag those with conflicting records."""
    records_df = csv_exports.parse_exports(
        read_table(spark, data_dir, "incident_exports")
    )
    return audits.find_duplicate_ids(
        records_df.where(col("outcome") == csv_exports.ACCEPTED)
    )


def incidents_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the incidents with parsed timestamps, durations and defaults for missing categories."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return preparation.publish_cleaned(incidents_df, scratch_path(spark, "cleaned"))


def incident_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparsable, defaulted and normalised values in each raw column."""
    return audits.profile_data_quality(read_table(spark, data_dir, "incidents"))


def incident_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into the stored incidents, keeping the latest version of each ID."""
    register = Register(spark, scratch_path(spark, "register"))
    register.start_from(read_table(spark, data_dir, "incidents"))
    register.merge(read_table(spark, data_dir, "incident_updates"))
    return register.read()


def incidents_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a congestion class to each incident with a positive duration and publish the thresholds."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return preparation.label_and_publish_thresholds(
        incidents_df, scratch_path(spark, "thresholds")
    )


def label_with_stored_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the default thresholds, then use them to label incidents without fitting."""
    path = f"{scratch_path(spark, 'thresholds')}/{THRESHOLDS_FILE}"
    DEFAULT_THRESHOLDS.save(spark, path)
    df = labelling.with_target(
        inputs.load_with_positive_duration(spark, data_dir),
        Thresholds.load(spark, path),
    )
    return df.select(
        "id", "duration_mins", "target", level_label("target").alias("congestion_label")
    )


def label_dropout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled incidents, and unlabelled incidents by exclusion reason."""
    return audits.count_label_outcomes(inputs.load_cleaned(spark, data_dir))


def duration_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two exact duration quantiles that separate the classes."""
    return labelling.duration_quantiles(
        inputs.load_with_positive_duration(spark, data_dir)
    )


def duration_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both thresholds from a single-pass quantile sketch, with the resulting exact class counts."""
    history = labelling.label_history(
        inputs.load_cleaned(spark, data_dir), approximate=True
    )
    threshold_columns = [
        value.alias(name) for name, value in history.thresholds.as_columns().items()
    ]
    return history.rows.agg(
        count("*").alias("labelled_rows"), *threshold_columns, *labelling.class_counts()
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, proportion and balanced training weight of each class."""
    return labelling.class_balance(inputs.labelled(spark, data_dir))
