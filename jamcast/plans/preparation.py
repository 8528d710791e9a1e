"""Standalone preprocessing jobs that publish cleaned incidents, thresholds and fitted state."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.fitted_state import GROUPS_TABLE, FittedState
from jamcast.operators.group_statistics import CATEGORY_COLUMNS
from jamcast.operators.labelling import THRESHOLDS_FILE, Thresholds, label_history
from jamcast.storage.outputs import OutputFolder

CLEANED_TABLE = "cleaned_incidents"


def publish_cleaned(incidents_df: DataFrame, output_dir: str) -> DataFrame:
    """Clean and write the incidents, and return the written table."""
    cleaned_df = clean_incidents(incidents_df)
    with OutputFolder(incidents_df.sparkSession, output_dir).commit() as version:
        return version.write(CLEANED_TABLE, cleaned_df)


def label_and_publish_thresholds(incidents_df: DataFrame, output_dir: str) -> DataFrame:
    """Label the incidents and save the fitted thresholds so that later runs label consistently."""
    history = label_history(clean_incidents(incidents_df), ["id"])
    with OutputFolder(incidents_df.sparkSession, output_dir).commit() as version:
        history.thresholds.save(version.spark, version.path(THRESHOLDS_FILE))
    return history.rows


def load_thresholds(spark: SparkSession, output_dir: str) -> Thresholds:
    """Load the latest thresholds published to ``output_dir``."""
    version = OutputFolder(spark, output_dir).latest(THRESHOLDS_FILE)
    return Thresholds.load(spark, version.path(THRESHOLDS_FILE))


def fit_state(cleaned_df: DataFrame) -> FittedState:
    """Fit thresholds, category encodings and group statistics, reading only the required columns."""
    return FittedState.fit(label_history(cleaned_df, CATEGORY_COLUMNS))


def publish_state(incidents_df: DataFrame, output_dir: str) -> None:
    """Fit the state on the incidents and publish it, replacing any previous version."""
    state = fit_state(clean_incidents(incidents_df))
    with OutputFolder(incidents_df.sparkSession, output_dir).commit() as version:
        state.save(version)


def load_state(spark: SparkSession, output_dir: str) -> FittedState:
    """Load the latest fitted state published to ``output_dir``."""
    return FittedState.load(OutputFolder(spark, output_dir).latest(GROUPS_TABLE))
