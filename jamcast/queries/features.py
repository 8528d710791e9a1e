"""Queries for individual feature groups and the full feature table."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.models.experiments import holdout_features
from jamcast.operators import features
from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.drift import feature_drift
from jamcast.operators.feature_table import with_features
from jamcast.operators.fitted_state import (
    FITTED_CODES,
    FITTED_FEATURES,
    FITTED_STATISTICS,
    FittedState,
)
from jamcast.operators.labelling import with_target
from jamcast.operators.versions import updates_of_new_ids
from jamcast.plans.preparation import fit_state
from jamcast.queries import inputs
from jamcast.sources.tables import read_table


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar, peak-hour and cyclic features for each incident."""
    return _select_row_features(spark, data_dir, *features.TIME_FEATURES)


def domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's severity and its closure, planning, priority and response flags."""
    return _select_row_features(spark, data_dir, *features.DOMAIN_FEATURES)


def detail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record completeness features for each incident."""
    return _select_row_features(spark, data_dir, *features.DETAIL_FEATURES)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's interaction terms: severity and road closure multiplied by other flags."""
    return _select_row_features(spark, data_dir, *features.INTERACTIONS)


def group_stat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted group medians, loads and rates for each incident, with defaults for unseen keys."""
    cleaned_df = inputs.load_cleaned(spark, data_dir)
    return (
        fit_state(cleaned_df)
        .attach(cleaned_df, FITTED_STATISTICS)
        .select("id", *FITTED_STATISTICS)
    )


def category_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each incident's categorical columns, mapping unseen values to 0."""
    state = FittedState.fit_codes(inputs.load_with_positive_duration(spark, data_dir))
    return state.attach(inputs.load_cleaned(spark, data_dir), FITTED_CODES).select(
        "id", *FITTED_CODES
    )


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and all 63 features for each labelled incident, including duplicates."""
    data = inputs.load_training_data(spark, data_dir)
    return features.select_model_inputs(
        data.featured(data.history.rows), "id", "target"
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics and category codes for the training and hold-out sets, fitted on the training set only."""
    features_df = holdout_features(
        inputs.load_training_data(spark, data_dir), leak_free=True
    )
    return features_df.selectExpr("id", "target", "side", *FITTED_FEATURES)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 63 features for each accepted request, using the state fitted on the incidents."""
    state = fit_state(inputs.load_cleaned(spark, data_dir))
    return features.select_model_inputs(
        with_features(inputs.events(spark, data_dir), state), "request_id"
    )


def new_incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 63 features for incidents found only in the updates, using the state fitted on the snapshot."""
    incidents_df = read_table(spark, data_dir, "incidents")
    state = fit_state(clean_incidents(incidents_df))
    new_df = clean_incidents(
        updates_of_new_ids(
            read_table(spark, data_dir, "incident_updates"), incidents_df
        )
    )
    features_df = with_features(with_target(new_df, state.thresholds), state)
    return features.select_model_inputs(
        features_df, "id", "status", "duration_mins", "target"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training data and the prediction requests."""
    data = inputs.load_training_data(spark, data_dir)
    return feature_drift(
        data.featured(data.history.rows),
        with_features(inputs.events(spark, data_dir), data.state),
    )


def _select_row_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return features.with_stateless_features(
        inputs.load_cleaned(spark, data_dir)
    ).selectExpr("id", *columns)
