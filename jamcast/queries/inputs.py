"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.feature_table import TrainingData
from jamcast.operators.labelling import label_history, filter_positive_duration
from jamcast.operators.recommendations import Diversions
from jamcast.plans.scoring import Scorer
from jamcast.plans.training import publish_forecaster
from jamcast.sources.requests import posted_events
from jamcast.sources.tables import read_table
from jamcast.storage.scratch import scratch_path


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all incidents."""
    return clean_incidents(read_table(spark, data_dir, "incidents"))


def load_with_positive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned incidents with a positive duration, for queries that do not need the target."""
    return filter_positive_duration(load_cleaned(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the given columns and the target for each incident with a positive duration."""
    return label_history(load_cleaned(spark, data_dir), columns).rows


def load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Load the labelled incidents, ready for feature engineering."""
    return TrainingData.from_cleaned(load_cleaned(spark, data_dir))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accepted prediction request into a typed event."""
    return posted_events(read_table(spark, data_dir, "predict_requests"))


def load_diversions(spark: SparkSession, data_dir: str) -> Diversions:
    """Load the diversion routes for each corridor."""
    return Diversions.from_table(read_table(spark, data_dir, "diversions"))


def build_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Train models on all labelled incidents, save them and reload them for scoring."""
    model_dir = scratch_path(spark, "models")
    publish_forecaster(load_training_data(spark, data_dir), model_dir)
    return Scorer.load(model_dir, read_table(spark, data_dir, "diversions"))
