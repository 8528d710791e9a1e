"""Queries for prediction requests and the response plans derived from external model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamcast.functions.levels import LEVEL_PROBABILITIES
from jamcast.operators import recommendations as advice
from jamcast.operators.fitted_state import FittedState
from jamcast.plans.scoring import validate_requests
from jamcast.queries import inputs
from jamcast.sources.requests import ACCEPTED, EVENT_COLUMNS
from jamcast.sources.tables import read_table
from jamcast.storage.scratch import scratch_path


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation outcome and store rejected requests with their reason."""
    requests = read_table(spark, data_dir, "predict_requests")
    outcomes = validate_requests(requests, scratch_path(spark, "rejections"))
    return outcomes.withColumn("is_accepted", col("outcome") == ACCEPTED)


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request as a typed event, with defaults for missing fields."""
    return inputs.events(spark, data_dir).selectExpr("request_id", *EVENT_COLUMNS)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request category values not seen in training, which scoring encodes as 0."""
    return FittedState.fit_codes(
        inputs.load_with_positive_duration(spark, data_dir)
    ).unseen_categories(inputs.events(spark, data_dir))


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted soft vote over logged member scores, with its level and confidence."""
    predictions = advice.with_verdict(
        advice.vote(read_table(spark, data_dir, "member_scores"))
    )
    return predictions.selectExpr(
        "request_id",
        *LEVEL_PROBABILITIES,
        "congestion_level",
        "congestion_label",
        *advice.PERCENTAGES,
        "confidence_pct",
    )


def request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts and diversion routes for each accepted request."""
    events_with_alerts = advice.with_advice(
        inputs.events(spark, data_dir), inputs.load_diversions(spark, data_dir)
    )
    return events_with_alerts.select(
        "request_id", "corridor", "alerts", "diversion_routes"
    )


def request_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response plan for each accepted request with valid scores."""
    plans = advice.with_plan(
        _voted_events(spark, data_dir), inputs.load_diversions(spark, data_dir)
    )
    return plans.selectExpr("request_id", *advice.PLAN_COLUMNS, *advice.PERCENTAGES)


def station_staffing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the required personnel and barricades by police station and day."""
    return advice.station_staffing(advice.with_staffing(_voted_events(spark, data_dir)))


def diversion_route_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events diverted onto each route per day, and the closures on that route."""
    predictions = advice.with_verdict(_voted_events(spark, data_dir))
    return advice.route_load(
        inputs.load_diversions(spark, data_dir).attach(predictions)
    )


def _voted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = advice.vote(read_table(spark, data_dir, "member_scores"))
    return inputs.events(spark, data_dir).join(votes, "request_id")
