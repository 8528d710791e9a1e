"""Evaluate predictions against officer feedback. Posts are deduplicated by ``post_id``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number, try_divide

from jamcast.functions import levels
from jamcast.functions.times import utc_date
from jamcast.functions.values import to_percent
from jamcast.operators import metrics
from jamcast.operators.recommendations import usable_scores, vote, with_verdict
from jamcast.operators.shaping import stack_groupings

SEGMENT_COLUMNS = ("event_cause", "corridor", "zone", "police_station")
WEIGHT_STEPS = 10
BAND_PCT = 10
WEIGHT_TENTHS_COLUMNS = ("tenths_a", "tenths_b", "tenths_c")


def is_prediction_correct() -> Column:
    """Compare the predicted and actual levels with null-safe equality; the result is never null."""
    return expr("predicted_level <=> actual_level")


def deduplicate_posts(feedback: DataFrame, *columns: str) -> DataFrame:
    """Return distinct posts with their predicted level, actual level and the given columns."""
    return feedback.selectExpr(
        "post_id", "predicted_level", "actual_level", *columns
    ).distinct()


def overall_accuracy(feedback: DataFrame) -> DataFrame:
    """Return one row with total posts, correct posts and percent accuracy (null if there are no posts)."""
    return compute_accuracy(deduplicate_posts(feedback))


def compute_accuracy(posts: DataFrame) -> DataFrame:
    """Compute ``overall_accuracy`` for posts that are already deduplicated."""
    return posts.agg(*_accuracy_aggregates()).withColumn(
        "accuracy_pct", to_percent(try_divide("correct", "total"))
    )


def daily_counts(posts: DataFrame) -> DataFrame:
    """Count ``total`` and ``correct`` posts per UTC day. Expects deduplicated posts."""
    return posts.groupBy(utc_date("submitted_at").alias("submitted_date")).agg(
        *_accuracy_aggregates()
    )


def daily_accuracy(counts: DataFrame) -> DataFrame:
    """Sum the counts by day and compute daily and cumulative accuracy."""
    # One row per calendar day, so this unpartitioned window stays small regardless of post volume.
    cumulative_window = Window.orderBy("submitted_date")
    running_total = F.sum("total").over(cumulative_window)
    running_correct = F.sum("correct").over(cumulative_window)
    return (
        counts.groupBy("submitted_date")
        .agg(F.sum("total").alias("total"), F.sum("correct").alias("correct"))
        .withColumns(
            {
                "accuracy_pct": to_percent(expr("correct / total")),
                "running_total": running_total,
                "running_accuracy_pct": to_percent(running_correct / running_total),
            }
        )
    )


def confusion_counts(feedback: DataFrame) -> DataFrame:
    """Compute the confusion matrix counts from which ``metrics`` derives its scores."""
    return metrics.count_outcomes(
        deduplicate_posts(feedback), "actual_level", "predicted_level"
    )


def accuracy_by_segment(feedback: DataFrame, events: DataFrame) -> DataFrame:
    """Compute accuracy and under- and over-prediction counts by event cause, corridor, zone and station."""
    aggregates = {
        "posts": count("*"),
        "correct": count_if(is_prediction_correct()),
        "too_low": expr("count_if(predicted_level < actual_level)"),
        "too_high": expr("count_if(predicted_level > actual_level)"),
    }
    # Pre-aggregate by request so the join is one-to-one, even for requests with many posts.
    request_counts = (
        deduplicate_posts(feedback, "request_id")
        .groupBy("request_id")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    segments = {name: (name,) for name in SEGMENT_COLUMNS}
    return (
        stack_groupings(
            request_counts.join(events, "request_id"), segments, *aggregates
        )
        .groupBy(col("grouping").alias("column_name"), col("key1").alias("value"))
        .agg(*[F.sum(name).alias(name) for name in aggregates])
        .withColumn("accuracy_pct", to_percent(expr("correct / posts")))
    )


def latest_reported_levels(feedback: DataFrame) -> DataFrame:
    """Return the latest valid actual level reported for each request, as ``target``."""
    return (
        feedback.where(f"request_id IS NOT NULL AND actual_level IN {levels.LEVELS}")
        .groupBy("request_id")
        .agg(expr("max_by(actual_level, (submitted_at, post_id)) AS target"))
    )


def rank_vote_weights(scores: DataFrame, feedback: DataFrame) -> DataFrame:
    """Run ``grid_search_weights`` on logged member scores, using officer-reported levels as labels."""
    valid_scores = usable_scores(scores.drop("scored_at"))
    return grid_search_weights(
        _posts_per_actual_level(feedback).join(valid_scores, "request_id")
    )


def grid_search_weights(samples: DataFrame) -> DataFrame:
    """Rank all weight combinations for the three ensemble members by descending macro F1.

    Weights are multiples of 0.1 that sum to 1. Each sample has the members' probabilities, an
    ``actual_level`` and a ``posts`` count used as its sample weight. All combinations are evaluated in
    one pass; only their counts are shuffled.
    """
    grid = ", ".join(
        f"({a}, {b}, {WEIGHT_STEPS - a - b})"
        for a in range(WEIGHT_STEPS + 1)
        for b in range(WEIGHT_STEPS + 1 - a)
    )
    # A placeholder row with zero posts keeps every combination in the result when the input is empty.
    placeholder = samples.sparkSession.sql("SELECT 0L AS posts")
    predictions = (
        samples.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr(
            "*", f"inline(array({grid})) AS ({', '.join(WEIGHT_TENTHS_COLUMNS)})"
        )
        .withColumns(
            levels.weighted_vote(
                [col(name) / WEIGHT_STEPS for name in WEIGHT_TENTHS_COLUMNS]
            )
        )
        .withColumn("voted", levels.most_likely_level())
    )
    rank_window = Window.orderBy(F.round("macro_f1", 12).desc(), *WEIGHT_TENTHS_COLUMNS)
    return (
        metrics.count_outcomes(
            predictions,
            "actual_level",
            "voted",
            by=WEIGHT_TENTHS_COLUMNS,
            weight="posts",
        )
        .select(
            *WEIGHT_TENTHS_COLUMNS,
            metrics.judged_rows().alias("cases"),
            metrics.accuracy().alias("accuracy"),
            metrics.macro_f1().alias("macro_f1"),
        )
        .withColumn("sort_order", row_number().over(rank_window))
    )


def confidence_calibration(scores: DataFrame, feedback: DataFrame) -> DataFrame:
    """Compute mean confidence and observed accuracy per predicted level and confidence band."""
    band_expr = (
        f"int(least(floor(confidence_pct / {BAND_PCT}) * {BAND_PCT}, {100 - BAND_PCT}))"
    )
    return (
        _posts_per_actual_level(feedback)
        .join(with_verdict(vote(scores)), "request_id")
        .groupBy("congestion_level", expr(band_expr).alias("band_from_pct"))
        .agg(
            expr("sum(posts) AS cases"),
            expr("sum(confidence_pct * posts) / sum(posts) AS mean_confidence_pct"),
            expr(
                "100 * sum(if(actual_level = congestion_level, posts, 0)) / sum(posts) AS right_pct"
            ),
        )
    )


def _posts_per_actual_level(feedback: DataFrame) -> DataFrame:
    """Count posts by request and valid actual level, giving at most three rows per request."""
    valid_posts = deduplicate_posts(
        feedback.where(f"actual_level IN {levels.LEVELS}"), "request_id"
    )
    return valid_posts.groupBy("request_id", "actual_level").agg(
        count("*").alias("posts")
    )


def _accuracy_aggregates() -> list[Column]:
    return [
        count("*").alias("total"),
        count_if(is_prediction_correct()).alias("correct"),
    ]
