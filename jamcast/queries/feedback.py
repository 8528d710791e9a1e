"""Queries that log officer feedback and evaluate predictions against it."""

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators import feedback, metrics
from jamcast.plans.feedback_log import (
    append_feedback,
    export_feedback_log,
    read_feedback_log,
)
from jamcast.queries import inputs
from jamcast.sources.tables import read_table
from jamcast.storage.scratch import scratch_path


def feedback_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated posts to the feedback log with a sequential ID and a correctness flag."""
    log_dir = scratch_path(spark, "feedback")
    append_feedback(_read_posts(spark, data_dir), log_dir)
    return read_feedback_log(spark, log_dir)


def feedback_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the posts, then export them with the total count and accuracy, reading only from the log."""
    log_dir = scratch_path(spark, "feedback")
    append_feedback(_read_posts(spark, data_dir), log_dir)
    return export_feedback_log(spark, log_dir, scratch_path(spark, "feedback-export"))


def feedback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall prediction accuracy."""
    return feedback.overall_accuracy(_read_posts(spark, data_dir))


def feedback_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of actual and predicted congestion levels."""
    matrix_df = metrics.confusion_matrix(
        feedback.confusion_counts(_read_posts(spark, data_dir))
    )
    return matrix_df.withColumnRenamed("rows", "posts")


def feedback_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per level, along with their averages and overall accuracy."""
    report_df = metrics.classification_report(
        feedback.confusion_counts(_read_posts(spark, data_dir))
    )
    return report_df.select("label", *metrics.SCORES, "support")


def feedback_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and under- and over-prediction counts by cause and location."""
    return feedback.accuracy_by_segment(
        _read_posts(spark, data_dir), inputs.events(spark, data_dir)
    )


def vote_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the three ensemble weights in steps of 0.1, ranking by macro F1 on reported levels."""
    scores_df = read_table(spark, data_dir, "member_scores")
    return feedback.rank_vote_weights(scores_df, _read_posts(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the confidence shown to dispatchers with the ensemble's observed accuracy."""
    scores_df = read_table(spark, data_dir, "member_scores")
    return feedback.confidence_calibration(scores_df, _read_posts(spark, data_dir))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "officer_feedback")
