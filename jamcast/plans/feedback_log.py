"""Persist officer feedback as a sequentially numbered log and daily accuracy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from jamcast.operators.feedback import (
    compute_accuracy,
    daily_accuracy,
    daily_counts,
    is_prediction_correct,
)
from jamcast.operators.ranking import with_row_number
from jamcast.session import run_concurrently
from jamcast.storage.outputs import OutputFolder
from jamcast.storage.tables import AppendOnlyLog, prepare_log_batch

FEEDBACK_ID_FORMAT = "FB%04d"
LOG_RECORDS = "feedback_records"
LOG_METRICS = "feedback_figures"

_LOG_TABLE = "feedback"
_LOG_SIZE_FILE = "feedback_size.json"
_COUNTED_POSTS_TABLE = "tallied_posts"
_DAILY_ACCURACY_TABLE = "daily_accuracy"


def append_feedback(posts_df: DataFrame, log_dir: str) -> None:
    """Append posts not yet in the log, continuing its id sequence in ``submitted_at``, ``post_id`` order."""
    folder = OutputFolder(posts_df.sparkSession, log_dir)
    log = AppendOnlyLog(folder, _LOG_TABLE, key="post_id")
    new_posts = log.unseen(prepare_log_batch(posts_df, "post_id"))
    previous_version = folder.find(_LOG_SIZE_FILE)
    if previous_version and not new_posts.rows:
        return
    logged_count = previous_version.read_json(_LOG_SIZE_FILE) if previous_version else 0
    records_df = with_row_number(new_posts, "nth", ["submitted_at", "post_id"]).select(
        "post_id",
        format_string(FEEDBACK_ID_FORMAT, col("nth") + (logged_count - 1)).alias(
            "feedback_id"
        ),
        *posts_df.drop("post_id").columns,
        is_prediction_correct().alias("prediction_correct"),
    )
    with folder.commit() as version:
        log.append(version, records_df, new_posts)
        version.write_json(_LOG_SIZE_FILE, logged_count + new_posts.rows)


def read_feedback_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all posts in the feedback log."""
    return AppendOnlyLog(OutputFolder(spark, log_dir), _LOG_TABLE, key="post_id").read()


def export_feedback_log(
    spark: SparkSession, log_dir: str, output_dir: str
) -> DataFrame:
    """Write the log's records and ``LOG_METRICS`` to ``output_dir``, and return both as one DataFrame.

    ``record_no`` is a record's 1-based position in the log. Metrics are computed from the exported
    records, so the two stay consistent even if the log is appended to concurrently.
    """
    record_no_expr = f"bigint(substr(feedback_id, {FEEDBACK_ID_FORMAT.index('%') + 1})) + 1 AS record_no"
    with OutputFolder(spark, output_dir).commit() as version:
        records_df = version.write(
            LOG_RECORDS,
            read_feedback_log(spark, log_dir).selectExpr(record_no_expr, "*"),
        )
        metrics_df = version.write(LOG_METRICS, compute_accuracy(records_df))
    metric_values = zip(metrics_df.dtypes, metrics_df.first())
    return records_df.withColumns(
        {name: lit(value).cast(dtype) for (name, dtype), value in metric_values}
    )


def update_daily_accuracy(posts_df: DataFrame, output_dir: str) -> None:
    """Incrementally update the stored daily and cumulative accuracy, skipping posts already counted."""
    folder = OutputFolder(posts_df.sparkSession, output_dir)
    outcomes_df = posts_df.select(
        "post_id", "submitted_at", "predicted_level", "actual_level"
    )
    counted_log = AppendOnlyLog(folder, _COUNTED_POSTS_TABLE, key="post_id")
    new_posts = counted_log.unseen(prepare_log_batch(outcomes_df, "post_id"))
    counts_df = daily_counts(new_posts.frame)
    if previous_version := folder.find(_DAILY_ACCURACY_TABLE):
        if not new_posts.rows:
            return
        counts_df = counts_df.union(
            previous_version.read(_DAILY_ACCURACY_TABLE, counts_df.schema)
        )
    with folder.commit() as version:
        run_concurrently(
            lambda: counted_log.append(
                version, new_posts.frame.select("post_id"), new_posts
            ),
            lambda: version.write(_DAILY_ACCURACY_TABLE, daily_accuracy(counts_df)),
        )


def read_daily_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored daily and cumulative accuracy."""
    return (
        OutputFolder(spark, output_dir)
        .latest(_DAILY_ACCURACY_TABLE)
        .read(_DAILY_ACCURACY_TABLE)
    )
