"""Streaming jobs for officer feedback. See ``for_each_batch`` for trigger interval semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jamcast.plans.feedback_log import append_feedback, update_daily_accuracy
from jamcast.streaming.runner import for_each_batch


def start_feedback_log(
    posts: DataFrame, log_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each post to the numbered feedback log exactly once."""
    return for_each_batch(
        posts, log_dir, lambda batch: append_feedback(batch, log_dir), trigger_interval
    )


def start_accuracy(
    posts: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates accuracy by submission date, counting each post exactly once."""
    return for_each_batch(
        posts,
        output_dir,
        lambda batch: update_daily_accuracy(batch, output_dir),
        trigger_interval,
    )
