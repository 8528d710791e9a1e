"""Tests that streaming results match batch results regardless of arrival order or failure point."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jamcast import cli
from jamcast.plans import feedback_log
from jamcast.queries import feedback_sql, streams_sql
from jamcast.sources.tables import read_table, stream_parquet
from jamcast.storage import files, tables
from jamcast.storage.outputs import COMPLETE_MARKER
from jamcast.streaming.feedback import start_accuracy, start_feedback_log
from tests.support import (
    START_TIME,
    make_arrow_table,
    assert_same_rows,
    frame,
    read_rows,
    run_sql,
)


class StreamingHarness:
    """Runs a streaming job on three shuffled, overlapping batches, injecting a failure before and after a commit."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output = str(folder / "output")

    def run(self, start_query, *table_names: str) -> None:
        for batch_id, failure_point in enumerate(
            [None, "before the commit", "after the commit"]
        ):
            sources = [self._deliver(name, batch_id) for name in table_names]
            if failure_point:
                with pytest.MonkeyPatch.context() as patch:
                    patch.setattr(
                        files, "create", self._failing(files.create, failure_point)
                    )
                    with pytest.raises(StreamingQueryException, match=failure_point):
                        start_query(*sources).awaitTermination()
            start_query(*sources).awaitTermination()

    def _deliver(self, name: str, batch_id: int):
        rows = read_rows(self.data_dir, name)
        random.Random(name).shuffle(rows)
        (self.folder / name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows[batch_id::3] + rows[:3]),
            self.folder / name / f"{batch_id}.parquet",
        )
        return stream_parquet(self.spark, str(self.folder / name), name)

    @staticmethod
    def _failing(original_create, failure_point: str):
        def create_or_fail(spark, path, text=""):
            is_marker = path.endswith(COMPLETE_MARKER)
            if not is_marker or failure_point == "after the commit":
                original_create(spark, path, text)
            if is_marker:
                raise OSError(failure_point)

        return create_or_fail


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamingHarness(spark, awkward_dir, tmp_path)


def test_cli_compacts_and_exports_feedback_log(spark, tmp_path, capsys):
    log_dir = str(tmp_path / "log")
    for post_id, level in enumerate([None, 2]):
        post = {"post_id": post_id, "submitted_at": START_TIME, "actual_level": level}
        feedback_log.append_feedback(frame(spark, "officer_feedback", [post]), log_dir)
    cli.main(["compact", "--output", log_dir])
    assert len(feedback_log.read_feedback_log(spark, log_dir).inputFiles()) == 1
    cli.main(
        ["export-feedback", "--log", log_dir, "--output", str(tmp_path / "export")]
    )
    assert re.search(r"FB0001.*\|50\.0", capsys.readouterr().out)


def test_late_feedback_is_aggregated_by_event_date(spark, feed):
    feed.run(lambda posts_df: start_accuracy(posts_df, feed.output), "officer_feedback")
    expected = run_sql(streams_sql.FEEDBACK_ACCURACY_STREAM, feed.data_dir)
    assert_same_rows(feedback_log.read_daily_accuracy(spark, feed.output), expected)


def test_feedback_log_ids_have_no_gaps(spark, feed):
    feed.run(
        lambda posts_df: start_feedback_log(posts_df, feed.output), "officer_feedback"
    )
    log_df = feedback_log.read_feedback_log(spark, feed.output)
    expected = run_sql(feedback_sql.FEEDBACK_LOG_APPEND, feed.data_dir)
    assert_same_rows(log_df.drop("feedback_id"), expected.drop_columns("feedback_id"))
    assert_same_rows(log_df.select("feedback_id"), expected.select(["feedback_id"]))


def test_feedback_ids_continue_across_batches_and_exceed_four_digits(spark, tmp_path):
    posts = [
        {"post_id": post_id, "submitted_at": START_TIME} for post_id in range(10_002)
    ]
    for batch in (posts[:8], posts[:8], posts):
        feedback_log.append_feedback(
            frame(spark, "officer_feedback", batch), str(tmp_path)
        )
    log_df = feedback_log.read_feedback_log(spark, str(tmp_path)).select(
        "post_id", "feedback_id"
    )
    assert sorted(log_df.collect()) == [
        (post_id, f"FB{post_id:04d}") for post_id in range(10_002)
    ]
