"""Table compaction during incremental ingestion."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators.ranking import with_row_number
from jamcast.plans.feedback_log import append_feedback, read_feedback_log
from jamcast.plans.register import Register
from jamcast.session import run_concurrently
from jamcast.sources.tables import read_table
from jamcast.storage.maintenance import maintain
from jamcast.storage.scratch import scratch_path
from jamcast.storage.tables import prepare_log_batch

NUM_BATCHES = 4


def stored_tables_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a feedback log and an incident register in batches, compacting partway, and return their records."""

    def ingest_feedback() -> DataFrame:
        log_dir = scratch_path(spark, "feedback")
        posts_df = read_table(spark, data_dir, "officer_feedback")
        file_counts = _ingest_in_batches(
            posts_df,
            ["submitted_at", "post_id"],
            log_dir,
            lambda df: append_feedback(df, log_dir),
        )
        return read_feedback_log(spark, log_dir).selectExpr(
            "'feedback' AS table_name",
            "string(post_id) AS record_id",
            "feedback_id AS version",
            *file_counts,
        )

    def ingest_incidents() -> DataFrame:
        register = Register(spark, scratch_path(spark, "register"))
        updates_df = read_table(spark, data_dir, "incident_updates")
        register.start_from(read_table(spark, data_dir, "incidents"))
        file_counts = _ingest_in_batches(
            updates_df,
            ["received_at", "update_id"],
            register.folder.root,
            register.merge,
        )
        return register.read().selectExpr(
            "'register'", "id", "string(update_id)", *file_counts
        )

    return DataFrame.union(*run_concurrently(ingest_feedback, ingest_incidents))


def _ingest_in_batches(
    df: DataFrame,
    order_by: Sequence[str],
    table_dir: str,
    write_batch: Callable[[DataFrame], None],
) -> list[str]:
    """Write ordered batches, running table maintenance before the last one, then replay the first batch.

    The last column in ``order_by`` must be the record key. Returns SQL expressions for the file
    counts before and after maintenance.
    """
    deduplicated = prepare_log_batch(df, order_by[-1])
    numbered_df = with_row_number(deduplicated, "nth", order_by)
    batch_id_expr = f"(nth - 1) * {NUM_BATCHES} DIV {max(deduplicated.rows, 1)}"
    *earlier_batches, last_batch = [
        numbered_df.where(f"{batch_id_expr} = {i}").select(df.columns)
        for i in range(NUM_BATCHES)
    ]
    for batch in earlier_batches:
        write_batch(batch)
    stats = maintain(df.sparkSession, table_dir)
    write_batch(last_batch)
    write_batch(earlier_batches[0])
    return [
        f"{stats.files_before}L AS files_before",
        f"{stats.files_after}L AS files_after",
    ]
