"""Streaming jobs that ingest and update incidents. See ``for_each_batch`` for trigger interval semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.labelling import Thresholds, with_target
from jamcast.plans.ingest import ingest_exports
from jamcast.plans.register import Register
from jamcast.streaming.runner import for_each_batch


def start_csv_ingest(
    exports: DataFrame,
    thresholds: Thresholds,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that cleans CSV export records, labels them using ``thresholds`` and appends them."""

    def ingest_batch(batch: DataFrame) -> None:
        ingest_exports(
            batch,
            output_dir,
            lambda records: with_target(clean_incidents(records), thresholds),
        )

    return for_each_batch(exports, output_dir, ingest_batch, trigger_interval)


def start_upserts(
    updates: DataFrame, register: Register, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts incident updates into an already initialised register."""
    return for_each_batch(
        updates, register.folder.root, register.merge, trigger_interval
    )
