"""Command-line interface. Each function in ``COMMANDS`` is a subcommand whose parameters become its options."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.feature_table import TrainingData
from jamcast.operators.recommendations import Diversions
from jamcast.operators.search import (
    DEFAULT_PAGE,
    DEFAULT_PAGE_SIZE,
    Listing,
    value_lists,
)
from jamcast.plans import analytics, feedback_log, preparation, training
from jamcast.plans.consolidation import Consolidation
from jamcast.plans.ingest import ingest_exports
from jamcast.plans.register import CleanedRegister, ZoneRegister, read_register
from jamcast.plans.scoring import Scorer
from jamcast.plans.serving import Snapshot
from jamcast.plans.similarity_index import SimilarityIndex
from jamcast.session import build_session
from jamcast.sources.csv_exports import read_export_folder
from jamcast.sources.tables import read_parquet, stream_parquet
from jamcast.storage.maintenance import maintain
from jamcast.storage.scratch import removing_staged_tables
from jamcast.streaming.feedback import start_accuracy, start_feedback_log
from jamcast.streaming.incidents import start_csv_ingest, start_upserts
from jamcast.streaming.requests import start_pairing, start_scoring

SHOWN_ROWS = 100

OPTIONS = {
    "incidents": "the incident register: Parquet, a .csv file, or a folder of 'ingest' or 'follow-updates'",
    "published": "folder of the models, fitted state, reports and similarity index",
    "output": "folder for this job's results",
    "table": "folder of the table that 'follow-updates' keeps current",
    "exports": "folder of incident CSV files",
    "updates": "Parquet folder of later incident versions",
    "requests": "Parquet folder of posted prediction requests",
    "scores": "Parquet folder of outside models' class probabilities",
    "feedback": "Parquet folder of officers' feedback",
    "diversions": "Parquet table of each corridor's detours",
    "event_id": "an incident's id",
    "log": "folder of the feedback log that 'follow-feedback' keeps",
    "searches": "Parquet table of logged searches of the incident list",
    "name": "a report's name, like dashboard_summary or hotspots",
    "filters": 'wanted values as JSON, like {"priority": "High"}',
    "page": "the page to show, from 1",
    "page_size": "incidents per page",
    "only_if_better": "keep the published models unless the new ones score better",
    "every": "keep polling at this interval, like '1 minute'; by default, stop when caught up",
}


def train(spark: SparkSession, incidents: str, published: str) -> DataFrame:
    """Evaluate and refit the models, then publish them with the fitted state, reports and similarity index."""
    return training.train_and_publish(spark, incidents, published)


def consolidate(
    spark: SparkSession,
    exports: str,
    incidents: str,
    updates: str,
    diversions: str,
    output: str,
) -> DataFrame:
    """Merge CSV files, a snapshot and its updates into one register, then train on it and publish."""
    return Consolidation(spark, output).run(
        read_export_folder(spark, exports),
        read_register(spark, incidents),
        read_parquet(spark, updates, "incident_updates"),
        read_parquet(spark, diversions, "diversions"),
    )


def weigh(spark: SparkSession, incidents: str, published: str) -> None:
    """Train the ensemble members, optimise their voting weights, and publish both for scoring."""
    training.publish_vote_weights(_load_training_data(spark, incidents), published)


def tune(spark: SparkSession, incidents: str, published: str) -> DataFrame:
    """Tune the boosted model's hyperparameters for the next training run in the same directory."""
    return training.tune_boosted_member(
        _load_training_data(spark, incidents), published
    )


def retrain(
    spark: SparkSession,
    incidents: str,
    requests: str,
    feedback: str,
    published: str,
    only_if_better: bool = False,
) -> DataFrame:
    """Retrain with officer feedback added to the training data, and replace the published models."""
    return training.retrain_with_feedback(
        _load_training_data(spark, incidents),
        read_parquet(spark, requests, "predict_requests"),
        read_parquet(spark, feedback, "officer_feedback"),
        published,
        only_if_better,
    )


def status(spark: SparkSession, incidents: str, published: str) -> DataFrame:
    """Check that the published artifacts are complete, and summarise what they serve."""
    return Snapshot.load(spark, incidents, published).status()


def report(
    spark: SparkSession, published: str, name: str = "dashboard_summary"
) -> DataFrame:
    """Show one of the published reports."""
    reports = analytics.published_reports(spark, published)
    if name not in reports:
        raise ValueError(
            f"there is no report {name!r}; choose from {', '.join(reports)}"
        )
    columns = reports[name].columns
    return reports[name].orderBy(
        next(column for column in ("sort_order", "dow", *columns) if column in columns)
    )


def hotspots(spark: SparkSession, published: str) -> DataFrame:
    """Show the published high-priority road closures."""
    return report(spark, published, "hotspots")


def values(spark: SparkSession, incidents: str) -> DataFrame:
    """Show the corridors, zones, causes and corporations available as search filters."""
    return value_lists(clean_incidents(read_register(spark, incidents))).orderBy(
        "list_name", "sort_order"
    )


def events(
    spark: SparkSession,
    incidents: str,
    filters: str = "{}",
    page: int = DEFAULT_PAGE,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Show one page of incidents matching the filters, with the total match count."""
    result = Listing.build(clean_incidents(read_register(spark, incidents))).search(
        json.loads(filters), page, page_size
    )
    return result.events.selectExpr(
        "*", f"{result.total}L AS total", f"{result.page_count}L AS page_count"
    )


def export_documents(
    spark: SparkSession, incidents: str, published: str, searches: str, output: str
) -> None:
    """Export the reports, map data, filter values and search result pages as JSON documents."""
    search_log = read_parquet(spark, searches, "event_searches")
    Snapshot.load(spark, incidents, published).export_documents(search_log, output)


def export_feedback(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Export all feedback log records with the total count and accuracy."""
    return feedback_log.export_feedback_log(spark, log, output).orderBy("record_no")


def compact(spark: SparkSession, output: str) -> None:
    """Compact a stopped stream's output tables, and print the paths that are then safe to delete."""
    print(*maintain(spark, output).left, sep="\n")


def similar(spark: SparkSession, published: str, event_id: str) -> DataFrame:
    """Show the historical incidents most similar to the given incident."""
    return SimilarityIndex.open(spark, published).matches_of(event_id)


def refresh(spark: SparkSession, table: str, published: str) -> DataFrame:
    """Refresh the reports and the similarity index from the current incident table."""
    current_incidents = CleanedRegister(spark, table).read()
    SimilarityIndex.open(spark, published).extend(current_incidents)
    return analytics.refresh_reports(current_incidents, published).where(
        "report = 'dashboard_summary'"
    )


def ingest(spark: SparkSession, exports: str, output: str) -> None:
    """Append records from new CSV files to a single typed table."""
    ingest_exports(read_export_folder(spark, exports), output)


def score(
    spark: SparkSession, published: str, diversions: str, requests: str, output: str
) -> None:
    """Score pending prediction requests."""
    scorer = Scorer.load(published, read_parquet(spark, diversions, "diversions"))
    scorer.answer(read_parquet(spark, requests, "predict_requests"), output)


def follow_exports(
    spark: SparkSession,
    exports: str,
    published: str,
    output: str,
    every: str | None = None,
) -> None:
    """Ingest, clean and label CSV files as they arrive, using the published thresholds."""
    thresholds = preparation.load_thresholds(spark, published)
    export_stream = read_export_folder(spark, exports, streaming=True)
    start_csv_ingest(export_stream, thresholds, output, every).awaitTermination()


def follow_updates(
    spark: SparkSession,
    incidents: str,
    updates: str,
    table: str,
    every: str | None = None,
) -> None:
    """Upsert streaming updates into a cleaned table holding the latest version of each incident."""
    register = CleanedRegister(spark, table)
    register.start_from(read_register(spark, incidents))
    update_stream = stream_parquet(spark, updates, "incident_updates")
    start_upserts(update_stream, register, every).awaitTermination()


def follow_zones(
    spark: SparkSession,
    incidents: str,
    updates: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain open incident counts per zone from streaming updates."""
    register = ZoneRegister(spark, output)
    register.start_from(read_register(spark, incidents))
    update_stream = stream_parquet(spark, updates, "incident_updates")
    start_upserts(update_stream, register, every).awaitTermination()
    return register.summary()


def follow_requests(
    spark: SparkSession,
    published: str,
    diversions: str,
    requests: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score streaming requests with the published models."""
    scorer = Scorer.load(published, read_parquet(spark, diversions, "diversions"))
    request_stream = stream_parquet(spark, requests, "predict_requests")
    start_scoring(request_stream, scorer, output, every).awaitTermination()


def follow_scores(
    spark: SparkSession,
    diversions: str,
    requests: str,
    scores: str,
    output: str,
    every: str | None = None,
) -> None:
    """Join streaming requests with external model scores, and write their response plans."""
    start_pairing(
        stream_parquet(spark, requests, "predict_requests"),
        stream_parquet(spark, scores, "member_scores"),
        Diversions.from_table(read_parquet(spark, diversions, "diversions")),
        output,
        every,
    ).awaitTermination()


def follow_feedback(
    spark: SparkSession, feedback: str, output: str, every: str | None = None
) -> None:
    """Append streaming feedback to the sequentially numbered log."""
    feedback_stream = stream_parquet(spark, feedback, "officer_feedback")
    start_feedback_log(feedback_stream, output, every).awaitTermination()


def follow_accuracy(
    spark: SparkSession, feedback: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain daily and cumulative accuracy from streaming feedback."""
    feedback_stream = stream_parquet(spark, feedback, "officer_feedback")
    start_accuracy(feedback_stream, output, every).awaitTermination()
    return feedback_log.read_daily_accuracy(spark, output).orderBy(
        "submitted_date", ascending=False
    )


COMMANDS = (
    train,
    consolidate,
    weigh,
    tune,
    retrain,
    status,
    report,
    hotspots,
    values,
    events,
    export_documents,
    export_feedback,
    compact,
    similar,
    refresh,
    ingest,
    score,
    follow_exports,
    follow_updates,
    follow_zones,
    follow_requests,
    follow_scores,
    follow_feedback,
    follow_accuracy,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, and print its summary if it returns one."""
    parser = argparse.ArgumentParser(prog="jamcast")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, help=OPTIONS[param.name], **_argparse_kwargs(param)
            )

    args = vars(parser.parse_args(argv))
    spark = build_session()
    with removing_staged_tables(spark):
        summary = args.pop("command")(spark, **args)
        if summary is not None:
            summary.show(SHOWN_ROWS, truncate=False)


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    if param.annotation is bool:
        return {"action": "store_true"}
    if param.default is param.empty:
        return {"required": True}
    return {"default": param.default, "type": int if param.annotation is int else str}


def _load_training_data(spark: SparkSession, incidents: str) -> TrainingData:
    return TrainingData.from_cleaned(clean_incidents(read_register(spark, incidents)))
