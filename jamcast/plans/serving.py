"""Dashboard serving layer: published reports, thresholds and the incident search index."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit

from jamcast.operators import documents
from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.labelling import THRESHOLDS_FILE, Thresholds
from jamcast.operators.search import VALUE_LISTS, Listing, search_totals, value_lists
from jamcast.plans.analytics import REPORTS_FOLDER, read_reports
from jamcast.plans.register import read_register
from jamcast.session import run_concurrently
from jamcast.storage.outputs import OutputFolder

DOCUMENTS = "documents"


@dataclass(frozen=True)
class Snapshot:
    """Reports and thresholds from a single published version, plus a search index of all cleaned incidents."""

    thresholds: Thresholds
    reports: dict[str, DataFrame]
    listing: Listing

    @classmethod
    def load(cls, spark: SparkSession, incidents_path: str, published_dir: str) -> Self:
        """Load the latest published version, raising an error that names any missing output."""
        version = OutputFolder(spark, published_dir).latest(REPORTS_FOLDER)
        thresholds = Thresholds.load(spark, version.require(THRESHOLDS_FILE))
        reports = read_reports(version)
        return cls(
            thresholds,
            reports,
            Listing.build(clean_incidents(read_register(spark, incidents_path))),
        )

    def status(self) -> DataFrame:
        """Return a single-row summary of the snapshot's counts and thresholds."""
        summary = self.reports["dashboard_summary"].first()
        metrics = {
            "total_events": expr("coalesce(sum(copies), 0)"),
            **{name: count_distinct(*columns) for name, columns in VALUE_LISTS.items()},
            "labelled_events": lit(summary.total_events).cast("long"),
            "hotspot_rows": lit(self.reports["hotspots"].count()).cast("long"),
            **self.thresholds.as_columns(),
        }
        return self.listing.rows.agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )

    def export_documents(self, searches_df: DataFrame, output_dir: str) -> DataFrame:
        """Export reports, value lists and search results as JSON documents, replacing the previous export."""
        values_df, totals_df, pages_df = run_concurrently(
            lambda: value_lists(self.listing.rows),
            lambda: search_totals(self.listing.rows, searches_df),
            lambda: self.listing.pages(searches_df),
        )
        documents_df = (
            documents.report_documents(self.reports)
            .union(documents.value_list_documents(values_df))
            .union(documents.search_documents(totals_df, pages_df))
        )
        with OutputFolder(searches_df.sparkSession, output_dir).commit() as version:
            return version.write(DOCUMENTS, documents_df)
