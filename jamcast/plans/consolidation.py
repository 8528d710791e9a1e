"""End-to-end job that consolidates all incident sources, then trains and publishes the service.

The job's root contains one output folder per step, and each step commits independently::

    exports/     ingested and rejected CSV records
    updated/     the snapshot with updates merged in, and the updates without an id
    register/    the latest version of each id across both sources
    published/   models, fitted state, reports and similarity index
    demo/        the published service's response to the demo event
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from jamcast.functions.levels import LEVEL_PROBABILITIES
from jamcast.models.ensemble import MODELS, Learners
from jamcast.models.forecaster import Forecaster
from jamcast.operators import versions
from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.labelling import Thresholds, with_target
from jamcast.plans import ingest
from jamcast.plans.register import Register, incident_table
from jamcast.plans.scoring import ANSWER_COLUMNS, Scorer
from jamcast.plans.similarity_index import SimilarityIndex
from jamcast.plans.training import train_and_publish
from jamcast.session import run_concurrently
from jamcast.sources.requests import posted_events
from jamcast.storage.outputs import OutputFolder

DEMO_RESPONSE = "demo_answer"
# A synthetic planned road closure in the evening peak. The service should predict High.
DEMO_EVENT = {
    "event_type": "planned",
    "event_cause": "procession",
    "priority": "High",
    "requires_road_closure": True,
    "start_datetime": "2025-01-18 18:30:00",
}

_VOTE_COLUMNS = (*LEVEL_PROBABILITIES, "predicted")


@dataclass(frozen=True)
class Consolidation:
    """The consolidation job, with its outputs stored under ``root``."""

    spark: SparkSession
    root: str

    def run(
        self,
        exports_df: DataFrame,
        snapshot_df: DataFrame,
        updates_df: DataFrame,
        diversions_df: DataFrame,
        learners: Learners | None = None,
    ) -> DataFrame:
        """Build the register, train and publish the models, score the demo event and return a summary.

        Rerunning after an interruption resumes without ingesting any record twice. If no incident
        can be labelled, the register is still written and ``NoHistoryError`` is raised.
        """
        self._build_register(exports_df, snapshot_df, updates_df)
        summary_df = train_and_publish(
            self.spark,
            self.folder("register").root,
            self.folder("published").root,
            learners,
        )
        request_df = self.spark.sql(
            "SELECT 0L AS request_id, current_timestamp() AS received_at, ? AS body",
            [json.dumps(DEMO_EVENT)],
        )
        response_df = Scorer.load(self.folder("published").root, diversions_df).plan(
            posted_events(request_df)
        )
        with self.folder("demo").commit() as version:
            version.write(DEMO_RESPONSE, response_df.select(*ANSWER_COLUMNS))
        return summary_df

    def folder(self, step: str) -> OutputFolder:
        """Return the output folder for a step."""
        return OutputFolder(self.spark, f"{self.root}/{step}")

    def review(self) -> DataFrame:
        """Return the source, label, prediction and similarity index status of each id in the register."""
        published_folder = self.folder("published")
        incidents_df = clean_incidents(incident_table(self.folder("register")).read())
        if published_folder.find(MODELS):
            forecaster = Forecaster.load(published_folder)
            thresholds = forecaster.state.thresholds
            indexed_df = (
                SimilarityIndex.open(self.spark, published_folder.root)
                .entries()
                .selectExpr("id", "true AS indexed")
            )
            incidents_df = forecaster.predict(incidents_df).join(
                indexed_df, "id", "left"
            )
        else:
            thresholds = Thresholds(None, None)
            null_column_types = dict.fromkeys(LEVEL_PROBABILITIES, "double") | {
                "predicted": "int",
                "indexed": "boolean",
            }
            incidents_df = incidents_df.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in null_column_types.items()
                }
            )
        return (
            with_target(incidents_df, thresholds)
            .withColumns(thresholds.as_columns() | {"is_indexed": isnotnull("indexed")})
            .select(
                "id",
                "source",
                "source_id",
                "duration_mins",
                "target",
                "p33",
                "p66",
                "is_indexed",
                *_VOTE_COLUMNS,
            )
        )

    def _build_register(
        self, exports_df: DataFrame, snapshot_df: DataFrame, updates_df: DataFrame
    ) -> None:
        updated_register = Register(self.spark, self.folder("updated").root)
        exports_dir = self.folder("exports").root

        def merge_updates() -> None:
            updated_register.start_from(snapshot_df)
            updated_register.merge(updates_df)

        run_concurrently(
            lambda: ingest.ingest_exports(exports_df, exports_dir), merge_updates
        )
        latest_records = versions.newest_of_all(
            ingest.numbered_records(self.spark, exports_dir), updated_register.read()
        )
        with self.folder("register").commit() as version:
            incident_table(self.folder("register")).replace(version, latest_records)
