"""End-to-end tests for job outputs and the downstream jobs that consume them."""

import json
from dataclasses import replace

import numpy as np
import pytest
from jamcast.operators.reports import to_metrics_table
from jamcast.plans.serving import Snapshot
from jamcast.queries.inputs_sql import LABELLED
from jamcast.sources.tables import read_table, table_path
from jamcast.storage.outputs import MissingOutputError, OutputFolder
from tests.support import frame

COUNTS_SQL = f"""WITH {LABELLED}
    SELECT (SELECT count(*) FROM incidents) AS rows_loaded, labelled_rows AS training_rows,
           63 AS feature_count, p33, p66, 3 AS model_count, 12 AS report_count,
           (SELECT count(DISTINCT id) FROM labelled WHERE status IN ('closed', 'resolved'))
               AS indexed_events
    FROM thresholds"""


def counts(summary_df):
    return summary_df.drop("holdout_macro_f1", "holdout_accuracy")


def test_snapshot_load_error_names_missing_output(spark, small_dir, tmp_path):
    incidents_path = table_path(small_dir, "incidents")
    with pytest.raises(MissingOutputError, match="reports"):
        Snapshot.load(spark, incidents_path, str(tmp_path))
    with OutputFolder(spark, str(tmp_path)).commit() as version:
        version.write("reports/hotspots", spark.range(1))
        version.write_json("thresholds.json", {"p33": 1, "p66": 2})
    with pytest.raises(MissingOutputError, match="dashboard_summary"):
        Snapshot.load(spark, incidents_path, str(tmp_path))
