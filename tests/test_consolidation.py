"""Tests for consolidating CSV exports, a snapshot and updates for serving, and for compaction during ingestion."""

import numpy as np
import pytest
from jamcast.queries import feedback_sql, incidents_sql, maintenance
from jamcast.queries.inputs_sql import clean_incidents_sql, parse_utc_timestamp, target
from jamcast.sources.tables import read_table
from tests.support import assert_same_rows, frame, run_sql

REGISTER_SQL = f"""
WITH {incidents_sql.CSV_RECORDS},
winners AS (
    FROM (SELECT * EXCLUDE (export_id), 'export' AS source, export_id AS source_id FROM accepted
          UNION ALL BY NAME SELECT *, 'snapshot' AS source FROM incidents
          UNION ALL BY NAME SELECT *, 'update' AS source, update_id AS source_id FROM incident_updates)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {parse_utc_timestamp("modified_datetime")} DESC NULLS LAST, source DESC, source_id DESC) = 1),
cleaned AS ({clean_incidents_sql("winners")}),
thresholds AS (
    SELECT quantile_cont(duration_mins, 0.33) AS p33, quantile_cont(duration_mins, 0.66) AS p66
    FROM cleaned WHERE duration_mins > 0)
SELECT id, source, source_id, duration_mins, {target()} AS target, p33, p66,
       (duration_mins > 0 AND status IN ('closed', 'resolved')) IS TRUE AS is_indexed
FROM cleaned, thresholds"""

RECORDS_SQL = f"""
SELECT 'feedback' AS table_name, post_id::VARCHAR AS record_id, feedback_id AS version
FROM ({feedback_sql.FEEDBACK_LOG_APPEND})
UNION ALL SELECT 'register', id, update_id::VARCHAR FROM ({incidents_sql.INCIDENT_UPDATES_MERGE})"""


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_compaction_during_ingestion_preserves_all_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = maintenance.stored_tables_compact(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns(["files_before", "files_after"]),
        run_sql(RECORDS_SQL, data_dir),
    )
    assert all(
        0 < row["files_after"] < row["files_before"] for row in actual.to_pylist()
    )
