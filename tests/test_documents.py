"""Tests that the dashboard's JSON documents match the report, filter list and search results."""

import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from jamcast.operators import documents
from jamcast.operators.search import LISTED_COLUMNS
from jamcast.queries import reports, reports_sql, search_sql
from tests.support import get_executed_plan, run_sql

# Maps each report's name in the documents to its SQL query and sort column.
REPORT_QUERIES = {
    "events_by_cause": (reports_sql.EVENTS_BY_CAUSE, "sort_order"),
    "events_by_hour": (reports_sql.EVENTS_BY_HOUR, "hour"),
    "events_by_day": (reports_sql.EVENTS_BY_DAY, "dow"),
    "closure_rate": (reports_sql.CLOSURE_RATE_BY_CAUSE, "sort_order"),
    "events_by_zone": (reports_sql.EVENTS_BY_ZONE, "sort_order"),
    "median_duration": (reports_sql.MEDIAN_DURATION_BY_CAUSE, "sort_order"),
    "monthly_trend": (reports_sql.MONTHLY_TREND, "ym"),
    "planned_vs_unplanned": (reports_sql.PLANNED_VS_UNPLANNED, "sort_order"),
    "congestion_by_corridor": (reports_sql.CONGESTION_BY_CORRIDOR, "sort_order"),
    "events_by_corporation": (reports_sql.EVENTS_BY_CORPORATION, "gba_identifier"),
}


def as_json(rows: list[dict], *excluded_keys: str, **renames: str) -> list:
    def to_json_value(value):
        if isinstance(value, float):
            return pytest.approx(value) if math.isfinite(value) else None
        return (
            f"{value.isoformat(timespec='microseconds')}Z"
            if isinstance(value, datetime)
            else value
        )

    return [
        {
            renames.get(k, k): to_json_value(v)
            for k, v in row.items()
            if k not in excluded_keys
        }
        for row in rows
    ]


def list_elements(value) -> int:
    if isinstance(value, dict):
        return sum(map(list_elements, value.values()))
    return len(value) if isinstance(value, list) else 0


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_documents_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def fetch_rows(sql: str, order_by: str = "1") -> list[dict]:
        return run_sql(f"FROM ({sql}) ORDER BY {order_by}", data_dir).to_pylist()

    actual = {}
    for row in reports.dashboard_documents_export(spark, data_dir).collect():
        assert row.document not in actual
        actual[row.document] = json.loads(row.body, parse_constant=pytest.fail)
        assert (row.success, row.entries) == (
            actual[row.document].pop("success"),
            list_elements(actual[row.document]),
        )
        assert row.success == ("error" not in actual[row.document])

    (summary,) = as_json(fetch_rows(reports_sql.DASHBOARD_SUMMARY))
    hotspots = actual["hotspots"]["hotspots"]
    expected_hotspots = as_json(fetch_rows(reports_sql.HOTSPOTS))
    assert len(hotspots) == len(expected_hotspots) and all(
        hotspot in hotspots for hotspot in expected_hotspots
    )
    data = {
        name: as_json(fetch_rows(*query), "sort_order", "dow", events="count")
        for name, query in REPORT_QUERIES.items()
    }
    data["events_by_cause"] = as_json(data["events_by_cause"], event_cause="cause")
    expected = {
        "summary": {"data": summary},
        "analytics": {"data": data | {"summary": summary, "hotspots": hotspots}},
        "hotspots": {
            "hotspots": hotspots,
            "congestion_by_corridor": data["congestion_by_corridor"],
        },
    }
    values = fetch_rows(search_sql.FILTER_VALUE_LISTS, "sort_order")
    pages = fetch_rows(search_sql.EVENT_SEARCH_PAGES, "row_no")
    for name in ("corridors", "zones", "causes", "corporations"):
        expected[name] = {
            name: [row["value"] for row in values if row["list_name"] == name]
        }
    for search in fetch_rows(search_sql.EVENT_SEARCH_TOTALS):
        (totals,) = as_json(
            [search], "search_id", "is_valid", page_size="limit", page_count="pages"
        )
        events = as_json(
            [row for row in pages if row["search_id"] == search["search_id"]],
            "search_id",
            "row_no",
        )
        error_body = {"error": "page and page_size must be whole numbers from 1"}
        expected[f"events/{search['search_id']}"] = (
            totals | {"events": events} if search["is_valid"] else error_body
        )
    assert actual == expected


def test_pages_are_repartitioned_into_bounded_tasks_before_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(documents, "LISTED_ROWS_PER_TASK", 100, raising=False)
    pagination_exprs = (
        "true AS is_valid",
        "1 AS page",
        "10 AS page_size",
        "50L AS total",
        "5L AS page_count",
    )
    totals_df = spark.range(400).selectExpr("id AS search_id", *pagination_exprs)
    incident_exprs = [f"id % 10 AS {name}" for name in LISTED_COLUMNS]
    pages_df = spark.range(0, 4000, 1, 2).selectExpr(
        "id DIV 10 AS search_id", "id % 10 + 1 AS row_no", *incident_exprs
    )
    result_df = documents.search_documents(totals_df, pages_df).withColumn(
        "task", spark_partition_id()
    )
    assert (
        "Exchange hashpartitioning(search_id"
        in get_executed_plan(result_df).partition("partial_collect_list")[2]
    )
    result_pdf = result_df.toPandas()
    assert [
        [event["id"] for event in json.loads(body)["events"]]
        for body in result_pdf.body
    ] == [list(range(10))] * 400
    assert result_pdf.groupby("task").entries.sum().max() <= 250
