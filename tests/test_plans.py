"""Tests for physical plan properties that only matter on large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from jamcast.operators import quantiles
from jamcast.operators.search import Listing
from jamcast.queries import features, incidents, inputs, reports, requests, search
from tests.support import get_executed_plan, settings


def test_report_reads_and_parses_only_required_columns(spark, small_dir):
    plan = get_executed_plan(reports.events_by_hour(spark, small_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "start_datetime:string,closed_datetime:string,resolved_datetime:string"
    ]
    assert plan.count("as timestamp") == 3
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query", [requests.request_defaults, requests.station_staffing_plan]
)
def test_request_body_is_parsed_once_for_validation_and_once_for_extraction(
    spark, small_dir, query
):
    assert get_executed_plan(query(spark, small_dir)).count("from_json(") == 2


def test_interaction_features_require_no_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(
        features.interaction_features(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.feature_table_build,
        incidents.repeated_id_audit,
        requests.diversion_route_load,
        search.event_search_pages,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "query", [features.category_code_features, requests.unseen_category_report]
)
def test_category_encoding_does_not_compute_quantiles(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.setattr(quantiles, "order_statistics", None)
    assert query(spark, small_dir).count()


def test_search_pages_push_down_range_filter_to_wide_scan(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(search.event_search_pages(spark, small_dir))
    (wide_scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "police_station" in line
    ]
    assert re.search(r"PushedFilters: \[.*LessThan\(serial", wide_scan)


def create_skewed_join_inputs(spark):
    skewed_df = spark.range(0, 9000, 1, 16).selectExpr(
        "id", "if(id % 10 = 0, id, 7) AS key"
    )
    return skewed_df, spark.range(100).selectExpr("id AS key", "id * 2 AS answer")


def assert_join_correct_and_balanced(joined_df):
    joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(joined_pdf.id) == list(range(9000))
    assert (
        joined_pdf.answer.fillna(-1)
        .eq((joined_pdf.key * 2).where(joined_pdf.key < 100, -1))
        .all()
    )
    assert joined_pdf.task.value_counts().max() < len(joined_pdf) / 2


def test_match_counting_is_partitioned_by_block(spark, small_dir, monkeypatch):
    monkeypatch.setattr("jamcast.operators.search.MIN_BLOCK_ROWS", 16)
    monkeypatch.setattr("jamcast.operators.search.COUNTED_ROWS_PER_TASK", 20)
    index = Listing.build(inputs.load_cleaned(spark, small_dir))
    assignments_pdf = (
        index._kinds().select("block", spark_partition_id().alias("task")).toPandas()
    )
    assert assignments_pdf.groupby("block").task.nunique().max() == 1
    assert assignments_pdf.task.nunique() > index.max_rows / 20 / 3
