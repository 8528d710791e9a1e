"""Tests for cleaning and labelling on hand-written rows with known results. Invalid values are synthetic."""

from datetime import UTC, datetime

import pytest

from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.labelling import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    label_history,
    with_target,
)
from jamcast.plans import preparation
from jamcast.sources.schemas import OPTIONAL_COLUMNS
from jamcast.sources.tables import MissingColumnsError
from tests.awkward_tables import BAD_TIMES
from tests.support import assert_same_rows, frame, make_incident


def clean_column_values(spark, column, values):
    rows = [
        make_incident(f"{index:03d}", **{column: value})
        for index, value in enumerate(values)
    ]
    return (
        clean_incidents(frame(spark, "incidents", rows))
        .orderBy("id")
        .toArrow()[column]
        .to_pylist()
    )


def test_supported_timestamp_formats_parse_to_utc(spark):
    cases = {
        "2024-03-05": datetime(2024, 3, 5),
        "  2024-03-05 10:15:00 ": datetime(2024, 3, 5, 10, 15),
        "2024-03-05T10:15:00.1Z": datetime(2024, 3, 5, 10, 15, 0, 100_000),
        "2024-03-05 10:15:00.123456+00": datetime(2024, 3, 5, 10, 15, 0, 123_456),
        "2024-03-01T03:00:00+05:30": datetime(2024, 2, 29, 21, 30),
        "2024-12-31 22:00:00-04": datetime(2025, 1, 1, 2),
    }
    expected = [timestamp.replace(tzinfo=UTC) for timestamp in cases.values()]
    assert clean_column_values(spark, "start_datetime", cases) == expected


def test_invalid_timestamps_parse_to_null(spark):
    assert set(clean_column_values(spark, "start_datetime", BAD_TIMES)) == {None}


def test_only_event_cause_is_normalised(spark):
    values = [" Accident\t", "\xa0DÉBRIS", "  ", None]
    assert clean_column_values(spark, "event_cause", values) == [
        "accident",
        "débris",
        "",
        "others",
    ]
    assert clean_column_values(spark, "zone", values) == [*values[:3], "Unknown"]


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_incidents(spark.read.parquet(f"{awkward_dir}/incidents.parquet"))
    assert_same_rows(clean_incidents(cleaned_df), cleaned_df)


def test_allows_missing_optional_columns_and_reports_missing_required_columns(spark):
    incidents_df = frame(spark, "incidents", [make_incident("a")])
    assert_same_rows(
        clean_incidents(incidents_df.drop(*OPTIONAL_COLUMNS)),
        clean_incidents(incidents_df),
    )
    with pytest.raises(MissingColumnsError, match="zone, start_datetime"):
        clean_incidents(incidents_df.drop("start_datetime", "zone"))


def test_sentinel_dates_round_trip_through_storage(spark, tmp_path):
    start_times = [
        "0001-01-01",
        "1582-10-10 12:00:00",
        "1899-12-30",
        "9999-12-31 23:59:59.999999",
    ]
    incidents_df = frame(
        spark,
        "incidents",
        [
            make_incident(start_time, start_datetime=start_time)
            for start_time in start_times
        ],
    )
    assert_same_rows(
        preparation.publish_cleaned(incidents_df, str(tmp_path)),
        clean_incidents(incidents_df),
    )


def test_thresholds_are_interpolated_and_persisted(spark, tmp_path):
    rows = [
        make_incident(str(minutes), minutes)
        for minutes in (1, 2, 4, 8, 16, 0, -3, None)
    ]
    labelled_df = preparation.label_and_publish_thresholds(
        frame(spark, "incidents", rows), str(tmp_path)
    )
    assert {row.id: row.target for row in labelled_df.collect()} == {
        "1": 0,
        "2": 0,
        "4": 1,
        "8": 2,
        "16": 2,
    }
    stored_thresholds = preparation.load_thresholds(spark, str(tmp_path))
    assert (stored_thresholds.p33, stored_thresholds.p66) == pytest.approx((2.64, 6.56))


@pytest.mark.parametrize(
    ("thresholds", "minutes", "closure", "target"),
    [
        (Thresholds(5, 10), 5, False, 0),
        (Thresholds(5, 10), 5.01, False, 1),
        (Thresholds(5, 10), 10, None, 1),
        (Thresholds(5, 10), 10.01, False, 2),
        (Thresholds(5, 10), 1, True, 2),
        (Thresholds(5, 10), 0, True, None),
        (DEFAULT_THRESHOLDS, 37.0, False, 0),
        (DEFAULT_THRESHOLDS, 37.1, False, 1),
        (DEFAULT_THRESHOLDS, 110.6, False, 2),
        (DEFAULT_THRESHOLDS, 2e9, False, 2),
    ],
)
def test_class_upper_bounds_are_inclusive(spark, thresholds, minutes, closure, target):
    incidents_df = frame(
        spark, "incidents", [make_incident("a", minutes, requires_road_closure=closure)]
    )
    assert (
        with_target(clean_incidents(incidents_df), thresholds).first().target == target
    )


def test_equal_thresholds_leave_the_middle_class_empty(spark):
    rows = [make_incident("usual", 30)] * 9 + [make_incident("long", 31)]
    history = label_history(clean_incidents(frame(spark, "incidents", rows)))
    assert history.thresholds == Thresholds(30, 30)
    assert sorted(row.target for row in history.rows.collect()) == [0] * 9 + [2]
