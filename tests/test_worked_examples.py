"""Small test cases with hand-calculated expected results. All rows are synthetic."""

import json
from datetime import date, timedelta

import pytest

from jamcast.operators.cleaning import clean_incidents
from jamcast.operators.labelling import Thresholds, with_target
from jamcast.plans import feedback_log
from jamcast.queries import features, feedback, incidents, reports, requests
from jamcast.storage.outputs import OutputFolder
from tests.support import START_TIME, frame, make_incident, write_tables

LOW = [1.0, 0.0, 0.0]
MEDIUM = [0.0, 1.0, 0.0]
HIGH = [0.0, 0.0, 1.0]
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))


def make_score_rows(*member_scores: tuple) -> list[dict]:
    columns = ("proba_a", "proba_b", "proba_c")
    return [
        {"request_id": i, "scored_at": START_TIME, **dict(zip(columns, row))}
        for i, row in enumerate(member_scores)
    ]


def make_post_rows(*posts: tuple) -> list[dict]:
    columns = ("request_id", "predicted_level", "actual_level")
    return [
        {"post_id": i, "submitted_at": START_TIME, **dict(zip(columns, post))}
        for i, post in enumerate(posts)
    ]


@pytest.fixture(scope="module")
def service_dir(tmp_path_factory) -> str:
    """Write four events: a High closure and a Medium event on corridor A, a Low closure and a next-day event on B."""
    fields = ("event_cause", "corridor", "requires_road_closure", "start_datetime")
    events = [
        ("procession", "A", True, "2025-01-06 09:00:00"),
        ("accident", "A", False, "2025-01-06 23:30:00-04:00"),
        ("others", "B", True, "2025-01-06 12:00:00"),
        ("others", "B", False, "2025-01-07 00:30:00+05:30"),
    ]
    bodies = [
        json.dumps(dict(zip(fields, event), police_station="P")) for event in events
    ]
    return write_tables(
        tmp_path_factory.mktemp("service"),
        predict_requests=[
            {"request_id": i, "received_at": START_TIME, "body": body}
            for i, body in enumerate(bodies)
        ]
        * 2,
        member_scores=make_score_rows(
            (HIGH, HIGH, HIGH), (LOW, MEDIUM, MEDIUM), (LOW, LOW, HIGH), (LOW, LOW, LOW)
        ),
        officer_feedback=make_post_rows(
            (0, 2, 2), (0, 2, 1), (1, 1, 2), (2, 0, 0), (2, None, None), (9, 0, 0)
        )
        * 2,
        diversions=[
            {"corridor": "A", "routes": ["B", "C"]},
            {"corridor": "B", "routes": ["C"]},
        ],
    )


def test_diversion_route_load(spark, service_dir):
    assert rows(requests.diversion_route_load(spark, service_dir)) == [
        ("B", MONDAY, 2, 1, 1, 1),
        ("C", MONDAY, 3, 1, 2, 0),
        ("C", TUESDAY, 1, 0, 1, 0),
    ]


def test_station_staffing_plan(spark, service_dir):
    assert rows(requests.station_staffing_plan(spark, service_dir)) == [
        ("P", MONDAY, 3, 1, 2, 23 + 8 + 2, 4 + 2 + 0),
        ("P", TUESDAY, 1, 0, 0, 2, 0),
    ]


def test_accuracy_by_segment(spark, service_dir):
    by_corridor_df = feedback.feedback_accuracy_by_segment(spark, service_dir).where(
        "column_name = 'corridor'"
    )
    assert rows(by_corridor_df) == [
        ("corridor", "A", 3, 1, 1, 1, 33.3),
        ("corridor", "B", 2, 2, 0, 0, 100.0),
    ]


def test_confidence_calibration(spark, service_dir):
    assert rows(feedback.confidence_calibration(spark, service_dir)) == [
        (0, 70, 1, 70.0, 100.0),
        (1, 70, 1, 70.0, 0.0),
        (2, 90, 2, 100.0, 50.0),
    ]


def test_vote_weight_search(spark, tmp_path):
    # Ensemble member b is always correct, but needs over half the vote weight for the ensemble to predict level 2.
    data_dir = write_tables(
        tmp_path,
        member_scores=make_score_rows((HIGH, LOW, HIGH), (LOW, HIGH, LOW)),
        officer_feedback=make_post_rows((0, None, 0), (1, None, 2)),
    )
    metrics_by_weights = {
        row[:3]: row[3:]
        for row in feedback.vote_weight_search(spark, data_dir).collect()
    }
    assert metrics_by_weights[0, 6, 4] == (2, 1.0, pytest.approx(2 / 3), 1)
    assert metrics_by_weights[0, 5, 5] == (2, 0.5, pytest.approx(2 / 9), 16)
    assert metrics_by_weights[10, 0, 0] == (2, 0.0, 0.0, 66)


def test_duplicate_id_audit(spark, tmp_path):
    csv_by_id = {
        7: "id,zone\nsame,N\nchanged,N\nchanged,S\nonce,N",
        3: "zone,id\nN,same\nN,once,surplus",
    }
    exports = [
        {"export_id": key, "received_at": START_TIME, "content": content}
        for key, content in csv_by_id.items()
    ]
    audit_df = incidents.repeated_id_audit(
        spark, write_tables(tmp_path, incident_exports=exports)
    )
    assert rows(audit_df) == [
        ("changed", 2, 2, 1, 7, True),
        ("same", 2, 1, 2, 3, False),
    ]


def test_analytics_refresh_preserves_thresholds(spark, tmp_path):
    # Durations of 10, 20 and 30 minutes give thresholds of 16.6 and 23.2, so 25 minutes is High.
    snapshot = [
        make_incident(str(minutes), minutes, corridor="A") for minutes in (10, 20, 30)
    ]
    changes = [
        make_incident("10", 25, corridor="A"),
        make_incident("new", 500, corridor="B"),
    ]
    updates = [
        change | {"update_id": i, "received_at": START_TIME}
        for i, change in enumerate(changes)
    ]
    metrics_df = reports.analytics_refresh(
        spark, write_tables(tmp_path, incidents=snapshot, incident_updates=updates)
    )
    actual = {row[:2]: row[2:] for row in metrics_df.collect()}
    assert actual["congestion_by_corridor", "A"] == pytest.approx((1 / 3, 2 / 3))
    assert actual["congestion_by_corridor", "B"] == (None, 1)
    assert actual["dashboard_summary", "median_duration"] == (20, 27.5)


def test_hotspot_grid(spark, tmp_path):
    points = [
        (12.971, 77.599, "b"),
        (12.979, 77.591, "a"),
        (-0.001, 77.591, "a"),
        (95.0, 77.591, "a"),
    ]
    closure = {"requires_road_closure": True, "priority": "High"}
    records = [
        make_incident(str(i), latitude=y, longitude=x, event_cause=c, **closure)
        for i, (y, x, c) in enumerate(points)
    ]
    grid_df = reports.hotspot_grid(
        spark,
        write_tables(tmp_path, incidents=[*records, records[0] | {"priority": "Low"}]),
    )
    assert rows(grid_df) == [(-0.01, 77.59, 1, 30.0, "a"), (12.97, 77.59, 2, 60.0, "a")]


def test_station_peak_demand(spark, tmp_path):
    def make_closure(
        incident_id: str, start_minute: int, end_minute: int, cause: str
    ) -> dict:
        start_time = str(START_TIME + timedelta(minutes=start_minute))
        return make_incident(
            incident_id,
            end_minute,
            start_datetime=start_time,
            event_cause=cause,
            requires_road_closure=True,
        )

    # Three concurrent minor closures need 42 officers. Two overlapping processions, starting as those end, need 46.
    records = [make_closure(str(i), i, 60, "others") for i in range(3)] * 2
    records += [
        make_closure("p", 60, 120, "procession"),
        make_closure("q", 90, 150, "procession"),
    ]
    peaks_df = reports.station_peak_demand(
        spark, write_tables(tmp_path, incidents=records)
    )
    assert rows(peaks_df.selectExpr("* EXCEPT (peak_at)", "string(peak_at)")) == [
        (
            "Unknown",
            5,
            3,
            46,
            12,
            pytest.approx(14 * 177 / 60 + 46),
            "2024-03-05 11:30:00",
        )
    ]


def test_feature_drift_report(spark, tmp_path):
    training_rows = [make_incident(str(i), latitude=float(i)) for i in (1, 2, 3, 4)]
    bodies = [
        json.dumps({"event_cause": "accident", "start_datetime": None, "latitude": lat})
        for lat in (0, 4, 5, 6, 7)
    ]
    request_rows = [
        {"request_id": i, "received_at": START_TIME, "body": body}
        for i, body in enumerate(bodies)
    ]
    report_df = features.feature_drift_report(
        spark,
        write_tables(tmp_path, incidents=training_rows, predict_requests=request_rows),
    )
    actual = {row.feature: row[1:] for row in report_df.collect()}
    assert (actual["latitude"], actual["severity"]) == (
        (4, 5, pytest.approx(0.6), 1, 3),
        (4, 5, 0, 0, 0),
    )


def test_duration_based_target_is_null_without_thresholds(spark):
    cleaned_df = clean_incidents(
        frame(
            spark,
            "incidents",
            [
                make_incident("open road"),
                make_incident("shut", requires_road_closure=True),
            ],
        )
    )
    assert rows(with_target(cleaned_df, Thresholds(None, None)), "id", "target") == [
        ("open road", None),
        ("shut", 2),
    ]


def test_feedback_log_export_writes_metrics_even_when_empty(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    output = OutputFolder(spark, str(tmp_path / "export"))
    for posts, expected_metrics in [
        ([], (0, 0, None)),
        (make_post_rows((0, 1, 1), (0, 7, 7), (0, None, 1)), (3, 2, 66.7)),
    ]:
        feedback_log.append_feedback(frame(spark, "officer_feedback", posts), log_dir)
        exported_df = feedback_log.export_feedback_log(spark, log_dir, output.root)
        assert rows(exported_df, "record_no") == [(i + 1,) for i in range(len(posts))]
        assert rows(
            output.latest(feedback_log.LOG_METRICS).read(feedback_log.LOG_METRICS)
        ) == [expected_metrics]
