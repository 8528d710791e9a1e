"""Tests for request body validation, type conversion and response plan rules. All bodies are synthetic."""

import json

from pyspark.sql.functions import col

from jamcast.functions import rules
from jamcast.sources.requests import validate_requests, posted_events
from tests.support import START_TIME, frame

VALID_BODY = '{"event_cause": "accident", "start_datetime": null}'

EXPECTED_OUTCOMES = {
    VALID_BODY: "accepted",
    f" \n{VALID_BODY}\t": "accepted",
    '{"event_cause": "", "start_datetime": {"a": 1, "a": 2}}': "accepted",
    '{"zone": [{"a": 1, "a": 2}], "event_cause": "x", "start_datetime": 1}': "accepted",
    '{"event_cause": 1, "event_cause": "x", "start_datetime": 1}': "accepted",
    '{"\\u0065vent_cause": "x", "start_datetime": 1}': "accepted",
    '{"event_cause": "x", "event_cause": null, "start_datetime": 1}': "missing_cause",
    '{"event_cause": "x", "start_datetime": 1, "event_cause": {"a": 1, "a": 2}}': "missing_cause",
    '{"event_cause": {"a": 1, "a": 2}, "start_datetime": 1, "event_cause": "x"}': "accepted",
    f'{{"event_cause": "x", "start_datetime": 1, "other": {"7" * 1200}.{"1" * 1200}}}': "accepted",
    '{"event_cause": 7, "start_datetime": 1}': "missing_cause",
    '{"EVENT_CAUSE": "x", "start_datetime": 1}': "missing_cause",
    '{"event_cause": "x", "device": {"start_datetime": 1}}': "missing_start",
    f"{VALID_BODY} {VALID_BODY}": "no_body",
    f"{VALID_BODY}]}}": "no_body",
    f'{VALID_BODY}], "parts": [{{}}, {VALID_BODY}': "no_body",
    '{"event_cause": "x", "start_datetime": 1,}': "no_body",
    '{"event_cause": "x", "start_datetime": NaN}': "no_body",
    '{"event_cause": "x\n", "start_datetime": 1}': "no_body",
    '{"event_cause": "x", "start_datetime": 1, "note": "\\q"}': "no_body",
    json.dumps(VALID_BODY): "no_body",
    "{}": "no_body",
}


def create_requests_df(spark, bodies):
    rows = [
        {"request_id": i, "received_at": START_TIME, "body": body}
        for i, body in enumerate(bodies)
    ]
    return frame(spark, "predict_requests", rows)


def events(spark, *overrides):
    bodies = [json.dumps(json.loads(VALID_BODY) | override) for override in overrides]
    return posted_events(create_requests_df(spark, bodies))


def test_validation_requires_single_json_object_and_uses_last_duplicate_key(spark):
    validated_df = validate_requests(
        create_requests_df(spark, EXPECTED_OUTCOMES)
    ).select("body", "outcome")
    assert dict(validated_df.collect()) == EXPECTED_OUTCOMES


def test_duplicate_field_uses_last_value_and_preserves_strings(spark):
    strings = ['{"a":1,"a":2}', "ends in \\", "7" * 1200]
    bodies = [
        f'{VALID_BODY[:-1]}, "zone": "A", "zone": {value}}}'
        for value in (strings[0], *map(json.dumps, strings))
    ]
    actual = (
        posted_events(create_requests_df(spark, bodies)).orderBy("request_id").collect()
    )
    assert [row.zone for row in actual] == ["Unknown", *strings]


def test_missing_null_and_wrong_type_fields_use_defaults(spark):
    null_fields = {"authenticated": None, "zone": None, "client_id": None}
    wrong_type_fields = {
        "authenticated": True,
        "zone": 7,
        "client_id": "2",
        "requires_road_closure": "true",
    }
    valid_fields = {
        "authenticated": "Yes",
        "zone": "7",
        "client_id": 2,
        "requires_road_closure": True,
    }
    events_df = (
        events(spark, {}, null_fields, wrong_type_fields, valid_fields)
        .orderBy("request_id")
        .select(*valid_fields)
    )
    assert [tuple(row) for row in events_df.collect()] == [
        ("yes", "Unknown", 1.0, False),
        ("no", "Unknown", 1.0, False),
        ("no", "Unknown", 1.0, False),
        ("Yes", "7", 2.0, True),
    ]


def test_personnel_by_level_and_severity(spark):
    cases_df = spark.range(15).selectExpr(
        "int(id DIV 5) AS level", "id % 5 + 1 AS severity"
    )
    personnel = [
        row[0]
        for row in cases_df.select(rules.personnel("level", col("severity"))).collect()
    ]
    assert personnel == [2, 2, 2, 2, 3, 6, 6, 6, 8, 10, 14, 14, 14, 18, 23]
