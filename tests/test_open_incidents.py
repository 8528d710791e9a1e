"""Tests that filtering for open incidents avoids unnecessary parsing."""

from jamcast.functions.rules import is_open


def test_is_open_skips_end_time_evaluation_for_closed_or_resolved_incidents(spark):
    cases = [
        ("closed", None),
        ("resolved", 5),
        ("active", 5),
        ("active", None),
        (None, 5),
        (None, None),
    ]
    df = spark.createDataFrame(
        [(i, *case) for i, case in enumerate(cases)],
        "id int, status string, ended long",
    )
    end_expr = "timestamp_seconds(if(id < 2, raise_error('worked out in vain'), ended)) AS actual_end"
    assert sorted(
        row.id for row in df.selectExpr("*", end_expr).where(is_open()).collect()
    ) == [3, 5]
