"""Timestamp parsing and UTC date parts. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, when

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Regex fragments for accepted timestamps: a date, optionally followed by a time with an optional offset.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d\d(?::\d\d)?)"


def parse_timestamp(column: str) -> Column:
    """Parse an ISO timestamp string, assuming UTC if it has no offset; null if invalid."""
    trimmed = f"trim({column})"
    return expr(rf"""try_cast(CASE
        WHEN {trimmed} RLIKE r'^{_DATE}{_TIME}{_OFFSET}\z' THEN {trimmed}
        WHEN {trimmed} RLIKE r'^{_DATE}{_TIME}\z' THEN {trimmed} || 'Z'
        WHEN {trimmed} RLIKE r'^{_DATE}\z' THEN {trimmed} || 'T00:00:00Z'
    END AS TIMESTAMP_LTZ)""")


def parse_local_timestamp(column: str) -> Column:
    """Parse the local date and time, ignoring the offset; null where ``parse_timestamp`` is null."""
    return when(
        isnotnull(parse_timestamp(column)), expr(f"try_cast({column} AS TIMESTAMP_NTZ)")
    )


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed minutes between two timestamp columns, with microsecond precision."""
    return expr(f"(unix_micros({end_col}) - unix_micros({start_col})) / 6e7")


def utc_date(column: str) -> Column:
    """Extract the UTC date from a timestamp column."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def utc_hour(column: str) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp column."""
    return expr(f"int(pmod(unix_seconds({column}), 86400) DIV 3600)")
