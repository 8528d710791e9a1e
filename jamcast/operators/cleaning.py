"""Convert raw incidents to typed, normalised rows. Every step is a projection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from jamcast.functions.times import minutes_between, parse_timestamp
from jamcast.functions.values import nan_to_null, normalise_category
from jamcast.sources.schemas import NUMBER_COLUMNS, TIME_COLUMNS
from jamcast.sources.tables import conform_incidents

# Default values for nulls in categorical columns.
CATEGORY_DEFAULTS = {
    "event_cause": "others",
    "priority": "Low",
    "corridor": "Non-corridor",
    "zone": "Unknown",
    "junction": "Unknown",
    "police_station": "Unknown",
    "veh_type": "none",
    "gba_identifier": "none",
}


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Parse timestamps, normalise ``event_cause`` and fill missing categories, without dropping rows.

    Adds ``actual_end`` (the closed time, falling back to the resolved time) and ``duration_mins``.
    """
    return (
        parse_time_columns(replace_nan_with_null(conform_incidents(incidents)))
        .withColumns(
            {
                "event_cause": normalise_category("event_cause"),
                "actual_end": coalesce("closed_datetime", "resolved_datetime"),
            }
        )
        .withColumn("duration_mins", minutes_between("start_datetime", "actual_end"))
        .fillna(CATEGORY_DEFAULTS)
    )


def parse_time_columns(incidents: DataFrame) -> DataFrame:
    """Parse any time columns present that are not already timestamps. Unparsable values become null."""
    unparsed_columns = [
        name
        for name, dtype in incidents.dtypes
        if name in TIME_COLUMNS and dtype != "timestamp"
    ]
    return incidents.withColumns(
        {name: parse_timestamp(f"string({name})") for name in unparsed_columns}
    )


def replace_nan_with_null(incidents: DataFrame) -> DataFrame:
    """Replace NaN with null in the numeric columns."""
    return incidents.withColumns({name: nan_to_null(name) for name in NUMBER_COLUMNS})
