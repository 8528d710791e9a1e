"""Input table schemas. Timestamps without a time zone are interpreted as UTC."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_KEY = LongType()
_TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw incident column types; timestamps are still unparsed strings.
_INCIDENT_TYPES = {
    "id": _TEXT,
    "event_type": _TEXT,
    "event_cause": _TEXT,
    "priority": _TEXT,
    "status": _TEXT,
    "requires_road_closure": BooleanType(),
    "corridor": _TEXT,
    "zone": _TEXT,
    "junction": _TEXT,
    "police_station": _TEXT,
    "veh_type": _TEXT,
    "gba_identifier": _TEXT,
    "latitude": _NUMBER,
    "longitude": _NUMBER,
    "endlatitude": _NUMBER,
    "endlongitude": _NUMBER,
    "start_datetime": _TEXT,
    "end_datetime": _TEXT,
    "closed_datetime": _TEXT,
    "resolved_datetime": _TEXT,
    "created_date": _TEXT,
    "modified_datetime": _TEXT,
    "assigned_to_police_id": _TEXT,
    "citizen_accident_id": _TEXT,
    "authenticated": _TEXT,
    "kgid": _TEXT,
    "cargo_material": _TEXT,
    "end_address": _TEXT,
    "description": _TEXT,
    "veh_no": _TEXT,
    "client_id": _NUMBER,
}

INCIDENT = _schema(**_INCIDENT_TYPES)
INCIDENT_COLUMNS = tuple(_INCIDENT_TYPES)
NUMBER_COLUMNS = tuple(
    name for name, data_type in _INCIDENT_TYPES.items() if data_type == _NUMBER
)
TIME_COLUMNS = tuple(
    name for name in INCIDENT_COLUMNS if name.endswith(("_datetime", "_date"))
)

# Columns missing from older incident tables. All others are required.
OPTIONAL_COLUMNS = (
    "endlongitude",
    "end_datetime",
    "created_date",
    "modified_datetime",
    "end_address",
)

# Columns that incident searches can filter on.
SEARCH_FIELDS = ("event_type", "event_cause", "priority", "zone", "corridor", "status")

TABLES = {
    "incidents": INCIDENT,
    "incident_updates": _schema(
        update_id=_KEY, received_at=_TIMESTAMP, **_INCIDENT_TYPES
    ),
    "incident_exports": _schema(export_id=_KEY, received_at=_TIMESTAMP, content=_TEXT),
    "predict_requests": _schema(request_id=_KEY, received_at=_TIMESTAMP, body=_TEXT),
    "member_scores": _schema(
        request_id=_KEY,
        scored_at=_TIMESTAMP,
        proba_a=ArrayType(_NUMBER),
        proba_b=ArrayType(_NUMBER),
        proba_c=ArrayType(_NUMBER),
    ),
    "officer_feedback": _schema(
        post_id=_KEY,
        submitted_at=_TIMESTAMP,
        request_id=_KEY,
        predicted_level=IntegerType(),
        actual_level=IntegerType(),
        extra=_TEXT,
    ),
    "event_searches": _schema(
        search_id=_KEY,
        requested_at=_TIMESTAMP,
        **dict.fromkeys(SEARCH_FIELDS, _TEXT),
        page=_TEXT,
        page_size=_TEXT,
    ),
    "similar_lookups": _schema(lookup_id=_KEY, requested_at=_TIMESTAMP, event_id=_TEXT),
    "diversions": _schema(corridor=_TEXT, routes=ArrayType(_TEXT)),
}
