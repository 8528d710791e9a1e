"""Parsing, validation and default values for JSON prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType

from jamcast.functions.times import parse_timestamp, parse_local_timestamp
from jamcast.operators.cleaning import CATEGORY_DEFAULTS
from jamcast.operators.shaping import with_pushdown_barrier
from jamcast.sources.schemas import INCIDENT

ACCEPTED = "accepted"

# A request describes an event that hasn't been handled yet, so these columns don't apply.
_REGISTER_ONLY = (
    "id",
    "status",
    "closed_datetime",
    "resolved_datetime",
    "created_date",
    "modified_datetime",
)
_FIELDS = [field for field in INCIDENT if field.name not in _REGISTER_ONLY]
EVENT_COLUMNS = tuple(field.name for field in _FIELDS)

# Defaults for fields that are missing, null or of the wrong JSON type.
FIELD_DEFAULTS = CATEGORY_DEFAULTS | {
    "requires_road_closure": False,
    "authenticated": "no",
    "description": "",
    "client_id": 1.0,
}
# Requests without an ``authenticated`` key are treated as coming from a trusted internal caller.
AUTHENTICATED_IF_ABSENT = "yes"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# The JSON parser rejects numbers longer than 1,000 characters. Truncate digit sequences outside
# strings to 330 digits, which exceeds both the range and the precision of a double.
_WITH_SHORT_NUMBERS = r"""if(octet_length(body) > 1000 AND body RLIKE r'(?<!\d)\d{331}',
    regexp_replace(body, r'("(?:[^"\\]++|\\.)*+"?)|(\d{1,330}+)\d*+', '$1$2'), body)"""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` and a ``sent`` struct of fields with their JSON types preserved.

    The outcome is the first match among 'no_body' (not a non-empty JSON object),
    'missing_cause' (``event_cause`` is missing or not a string), 'missing_start' and 'accepted'.
    """
    payload_schema = ", ".join(f"{name} variant" for name in EVENT_COLUMNS)
    outcome_expr = f"""CASE
        WHEN coalesce(array_size(sent_keys), 0) = 0 THEN 'no_body'
        WHEN schema_of_variant({_extract_variant_field("event_cause")}) IS DISTINCT FROM 'STRING' THEN 'missing_cause'
        WHEN NOT array_contains(sent_keys, 'start_datetime') THEN 'missing_start'
        ELSE '{ACCEPTED}' END"""
    parsed = (
        _with_json_keys(requests.withColumn("json", F.expr(_WITH_SHORT_NUMBERS)))
        .withColumn(
            "sent",
            F.expr(f"from_json(json, '{payload_schema}', {_STRICT_JSON_OPTIONS})"),
        )
        .withColumn("outcome", F.expr(outcome_expr))
    )
    return with_pushdown_barrier(
        parsed.drop("json"), "sent", "sent_keys", "nested_keys", "outcome"
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and rejection ``reason``."""
    return validated.where(col("outcome") != ACCEPTED).selectExpr(
        "request_id", "received_at", "body", "outcome AS reason"
    )


def accepted_events(validated: DataFrame) -> DataFrame:
    """Convert accepted requests to typed events. Strings, including the cause, are not normalized.

    ``start_datetime`` is the UTC instant and ``local_start`` is the wall-clock time in the request.
    """
    string_fields = [field.name for field in _FIELDS if field.dataType == StringType()]
    variants = ", ".join(map(_extract_variant_field, string_fields))
    strings_expr = f"transform(array({variants}), value -> {_cast_variant('value', StringType())}) AS texts"
    cast_exprs = {
        field.name: _cast_variant(_extract_variant_field(field.name), field.dataType)
        for field in _FIELDS
    }
    cast_exprs |= {
        name: f"get(texts, {position})" for position, name in enumerate(string_fields)
    }
    cast_exprs["authenticated"] = (
        f"if(array_contains(sent_keys, 'authenticated'), {cast_exprs['authenticated']},"
        f" '{AUTHENTICATED_IF_ABSENT}')"
    )
    field_exprs = [f"{expr} AS {name}" for name, expr in cast_exprs.items()]
    timestamp_columns = {
        "local_start": parse_local_timestamp("start_datetime"),
        "start_datetime": parse_timestamp("start_datetime"),
        "end_datetime": parse_timestamp("end_datetime"),
    }
    return (
        validated.where(col("outcome") == ACCEPTED)
        .selectExpr("*", strings_expr)
        .selectExpr("request_id", "received_at", "body", *field_exprs)
        .fillna(FIELD_DEFAULTS)
        .withColumns(timestamp_columns)
    )


def posted_events(requests: DataFrame) -> DataFrame:
    """Return accepted requests as typed events, deduplicated by ``request_id``.

    Deduplication runs after parsing, so only the columns used downstream are shuffled.
    """
    return accepted_events(validate_requests(requests)).dropDuplicates(["request_id"])


def _with_json_keys(requests: DataFrame) -> DataFrame:
    """Add the top-level ``sent_keys`` (null unless ``json`` is exactly one object) and ``nested_keys``.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array between two sentinels. They hold the body's own hash, so the body can't spoof them.

    Escaped quotes are replaced first, so any value that still contains a quote is an object or
    an array. A key counts as nested if its last value is one of these.
    """
    body_hash = "string(xxhash64(body))"
    sentinel = f"""'{{"mark":"' || {body_hash} || '"}}'"""
    sanitized_json = r"""replace(replace(replace(json, r'\\', r'\/'), r'\"', r'\/'), r'\u0022', r'\/')"""
    wrapped_json = f"""'{{"parts":[' || {sentinel} || ',' || {sanitized_json} || ',' || {sentinel} || ']}}'"""
    schema = "parts array<map<string,string>>, _corrupt_record string"
    entries_expr = f"""CASE WHEN framed._corrupt_record IS NULL AND array_size(framed.parts) = 3
        AND get(framed.parts, 0)['mark'] = {body_hash} AND get(framed.parts, 2)['mark'] = {body_hash}
        THEN map_entries(get(framed.parts, 1)) END"""
    nested_keys_expr = f"""filter(
        array_intersect(filter(entries, it -> contains(it.value, '"')).key, array{EVENT_COLUMNS}),
        name -> contains(element_at(filter(entries, it -> it.key = name), -1).value, '"'))"""
    return (
        requests.withColumn(
            "framed",
            F.expr(f"from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS})"),
        )
        .withColumn("entries", F.expr(entries_expr))
        .withColumns(
            {"sent_keys": col("entries.key"), "nested_keys": F.expr(nested_keys_expr)}
        )
        .drop("framed", "entries")
    )


def _extract_variant_field(name: str) -> str:
    """Build SQL that returns a field's last value as a variant, or null if the field is nested.

    An object with duplicate keys can't be parsed as a variant, and the parser would keep an earlier value.
    """
    return f"if(array_contains(nested_keys, '{name}'), NULL, sent.{name})"


def _cast_variant(variant_expr: str, data_type: DataType) -> str:
    """Build SQL that casts a variant to ``data_type``, or returns null on a JSON type mismatch."""
    sql_type = data_type.simpleString().upper()
    type_check = (
        "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
        if sql_type == "DOUBLE"
        else f"= '{sql_type}'"
    )
    return f"CASE WHEN schema_of_variant({variant_expr}) {type_check} THEN try_cast({variant_expr} AS {sql_type}) END"
