"""DuckDB common table expressions (CTEs) and helpers shared by the reference queries.

The SQL modules import nothing from the Spark code, including constants, so the two implementations
serve as independent checks on each other.
"""

INCIDENT_COLUMNS = """
    id event_type event_cause priority status requires_road_closure corridor zone junction
    police_station veh_type gba_identifier latitude longitude endlatitude endlongitude
    start_datetime end_datetime closed_datetime resolved_datetime created_date modified_datetime
    assigned_to_police_id citizen_accident_id authenticated kgid cargo_material end_address
    description veh_no client_id""".split()
TIME_COLUMNS = [
    name for name in INCIDENT_COLUMNS if name.endswith(("_datetime", "_date"))
]
NUMBER_COLUMNS = ["latitude", "longitude", "endlatitude", "endlongitude", "client_id"]
CATEGORY_COLUMNS = """
    event_cause corridor zone police_station event_type priority veh_type junction
    gba_identifier""".split()

LEVEL_LABELS = "['Low', 'Medium', 'High']"


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("$", name) for name in names)


def parse_local_timestamp(expr: str) -> str:
    """Return SQL that parses a timestamp string as local time, ignoring its UTC offset."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?)?"
    return rf"""CASE WHEN regexp_full_match({expr}, ' *{pattern} *') AND trim({expr}) NOT LIKE '0000%'
        THEN try_cast(regexp_extract({expr}, '[\d-]{{10}}([ T][\d:.]+)?') AS TIMESTAMP) END"""


def parse_utc_timestamp(expr: str) -> str:
    """Return SQL that parses a timestamp string and converts it to UTC."""

    def extract_offset(group: int) -> str:
        return rf"regexp_extract({expr}, ':[\d.]+([+-])(\d\d):?(\d*)', {group})"

    offset_minutes = (
        f"('0' || {extract_offset(2)})::INT * 60 + ('0' || {extract_offset(3)})::INT"
    )
    return f"({parse_local_timestamp(expr)} - to_minutes(if({extract_offset(1)} = '-', -1, 1) * ({offset_minutes})))"


def round_to_tenths(expr: str) -> str:
    """Return SQL that rounds a number to one decimal place using half-up rounding."""
    return f"round(({expr})::DECIMAL(20, 8), 1)::DOUBLE"


def severity(cause: str) -> str:
    """Return SQL that maps an event cause to its severity score."""
    return f"""CASE
        WHEN {cause} IN ('public_event', 'procession', 'vip_movement') THEN 5
        WHEN {cause} IN ('protest', 'construction', 'accident') THEN 4
        WHEN {cause} IN ('water_logging', 'tree_fall', 'road_conditions', 'pot_holes',
                         'congestion', 'debris') THEN 3
        WHEN {cause} = 'test_demo' THEN 1 ELSE 2 END"""


def target(
    p33: str = "(SELECT p33 FROM thresholds)", p66: str = "(SELECT p66 FROM thresholds)"
) -> str:
    """Return SQL that computes the target class of a cleaned incident."""
    return f"""CASE WHEN duration_mins > 0 THEN CASE WHEN requires_road_closure THEN 2
        WHEN duration_mins <= {p33} THEN 0 WHEN duration_mins <= {p66} THEN 1 ELSE 2 END END"""


NAN_TO_NULL = expand_template("if(isnan($), NULL, $) AS $", NUMBER_COLUMNS)
DEFAULT_THRESHOLD_TARGET = target("37.07996302066667e0", "110.58377283033333e0")


def clean_incidents_sql(table: str) -> str:
    """Return a query that cleans a table of raw incidents."""
    whitespace = r"[\s\v\x{85}\p{Z}]+"
    return f"""
    SELECT *, coalesce(closed_datetime, resolved_datetime) AS actual_end,
           (epoch_us(actual_end) - epoch_us(start_datetime)) / 60e6 AS duration_mins
    FROM (
        SELECT * REPLACE (
            {expand_template(parse_utc_timestamp("$") + " AS $", TIME_COLUMNS)},
            {NAN_TO_NULL},
            coalesce(regexp_replace(lower(event_cause), '^{whitespace}|{whitespace}$', '', 'g'), 'others')
                AS event_cause,
            coalesce(priority, 'Low') AS priority,
            coalesce(corridor, 'Non-corridor') AS corridor,
            {expand_template("coalesce($, 'Unknown') AS $", ["zone", "junction", "police_station"])},
            {expand_template("coalesce($, 'none') AS $", ["veh_type", "gba_identifier"])})
        FROM {table})"""


CLEANED = f"cleaned AS MATERIALIZED ({clean_incidents_sql('incidents')})"

LABELLED = f"""{CLEANED},
thresholds AS (
    SELECT count(*) AS labelled_rows, quantile_cont(duration_mins, 0.33) AS p33,
           quantile_cont(duration_mins, 0.66) AS p66
    FROM cleaned WHERE duration_mins > 0),
labelled AS (SELECT *, {target()} AS target FROM cleaned WHERE duration_mins > 0)"""

MERGED = f"""
merged AS (
    SELECT * REPLACE ({NAN_TO_NULL})
    FROM (SELECT *, NULL::BIGINT AS update_id FROM incidents
          UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM incident_updates)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY {parse_utc_timestamp("modified_datetime")} DESC NULLS LAST, update_id DESC NULLS LAST) = 1)"""

CHECKED_REQUESTS = """
checked AS (
    SELECT *, CASE
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' OR len(json_keys(doc)) = 0 THEN 'no_body'
        WHEN json_type(doc, '/event_cause') IS DISTINCT FROM 'VARCHAR' THEN 'missing_cause'
        WHEN json_type(doc, '/start_datetime') IS NULL THEN 'missing_start'
        ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT request_id, received_at, if(json_valid(body), body, NULL) AS doc
          FROM predict_requests))"""


def _extract_json_field(
    name: str,
    default: str = "NULL",
    json_types: str = "'VARCHAR'",
    dtype: str = "VARCHAR",
) -> str:
    value = f"try_cast(json_extract_string(doc, '/{name}') AS {dtype})"
    return (
        f"if(json_type(doc, '/{name}') IN ({json_types}), {value}, {default}) AS {name}"
    )


_NUMERIC = ("'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")

EVENTS = f"""{CHECKED_REQUESTS},
sent AS (
    SELECT request_id, {_extract_json_field("event_type")}, {_extract_json_field("event_cause")}, {_extract_json_field("priority", "'Low'")},
        {_extract_json_field("requires_road_closure", "false", "'BOOLEAN'", "BOOLEAN")},
        {_extract_json_field("corridor", "'Non-corridor'")},
        {expand_template(_extract_json_field("$", "'Unknown'"), ["zone", "junction", "police_station"])},
        {expand_template(_extract_json_field("$", "'none'"), ["veh_type", "gba_identifier"])},
        {expand_template(_extract_json_field("$", "NULL", *_NUMERIC), NUMBER_COLUMNS[:4])},
        {expand_template(_extract_json_field("$"), ["start_datetime", "end_datetime"])},
        {expand_template(_extract_json_field("$"), ["assigned_to_police_id", "citizen_accident_id"])},
        {_extract_json_field("authenticated", "if(json_type(doc, '/authenticated') IS NULL, 'yes', 'no')")},
        {expand_template(_extract_json_field("$"), ["kgid", "cargo_material", "end_address"])},
        {_extract_json_field("description", "''")}, {_extract_json_field("veh_no")}, {_extract_json_field("client_id", "1", *_NUMERIC)},
        received_at
    FROM checked WHERE outcome = 'accepted'),
posted AS (
    SELECT * REPLACE ({expand_template(parse_utc_timestamp("sent.$") + " AS $", ["start_datetime", "end_datetime"])}),
           {parse_local_timestamp("sent.start_datetime")} AS local_start
    FROM sent)"""
