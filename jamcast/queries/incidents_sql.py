"""Reference DuckDB SQL for ``jamcast.queries.incidents``."""

from jamcast.queries.inputs_sql import (
    CATEGORY_COLUMNS,
    CLEANED,
    INCIDENT_COLUMNS,
    LABELLED,
    LEVEL_LABELS,
    MERGED,
    NUMBER_COLUMNS,
    DEFAULT_THRESHOLD_TARGET,
    TIME_COLUMNS,
    clean_incidents_sql,
    expand_template,
    parse_utc_timestamp,
)

_NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_DECIMAL = (
    r"if(regexp_full_match($, ' *[-+.\deE]+ *'), try_cast($ AS DOUBLE), NULL) AS $"
)

CSV_RECORDS = rf"""
files AS (
    SELECT export_id, [
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_extract_all(
            ltrim(coalesce(content, ''), chr(65279)), '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM incident_exports),
raw_records AS (
    SELECT export_id, lines[1] AS header, unnest(lines[2:]) AS fields FROM files),
records AS (
    SELECT export_id, len(fields) - len(header) AS extra_fields,
           {expand_template("known[list_position(header, '$')] AS $", INCIDENT_COLUMNS)}
    FROM (SELECT *, [if(field IN {_NULL_TOKENS}, NULL, field) FOR field IN fields] AS known
          FROM raw_records)),
accepted AS (
    SELECT * EXCLUDE (extra_fields) REPLACE (
        CASE lower(requires_road_closure) WHEN 'true' THEN true WHEN 'false' THEN false END
            AS requires_road_closure,
        {expand_template(_DECIMAL, NUMBER_COLUMNS)})
    FROM records WHERE extra_fields <= 0 AND id IS NOT NULL)"""

INCIDENT_CSV_INGEST = f"WITH {CSV_RECORDS} SELECT * FROM accepted"

INCIDENT_CSV_AUDIT = f"""
WITH {CSV_RECORDS}
SELECT export_id,
    [name FOR name IN {INCIDENT_COLUMNS} IF NOT list_contains(header, name)] AS absent_columns,
    [name FOR name IN header IF NOT list_contains({INCIDENT_COLUMNS}, name)] AS unknown_columns,
    * EXCLUDE (export_id, header)
FROM (
    SELECT export_id, coalesce(lines[1], []) AS header,
        count(extra_fields) AS records,
        count(*) FILTER (extra_fields > 0) AS surplus_fields,
        count(*) FILTER (extra_fields <= 0 AND id IS NULL) AS missing_id,
        count(id) FILTER (extra_fields <= 0) AS accepted,
        count(id) FILTER (extra_fields < 0) AS padded
    FROM files LEFT JOIN records USING (export_id) GROUP BY ALL)"""

REPEATED_ID_AUDIT = f"""
WITH {CSV_RECORDS}
SELECT id, count(*) AS records, count(DISTINCT ({expand_template("$", INCIDENT_COLUMNS)})) AS versions,
       count(DISTINCT export_id) AS files, min(export_id) AS first_export_id,
       versions > 1 AS conflicting
FROM accepted GROUP BY id HAVING count(*) > 1"""

INCIDENTS_CLEAN = clean_incidents_sql("incidents")


def _profile(name: str) -> str:
    missing = (
        f"{name} IS NULL OR isnan({name})"
        if name in NUMBER_COLUMNS
        else f"{name} IS NULL"
    )
    unparsable = (
        f"{name} IS NOT NULL AND {parse_utc_timestamp(name)} IS NULL"
        if name in TIME_COLUMNS
        else "false"
    )
    defaulted = (
        missing if name in CATEGORY_COLUMNS and name != "event_type" else "false"
    )
    normalised = r"event_cause <> lower(event_cause) OR regexp_matches(event_cause, '^[\s\pZ]|[\s\pZ]$')"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) FILTER ({missing}) AS missing,
           count(*) FILTER ({unparsable}) AS unparsable, count(*) FILTER ({defaulted}) AS defaulted,
           count(*) FILTER ({normalised if name == "event_cause" else "false"}) AS normalised
    FROM incidents"""


INCIDENT_QUALITY_PROFILE = " UNION ALL ".join(map(_profile, INCIDENT_COLUMNS))

INCIDENT_UPDATES_MERGE = f"WITH {MERGED} SELECT * FROM merged"

INCIDENTS_LABEL = f"""
WITH {LABELLED} SELECT id, duration_mins, requires_road_closure, target FROM labelled"""

LABEL_WITH_STORED_THRESHOLDS = f"""
WITH {CLEANED}
SELECT id, duration_mins, {DEFAULT_THRESHOLD_TARGET} AS target, {LEVEL_LABELS}[target + 1] AS congestion_label
FROM cleaned WHERE duration_mins > 0"""

LABEL_DROPOUT_REASONS = f"""
WITH {CLEANED},
sorted_out AS (
    SELECT id, status, CASE WHEN start_datetime IS NULL THEN 'no_start'
        WHEN actual_end IS NULL THEN 'no_end' WHEN duration_mins < 0 THEN 'negative_duration'
        WHEN duration_mins = 0 THEN 'zero_duration' ELSE 'labelled' END AS outcome
    FROM cleaned)
SELECT outcome, count(id) AS events,
       count(id) FILTER (status IN ('closed', 'resolved')) AS finished_events,
       count(id) / nullif((SELECT count(*) FROM incidents), 0) AS share
FROM unnest(['no_start', 'no_end', 'negative_duration', 'zero_duration', 'labelled']) o(outcome)
LEFT JOIN sorted_out USING (outcome) GROUP BY outcome"""

DURATION_THRESHOLDS = f"WITH {LABELLED} SELECT * FROM thresholds"

CLASS_BALANCE = f"""
WITH {LABELLED}
SELECT target, {LEVEL_LABELS}[target + 1] AS congestion_label, count(*) AS events,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM labelled GROUP BY target"""
