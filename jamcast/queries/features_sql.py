"""Reference DuckDB SQL for ``jamcast.queries.features``."""

from jamcast.queries.inputs_sql import (
    CATEGORY_COLUMNS,
    CLEANED,
    EVENTS,
    MERGED,
    clean_incidents_sql,
    expand_template,
    severity,
    target,
)
from jamcast.queries.statistics_sql import FEATURES, STATE


def _flags(**conditions: str) -> str:
    return ", ".join(
        f"if({condition}, 1, 0) AS {name}" for name, condition in conditions.items()
    )


def _cyclic_encoding(date_part: str, period: int) -> str:
    trig_expr = f"$(2 * pi() * {date_part} / {period})"
    return expand_template(
        f"if(abs({trig_expr}) <= 1e-12, 0, {trig_expr}) AS {date_part}_$",
        ["sin", "cos"],
    )


_TIME_FLAGS = _flags(
    is_weekend="dow IN (5, 6)",
    is_night="hour NOT BETWEEN 6 AND 21",
    is_morning_peak="hour BETWEEN 7 AND 10",
    is_evening_peak="hour BETWEEN 17 AND 21",
)
_TIME = f"""
    hour(start_datetime)::INT AS hour, (isodow(start_datetime) - 1)::INT AS dow,
    month(start_datetime)::INT AS month, {_TIME_FLAGS},
    {_cyclic_encoding("hour", 24)}, {_cyclic_encoding("dow", 7)}, {_cyclic_encoding("month", 12)}"""

_DOMAIN = f"{severity('event_cause')} AS severity, " + _flags(
    road_cl="requires_road_closure",
    is_planned="event_type = 'planned'",
    is_major_corridor="corridor <> 'Non-corridor'",
    priority_h="priority = 'High'",
    has_end_dt="end_datetime IS NOT NULL",
    has_police="assigned_to_police_id IS NOT NULL",
    has_citizen="citizen_accident_id IS NOT NULL",
    is_high_impact="severity >= 3 AND event_cause NOT IN ('accident', 'congestion', 'debris')",
)

_DETAIL = ", ".join(
    [
        _flags(
            is_authenticated="authenticated = 'yes'",
            has_kgid="kgid IS NOT NULL",
            has_cargo="cargo_material IS NOT NULL",
            has_end_addr="end_address IS NOT NULL",
            has_junction="junction <> 'Unknown'",
            has_endpoint="endlatitude IS NOT NULL",
        ),
        "ln(1 + least(length(coalesce(description, '')), 500)) AS desc_len_log",
        _flags(has_veh_no="veh_no IS NOT NULL", is_client2="client_id = 2"),
    ]
)

_INTERACTION = """
    severity * road_cl AS sev_x_road,
    severity * (is_morning_peak + is_evening_peak) AS sev_x_peak,
    severity * is_major_corridor AS corr_x_sev, severity * priority_h AS pri_x_sev,
    severity * is_weekend AS wknd_x_sev,
    road_cl * (is_morning_peak + is_evening_peak) AS road_x_peak,
    severity * is_authenticated AS auth_x_sev, severity * has_endpoint AS endpoint_x_sev"""


def _category_lookup(column: str, lookup_column: str, default: str) -> str:
    return f"""coalesce((SELECT {lookup_column} FROM categories
        WHERE column_name = '{column}' AND value = coalesce({column}, 'unknown')), {default})"""


def _log_median_lookup(grouped_by: str, key1: str, key2: str = "''") -> str:
    return f"""ln(1 + coalesce((SELECT median_mins FROM medians
        WHERE grouped_by = '{grouped_by}' AND key1 = {key1} AND key2 = {key2}), 60))"""


STATISTICS = f"""
    {_log_median_lookup("cause", "event_cause")} AS log_cause_med,
    {_log_median_lookup("corridor", "corridor")} AS log_corr_med,
    {_log_median_lookup("cause_priority", "event_cause", "priority")} AS log_cp_med,
    ln(1 + {_category_lookup("zone", "events", "10")}) AS log_zone_load,
    ln(1 + {_category_lookup("corridor", "events", "10")}) AS log_corr_load,
    ln(1 + {_category_lookup("police_station", "events", "10")}) AS log_ps_load,
    {expand_template(_category_lookup("event_cause", "rate$", "1 / 3") + " AS cause_cls$", ["0", "1", "2"])},
    {_category_lookup("zone", "rate2", "0.33")} AS zone_high_rate,
    {_category_lookup("police_station", "rate2", "0.33")} AS ps_high_rate,
    {_category_lookup("corridor", "rate2", "0.33")} AS corr_high_rate,
    {_category_lookup("gba_identifier", "rate2", "0.33")} AS gba_high_rate"""

CODES = f"""{expand_template(_category_lookup("$", "code", "0") + " AS $_enc", CATEGORY_COLUMNS[:-1])},
    {_category_lookup("gba_identifier", "code", "0")} AS gba_enc"""


def _model_inputs(passthrough_columns: str, table: str) -> str:
    return f"""
    SELECT {passthrough_columns}, {expand_template("if(isfinite($::DOUBLE), $, 0)::DOUBLE AS $", FEATURES)}
    FROM (SELECT *, {_TIME}, {_DOMAIN}, {_DETAIL}, {_INTERACTION}, {STATISTICS}, {CODES}
          FROM {table})"""


TIME_FEATURES = f"WITH {CLEANED} SELECT id, {_TIME} FROM cleaned"

DOMAIN_FEATURES = f"WITH {CLEANED} SELECT id, {_DOMAIN} FROM cleaned"

DETAIL_FEATURES = f"WITH {CLEANED} SELECT id, {_DETAIL} FROM cleaned"

INTERACTION_FEATURES = f"""
WITH {CLEANED} SELECT id, {_INTERACTION} FROM (SELECT id, {_TIME}, {_DOMAIN}, {_DETAIL} FROM cleaned)"""

GROUP_STAT_FEATURES = f"WITH {STATE} SELECT id, {STATISTICS} FROM cleaned"

CATEGORY_CODE_FEATURES = f"WITH {STATE} SELECT id, {CODES} FROM cleaned"

FEATURE_TABLE_BUILD = f"WITH {STATE} {_model_inputs('id, target', 'labelled')}"

REQUEST_FEATURES = f"WITH {STATE}, {EVENTS} {_model_inputs('request_id', 'posted')}"

NEW_INCIDENT_FEATURES = f"""
WITH {STATE}, {MERGED},
unknown_ids AS (FROM merged ANTI JOIN incidents USING (id)),
arrivals AS (SELECT *, {target()} AS target FROM ({clean_incidents_sql("unknown_ids")}))
{_model_inputs("id, status, duration_mins, target", "arrivals")}"""

FEATURE_DRIFT_REPORT = f"""
WITH {STATE}, {EVENTS},
inputs AS MATERIALIZED (
    {_model_inputs("false AS is_posted", "labelled")} UNION ALL {_model_inputs("true", "posted")}),
sizes AS (
    SELECT count(*) FILTER (NOT is_posted) AS training_rows, count(*) FILTER (is_posted) AS request_rows
    FROM inputs),
shares AS (
    SELECT feature, is_posted, x,
           count(*) FILTER (NOT is_posted) OVER up_to / training_rows AS of_training,
           count(*) FILTER (is_posted) OVER up_to / request_rows AS of_requests,
           min(x) FILTER (NOT is_posted) OVER whole AS low, max(x) FILTER (NOT is_posted) OVER whole AS high
    FROM (SELECT feature, is_posted, round(number, 9) AS x
          FROM inputs UNPIVOT (number FOR feature IN ({expand_template("$", FEATURES)}))), sizes
    WHERE training_rows > 0 AND request_rows > 0
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
SELECT feature, training_rows, request_rows, max(abs(of_training - of_requests)) AS ks_distance,
       sum((is_posted AND x < low)::INT)::BIGINT AS below_range,
       sum((is_posted AND x > high)::INT)::BIGINT AS above_range
FROM (SELECT unnest({list(FEATURES)}) AS feature, * FROM sizes) LEFT JOIN shares USING (feature)
GROUP BY ALL"""
