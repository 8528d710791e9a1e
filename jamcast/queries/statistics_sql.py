"""DuckDB SQL equivalents of the queries in ``jamcast.queries.statistics``."""

from jamcast.queries.inputs_sql import CATEGORY_COLUMNS, LABELLED, expand_template

# The model inputs, in the order of the feature vector.
FEATURES = """
    hour dow month is_weekend is_night is_morning_peak is_evening_peak hour_sin hour_cos dow_sin
    dow_cos month_sin month_cos severity road_cl is_planned is_major_corridor priority_h has_end_dt
    has_police has_citizen is_high_impact is_authenticated has_kgid has_cargo has_end_addr
    has_junction has_endpoint desc_len_log has_veh_no is_client2 gba_enc gba_high_rate sev_x_road
    sev_x_peak corr_x_sev pri_x_sev wknd_x_sev road_x_peak auth_x_sev endpoint_x_sev log_cause_med
    log_corr_med log_cp_med log_zone_load log_corr_load log_ps_load cause_cls0 cause_cls1 cause_cls2
    zone_high_rate ps_high_rate corr_high_rate latitude longitude event_cause_enc corridor_enc
    zone_enc police_station_enc event_type_enc priority_enc veh_type_enc junction_enc""".split()

_CATEGORY_STATS = """
    SELECT '$' AS column_name, coalesce($, 'unknown') AS value, count(*) AS events,
           count(*) FILTER (target = 2) AS high_events, avg((target = 0)::INT) AS rate0,
           avg((target = 1)::INT) AS rate1, avg((target = 2)::INT) AS rate2
    FROM fitted_on GROUP BY ALL"""

# Category statistics and medians over the labelled rows of a caller-defined ``fitted_on`` CTE.
FIT = f"""
categories AS (
    SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code
    FROM ({expand_template(_CATEGORY_STATS, CATEGORY_COLUMNS, " UNION ALL ")})),
medians AS (
    SELECT grouped_by, key1, key2, count(*) AS events, median(duration_mins) AS median_mins
    FROM (SELECT 'cause' AS grouped_by, event_cause AS key1, '' AS key2, duration_mins FROM fitted_on
          UNION ALL SELECT 'corridor', corridor, '', duration_mins FROM fitted_on
          UNION ALL SELECT 'cause_priority', event_cause, priority, duration_mins FROM fitted_on)
    GROUP BY ALL)"""

STATE = f"{LABELLED}, fitted_on AS (FROM labelled), {FIT}"

_LOAD_COLUMN_FILTER = "column_name IN ('zone', 'corridor', 'police_station')"
_RATE_COLUMN_FILTER = f"({_LOAD_COLUMN_FILTER} OR column_name = 'gba_identifier')"

GROUP_MEDIAN_DURATIONS = f"WITH {STATE} SELECT * FROM medians"

GROUP_LOADS = f"WITH {STATE} SELECT column_name, value, events FROM categories WHERE {_LOAD_COLUMN_FILTER}"

CAUSE_CLASS_RATES = f"""
WITH {STATE}
SELECT value AS event_cause, events, rate0 AS cause_cls0, rate1 AS cause_cls1, rate2 AS cause_cls2
FROM categories WHERE column_name = 'event_cause'"""

GROUP_HIGH_RATES = f"""
WITH {STATE}
SELECT column_name, value, events, high_events, rate2 AS high_rate FROM categories WHERE {_RATE_COLUMN_FILTER}"""

CATEGORY_CODES = f"WITH {STATE} SELECT column_name, value, code FROM categories"

_CLASS_RATE = """SELECT 'class_rate', 'cause_cls$', value, '', rate$
    FROM categories WHERE column_name = 'event_cause'"""

FITTED_STATE_PUBLISH = f"""
WITH {STATE}
SELECT 'threshold' AS kind, 'p33' AS name, '' AS key1, '' AS key2, p33 AS number FROM thresholds
UNION ALL SELECT 'threshold', 'p66', '', '', p66 FROM thresholds
UNION ALL SELECT 'feature', unnest({FEATURES}), '', '', unnest(range({len(FEATURES)}))
UNION ALL SELECT 'code', column_name, value, '', code FROM categories
UNION ALL SELECT 'load', column_name, value, '', events FROM categories WHERE {_LOAD_COLUMN_FILTER}
UNION ALL SELECT 'high_rate', column_name, value, '', rate2 FROM categories WHERE {_RATE_COLUMN_FILTER}
UNION ALL SELECT 'median', grouped_by, key1, key2, median_mins FROM medians
UNION ALL {expand_template(_CLASS_RATE, ["0", "1", "2"], " UNION ALL ")}"""
