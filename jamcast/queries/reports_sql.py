"""DuckDB SQL equivalents of the queries in ``jamcast.queries.reports``."""

from jamcast.queries.inputs_sql import (
    LABELLED,
    MERGED,
    clean_incidents_sql,
    severity,
    target,
    round_to_tenths,
)


def _rank_by(key: str, agg_expr: str, alias: str) -> str:
    return f"""
    SELECT {key}, {agg_expr} AS {alias},
           row_number() OVER (ORDER BY {agg_expr} DESC, {key})::INT AS sort_order
    FROM labelled WHERE {key} IS NOT NULL GROUP BY {key}"""


def _count_by(keys: str) -> str:
    return f"SELECT {keys}, count(*) AS events FROM labelled GROUP BY ALL"


_BY_CAUSE = _rank_by("event_cause", "count(*)", "events")
_BY_HOUR = _count_by("hour(start_datetime)::INT AS hour")
_BY_DAY = _count_by(
    "strftime(start_datetime, '%a') AS day, (isodow(start_datetime) - 1)::INT AS dow"
)
_CLOSURE_RATE = _rank_by(
    "event_cause", "avg(if(requires_road_closure, 1, 0))", "closure_rate"
)
_BY_ZONE = _rank_by("zone", "count(*)", "events")
_MEDIAN = _rank_by("event_cause", "median(duration_mins)", "median_mins")
_BY_MONTH = _count_by("strftime(start_datetime, '%Y-%m') AS ym")
_BY_TYPE = _rank_by("event_type", "count(*)", "events")
_CONGESTION = _rank_by("corridor", "avg(if(target = 2, 1, 0))", "high_rate")
_BY_CORPORATION = _count_by("gba_identifier")
_HOTSPOTS = f"""
    SELECT event_cause, corridor, zone, police_station, start_datetime,
           {round_to_tenths("duration_mins")} AS duration_mins, latitude, longitude
    FROM labelled
    WHERE requires_road_closure AND priority = 'High' AND latitude + longitude IS NOT NULL"""
_SUMMARY = f"""
    SELECT count(*) AS total_events, count(*) FILTER (priority = 'High') AS high_priority,
           count(*) FILTER (requires_road_closure) AS road_closures,
           count(*) FILTER (event_type = 'planned') AS planned,
           {round_to_tenths("median(duration_mins)")} AS median_duration,
           count(DISTINCT corridor) AS corridors, count(DISTINCT zone) AS zones
    FROM labelled"""

_METRICS = f"""
    SELECT 'hotspots' AS report, 'rows' AS label, count(*)::DOUBLE AS value FROM ({_HOTSPOTS})
    UNION ALL SELECT 'events_by_cause', event_cause, events FROM ({_BY_CAUSE})
    UNION ALL SELECT 'events_by_hour', hour::VARCHAR, events FROM ({_BY_HOUR})
    UNION ALL SELECT 'events_by_day', day, events FROM ({_BY_DAY})
    UNION ALL SELECT 'closure_rate_by_cause', event_cause, closure_rate FROM ({_CLOSURE_RATE})
    UNION ALL SELECT 'events_by_zone', zone, events FROM ({_BY_ZONE})
    UNION ALL SELECT 'median_duration_by_cause', event_cause, median_mins FROM ({_MEDIAN})
    UNION ALL SELECT 'monthly_trend', ym, events FROM ({_BY_MONTH})
    UNION ALL SELECT 'planned_vs_unplanned', event_type, events FROM ({_BY_TYPE})
    UNION ALL SELECT 'congestion_by_corridor', corridor, high_rate FROM ({_CONGESTION})
    UNION ALL SELECT 'events_by_corporation', gba_identifier, events FROM ({_BY_CORPORATION})
    UNION ALL SELECT 'dashboard_summary', label, value
        FROM (SELECT COLUMNS(*)::DOUBLE FROM ({_SUMMARY}))
        UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))"""

EVENTS_BY_CAUSE = f"WITH {LABELLED} {_BY_CAUSE}"
EVENTS_BY_HOUR = f"WITH {LABELLED} {_BY_HOUR}"
EVENTS_BY_DAY = f"WITH {LABELLED} {_BY_DAY}"
CLOSURE_RATE_BY_CAUSE = f"WITH {LABELLED} {_CLOSURE_RATE}"
EVENTS_BY_ZONE = f"WITH {LABELLED} {_BY_ZONE}"
MEDIAN_DURATION_BY_CAUSE = f"WITH {LABELLED} {_MEDIAN}"
MONTHLY_TREND = f"WITH {LABELLED} {_BY_MONTH}"
PLANNED_VS_UNPLANNED = f"WITH {LABELLED} {_BY_TYPE}"
HOTSPOTS = f"WITH {LABELLED} {_HOTSPOTS}"
CONGESTION_BY_CORRIDOR = f"WITH {LABELLED} {_CONGESTION}"
EVENTS_BY_CORPORATION = f"WITH {LABELLED} {_BY_CORPORATION}"
DASHBOARD_SUMMARY = f"WITH {LABELLED} {_SUMMARY}"
ANALYTICS_PUBLISH = f"WITH {LABELLED} {_METRICS}"

HOTSPOT_GRID = f"""
WITH {LABELLED}
SELECT south, west, count(*) AS closures, round(sum(duration_mins), 1) AS closed_mins,
       first(event_cause ORDER BY of_cause DESC, event_cause) AS main_cause
FROM (SELECT *, floor(latitude * 100) / 100 AS south, floor(longitude * 100) / 100 AS west,
             count(*) OVER (PARTITION BY south, west, event_cause) AS of_cause
      FROM ({_HOTSPOTS}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
GROUP BY south, west"""

ANALYTICS_REFRESH = f"""
WITH {LABELLED}, {MERGED},
relabelled AS (SELECT *, {target()} AS target FROM ({clean_incidents_sql("merged")}) WHERE duration_mins > 0)
SELECT report, label, earlier.value AS value_before, later.value AS value_after
FROM ({_METRICS}) earlier
FULL JOIN (WITH labelled AS (FROM relabelled) {_METRICS}) later USING (report, label)"""

SERVING_SNAPSHOT_LOAD = f"""
WITH {LABELLED}
SELECT count(*) AS total_events, count(DISTINCT corridor) AS corridors,
       count(DISTINCT zone) AS zones, count(DISTINCT event_cause) AS causes,
       count(DISTINCT gba_identifier) AS corporations,
       (SELECT count(*) FROM labelled) AS labelled_events,
       (SELECT count(*) FROM ({_HOTSPOTS})) AS hotspot_rows,
       (SELECT p33 FROM thresholds) AS p33, (SELECT p66 FROM thresholds) AS p66
FROM cleaned"""

STATION_PEAK_DEMAND = f"""
WITH {LABELLED},
needs AS (
    SELECT DISTINCT id, police_station, start_datetime, actual_end, duration_mins, 2 * target AS barricades,
           [[2, 2, 2, 2, 3], [6, 6, 6, 8, 10], [14, 14, 14, 18, 23]]
               [target + 1][{severity("event_cause")}] AS personnel
    FROM labelled),
at_starts AS (
    SELECT own.id, own.police_station, own.start_datetime, own.personnel * own.duration_mins / 60 AS hours,
           count(*) AS active, sum(other.personnel) AS officers, sum(other.barricades) AS blocks
    FROM needs own JOIN needs other ON own.police_station = other.police_station
     AND other.start_datetime <= own.start_datetime AND own.start_datetime < other.actual_end
    GROUP BY ALL)
SELECT police_station, count(*) AS events, max(active) AS peak_events, max(officers)::BIGINT AS peak_personnel,
       max(blocks)::BIGINT AS peak_barricades,
       first(start_datetime ORDER BY officers DESC, start_datetime) AS peak_at, sum(hours) AS personnel_hours
FROM at_starts GROUP BY police_station"""
