"""DuckDB SQL equivalents of the queries in ``jamcast.queries.requests``."""

from jamcast.queries.inputs_sql import (
    CATEGORY_COLUMNS,
    CHECKED_REQUESTS,
    EVENTS,
    LEVEL_LABELS,
    expand_template,
    severity,
    round_to_tenths,
)
from jamcast.queries.statistics_sql import STATE

_VALID_PROBABILITIES = "len($) = 3 AND len([p FOR p IN $ IF p BETWEEN 0 AND 1]) = 3"

VALID_SCORES = f"""
usable AS (
    SELECT DISTINCT * FROM member_scores
    WHERE {expand_template(_VALID_PROBABILITIES, ["proba_a", "proba_b", "proba_c"], " AND ")})"""


def soft_vote_sql(weight_a: str, weight_b: str, weight_c: str) -> str:
    """Build SQL for the three weighted class probabilities and the predicted congestion level."""
    vote = (
        f"{weight_a} * proba_a[$] + {weight_b} * proba_b[$] + {weight_c} * proba_c[$]"
    )
    return f"""
    {expand_template(vote, ["1"])} AS p_low, {expand_template(vote, ["2"])} AS p_medium, {expand_template(vote, ["3"])} AS p_high,
    CASE WHEN p_low + 1e-12 >= greatest(p_medium, p_high) THEN 0
         WHEN p_medium + 1e-12 >= p_high THEN 1 ELSE 2 END AS congestion_level"""


VOTES = f"""{VALID_SCORES},
votes AS (
    SELECT request_id, {soft_vote_sql("0.3", "0.4", "0.3")},
           {LEVEL_LABELS}[congestion_level + 1] AS congestion_label,
           {expand_template(round_to_tenths("p_$ * 100") + " AS $_pct", ["low", "medium", "high"])},
           greatest(low_pct, medium_pct, high_pct) AS confidence_pct, scored_at
    FROM usable)"""

_EVENTS_WITH_ALERTS = f"""{EVENTS},
advised AS (
    SELECT posted.*, coalesce(routes, ['Use alternate routes']) AS diversion_routes,
        if(requires_road_closure, ['⚠️ Full road closure required'], [])
        || if(event_type = 'planned', ['📅 Planned — pre-deploy 2 hrs early'], [])
        || if(hour(local_start) IN (7, 8, 9, 10, 17, 18, 19, 20, 21),
              ['🕐 Peak hour — expect 2× congestion'], [])
        || if(isodow(local_start) > 5, ['📆 Weekend — higher civilian traffic'], []) AS alerts
    FROM posted LEFT JOIN diversions USING (corridor))"""

PLANS = f"""{_EVENTS_WITH_ALERTS}, {VOTES},
plans AS (
    SELECT *, local_start::DATE AS start_date, congestion_level * 2 AS barricades_recommended,
        [[2, 2, 2, 2, 3], [6, 6, 6, 8, 10], [14, 14, 14, 18, 23]]
            [congestion_level + 1][{severity("lower(event_cause)")}] AS personnel_recommended
    FROM advised JOIN votes USING (request_id))"""

PLAN_COLUMNS = """request_id, congestion_level, congestion_label, confidence_pct,
    personnel_recommended, barricades_recommended, diversion_routes, alerts, corridor,
    police_station, zone, low_pct, medium_pct, high_pct"""

REQUEST_VALIDATION = f"""
WITH {CHECKED_REQUESTS} SELECT request_id, outcome, outcome = 'accepted' AS is_accepted FROM checked"""

REQUEST_DEFAULTS = (
    f"WITH {EVENTS} SELECT * EXCLUDE (received_at, local_start) FROM posted"
)

_REQUEST_CATEGORY_VALUE = "SELECT '$' AS column_name, coalesce($, 'unknown') AS value, received_at FROM posted"

UNSEEN_CATEGORY_REPORT = f"""
WITH {STATE}, {EVENTS}
SELECT column_name, value, count(*) AS requests, count(*) / (SELECT count(*) FROM posted) AS share,
       min(received_at) AS first_received_at
FROM ({expand_template(_REQUEST_CATEGORY_VALUE, CATEGORY_COLUMNS, " UNION ALL ")})
ANTI JOIN categories USING (column_name, value) GROUP BY column_name, value"""

SOFT_VOTE = f"WITH {VOTES} SELECT * EXCLUDE (scored_at) FROM votes"

REQUEST_ALERTS = f"WITH {_EVENTS_WITH_ALERTS} SELECT request_id, corridor, alerts, diversion_routes FROM advised"

REQUEST_RECOMMENDATIONS = f"WITH {PLANS} SELECT {PLAN_COLUMNS} FROM plans"

STATION_STAFFING_PLAN = f"""
WITH {PLANS}
SELECT police_station, start_date, count(*) AS events,
       count(*) FILTER (congestion_level = 2) AS high_events,
       count(*) FILTER (requires_road_closure) AS closures,
       sum(personnel_recommended)::BIGINT AS personnel,
       sum(barricades_recommended)::BIGINT AS barricades
FROM plans WHERE start_date IS NOT NULL GROUP BY ALL"""

DIVERSION_ROUTE_LOAD = f"""
WITH {PLANS}
SELECT route, start_date, count(*) AS events, count(*) FILTER (congestion_level = 2) AS high_events,
       count(DISTINCT corridor) AS source_corridors,
       (SELECT count(*) FROM plans
        WHERE requires_road_closure AND plans.corridor = diverted.route
          AND plans.start_date = diverted.start_date) AS own_closures
FROM (SELECT unnest(list_distinct(diversion_routes)) AS route, start_date, corridor, congestion_level
      FROM plans WHERE start_date IS NOT NULL) diverted
GROUP BY route, start_date"""
