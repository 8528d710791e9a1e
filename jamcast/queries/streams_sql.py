"""DuckDB SQL for the final output of the streaming jobs in ``jamcast.queries.streams``."""

from jamcast.queries.feedback_sql import POSTS
from jamcast.queries.incidents_sql import CSV_RECORDS
from jamcast.queries.inputs_sql import (
    MERGED,
    DEFAULT_THRESHOLD_TARGET,
    clean_incidents_sql,
    round_to_tenths,
)
from jamcast.queries.requests_sql import PLAN_COLUMNS, PLANS

RECOMMENDATIONS_STREAM = f"""
WITH {PLANS}
SELECT {PLAN_COLUMNS}, (epoch_us(scored_at) - epoch_us(received_at)) / 1e6 AS wait_secs
FROM plans WHERE abs(wait_secs) <= 86400"""

FEEDBACK_ACCURACY_STREAM = f"""
WITH {POSTS}
SELECT *, {round_to_tenths("100 * correct / total")} AS accuracy_pct,
       (sum(total) OVER so_far)::BIGINT AS running_total,
       {round_to_tenths("100 * sum(correct) OVER so_far / running_total")} AS running_accuracy_pct
FROM (SELECT submitted_at::DATE AS submitted_date, count(*) AS total,
             count(*) FILTER (prediction_correct) AS correct
      FROM posts GROUP BY ALL)
WINDOW so_far AS (ORDER BY submitted_date)"""

INCIDENT_CSV_STREAM = f"""
WITH {CSV_RECORDS} SELECT *, {DEFAULT_THRESHOLD_TARGET} AS target FROM ({clean_incidents_sql("accepted")})"""

INCIDENT_UPDATES_STREAM = f"""
WITH {MERGED} SELECT * EXCLUDE (update_id), update_id FROM ({clean_incidents_sql("merged")})"""

LIVE_ZONE_SUMMARY_STREAM = f"""
WITH {MERGED}
SELECT zone, count(*) AS events, count(*) FILTER (is_open) AS open_events,
       count(*) FILTER (is_open AND priority = 'High') AS open_high_priority,
       count(*) FILTER (is_open AND requires_road_closure) AS open_closures
FROM (SELECT *, actual_end IS NULL AND coalesce(status, '') NOT IN ('closed', 'resolved') AS is_open
      FROM ({clean_incidents_sql("merged")}))
GROUP BY zone"""
