"""Reference DuckDB SQL for ``jamcast.queries.feedback``."""

from jamcast.queries.inputs_sql import (
    EVENTS,
    LEVEL_LABELS,
    expand_template,
    round_to_tenths,
)
from jamcast.queries.requests_sql import VALID_SCORES, VOTES, soft_vote_sql

POSTS = """
posts AS (
    SELECT DISTINCT *, predicted_level IS NOT DISTINCT FROM actual_level AS prediction_correct
    FROM officer_feedback)"""

_CONFUSION_MATRIX = f"""{POSTS},
matrix AS (
    SELECT actual_level, predicted_level, count(post_id) AS posts
    FROM (SELECT (cell // 3)::INT AS actual_level, (cell % 3)::INT AS predicted_level
          FROM range(9) cells(cell))
    LEFT JOIN posts USING (actual_level, predicted_level) GROUP BY ALL)"""

_SCORES = ["precision_score", "recall_score", "f1_score"]

FEEDBACK_LOG_APPEND = f"""
WITH {POSTS}
SELECT post_id,
       printf('FB%04d', row_number() OVER (ORDER BY submitted_at, post_id) - 1) AS feedback_id,
       * EXCLUDE (post_id)
FROM posts"""

FEEDBACK_ACCURACY = f"""
WITH {POSTS}
SELECT count(*) AS total, count(*) FILTER (prediction_correct) AS correct,
       {round_to_tenths("100 * correct / nullif(total, 0)")} AS accuracy_pct
FROM posts"""

FEEDBACK_LOG_READ = f"""
SELECT row_number() OVER (ORDER BY submitted_at, post_id) AS record_no, *
FROM ({FEEDBACK_LOG_APPEND}), ({FEEDBACK_ACCURACY})"""

FEEDBACK_CONFUSION_MATRIX = f"""
WITH {_CONFUSION_MATRIX}
SELECT *, posts / nullif(sum(posts) OVER (PARTITION BY actual_level), 0) AS share_of_actual
FROM matrix"""

FEEDBACK_CLASSIFICATION_REPORT = f"""
WITH {_CONFUSION_MATRIX},
classes AS (
    SELECT {LEVEL_LABELS}[actual_level + 1] AS label, posts AS hits,
           sum(posts) OVER (PARTITION BY actual_level) AS support,
           coalesce(hits / nullif(sum(posts) OVER (PARTITION BY predicted_level), 0), 0)
               AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
    FROM matrix QUALIFY actual_level = predicted_level)
SELECT label, {expand_template("$", _SCORES)}, support::BIGINT AS support FROM classes
UNION ALL SELECT 'macro avg', {expand_template("avg($)", _SCORES)}, sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg',
    {expand_template("coalesce(sum($ * support) / nullif(sum(support), 0), 0)", _SCORES)}, sum(support)::BIGINT
    FROM classes
UNION ALL SELECT 'accuracy',
    {expand_template("coalesce(sum(hits) / nullif(sum(support), 0), 0)", _SCORES)}, sum(support)::BIGINT
    FROM classes"""

FEEDBACK_ACCURACY_BY_SEGMENT = f"""
WITH {POSTS}, {EVENTS}
SELECT column_name, value, count(*) AS posts, count(*) FILTER (prediction_correct) AS correct,
       count(*) FILTER (predicted_level < actual_level) AS too_low,
       count(*) FILTER (predicted_level > actual_level) AS too_high,
       {round_to_tenths("100 * correct / count(*)")} AS accuracy_pct
FROM (FROM posts JOIN posted USING (request_id))
UNPIVOT (value FOR column_name IN (event_cause, corridor, zone, police_station))
GROUP BY column_name, value"""

_CLASS_F1 = """coalesce(2 * count(*) FILTER (congestion_level = $ AND actual_level = $) / nullif(
    count(post_id) FILTER (congestion_level = $) + count(*) FILTER (actual_level = $), 0), 0)"""

VOTE_WEIGHT_SEARCH = f"""
WITH {POSTS}, {VALID_SCORES},
grid AS (
    SELECT (step // 11)::INT AS tenths_a, (step % 11)::INT AS tenths_b,
           10 - tenths_a - tenths_b AS tenths_c
    FROM range(121) steps(step) WHERE tenths_c >= 0),
voted AS (
    SELECT *, {soft_vote_sql("tenths_a / 10", "tenths_b / 10", "tenths_c / 10")}
    FROM grid LEFT JOIN (FROM posts JOIN usable USING (request_id)) ON actual_level IN (0, 1, 2))
SELECT *, row_number() OVER (ORDER BY round(macro_f1, 12) DESC, tenths_a, tenths_b)::INT AS sort_order
FROM (SELECT tenths_a, tenths_b, tenths_c, count(post_id) AS cases,
             coalesce(avg((congestion_level = actual_level)::INT), 0) AS accuracy,
             ({expand_template(_CLASS_F1, ["0", "1", "2"], " + ")}) / 3 AS macro_f1
      FROM voted GROUP BY ALL)"""

CONFIDENCE_CALIBRATION = f"""
WITH {POSTS}, {VOTES}
SELECT congestion_level, least(floor(confidence_pct / 10) * 10, 90)::INT AS band_from_pct,
       count(*) AS cases, avg(confidence_pct) AS mean_confidence_pct,
       avg(if(actual_level = congestion_level, 100, 0)) AS right_pct
FROM posts JOIN votes USING (request_id) WHERE actual_level IN (0, 1, 2) GROUP BY ALL"""
