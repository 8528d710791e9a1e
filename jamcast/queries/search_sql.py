"""DuckDB SQL equivalents of the queries in ``jamcast.queries.search``, using brute-force matching."""

from jamcast.queries.inputs_sql import CLEANED, expand_template

_FIELDS = ["event_type", "event_cause", "priority", "zone", "corridor", "status"]

_MATCHES = f"""{CLEANED},
searches AS (
    SELECT *, regexp_full_match(page || ' ' || page_size, '[0-9]{{1,9}} [0-9]{{1,9}}')
              AND try_cast(page AS BIGINT) > 0 AND try_cast(page_size AS BIGINT) > 0 AS is_valid,
           if(is_valid, try_cast(page AS BIGINT), NULL) AS page_no,
           if(is_valid, try_cast(page_size AS BIGINT), NULL) AS size
    FROM (SELECT DISTINCT * REPLACE (
              coalesce(page, '1') AS page, coalesce(page_size, '20') AS page_size)
          FROM event_searches)),
matches AS (
    SELECT search_id, page_no, size, cleaned.*
    FROM searches JOIN cleaned
      ON is_valid AND {expand_template("(coalesce(searches.$, '') IN ('', cleaned.$))", _FIELDS, " AND ")})"""

EVENT_SEARCH_PAGES = f"""
WITH {_MATCHES}
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY id) AS row_no, id, event_type,
       event_cause, priority, status, requires_road_closure, corridor, zone, police_station,
       latitude, longitude, start_datetime, end_datetime, duration_mins, gba_identifier
FROM matches QUALIFY row_no > (page_no - 1) * size AND row_no <= page_no * size"""

EVENT_SEARCH_TOTALS = f"""
WITH {_MATCHES}
SELECT search_id, is_valid, page_no::INT AS page, size::INT AS page_size,
       if(is_valid, coalesce(found, 0), NULL) AS total, ceil(total / size)::BIGINT AS page_count
FROM searches LEFT JOIN (SELECT search_id, count(*) AS found FROM matches GROUP BY ALL)
USING (search_id)"""

FILTER_VALUE_LISTS = f"""
WITH {CLEANED}
SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY value)::INT AS sort_order
FROM (SELECT 'corridors' AS list_name, corridor AS value FROM cleaned
      UNION SELECT 'zones', zone FROM cleaned
      UNION SELECT 'causes', event_cause FROM cleaned
      UNION SELECT 'corporations', gba_identifier FROM cleaned)"""
