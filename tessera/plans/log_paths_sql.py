"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tessera.plans.log_paths`."""

from tessera.plans.log_archive_sql import ACCESS_LOG_ARCHIVE, LOG_SESSIONS

LOG_VISIT_PATHS = f"""WITH b AS (SELECT *, CASE WHEN request_time - lag(request_time) OVER (
      PARTITION BY ip, agent ORDER BY request_time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM ({ACCESS_LOG_ARCHIVE}) a WHERE ip IS NOT NULL AND request_time IS NOT NULL),
v AS (SELECT *, sum(begins) OVER (PARTITION BY ip, agent ORDER BY request_time RANGE UNBOUNDED PRECEDING) AS visit FROM b),
s AS (SELECT *, regexp_extract(target, '^[^?#]*') AS page FROM v WHERE target IS NOT NULL),
m AS (SELECT *, lag(page) OVER (PARTITION BY ip, agent, visit ORDER BY request_time, log_file, line_no) AS before FROM s),
p AS (SELECT ip, agent, visit, page AS page_3, lag(page) OVER w AS page_2, lag(page, 2) OVER w AS page_1
  FROM m WHERE page IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY ip, agent, visit ORDER BY request_time, log_file, line_no))
SELECT page_1, page_2, page_3, count(*) AS times, count(DISTINCT (ip, agent, visit)) AS visits
FROM p WHERE page_1 IS NOT NULL GROUP BY ALL"""

ACCESS_DAILY_REPORT = f"""WITH a AS MATERIALIZED (SELECT * FROM ({ACCESS_LOG_ARCHIVE}) r WHERE day IS NOT NULL),
f AS (SELECT min(day) AS day FROM a WHERE ip IS NOT NULL GROUP BY ip),
v AS (SELECT CAST(visit_start AS DATE) AS day FROM ({LOG_SESSIONS}) s),
p AS (SELECT day, regexp_extract(target, '^[^?#]*') AS page, count(*) AS times FROM a WHERE target IS NOT NULL GROUP BY ALL)
SELECT day, count(*) AS requests, count(DISTINCT ip) AS visitors,
  (SELECT count(*) FROM f WHERE f.day = a.day) AS new_visitors, (SELECT count(*) FROM v WHERE v.day = a.day) AS visits,
  count(*) FILTER (WHERE status[1] IN ('4', '5')) AS errors,
  CAST(coalesce(sum(CAST(bytes AS DECIMAL(38, 0))), 0) AS DECIMAL(38, 0)) AS bytes_total,
  (SELECT page FROM p WHERE p.day = a.day ORDER BY times DESC, page LIMIT 1) AS top_page
FROM a GROUP BY day"""
