"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tessera.plans.log_archive`."""

from tessera.plans.access_logs_sql import PARSED, REQUEST_TIME

_PIECE = "CASE WHEN regexp_full_match(request, '[^ ]+ [^ ]+ [^ ]+') THEN string_split(request, ' ')[{i}] END"

ACCESS_LOG_ARCHIVE = f"""SELECT DISTINCT log_file, line_no, ip, client, user_name,
  {REQUEST_TIME} AS request_time, CAST({REQUEST_TIME} AS DATE) AS day, request,
  {_PIECE.format(i=1)} AS method, {_PIECE.format(i=2)} AS target, {_PIECE.format(i=3)} AS protocol,
  status, CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN TRY_CAST(bytes AS BIGINT) END AS bytes,
  referer, agent
FROM {PARSED} p"""

LOG_SESSIONS = f"""SELECT ip, agent, min(request_time) AS visit_start, max(request_time) AS visit_end,
  count(*) AS requests, count(*) FILTER (WHERE status[1] IN ('4', '5')) AS errors,
  count(DISTINCT target) AS targets
FROM (SELECT *, sum(begins) OVER (PARTITION BY ip, agent ORDER BY request_time
                                  RANGE UNBOUNDED PRECEDING) AS visit
      FROM (SELECT *, CASE WHEN request_time - lag(request_time) OVER (
                PARTITION BY ip, agent ORDER BY request_time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
            FROM ({ACCESS_LOG_ARCHIVE}) a WHERE ip IS NOT NULL AND request_time IS NOT NULL) b) v
GROUP BY ip, agent, visit"""

LOG_BROKEN_LINKS = f"""SELECT regexp_extract(target, '^[^?#]*') AS page, referer, count(*) AS requests,
  count(DISTINCT ip) AS clients, max(request_time) AS last_time
FROM ({ACCESS_LOG_ARCHIVE}) a
WHERE status IN ('404', '410') AND target IS NOT NULL AND referer NOT IN ('', '-')
GROUP BY 1, 2"""
