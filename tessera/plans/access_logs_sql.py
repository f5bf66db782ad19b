"""Reference SQL (DuckDB dialect) for the access-log jobs.

Each constant states what a job in :mod:`tessera.plans.access_logs` returns, written
independently over the ``access_lines`` and ``status_catalog`` tables, so tests can
compare the Spark plan with it.
"""

from tessera.functions.access_log import LOG_PATTERN

_P = LOG_PATTERN

_CLASS = """CASE substr({s}, 1, 1) WHEN '1' THEN 'info' WHEN '2' THEN 'success'
  WHEN '3' THEN 'redirect' WHEN '4' THEN 'client_error' WHEN '5' THEN 'server_error' END"""

_CLASSES = """(VALUES (1, 'info'), (2, 'success'), (3, 'redirect'), (4, 'client_error'),
  (5, 'server_error')) AS k(position, status_class)"""

_KNOWN = "(SELECT DISTINCT status FROM status_catalog WHERE status IS NOT NULL)"

# The instant of a date_time field, in UTC; NULL when unreadable.
REQUEST_TIME = """(CASE WHEN regexp_full_match(date_time,
      '\\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\\]')
    THEN try_strptime(substr(date_time, 2, 26), '%d/%b/%Y:%H:%M:%S %z') END AT TIME ZONE 'UTC')"""

PARSED = f"""(SELECT log_file, line_no, line,
    nullif(regexp_extract(line, '{_P}', 1), '') AS ip,
    regexp_extract(line, '{_P}', 2) AS client, regexp_extract(line, '{_P}', 3) AS user_name,
    regexp_extract(line, '{_P}', 4) AS date_time, regexp_extract(line, '{_P}', 5) AS request,
    regexp_extract(line, '{_P}', 6) AS status, regexp_extract(line, '{_P}', 7) AS bytes,
    regexp_extract(line, '{_P}', 8) AS referer, regexp_extract(line, '{_P}', 9) AS agent
  FROM access_lines WHERE regexp_matches(line, '{_P}'))"""

_JOINED = f"""(SELECT p.*, {_CLASS.format(s='p.status')} AS status_class
  FROM {PARSED} p JOIN {_KNOWN} c ON p.status = c.status)"""

LOG_PARSE = f"""SELECT log_file, line_no, ip, client, user_name, date_time, request, status,
  bytes, referer, agent FROM {PARSED} t"""

LOG_VALID_LINES = f"""SELECT log_file, line_no, line FROM access_lines
WHERE regexp_matches(line, '{_P}')"""

LOG_REJECTED_LINES = f"""SELECT log_file, line_no, line, 'no_match' AS reason FROM access_lines
WHERE NOT regexp_matches(line, '{_P}')"""

LOG_CATALOG_JOIN = f"""SELECT log_file, line_no, status, status_class FROM {_JOINED} t"""

LOG_UNLISTED_STATUS = f"""SELECT log_file, line_no, status FROM {PARSED} p
WHERE status NOT IN (SELECT status FROM {_KNOWN} c)"""

LOG_STATUS_CATALOG = f"""SELECT status, {_CLASS.format(s='status')} AS status_class
FROM {_KNOWN} c"""

LOG_STATUS_CODE_COUNTS = f"""SELECT status, {_CLASS.format(s='status')} AS status_class,
  status IN (SELECT status FROM {_KNOWN} c) AS listed, count(*) AS requests
FROM {PARSED} p GROUP BY status"""

LOG_STATUS_CLASSIFY = f"""SELECT status, {_CLASS.format(s='status')} AS status_class,
  status IN (SELECT status FROM {_KNOWN} c) AS listed
FROM (SELECT DISTINCT status FROM {PARSED} p) d"""

LOG_STATUS_CLASS_COUNTS = f"""SELECT k.status_class, count(j.status) AS requests
FROM {_CLASSES} LEFT JOIN {_JOINED} j ON j.status_class = k.status_class
GROUP BY k.status_class"""

ACCESS_STATUS_REPORT = f"""SELECT CAST(k.position AS INTEGER) AS position, k.status_class,
  count(j.status) AS requests,
  (CASE k.position WHEN 1 THEN 'HttpStatusInfo' WHEN 2 THEN 'HttpStatusSuccess'
     WHEN 3 THEN 'HttpStatusRedirect' WHEN 4 THEN 'HttpStatusClientError'
     ELSE 'HttpStatusServerError' END) || ' : ' || CAST(count(j.status) AS VARCHAR) AS report_line
FROM {_CLASSES} LEFT JOIN {_JOINED} j ON j.status_class = k.status_class
GROUP BY k.position, k.status_class"""

_OUTCOMES = f"""(SELECT a.log_file,
    CASE WHEN NOT regexp_matches(a.line, '{_P}') THEN 'no_match'
         WHEN c.status IS NULL OR {_CLASS.format(s='c.status')} IS NULL THEN 'unlisted'
         ELSE {_CLASS.format(s='c.status')} END AS outcome
  FROM access_lines a LEFT JOIN {_KNOWN} c
    ON regexp_extract(a.line, '{_P}', 6) = c.status)"""

LOG_LINE_OUTCOME_COUNTS = f"""SELECT k.outcome, count(o.outcome) AS lines
FROM (VALUES ('info'), ('success'), ('redirect'), ('client_error'), ('server_error'),
             ('unlisted'), ('no_match')) AS k(outcome)
LEFT JOIN {_OUTCOMES} o ON o.outcome = k.outcome GROUP BY k.outcome"""

LOG_STATUS_CLASS_BY_FILE = f"""SELECT log_file,
  count(*) FILTER (WHERE outcome = 'info') AS info,
  count(*) FILTER (WHERE outcome = 'success') AS success,
  count(*) FILTER (WHERE outcome = 'redirect') AS redirect,
  count(*) FILTER (WHERE outcome = 'client_error') AS client_error,
  count(*) FILTER (WHERE outcome = 'server_error') AS server_error,
  count(*) FILTER (WHERE outcome = 'unlisted') AS unlisted,
  count(*) FILTER (WHERE outcome = 'no_match') AS no_match
FROM {_OUTCOMES} o GROUP BY log_file"""

LOG_DAILY_STATUS_CLASS_COUNTS = f"""SELECT CAST({REQUEST_TIME} AS DATE) AS day,
  status_class, count(*) AS requests
FROM {_JOINED} j GROUP BY 1, 2"""

LOG_HOURLY_STATUS_CLASS_COUNTS = f"""SELECT date_trunc('hour', {REQUEST_TIME}) AS hour,
  status_class, count(*) AS requests
FROM {_JOINED} j GROUP BY 1, 2"""

LOG_BYTES_BY_STATUS_CLASS = f"""SELECT k.status_class, count(j.status) AS requests,
  CAST(coalesce(sum(CASE WHEN regexp_full_match(j.bytes, '[0-9]+') THEN CAST(j.bytes AS HUGEINT) END), 0) AS BIGINT) AS bytes_total,
  count(j.status) FILTER (WHERE NOT regexp_full_match(j.bytes, '[0-9]+')) AS no_size
FROM {_CLASSES} LEFT JOIN {_JOINED} j ON j.status_class = k.status_class
GROUP BY k.status_class"""

LOG_TOP_IPS = f"""SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank,
  ip, requests
FROM (SELECT ip, count(*) AS requests FROM {PARSED} p WHERE ip IS NOT NULL GROUP BY ip) t
ORDER BY requests DESC, ip LIMIT 10"""

LOG_TOP_REQUESTS = f"""SELECT CAST(row_number() OVER (ORDER BY requests DESC, request) AS INTEGER)
  AS rank, request, requests
FROM (SELECT request, count(*) AS requests FROM {PARSED} p GROUP BY request) t
ORDER BY requests DESC, request LIMIT 10"""

LOG_DEDUP_LINES = "SELECT DISTINCT log_file, line_no, line FROM access_lines"

LOG_ERROR_RATE_BY_IP = f"""SELECT ip, count(*) AS requests,
  count(*) FILTER (WHERE status LIKE '4%') AS client_errors,
  count(*) FILTER (WHERE status LIKE '5%') AS server_errors,
  (count(*) FILTER (WHERE status LIKE '4%') + count(*) FILTER (WHERE status LIKE '5%'))
    / count(*) AS error_share
FROM {PARSED} p WHERE ip IS NOT NULL GROUP BY ip"""

LOG_FILES_READ = """SELECT CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1)
  ELSE line END AS line FROM access_lines"""

LOG_STREAM_STATUS_CLASS_COUNTS = LOG_STATUS_CLASS_COUNTS

LOG_STATUS_EXTRACT = f"""SELECT log_file, line_no, nullif(regexp_extract(line, '{_P}', 6), '') AS status
FROM access_lines"""

LOG_OBSERVED_COUNTERS = f"SELECT status_class, requests FROM ({LOG_STATUS_CLASS_COUNTS}) t"

LOG_STATUS_REPORT = ACCESS_STATUS_REPORT
