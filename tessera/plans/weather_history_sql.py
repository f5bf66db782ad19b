"""Reference SQL (DuckDB dialect) for the jobs in :mod:`tessera.plans.weather_history` and
:mod:`tessera.plans.weather_series`: plain definitions, every station compared with every other."""

from tessera.plans.weather_sql import _LATEST, _PARSED, _READING

_DATE = "TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)"
_HOUR = f"""CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
    AND hour BETWEEN 0 AND 23 THEN CAST({_DATE} AS TIMESTAMP) + to_hours(hour) END"""
_VALUES = _READING.removeprefix("wsid, ")

WEATHER_READING_AS_OF = f"""WITH p AS MATERIALIZED (SELECT *, {_HOUR} AS starts FROM {_PARSED} x),
asks AS (SELECT DISTINCT wsid, date_trunc('day', CAST(msg_ts AS TIMESTAMP)) + INTERVAL 1 DAY AS as_of FROM p)
SELECT a.wsid, a.as_of, {_VALUES}, msg_ts AS arrived
FROM asks a LEFT JOIN p ON p.wsid = a.wsid AND CAST(p.msg_ts AS TIMESTAMP) < a.as_of AND p.starts < a.as_of
QUALIFY row_number() OVER (PARTITION BY a.wsid, a.as_of ORDER BY starts DESC NULLS LAST, msg_ts DESC,
  topic DESC, partition_id DESC, msg_offset DESC) = 1"""


def lost_messages(messages: str) -> str:
    """Gaps between the offsets of ``messages``, a table or subquery."""
    return f"""SELECT topic, partition_id, before + 1 AS first_offset, msg_offset - 1 AS last_offset,
  msg_offset - before - 1 AS messages, before_ts, msg_ts AS after_ts
FROM (SELECT *, lag(msg_offset) OVER w AS before, lag(msg_ts) OVER w AS before_ts FROM {messages} m
      WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)) g
WHERE msg_offset - before > 1"""


_LOCATED = "(SELECT * FROM weather_stations WHERE lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180)"

_REPORTS = f"""SELECT * FROM (SELECT *, {_HOUR} AS starts FROM {_LATEST} l) r
  WHERE isfinite(temperature) AND starts IS NOT NULL AND wsid IN (SELECT id FROM {_LOCATED} s)"""


def _filled(reports: str) -> str:
    return f"""reports AS MATERIALIZED ({reports}),
km AS MATERIALIZED (SELECT a.id, b.id AS near, CAST(round(2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.long - a.long) / 2), 2))))) AS INTEGER) AS km
  FROM {_LOCATED} a, {_LOCATED} b WHERE a.id <> b.id),
missed AS (SELECT d.*, h.hour, d.midnight + to_hours(h.hour) AS starts
  FROM (SELECT DISTINCT wsid, year, month, day, date_trunc('day', starts) AS midnight FROM reports) d,
       (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
  WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.wsid = d.wsid AND r.starts = d.midnight + to_hours(h.hour))),
near AS (SELECT m.wsid, m.starts, r.temperature, km FROM missed m JOIN km ON km.id = m.wsid
  JOIN reports r ON r.wsid = km.near AND r.starts = m.starts
  QUALIFY row_number() OVER (PARTITION BY m.wsid, m.starts ORDER BY km, near) <= 3),
filled AS (SELECT m.wsid, year, month, day, hour, round(avg(n.temperature), 2) AS temperature,
  CAST(count(n.wsid) AS INTEGER) AS stations, max(km) AS farthest_km
  FROM missed m LEFT JOIN near n ON n.wsid = m.wsid AND n.starts = m.starts GROUP BY ALL)"""


WEATHER_FILLED_HOURS = f"WITH {_filled(_REPORTS)} SELECT * FROM filled"

WEATHER_ODD_READINGS = f"""WITH v AS MATERIALIZED (SELECT wsid, year, month, day, hour, measure, value
  FROM (SELECT wsid, year, month, day, hour, unnest([
      {{'measure': 'temperature', 'value': temperature}}, {{'measure': 'dewpoint', 'value': dewpoint}},
      {{'measure': 'pressure', 'value': pressure}}], recursive := true) FROM {_LATEST} l) u WHERE isfinite(value)),
m AS (SELECT measure, wsid, month, hour, median(value) AS usual FROM v GROUP BY ALL HAVING count(*) >= 10),
s AS (SELECT measure, wsid, month, hour, usual, median(abs(value - usual)) AS spread
  FROM v JOIN m USING (measure, wsid, month, hour) GROUP BY ALL)
SELECT wsid, year, month, day, hour, measure, value, usual, spread
FROM v JOIN s USING (measure, wsid, month, hour) WHERE 0.6745 * abs(value - usual) > 3.5 * spread"""

_MEASURED = f"""{_REPORTS} AND (wsid, year, month, day, hour) NOT IN (
  SELECT (wsid, year, month, day, hour) FROM ({WEATHER_ODD_READINGS}) o WHERE measure = 'temperature')"""

WEATHER_CLEAN_SERIES = f"""WITH {_filled(_MEASURED)}
SELECT wsid, year, month, day, hour, temperature, 'measured' AS origin FROM reports
UNION ALL SELECT wsid, year, month, day, hour, temperature, 'estimated' FROM filled"""
