"""Reference SQL (DuckDB dialect) for the weather jobs in :mod:`tessera.plans.weather`.

Written independently of the Spark plans: tokens are split with ``string_split``,
checked with full-match patterns and cast with ``TRY_CAST``; "latest" is a
``row_number`` window; sums use ``fsum`` (compensated summation).
"""

# One token at a time: an integer, or a decimal number (NaN and Infinity included),
# with blanks around; group 1 is the token without the blanks.
INT_TOKEN = r"^[ \t]*([+-]?[0-9]+)[ \t]*$"
NUMBER_TOKEN = (r"^[ \t]*([+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
                r"(?:[eE][+-]?[0-9]+)?))[ \t]*$")

_TOPICS = "('wx.isd.hourly', 'wx.isd.backfill')"

_VALUES = f"""(SELECT topic, partition_id, msg_offset, msg_ts, decode(msg_value) AS line
  FROM weather_messages WHERE topic IN {_TOPICS})"""


def _int(i: int) -> str:
    return f"TRY_CAST(regexp_extract(tk[{i + 1}], '{INT_TOKEN}', 1) AS INTEGER)"


def _num(i: int) -> str:
    return (f"(CASE WHEN regexp_full_match(coalesce(tk[{i + 1}], ''), '{NUMBER_TOKEN}') "
            f"THEN TRY_CAST(regexp_extract(tk[{i + 1}], '{NUMBER_TOKEN}', 1) AS DOUBLE) END)")


_FIELDS = f"""tk[1] AS wsid, {_int(1)} AS year, {_int(2)} AS month, {_int(3)} AS day,
    {_int(4)} AS hour, {_num(5)} AS temperature, {_num(6)} AS dewpoint, {_num(7)} AS pressure,
    {_int(8)} AS wind_direction, {_num(9)} AS wind_speed, {_int(10)} AS sky_condition,
    tk[12] AS sky_condition_text, {_num(11)} AS one_hour_precip,
    CASE WHEN len(tk) < 13 OR tk[13] = '' THEN 0.0 ELSE {_num(12)} END AS six_hour_precip"""

_CHECKED = f"""(SELECT topic, partition_id, msg_offset, msg_ts, line, f.*,
    CASE WHEN line IS NULL OR len(string_split(line, ',')) < 12 THEN 'too_few_fields'
         WHEN year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL
           OR temperature IS NULL OR dewpoint IS NULL OR pressure IS NULL
           OR wind_direction IS NULL OR wind_speed IS NULL OR sky_condition IS NULL
           OR one_hour_precip IS NULL OR six_hour_precip IS NULL
           OR isnan(one_hour_precip) OR isinf(one_hour_precip)
           OR abs(one_hour_precip) >= 1e14 THEN 'bad_number' END AS reason
  FROM (SELECT *, string_split(line, ',') AS tk FROM {_VALUES} v) s,
  LATERAL (SELECT {_FIELDS}) f)"""

_READING = ("wsid, year, month, day, hour, temperature, dewpoint, pressure, wind_direction, "
            "wind_speed, sky_condition, sky_condition_text, one_hour_precip, six_hour_precip")

_PARSED = f"""(SELECT topic, partition_id, msg_offset, msg_ts, {_READING}
  FROM {_CHECKED} c WHERE reason IS NULL)"""

_LATEST = f"""(SELECT {_READING} FROM (
    SELECT *, row_number() OVER (PARTITION BY wsid, year, month, day, hour
      ORDER BY msg_ts DESC, topic DESC, partition_id DESC, msg_offset DESC) AS rn
    FROM {_PARSED} p) r WHERE rn = 1)"""

WEATHER_MESSAGE_SOURCE = f"""SELECT topic, partition_id, msg_offset, msg_ts, msg_key, msg_value
FROM weather_messages WHERE topic IN {_TOPICS}"""

WEATHER_MESSAGE_VALUES = f"SELECT * FROM {_VALUES} v"

WEATHER_PARSE = f"SELECT * FROM {_PARSED} p"

WEATHER_STREAM_PARSE = WEATHER_PARSE

WEATHER_REJECTS = f"""SELECT topic, partition_id, msg_offset, msg_ts, line, reason
FROM {_CHECKED} c WHERE reason IS NOT NULL"""

WEATHER_LATEST_READING = f"SELECT * FROM {_LATEST} l"

WEATHER_STREAM_LATEST_READING = WEATHER_LATEST_READING

WEATHER_INGEST_STREAM = WEATHER_LATEST_READING

WEATHER_HOURLY_NEWEST_FIRST = f"""SELECT * FROM {_LATEST} l
ORDER BY wsid, year DESC, month DESC, day DESC, hour DESC"""

WEATHER_DAILY_PRECIP = f"""SELECT wsid, year, month, day, fsum(one_hour_precip) AS precipitation
FROM {_PARSED} p GROUP BY wsid, year, month, day"""

WEATHER_STREAM_DAILY_PRECIP = WEATHER_DAILY_PRECIP

WEATHER_STREAM_RESTART = WEATHER_DAILY_PRECIP

WEATHER_DAILY_NEWEST_FIRST = f"""{WEATHER_DAILY_PRECIP}
ORDER BY wsid, year DESC, month DESC, day DESC"""

WEATHER_DAILY_PRECIP_COUNTER = f"""SELECT wsid, year, month, day,
  CAST(sum(CAST(trunc(one_hour_precip) AS BIGINT)) AS BIGINT) AS precipitation
FROM {_PARSED} p GROUP BY wsid, year, month, day"""

WEATHER_DAILY_PRECIP_AFTER_UPSERT = f"""SELECT wsid, year, month, day,
  fsum(one_hour_precip) AS precipitation FROM {_LATEST} l GROUP BY wsid, year, month, day"""

WEATHER_TOP_WET_STATIONS = f"""SELECT CAST(row_number() OVER (ORDER BY precipitation DESC, wsid)
    AS INTEGER) AS rank, wsid, precipitation
FROM (SELECT wsid, fsum(one_hour_precip) AS precipitation FROM {_LATEST} l GROUP BY wsid) t
ORDER BY precipitation DESC, wsid LIMIT 10"""

WEATHER_READINGS_WITH_STATION = f"""SELECT l.*, s.name, s.country_code, s.call_sign, s.lat,
  s.long, s.elevation
FROM {_LATEST} l LEFT JOIN weather_stations s ON s.id = l.wsid"""

WEATHER_MONTHLY_PRECIP_BY_COUNTRY = f"""SELECT s.country_code, d.year, d.month,
  fsum(d.precipitation) AS precipitation, count(*) AS station_days
FROM ({WEATHER_DAILY_PRECIP_AFTER_UPSERT}) d LEFT JOIN weather_stations s ON s.id = d.wsid
GROUP BY s.country_code, d.year, d.month"""

WEATHER_UNKNOWN_STATIONS = f"""SELECT wsid, count(*) AS messages, min(msg_ts) AS first_ts,
  max(msg_ts) AS last_ts
FROM {_PARSED} p WHERE wsid NOT IN (SELECT id FROM weather_stations WHERE id IS NOT NULL)
GROUP BY wsid"""

WEATHER_DAILY_TEMPERATURE_STATS = f"""SELECT wsid, year, month, day, count(*) AS readings,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  CASE WHEN count(*) FILTER (WHERE NOT isnan(temperature) AND abs(temperature) < 1e14)
            = count(temperature)
       THEN CAST(sum(CAST(CASE WHEN NOT isnan(temperature) AND abs(temperature) < 1e14
                               THEN temperature END AS DECIMAL(38, 12))) AS DOUBLE)
            / count(temperature)
       ELSE avg(temperature) END AS mean_temperature
FROM {_LATEST} l GROUP BY wsid, year, month, day"""

WEATHER_STATION_MONTHLY_SUMMARY = f"""SELECT wsid, year, month, count(*) AS readings,
  fsum(one_hour_precip) AS precipitation, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature
FROM {_LATEST} l GROUP BY wsid, year, month"""

WEATHER_STATION_DAY_GAPS = f"""SELECT wsid, year, month, day,
  CAST(count(DISTINCT hour) FILTER (WHERE hour BETWEEN 0 AND 23) AS INTEGER) AS hours_reported,
  CAST(24 - count(DISTINCT hour) FILTER (WHERE hour BETWEEN 0 AND 23) AS INTEGER) AS missing_hours
FROM {_LATEST} l GROUP BY wsid, year, month, day
HAVING count(DISTINCT hour) FILTER (WHERE hour BETWEEN 0 AND 23) < 24"""

WEATHER_DUPLICATE_MESSAGES = f"""SELECT line, count(*) AS copies, min(msg_ts) AS first_ts,
  max(msg_ts) AS last_ts
FROM {_VALUES} v WHERE line IS NOT NULL GROUP BY line HAVING count(*) > 1"""

WEATHER_LATE_READINGS = f"""SELECT topic, partition_id, msg_offset, wsid, year, month, day, hour,
  msg_ts, lateness_hours FROM (
  SELECT *, (epoch_us(msg_ts) - epoch_us(CAST(TRY_CAST(printf('%04d-%02d-%02d', year, month, day)
      AS DATE) AS TIMESTAMP) + to_hours(hour))) / 3.6e9 AS lateness_hours
  FROM {_PARSED} p WHERE hour BETWEEN 0 AND 23 AND year BETWEEN 1 AND 9999) t
WHERE lateness_hours > 24"""

WEATHER_CORRECTIONS = f"""SELECT wsid, year, month, day, hour, count(*) AS messages,
  count(DISTINCT (temperature, dewpoint, pressure, wind_direction, wind_speed, sky_condition,
                  sky_condition_text, one_hour_precip, six_hour_precip)) AS versions
FROM {_PARSED} p GROUP BY wsid, year, month, day, hour
HAVING count(DISTINCT (temperature, dewpoint, pressure, wind_direction, wind_speed,
                       sky_condition, sky_condition_text, one_hour_precip,
                       six_hour_precip)) > 1"""

WEATHER_UPSERT_MERGE = f"""SELECT * FROM {_LATEST} l
UNION ALL
SELECT {_READING} FROM stored_readings s
WHERE NOT EXISTS (SELECT 1 FROM {_LATEST} l WHERE l.wsid = s.wsid AND l.year = s.year
  AND l.month = s.month AND l.day = s.day AND l.hour = s.hour)"""

WEATHER_STATION_HISTORY = f"""SELECT * FROM ({WEATHER_UPSERT_MERGE}) m
WHERE wsid = '604417:93120' ORDER BY year DESC, month DESC, day DESC, hour DESC"""

WEATHER_INCREMENT_MERGE = f"""SELECT coalesce(s.wsid, c.wsid) AS wsid, coalesce(s.year, c.year) AS year,
  coalesce(s.month, c.month) AS month, coalesce(s.day, c.day) AS day,
  CAST(coalesce(s.precipitation, 0) + coalesce(c.precipitation, 0) AS BIGINT) AS precipitation
FROM stored_daily_precip s FULL OUTER JOIN ({WEATHER_DAILY_PRECIP_COUNTER}) c
  ON s.wsid = c.wsid AND s.year = c.year AND s.month = c.month AND s.day = c.day"""

WEATHER_TABLE_LAYOUT = WEATHER_LATEST_READING

WEATHER_PRECIP_PROJECT = f"SELECT wsid, year, month, day, one_hour_precip FROM {_PARSED} p"

WEATHER_PRECIP_DEFAULT = f"""SELECT topic, partition_id, msg_offset,
  string_split(line, ',')[13] AS six_hour_token, six_hour_precip,
  coalesce(string_split(line, ',')[13], '') = '' AS defaulted
FROM {_CHECKED} c WHERE reason IS NULL"""

WEATHER_INGEST_DAILY_PRECIP = WEATHER_DAILY_PRECIP

WEATHER_INGEST_SNAPSHOT = f"""SELECT l.*, d.precipitation AS day_precipitation
FROM {_LATEST} l JOIN ({WEATHER_DAILY_PRECIP}) d
  ON d.wsid = l.wsid AND d.year = l.year AND d.month = l.month AND d.day = l.day"""

WEATHER_STATION_MONTHLY_GAPS = f"""SELECT wsid, year, month, CAST(days * 24 AS INTEGER) AS hours_expected,
  CAST(reported AS INTEGER) AS hours_reported, CAST(days * 24 - reported AS INTEGER) AS missing_hours
FROM (SELECT wsid, year, month, days,
        count(*) FILTER (WHERE day BETWEEN 1 AND days AND hour BETWEEN 0 AND 23) AS reported
      FROM (SELECT *, day(last_day(make_date(2000 + (year % 400 + 400) % 400, month, 1))) AS days
            FROM {_LATEST} l WHERE month BETWEEN 1 AND 12) m
      GROUP BY wsid, year, month, days) g"""

WEATHER_HEAVIEST_RAIN = f"""SELECT wsid, CAST(total AS DOUBLE) AS max_precip, hour_start AS window_end
FROM (SELECT wsid, total, hour_start, row_number() OVER (PARTITION BY wsid ORDER BY total DESC, hour_start) AS place
  FROM (SELECT wsid, hour_start, sum(CAST(one_hour_precip AS DECIMAL(38, 12))) OVER (PARTITION BY wsid
          ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS total
    FROM (SELECT wsid, one_hour_precip, CAST(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)
            AS TIMESTAMP) + to_hours(hour) AS hour_start
          FROM {_LATEST} l WHERE year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND one_hour_precip >= 0) r
    WHERE hour_start IS NOT NULL) w) p
WHERE place = 1"""

WEATHER_DRY_SPELLS = f"""SELECT wsid, CAST(days AS INTEGER) AS days, first_day, last_day
FROM (SELECT wsid, count(*) AS days, min(date) AS first_day, max(date) AS last_day,
    row_number() OVER (PARTITION BY wsid ORDER BY count(*) DESC, min(date)) AS place
  FROM (SELECT wsid, date, date - CAST(row_number() OVER (PARTITION BY wsid ORDER BY date) AS INTEGER) AS spell
    FROM (SELECT wsid, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, one_hour_precip
          FROM {_LATEST} l WHERE year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND one_hour_precip >= 0) r
    WHERE date IS NOT NULL GROUP BY wsid, date HAVING sum(CAST(one_hour_precip AS DECIMAL(38, 12))) < 1) d
  GROUP BY wsid, spell) s
WHERE place = 1"""

WEATHER_PRECIP_RECONCILE = f"""SELECT wsid, year, month, day, raw_total, daily_total
FROM (SELECT wsid, year, month, day, CAST(sum(CASE WHEN isfinite(one_hour_precip) AND abs(one_hour_precip) < 1e14
          THEN CAST(trunc(one_hour_precip) AS BIGINT) ELSE 0 END) AS BIGINT) AS raw_total
      FROM ({WEATHER_UPSERT_MERGE}) m GROUP BY wsid, year, month, day) r
FULL JOIN (SELECT wsid, year, month, day, precipitation AS daily_total FROM ({WEATHER_INCREMENT_MERGE}) i) d
  USING (wsid, year, month, day)
WHERE raw_total IS DISTINCT FROM daily_total"""

WEATHER_PRECIP_CUBE = f"""SELECT concat_ws(',', CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
    CASE WHEN grouping(wsid) = 0 THEN 'wsid' END, CASE WHEN grouping(year) = 0 THEN 'year' END,
    CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
  country_code, wsid, year, month, fsum(precipitation) AS precipitation, count(*) AS station_days
FROM (SELECT s.country_code, d.* FROM ({WEATHER_DAILY_PRECIP_AFTER_UPSERT}) d LEFT JOIN weather_stations s ON s.id = d.wsid) j
GROUP BY CUBE (country_code, wsid, year, month)"""
