"""Weather feed jobs in batch: parse messages into readings, keep the latest reading per
station-hour, and total precipitation per station-day.

Every job takes the folder holding ``weather_messages`` (plus ``weather_stations``,
``stored_readings`` or ``stored_daily_precip`` where named).  The functions that take
DataFrames (``parse_messages``, ``latest_readings``, ``daily_precip`` ...) work the same
on a stream, which is how :mod:`tessera.streaming.weather` reuses them.

Precipitation is summed in two parts: as DECIMAL(38,12), and as DOUBLE what a decimal
leaves out (digits after the twelfth decimal, or a value too large for it).  Ordinary
readings leave nothing out, so their totals do not depend on row order, partitioning or
micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import weather as wx
from tessera.operators.latest import latest_per_key
from tessera.operators.merge import add_counters, upsert
from tessera.operators.ranking import top_n
from tessera.operators.rows import keep_rows
from tessera.schemas import (DAY_KEY, HOUR_KEY, MESSAGE_ORDER, READING, READING_COLUMNS,
                             READING_VALUES)
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read, write_table
from tessera.sources.feed import DEFAULT_TOPICS, read_messages
from tessera.sources.tables import read_table

EXACT = "decimal(38,12)"
POSITION = ("topic", "partition_id", "msg_offset", "msg_ts")
DEFAULT_STATION = "604417:93120"


# ---------------------------------------------------------------- messages

def message_values(messages: DataFrame) -> DataFrame:
    """Position and arrival time of each message with its value as text; key dropped."""
    return messages.select(*POSITION, wx.message_line("msg_value").alias("line"))


def weather_message_source(spark: SparkSession, tables: str,
                           topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Every message of the subscribed topics, all six columns unchanged."""
    return read_messages(spark, tables, topics)


def weather_message_values(spark: SparkSession, tables: str,
                           topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Subscribed messages as text lines."""
    return message_values(read_messages(spark, tables, topics))


def classify(values: DataFrame) -> DataFrame:
    """Each message line with its parsed fields and ``reason`` (NULL when valid)."""
    with_tokens = values.select(*POSITION, "line", wx.tokens("line").alias("_tokens"))
    fields = wx.reading_fields(F.col("_tokens"))
    # Fields first, then the reason over the field columns: each token is parsed once
    # and the generated code stays small enough to compile.
    typed = with_tokens.select(*POSITION, "line", "_tokens",
                               *[fields[c].alias(c) for c in READING_COLUMNS])
    reason = wx.reject_reason(F.col("line"), F.col("_tokens"),
                              {c: F.col(c) for c in READING_COLUMNS})
    return typed.select(*POSITION, "line", *READING_COLUMNS, reason.alias("reason"))


def parse_messages(values: DataFrame, strict: bool = False, position: tuple[str, ...] = POSITION) -> DataFrame:
    """Valid messages as typed readings: position columns then the 14 reading columns.
    Position columns that ``position`` leaves out are not read.

    Rows are kept by a generator rather than a filter, so the token checks are not
    copied below the projection and evaluated twice.  With ``strict`` the job fails
    on the first message that does not parse instead of leaving it out.
    """
    checked = classify(values)
    reason = F.col("reason")
    if strict:
        failure = F.raise_error(F.concat(F.lit("unparsable feed message ("), reason,
                                         F.lit(") at offset "),
                                         F.col("msg_offset").cast("string")))
        reason = F.when(reason.isNotNull(), failure.cast("string"))
    readings = checked.select(*position, *READING_COLUMNS, reason.alias("reason"))
    return keep_rows(readings, F.col("reason").isNull()).drop("reason")


def reject_messages(values: DataFrame) -> DataFrame:
    """Messages that do not parse, with the line and a reason."""
    checked = classify(values).select(*POSITION, "line", "reason")
    return keep_rows(checked, F.col("reason").isNotNull())


def parsed_feed(spark: SparkSession, tables: str, topics: str = DEFAULT_TOPICS,
                position: tuple[str, ...] = POSITION) -> DataFrame:
    """Valid readings of the stored feed, with each message's position."""
    return parse_messages(message_values(read_messages(spark, tables, topics)), position=position)


def weather_parse(spark: SparkSession, tables: str, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Every valid feed message as a typed hourly reading."""
    return parsed_feed(spark, tables, topics)


def weather_rejects(spark: SparkSession, tables: str, topics: str = DEFAULT_TOPICS,
                    out: str | None = None) -> DataFrame:
    """Messages that cannot be parsed, written to a quarantine table and read back."""
    rejects = reject_messages(message_values(read_messages(spark, tables, topics)))
    return write_and_read(spark, rejects, out or run_dir(spark, "weather_rejects"))


# ---------------------------------------------------------------- latest reading

def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per station-hour from its latest message (greatest msg_ts, then topic,
    partition_id, msg_offset), as the upserting raw readings table keeps it."""
    return latest_per_key(readings, HOUR_KEY, MESSAGE_ORDER, READING_VALUES) \
        .select(*READING_COLUMNS)


def weather_latest_reading(spark: SparkSession, tables: str) -> DataFrame:
    """The latest reading of every station-hour."""
    return latest_readings(parsed_feed(spark, tables))


def weather_hourly_newest_first(spark: SparkSession, tables: str) -> DataFrame:
    """Latest readings by station, newest hour first (the raw table's clustering order)."""
    return weather_latest_reading(spark, tables).orderBy(
        F.asc("wsid"), F.desc("year"), F.desc("month"), F.desc("day"), F.desc("hour"))


# ---------------------------------------------------------------- daily precipitation

def exact_part(c: str) -> Column:
    """A DOUBLE column as a decimal, for order-independent sums; 0 where it is too large."""
    col = F.col(c)
    return F.when(F.abs(col) < F.lit(wx.PRECIP_LIMIT), col.try_cast(EXACT)).when(
        col.isNotNull(), F.lit(0).cast(EXACT))


def left_out(c: str) -> Column:
    """What :func:`exact_part` leaves out of a column: 0.0 for ordinary values."""
    return F.col(c) - exact_part(c).cast("double")


def exact_sum(c: str) -> Column:
    """The sum of a DOUBLE column from its two parts."""
    return F.sum(exact_part(c)).cast("double") + F.sum(left_out(c))


def daily_precip_parts(readings: DataFrame) -> DataFrame:
    """Per station-day, the two parts of the sum of one_hour_precip: ``precipitation``
    (decimal) and ``left_out`` (DOUBLE).  Parts of several batches can be added up."""
    return readings.groupBy(*DAY_KEY).agg(F.sum(exact_part("one_hour_precip")).alias("precipitation"),
                                          F.sum(left_out("one_hour_precip")).alias("left_out"))


def total_of_parts() -> Column:
    """The sum, as DOUBLE, of groups of rows that :func:`daily_precip_parts` made."""
    return (F.sum("precipitation").cast("double") + F.sum("left_out")).alias("precipitation")


def daily_precip(readings: DataFrame) -> DataFrame:
    """Per station-day, the sum of one_hour_precip as DOUBLE."""
    return readings.groupBy(*DAY_KEY).agg(exact_sum("one_hour_precip").alias("precipitation"))


def daily_counter(readings: DataFrame) -> DataFrame:
    """Per station-day, the integer counter: each reading truncated toward zero first."""
    return readings.groupBy(*DAY_KEY).agg(
        F.sum(F.col("one_hour_precip").cast("bigint")).alias("precipitation"))


def weather_daily_precip(spark: SparkSession, tables: str) -> DataFrame:
    """Precipitation per station-day over every valid message (retries add again)."""
    return daily_precip(parsed_feed(spark, tables, position=()))


def weather_daily_precip_counter(spark: SparkSession, tables: str) -> DataFrame:
    """Precipitation per station-day as the integer counter stores it."""
    return daily_counter(parsed_feed(spark, tables, position=()))


def weather_daily_precip_after_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Precipitation per station-day over the latest reading of each station-hour."""
    return daily_precip(weather_latest_reading(spark, tables))


def weather_daily_newest_first(spark: SparkSession, tables: str) -> DataFrame:
    """Daily totals by station, newest day first (the daily table's clustering order)."""
    return weather_daily_precip(spark, tables).orderBy(
        F.asc("wsid"), F.desc("year"), F.desc("month"), F.desc("day"))


def weather_top_wet_stations(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` stations with the most precipitation over their latest readings."""
    totals = weather_latest_reading(spark, tables).groupBy("wsid").agg(
        exact_sum("one_hour_precip").alias("precipitation"))
    ranked = top_n(totals, [F.desc("precipitation"), F.asc("wsid")], n)
    return ranked.select("rank", "wsid", "precipitation")


# ---------------------------------------------------------------- stations

def stations(spark: SparkSession, tables: str) -> DataFrame:
    """The station list (one row per station id)."""
    return read_table(spark, tables, "weather_stations")


def weather_readings_with_station(spark: SparkSession, tables: str) -> DataFrame:
    """Each latest reading with its station's attributes (NULL for unknown stations).

    Station ids are unique, so the left join neither drops nor repeats readings.  The
    planner broadcasts the station list only when its measured size is small.
    """
    st = stations(spark, tables).select(
        F.col("id").alias("_id"), "name", "country_code", "call_sign", "lat", "long",
        "elevation")
    latest = weather_latest_reading(spark, tables)
    return latest.join(st, latest["wsid"] == st["_id"], "left").drop("_id")


def weather_monthly_precip_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly precipitation and station-days per country (NULL for unknown stations),
    from daily totals over the latest readings."""
    daily = daily_precip_parts(weather_latest_reading(spark, tables))
    st = stations(spark, tables).select(F.col("id").alias("_id"), "country_code")
    joined = daily.join(st, daily["wsid"] == st["_id"], "left")
    return joined.groupBy("country_code", "year", "month").agg(
        total_of_parts(), F.count(F.lit(1)).alias("station_days"))


CUBE = ("country_code", "wsid", "year", "month")


def weather_precip_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Precipitation and station-days by country, station, year and month, with all subtotals.

    ``grouped_by`` names the columns that a row is a total of, so a subtotal can be told from the row of
    stations without a country.  Days are added up by month before the subtotals are formed, so what is
    repeated for each of the 16 groupings is one row per station and month.
    """
    daily = daily_precip_parts(weather_latest_reading(spark, tables))
    st = stations(spark, tables).select(F.col("id").alias("_id"), "country_code")
    monthly = daily.join(st, daily["wsid"] == st["_id"], "left").groupBy(*CUBE).agg(
        F.sum("precipitation").alias("precipitation"), F.sum("left_out").alias("left_out"), F.count("*").alias("days"))
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in CUBE])
    return monthly.cube(*CUBE).agg(named.alias("grouped_by"), total_of_parts(), F.sum("days").alias("station_days")) \
        .where(F.col("station_days").isNotNull()).select("grouped_by", *CUBE, "precipitation", "station_days")


def weather_unknown_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Station ids of valid messages that the station list does not know.

    Messages are reduced to one row per id first, so the anti join sees ids, not
    messages.
    """
    per_id = parsed_feed(spark, tables).groupBy("wsid").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"))
    ids = stations(spark, tables).select(F.col("id").alias("wsid"))
    return per_id.join(ids, "wsid", "left_anti")


# ---------------------------------------------------------------- feed quality

def exact_mean(c: str) -> Column:
    """Mean of a DOUBLE column from its two-part sum; NaN and infinities make it NaN or infinite."""
    return exact_sum(c) / F.count(c)


def weather_daily_temperature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per station-day: readings and min / max / mean temperature (NaN counts as the
    largest value, so one NaN makes the maximum and the mean NaN)."""
    return weather_latest_reading(spark, tables).groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        exact_mean("temperature").alias("mean_temperature"))


def weather_station_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and month of the latest readings: station-hours reported, total
    precipitation (exact sum), and the lowest and highest temperature (NaN counts as
    the largest value)."""
    return weather_latest_reading(spark, tables).groupBy("wsid", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_sum("one_hour_precip").alias("precipitation"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def weather_station_day_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Station-days with fewer than 24 distinct hours (0-23) reported.

    Latest readings hold one row per station-hour, so counting rows with an hour in
    0-23 counts distinct hours without a distinct aggregate.
    """
    valid_hour = F.col("hour").between(0, 23)
    per_day = weather_latest_reading(spark, tables).groupBy(*DAY_KEY).agg(
        F.count_if(valid_hour).cast("int").alias("hours_reported"))
    return per_day.where(F.col("hours_reported") < 24).withColumn(
        "missing_hours", (F.lit(24) - F.col("hours_reported")).cast("int"))


def weather_station_monthly_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and month with readings, the hours missing from the complete month.

    Readings of impossible days or hours are not counted, but their month still has a row.
    """
    year, month = F.col("year"), F.col("month")
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    days = (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30).otherwise(31))
    real = F.col("day").between(1, days) & F.col("hour").between(0, 23)
    per_month = weather_latest_reading(spark, tables).where(month.between(1, 12)).groupBy(
        "wsid", "year", "month").agg(F.count_if(real).cast("int").alias("hours_reported"))
    return per_month.select("wsid", "year", "month", (days * 24).alias("hours_expected"), "hours_reported",
                            (days * 24 - F.col("hours_reported")).alias("missing_hours"))


def heaviest_rain(readings: DataFrame, hours: int = 24, block_hours: int = 4096) -> DataFrame:
    """Per station, the most precipitation within ``hours`` consecutive hours, and the start of
    the last of them (the earliest such window).

    ``readings`` holds one row per station-hour; impossible dates and hours, years outside 1 to
    9999 and negative amounts are ignored.  A station's time is cut into blocks, each computed by
    itself; the last hours of a block are copied to the next one, whose first windows need them.
    So no task has to hold a station's whole history.
    """
    reach = hours - 1
    at = hour_number(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    rain = readings.where(F.col("year").between(1, 9999) & (F.col("one_hour_precip") >= 0)).select(
        "wsid", "one_hour_precip", at.alias("at")).where(F.col("at").isNotNull())
    own = F.floor(F.col("at") / block_hours)
    blocks = rain.withColumn("own", own).withColumn("block", F.explode(F.sequence(
        "own", F.floor((F.col("at") + reach) / block_hours))))
    window = Window.partitionBy("wsid", "block").orderBy("at").rangeBetween(-reach, 0)
    total = F.sum(exact_part("one_hour_precip")).over(window).cast("double") \
        + F.sum(left_out("one_hour_precip")).over(window)
    totals = blocks.withColumn("total", total).where(F.col("own") == F.col("block"))
    return totals.groupBy("wsid").agg(
        F.max("total").alias("max_precip"),
        F.timestamp_seconds(F.max_by("at", F.struct(F.col("total"), -F.col("at"))) * 3600).alias("window_end"))


def weather_heaviest_rain(spark: SparkSession, tables: str) -> DataFrame:
    """Per station, the most rain within any 24 consecutive hours of its latest readings."""
    return heaviest_rain(weather_latest_reading(spark, tables))


def dry_spells(readings: DataFrame, below: float = 1.0) -> DataFrame:
    """Per station with a dry day, the ``days``, ``first_day`` and ``last_day`` of its longest (earliest) dry spell.

    ``readings`` holds one row per station-hour; impossible dates and hours, years outside 1 to 9999 and
    negative amounts are ignored.  A day is dry if it has readings and less than ``below`` in all; a day
    without any ends a spell.  Only dry days are put in order, one row each.
    """
    at = hour_number(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    real = readings.where(F.col("year").between(1, 9999) & (F.col("one_hour_precip") >= 0) & at.isNotNull())
    dry = real.groupBy("wsid", F.date_from_unix_date(F.floor(at / 24).cast("int")).alias("date")).agg(
        exact_sum("one_hour_precip").alias("total")).where(F.col("total") < below)
    number = F.row_number().over(Window.partitionBy("wsid").orderBy("date"))
    spells = dry.withColumn("spell", F.date_sub("date", number)).groupBy("wsid", "spell").agg(
        F.count("*").cast("int").alias("days"), F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    longest = F.min(F.struct((-F.col("days")).alias("rank"), "first_day", "last_day", "days"))
    return spells.groupBy("wsid").agg(longest.alias("best")).select("wsid", "best.days", "best.first_day", "best.last_day")


def weather_dry_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Per station, the longest run of days with less than 1 mm of rain."""
    return dry_spells(weather_latest_reading(spark, tables))


def weather_duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Message texts sent more than once, with copies and first / last arrival."""
    values = weather_message_values(spark, tables)
    per_line = values.where(F.col("line").isNotNull()).groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"))
    return per_line.where(F.col("copies") > 1)


def hour_number(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Hours from 1970 to a reading's hour, for any year; NULL for impossible dates or hours.

    The calendar repeats every 400 years, which are 146,097 days, so the date is built
    in a year that timestamps can hold.
    """
    near = F.pmod(year, F.lit(400))
    cycles = (year.cast("bigint") - near) / 400
    start = F.try_make_timestamp(near + 2000, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    days = (F.unix_seconds(start) / 86400).cast("bigint") + (cycles.cast("bigint") - 5) * 146097
    return F.when(hour.between(0, 23), days * 24 + hour)


def weather_late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Readings that arrived more than 24 hours after the hour they describe."""
    hour_micros = 3_600_000_000
    sent, into_hour = F.unix_micros("msg_ts"), F.pmod(F.unix_micros("msg_ts"), F.lit(hour_micros))
    sent_hour = ((sent - into_hour) / hour_micros).cast("bigint")
    start = hour_number(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    late = parsed_feed(spark, tables).withColumn("lateness_hours", sent_hour - start + into_hour / hour_micros)
    return late.where(F.col("lateness_hours") > 24).select(
        "topic", "partition_id", "msg_offset", "wsid", "year", "month", "day", "hour",
        "msg_ts", "lateness_hours")


def weather_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Station-hours sent with differing values: messages and distinct versions.

    NULL equals NULL and NaN equals NaN when versions are compared.
    """
    version = F.struct(*READING_VALUES)
    per_hour = parsed_feed(spark, tables, position=()).groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct(version).alias("versions"))
    return per_hour.where(F.col("versions") > 1)


def weather_precip_percentiles_approx(spark: SparkSession, tables: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Per station: readings and approximate 0.5 / 0.95 quantiles of one_hour_precip.

    Quantile sketches are merged across tasks, so a very busy station costs no more
    than the sketch size; the rank error is at most readings / ``accuracy``.
    """
    q = F.percentile_approx("one_hour_precip", [0.5, 0.95], accuracy)
    per_station = weather_latest_reading(spark, tables).groupBy("wsid").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return per_station.select("wsid", "readings", F.col("_q")[0].alias("p50"),
                              F.col("_q")[1].alias("p95"))


def weather_distinct_station_hours_approx(spark: SparkSession, tables: str,
                                          lg_config_k: int = 14) -> DataFrame:
    """Per (year, month), an estimate of distinct station-hours.

    Each (wsid, day, hour) is reduced to a 64-bit hash and counted with mergeable
    HyperLogLog sketches (relative standard error about 0.8% at ``lg_config_k`` 14);
    each task sketches its rows, so the shuffle carries one sketch per month and task.
    """
    key = F.xxhash64("wsid", "day", "hour")
    per_month = parsed_feed(spark, tables, position=()).groupBy("year", "month").agg(
        F.hll_sketch_agg(key, lg_config_k).alias("_sketch"))
    return per_month.select("year", "month",
                            F.hll_sketch_estimate("_sketch").alias("station_hours"))


# ---------------------------------------------------------------- merges and layout

def merged_readings(spark: SparkSession, tables: str) -> DataFrame:
    """``stored_readings`` with the feed's latest readings upserted."""
    stored = read_table(spark, tables, "stored_readings").select(*READING_COLUMNS)
    return upsert(stored, weather_latest_reading(spark, tables), HOUR_KEY)


def merged_counters(spark: SparkSession, tables: str) -> DataFrame:
    """``stored_daily_precip`` with the feed's integer counter increments added."""
    stored = read_table(spark, tables, "stored_daily_precip").select(*DAY_KEY, "precipitation")
    return add_counters(stored, weather_daily_precip_counter(spark, tables), DAY_KEY, "precipitation")


def weather_upsert_merge(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Upsert the feed's latest readings into ``stored_readings`` and write the merged
    raw readings table (laid out like :func:`write_layout`); returns the table."""
    path = out or run_dir(spark, "weather_upsert_merge")
    write_layout(merged_readings(spark, tables), path)
    return read_layout(spark, path)


def weather_station_history(spark: SparkSession, tables: str, wsid: str = DEFAULT_STATION,
                            merged: str | None = None) -> DataFrame:
    """One station's readings from the merged raw table, newest first.

    ``merged`` names an existing merged table; without it the station's stored readings
    and messages alone are merged, and nothing is written.  The station filter reaches
    the Parquet scan, where row-group statistics on station-sorted files skip others.
    """
    own = F.col("wsid") == wsid
    if merged:
        table = read_layout(spark, merged).where(own)
    else:
        stored = read_table(spark, tables, "stored_readings").select(*READING_COLUMNS).where(own)
        table = upsert(stored, latest_readings(parsed_feed(spark, tables).where(own)), HOUR_KEY)
    return table.orderBy(
        F.desc("year"), F.desc("month"), F.desc("day"), F.desc("hour"))


def weather_increment_merge(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Add the feed's integer counter increments to ``stored_daily_precip``; writes the
    updated counter table and returns it."""
    return write_and_read(spark, merged_counters(spark, tables), out or run_dir(spark, "weather_increment_merge"))


def reconcile(readings: DataFrame, counters: DataFrame) -> DataFrame:
    """Station-days whose counter differs from the sum of their readings, or that only one
    table has (the other total is NULL).

    Each reading is cut to a whole number first, as the counter does; amounts that are no
    finite number below 1e14 count as 0.
    """
    amount = F.col("one_hour_precip")
    whole = F.when(F.abs(amount) < F.lit(wx.PRECIP_LIMIT), amount.cast("bigint")).otherwise(0)
    raw = readings.groupBy(*DAY_KEY).agg(F.sum(whole).alias("raw_total"))
    daily = counters.select(*DAY_KEY, F.col("precipitation").alias("daily_total"))
    return raw.join(daily, list(DAY_KEY), "full_outer").where(
        ~F.col("raw_total").eqNullSafe(F.col("daily_total")))


def weather_precip_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Station-days where the daily counter and the raw readings disagree after the feed was
    merged into both stored tables."""
    return reconcile(merged_readings(spark, tables), merged_counters(spark, tables))


def write_layout(readings: DataFrame, path: str, overwrite: bool = False, fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Write readings partitioned by year and month, each station's rows together and
    newest first inside every file.

    Rows are range-partitioned on (year, month, wsid, day, hour) and sorted the same
    way inside each task, so every file holds whole, contiguous runs of stations, newest
    hour first, and a very busy station is split over several files instead of
    overloading one task.  An existing table is replaced only with ``overwrite``.
    """
    order = [F.col("year"), F.col("month"), F.col("wsid"), F.desc("day"), F.desc("hour")]
    laid_out = readings.repartitionByRange(*order).sortWithinPartitions(*order)
    write_table(laid_out, path, overwrite, ["year", "month"], fmt, options)


def read_layout(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a table written by :func:`write_layout`, columns in reading order; filters
    on year and month prune partitions, filters on wsid reach the Parquet scan."""
    return spark.read.schema(READING).format(fmt).options(**(options or {})).load(path).select(*READING_COLUMNS)


def weather_table_layout(spark: SparkSession, tables: str, out: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Write the latest readings in the station / time-range layout and read them back."""
    path = out or run_dir(spark, "weather_table_layout")
    write_layout(weather_latest_reading(spark, tables), path, overwrite=overwrite)
    return read_layout(spark, path)


def weather_precip_project(spark: SparkSession, tables: str) -> DataFrame:
    """Station, date and hourly precipitation of every valid message: the increments the
    daily table adds up."""
    return parsed_feed(spark, tables, position=()).select("wsid", "year", "month", "day", "one_hour_precip")


def weather_precip_default(spark: SparkSession, tables: str) -> DataFrame:
    """For every valid message, its six-hour precipitation token as sent and the value
    used: a missing or empty token becomes 0.0 (``defaulted``), anything else must be
    a number or the message is rejected."""
    checked = classify(message_values(read_messages(spark, tables)))
    rows = checked.select("topic", "partition_id", "msg_offset",
                          wx.token(wx.tokens("line"), 12).alias("six_hour_token"),
                          "six_hour_precip", "reason")
    valid = keep_rows(rows, F.col("reason").isNull()).drop("reason")
    defaulted = F.col("six_hour_token").isNull() | (F.col("six_hour_token") == "")
    return valid.withColumn("defaulted", defaulted)
