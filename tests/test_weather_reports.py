"""Reports over a small made-up feed: a retry, a correction, an unknown station, a bad message."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import write_tables
from tessera.plans import weather as w
from tessera.schemas import DAILY_COUNTER, MESSAGES, READING, STATIONS

START = dt.datetime(2024, 1, 2, 5)


def minute(i):
    return START + dt.timedelta(minutes=i)


def message(wsid, day, hour, temperature, precip):
    return f"{wsid},2024,1,{day},{hour},{temperature},0.0,1000.0,90,1.0,2,{precip},0.0"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = [message("a", 1, 0, 1.0, 2.0), message("a", 1, 0, 1.0, 2.0), message("a", 1, 0, 1.0, 3.0),
             message("a", 1, 23, 4.0, 0.5), message("b", 2, 3, -1.0, 1.0), "bad"]
    messages = [("wx.isd.hourly", 0, i, minute(i), None, line.encode()) for i, line in enumerate(lines)]
    return write_tables(spark, tmp_path_factory.mktemp("reports"), weather_messages=(messages, MESSAGES),
                        weather_stations=([("a", "Alpha", "NL", None, 1.0, 2.0, 3.0)], STATIONS))


@pytest.mark.parametrize("job,want", [
    (w.weather_late_readings, [("wx.isd.hourly", 0, i, "a", 2024, 1, 1, 0, minute(i), pytest.approx(29 + i / 60))
                               for i in range(3)]),
    (w.weather_corrections, [("a", 2024, 1, 1, 0, 3, 2)]),
    (w.weather_duplicate_messages, [(message("a", 1, 0, 1.0, 2.0), 2, minute(0), minute(1))]),
    (w.weather_unknown_stations, [("b", 1, minute(4), minute(4))]),
    (w.weather_monthly_precip_by_country, [(None, 2024, 1, 1.0, 1), ("NL", 2024, 1, 3.5, 1)]),
    (w.weather_top_wet_stations, [(1, "a", 3.5), (2, "b", 1.0)]),
    (w.weather_station_day_gaps, [("a", 2024, 1, 1, 2, 22), ("b", 2024, 1, 2, 1, 23)]),
    (w.weather_station_monthly_summary, [("a", 2024, 1, 2, 3.5, 1.0, 4.0), ("b", 2024, 1, 1, 1.0, -1.0, -1.0)]),
    (w.weather_station_monthly_gaps, [("a", 2024, 1, 744, 2, 742), ("b", 2024, 1, 744, 1, 743)]),
], ids=lambda v: getattr(v, "__name__", ""))
def test_report(spark, folder, job, want):
    assert sorted(map(tuple, job(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_stations_of_readings(spark, folder):
    rows = w.weather_readings_with_station(spark, folder).select("wsid", "hour", "one_hour_precip", "name").collect()
    assert set(map(tuple, rows)) == {("a", 0, 3.0, "Alpha"), ("a", 23, 0.5, "Alpha"), ("b", 3, 1.0, None)}


def readings(spark, rows):
    """Readings from (wsid, year, month, day, hour, one_hour_precip)."""
    columns = "wsid string, year int, month int, day int, hour int, one_hour_precip double"
    df = spark.createDataFrame(rows, columns)
    return df.select([F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in READING.fields])


def test_heaviest_rain_covers_exactly_24_hours(spark):
    rows = readings(spark, [("a", 2023, 12, 31, 23, 5.0), ("a", 2024, 1, 1, 22, 4.0), ("a", 2024, 1, 1, 23, 4.5),
                            ("a", 2024, 1, 2, 0, -9999.0), ("a", 2024, 2, 30, 0, 99.0), ("a", 2024, 1, 1, 24, 99.0),
                            ("b", 2024, 2, 30, 0, 1.0), ("c", 1, 1, 1, 0, 0.0)])
    got = w.heaviest_rain(rows).select("wsid", "max_precip", F.col("window_end").cast("string")).collect()
    assert sorted(map(tuple, got)) == [("a", 9.0, "2024-01-01 22:00:00"), ("c", 0.0, "0001-01-01 00:00:00")]


def test_heaviest_rain_does_not_depend_on_blocks(spark):
    rng = random.Random(3)
    hours = rng.sample(range(24 * 28), 300)
    rows = readings(spark, [("a", 2024, 2, 1 + h // 24, h % 24, rng.randrange(100) / 10) for h in hours])
    assert w.heaviest_rain(rows, block_hours=7).collect() == w.heaviest_rain(rows).collect()


def test_reconcile_lists_days_that_differ_or_miss(spark):
    raw = readings(spark, [("a", 2024, 1, 1, 0, 1.9), ("a", 2024, 1, 1, 1, None), ("a", 2024, 1, 2, 0, float("nan")),
                           ("a", 2024, 1, 3, 0, 2.0), ("a", 2024, 1, 3, 1, 1e14)])
    daily = spark.createDataFrame([("a", 2024, 1, 1, 1), ("a", 2024, 1, 3, 3), ("a", 2024, 1, 4, 0)], DAILY_COUNTER)
    assert sorted(map(tuple, w.reconcile(raw, daily).collect())) == [
        ("a", 2024, 1, 2, 0, None), ("a", 2024, 1, 3, 2, 3), ("a", 2024, 1, 4, None, 0)]
