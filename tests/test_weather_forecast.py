"""Temperature forecasts on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import math
import random

from tessera.plans.weather_forecast import CUTOFF, course_of_day, temperature_forecast
from tessera.schemas import READING

PARSED = "topic string, partition_id int, msg_offset long, msg_ts timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in READING.fields)
END = CUTOFF.replace(tzinfo=None)


def message(offset, wsid, at, temperature, late=dt.timedelta(0), **changed):
    time = {"year": at.year, "month": at.month, "day": at.day, "hour": at.hour} | changed
    return ("t", 0, offset, at + late, wsid, *time.values(), temperature, 0.0, 1000.0, 90, 1.0, 2, "0.0", 0.0, 0.0)


def course(hour):
    return 7 * math.sin((hour - 9) * math.pi / 12)


def feed():
    """Stations of different warmth, of which most report only two or three times, some with false values."""
    rng, rows = random.Random(4), []
    for station in range(80):
        level, times = rng.uniform(-10, 30), 200 if station < 2 else rng.choice([1, 2, 3])
        hours = rng.sample(range(-400, 0), times) + rng.sample(range(48), 6)
        for h in hours:
            value = level + course(h % 24) + rng.gauss(0, 0.5)
            rows.append(message(len(rows), f"s{station}", END + dt.timedelta(hours=h), -9999.0 if len(rows) % 97 == 5 and h < 0 and times > 3 else value))
    return rows


def test_forecasts_follow_the_hour_of_the_day(spark, tmp_path):
    rows = feed()
    found = temperature_forecast(spark.createDataFrame(rows, PARSED), str(tmp_path)).collect()
    assert len(found) == 80 * 6 and all(r.hour_start >= END for r in found)
    assert sum(abs(r.forecast - r.temperature) for r in found) / len(found) < 1


def test_the_course_is_found_from_stations_that_report_twice(spark):
    rows = [(f"s{i}", hour, i + course(hour)) for i in range(48) for hour in (i % 24, (i * 5 + 7) % 24)]
    found = course_of_day(spark.createDataFrame(rows, "wsid string, at long, temperature double"))
    assert all(abs(value - course(hour)) < 0.01 for hour, value in enumerate(found))


def test_later_messages_change_no_forecast(spark, tmp_path):
    rows, hour = feed(), dt.timedelta(hours=1)
    before = {(r.wsid, r.hour_start): r.forecast
              for r in temperature_forecast(spark.createDataFrame(rows, PARSED), str(tmp_path / "a")).collect()}
    n = len(rows)
    later = [message(n + i, f"s{i}", END - 3 * hour, 45.0, 3 * hour) for i in range(20)]       # corrections of the past, too late
    later += [message(n + 100, "new", END, 10.0), message(n + 101, "s1", END + 99 * hour, 300.0),
              message(n + 102, "s1", END, math.nan), message(n + 103, "s1", END, 1.0, hour=24), message(n + 104, "s1", END, None)]
    after = {(r.wsid, r.hour_start): r.forecast for r in temperature_forecast(
        spark.createDataFrame(rows + later, PARSED).repartition(7), str(tmp_path / "b")).collect()}
    assert after.keys() - before.keys() == {("s1", END + 99 * hour)}
    assert all(after[key] == value for key, value in before.items())


def test_a_correction_replaces_what_was_measured(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    rows = [message(1, "a", END - hour, 5.0), message(2, "a", END, 6.0), message(3, "a", END, 8.0, hour)]
    found = temperature_forecast(spark.createDataFrame(rows, PARSED), str(tmp_path / "a")).collect()
    assert [tuple(r) for r in found] == [("a", END, 8.0, 5.0)]
    assert temperature_forecast(spark.createDataFrame([], PARSED), str(tmp_path / "b")).count() == 0
