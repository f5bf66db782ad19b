"""Past states, lost messages and filled hours over small made-up feeds, against plain definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.as_of import greatest_before
from tessera.plans import weather_history as h
from tessera.plans import weather_series as s
from tessera.schemas import READING, STATIONS

PARSED = "topic string, partition_id int, msg_offset long, msg_ts timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in READING.fields)
START = dt.datetime(2024, 2, 28)


def reading(wsid, at, temperature):
    return (wsid, at.year, at.month, at.day, at.hour, temperature, 0.0, 1000.0, 90, 1.0, 2, "0.0", 0.0, 0.0)


def test_greatest_value_known_before_each_moment(spark):
    rng = random.Random(1)
    facts = [(rng.choice("abc"), rng.randrange(-50, 300), rng.randrange(1000)) for _ in range(400)]
    asks = [(k, at) for k in "abcd" for at in range(-60, 320, 7)] * 2
    found = greatest_before(spark.createDataFrame(facts, "k string, at long, value int"),
                            spark.createDataFrame(asks, "k string, at long"), ["k"], block=25)
    best = lambda k, at: max((v for key, t, v in facts if key == k and t < at), default=None)
    assert sorted(map(tuple, found.collect())) == sorted((k, at, best(k, at)) for k, at in set(asks))


def test_a_correction_shows_only_after_its_arrival(spark):
    first, second = START, START + dt.timedelta(hours=1)
    sent = [(first, 10, 1.0), (first, 200, 2.0), (second, 70, 5.0), (second, 90, 6.0), (START + dt.timedelta(hours=9), 20, 9.0)]
    rows = [("t", 0, i, START + dt.timedelta(minutes=m), *reading("a", at, value)) for i, (at, m, value) in enumerate(sent)]
    rows.append(("t", 0, 9, START, *reading("a", START, 7.0)[:2], 2, 31, 0, *reading("a", START, 7.0)[5:]))    # no such day
    minutes = [0, 10, 11, 60, 71, 90, 91, 201, 541]
    asks = [("a", START + dt.timedelta(minutes=m)) for m in minutes] + [("b", START)]
    found = h.reading_as_of(spark.createDataFrame(rows, PARSED), spark.createDataFrame(asks, "wsid string, as_of timestamp"))
    by_time = {(r.wsid, (r.as_of - START).total_seconds() / 60): r.temperature for r in found.collect()}
    assert by_time == {("a", m): t for m, t in zip(minutes, [None, None, 1.0, 1.0, 5.0, 5.0, 6.0, 6.0, 9.0])} | {("b", 0): None}


def test_lost_ranges_within_and_between_blocks(spark):
    rng = random.Random(2)
    got = {(t, p): sorted(rng.sample(range(200), 90)) for t in "xy" for p in range(2)} | {("z", 0): [5]}
    rows = [(t, p, o, START + dt.timedelta(seconds=o)) for (t, p), offsets in got.items() for o in offsets]
    messages = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset long, msg_ts timestamp")
    want = sorted((t, p, a + 1, b - 1, b - a - 1, START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=b))
                  for (t, p), o in got.items() for a, b in zip(o, o[1:]) if b - a > 1)
    for block in (7, 1_000_000):
        assert sorted(map(tuple, h.lost_messages(messages, block).collect())) == want


def test_missing_hours_come_from_the_nearest_stations(spark, tmp_path):
    """Stations on both sides of the date line and near a pole; some hours have few reports or none."""
    rng = random.Random(3)
    places = {f"s{i}": (rng.uniform(-60, 80), rng.choice([-179.9, 179.9, 10.0]) + rng.uniform(-0.05, 0.05)) for i in range(12)}
    places |= {"pole1": (89.9, 0.0), "pole2": (89.9, 180.0), "twin": places["s1"], "nowhere": (None, 1.0), "off": (95.0, 0.0)}
    reports = {(i, hour): round(rng.uniform(-20, 30), 1) for i in places for hour in range(22)
               if rng.random() < (0.4 if hour < 18 else 0.05)}
    rows = [reading(i, START + dt.timedelta(hours=hour), t) for (i, hour), t in reports.items()] + [
        reading("s0", START + dt.timedelta(hours=23), float("nan")), reading("unknown", START, 1.0)]
    stations = spark.createDataFrame([(i, i, None, None, *p, None) for i, p in places.items()], STATIONS)
    points = s.located(stations)
    known = s.temperature_reports(spark.createDataFrame(rows, READING), points)
    filled = s.filled_hours(known, points, str(tmp_path / "work"), rings=(50, 3000))

    def km(a, b):
        (p, q), (r, t) = ((math.radians(x) for x in places[i]) for i in (a, b))
        half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((t - q) / 2) ** 2
        return round(2 * 6371 * math.asin(min(1, math.sqrt(half))))

    real = {i for i, (lat, _) in places.items() if lat is not None and lat <= 90}
    want = {}
    for i in real & {i for i, _ in reports}:
        for hour in set(range(24)) - {hour for j, hour in reports if j == i}:
            near = sorted((km(i, j), j) for j, at in reports if at == hour and j != i and j in real)[:3]
            mean = round(sum(reports[j, hour] for _, j in near) / len(near), 2) if near else None
            want[i, hour] = (mean, len(near), near[-1][0] if near else None)
    assert {(r.wsid, r.hour): (r.temperature, r.stations, r.farthest_km) for r in filled.collect()} == want
    plan = s.stations_within(points, 50)._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_missing_hours_are_not_shuffled(spark):
    """The reports of a station's day are one row when stations are brought together."""
    points = s.located(spark.createDataFrame([(i, i, None, None, 1.0, x, None) for i, x in (("a", 1.0), ("b", 2.0))], STATIONS))
    rows = [reading(i, START + dt.timedelta(hours=hour), 1.0 * hour) for i, hour in (("a", 0), ("a", 5), ("b", 5), ("b", 7))]
    known = s.temperature_reports(spark.createDataFrame(rows, READING), points)
    filled = s.estimated_hours(known, points)
    assert filled.count() == 44
    grouped = filled._jdf.queryExecution().optimizedPlan().toString().partition("FlatMapGroupsInArrow")[2]
    assert "collect_list" in grouped and "Generate" not in grouped and "Union" not in grouped


def test_neighbours_are_looked_for_in_bounded_slices(monkeypatch):
    rng = np.random.default_rng(4)
    asked, known = (p / np.linalg.norm(p, axis=1)[:, None] for p in (rng.normal(size=(n, 3)) for n in (60, 80)))
    monkeypatch.setattr(s, "PAIRS", 200)
    for km in (1500, None):
        found = set()
        for part, a, b in s._candidates(asked, known, km):
            assert len(a) <= 200
            found |= set(zip((a + part.start).tolist(), b.tolist()))
        apart = 2 * s.EARTH_KM * np.arcsin(np.linalg.norm(asked[:, None] - known, axis=2) / 2)
        assert found >= set(zip(*(i.tolist() for i in np.nonzero(apart <= (km or 99_999)))))


def test_spikes_are_odd_and_do_not_move_the_median(spark):
    values = [10.0 + i % 3 for i in range(20)] + [99.0, -9999.0, float("nan"), float("inf")]
    rows = [reading("a", dt.datetime(2000 + i, 5, 1, 6), v) for i, v in enumerate(values)]
    rows += [reading("b", dt.datetime(2000 + i, 5, 1, 6), float(i ** 4)) for i in range(9)]    # too few to judge
    found = s.odd_readings(spark.createDataFrame(rows, READING)).where(F.col("measure") == "temperature").collect()
    assert sorted((r.value, r.usual, r.spread) for r in found) == [(-9999.0, 11.0, 1.0), (99.0, 11.0, 1.0)]
