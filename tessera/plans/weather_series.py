"""Complete hourly series from a feed with faults: odd readings set aside, missing hours estimated from
the stations nearby."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.weather import stations, weather_latest_reading
from tessera.plans.weather_history import calendar_hour
from tessera.schemas import DAY_KEY, HOUR_KEY
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read

EARTH_KM = 6371
#: How far neighbours are looked for, one ring after the other, before all stations of the hour are asked.
RINGS_KM = (100, 200, 400, 800, 1600)
#: Pairs of stations that a task compares at once, or those of one station if they are more.
PAIRS = 1 << 21
#: Estimated hours that a task hands back at once.
BATCH_ROWS = 1 << 16


# ---------------------------------------------------------------- missing hours

def located(station_list: DataFrame) -> DataFrame:
    """Stations with a valid position: ``id`` and the point ``x``, ``y``, ``z`` on a sphere of radius 1."""
    lat, long = F.radians("lat"), F.radians("long")
    on_earth = F.col("lat").between(-90, 90) & F.col("long").between(-180, 180)
    return station_list.where(on_earth).select(
        "id", (F.cos(lat) * F.cos(long)).alias("x"), (F.cos(lat) * F.sin(long)).alias("y"), F.sin(lat).alias("z"))


def _kilometres(a: str, b: str) -> Column:
    """The great-circle distance between two points, rounded to kilometres."""
    square = sum(F.pow(F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}"), 2) for axis in "xyz")
    return F.round(2 * EARTH_KM * F.asin(F.least(F.sqrt(square) / 2, F.lit(1.0)))).cast("int")


def stations_within(points: DataFrame, kilometres: int) -> DataFrame:
    """``id``, ``near`` and ``km`` of all pairs of different stations up to ``kilometres`` apart.

    Space is cut into cubes as wide as the distance, so that a station meets only those of its own cube and
    the 26 around it.  Points on the sphere have no edges, so the date line and the poles need no care.
    """
    width = (kilometres + 1) / EARTH_KM
    cube = [F.floor(F.col(axis) / width) for axis in "xyz"]
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    own = points.select(F.struct("*").alias("a"), *(c.alias(f"c{axis}") for c, axis in zip(cube, "xyz")))
    other = points.select(F.struct("*").alias("b"), *(c.alias(f"c{axis}") for c, axis in zip(cube, "xyz")))
    for axis in "xyz":
        other = other.withColumn("step", F.explode(around)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("step")).drop("step")
    pairs = own.join(other, ["cx", "cy", "cz"]).where(F.col("a.id") != F.col("b.id"))
    return pairs.select(F.col("a.id").alias("id"), F.col("b.id").alias("near"), _kilometres("a", "b").alias("km")) \
        .where(F.col("km") <= kilometres)


def temperature_reports(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Finite temperatures of located stations at hours that exist: the key, ``temperature`` and the
    number ``at`` of the hour."""
    finite = F.abs("temperature") < float("inf")
    known = readings.where(finite).select(*HOUR_KEY, "temperature", calendar_hour().alias("at"))
    return known.where(F.col("at").isNotNull()).join(points.select(F.col("id").alias("wsid")), "wsid", "left_semi")


def _candidates(asked: np.ndarray, known: np.ndarray, km: int | None) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of ``asked`` with pairs, by place in the slice and in ``known``, of all points up to ``km`` apart and some others.

    Cubes are as in :func:`stations_within`; the three of a column have numbers in a row.  Without ``km``, all are paired.
    """
    order = np.arange(len(known))
    low, high = np.zeros((len(asked), 1), np.int64), np.full((len(asked), 1), len(known))
    if km is not None:
        width = (km + 1) / EARTH_KM
        side = 2 * int(1 / width) + 7
        number = np.array([side * side, side, 1])
        own, cubes = ((np.floor(points / width).astype(np.int64) @ number) for points in (asked, known))
        order = np.argsort(cubes, kind="stable")
        columns = own[:, None] + np.array([x * side * side + y * side for x in (-1, 0, 1) for y in (-1, 0, 1)])
        low, high = np.searchsorted(cubes[order], columns - 1), np.searchsorted(cubes[order], columns + 1, "right")
    ends = np.cumsum((high - low).sum(axis=1))
    start = 0
    while start < len(asked):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, "right")))
        first, count = low[start:stop].ravel(), (high - low)[start:stop].ravel()
        place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        yield slice(start, stop), np.repeat(np.arange(len(count)) // low.shape[1], count), order[place]
        start = stop


def _nearest_means(asked: np.ndarray, known: np.ndarray, values: np.ndarray, k: int,
                   rings: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each point of ``asked``, the mean of ``values`` at the ``k`` nearest of ``known``, their number and the greatest distance."""
    mean, farthest = np.full(len(asked), np.nan), np.zeros(len(asked), np.int32)
    stations, left = np.zeros(len(asked), np.int32), np.arange(len(asked))
    for km in (*rings, None) if len(known) else ():
        for part, a, b in _candidates(asked[left], known, km):
            rows = left[part]
            apart = np.sqrt(((asked[rows[a]] - known[b]) ** 2).sum(axis=1))
            away = np.floor(2 * EARTH_KM * np.arcsin(np.minimum(apart / 2, 1)) + 0.5).astype(np.int32)
            if km is not None:
                a, b, away = (column[away <= km] for column in (a, b, away))
            order = np.lexsort((b, away, a))
            a, b, away = a[order], b[order], away[order]
            nearest = np.arange(len(a)) - np.searchsorted(a, a) < k
            a, b, away = a[nearest], b[nearest], away[nearest]
            count = np.bincount(a, minlength=len(rows))
            done = count == k if km is not None else count > 0
            stations[rows[done]] = count[done]
            mean[rows[done]] = np.bincount(a, values[b], len(rows))[done] / count[done]
            farthest[rows[done]] = away[np.cumsum(count)[done] - 1]
        left = left[stations[left] == 0]
    return mean, stations, farthest


def _estimate(day: pa.Table, k: int, rings: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """The missed hours of one day's stations, each with the mean of the ``k`` nearest reports, station by station."""
    day = day.sort_by("wsid").combine_chunks()
    places = np.column_stack([day[axis].to_numpy() for axis in "xyz"])
    seen = day["seen"].chunk(0)
    reports, station = seen.flatten(), np.repeat(np.arange(len(day)), seen.value_lengths().to_numpy())
    values = np.full((len(day), 24), np.nan)
    values[station, reports.field("hour").to_numpy()] = reports.field("temperature").to_numpy()
    missed = np.isnan(values)
    mean, stations, farthest = values.copy(), np.zeros(values.shape, np.int32), np.zeros(values.shape, np.int32)
    for hour in range(24):
        asked, known = missed[:, hour], ~missed[:, hour]
        mean[asked, hour], stations[asked, hour], farthest[asked, hour] = _nearest_means(
            places[asked], places[known], values[known, hour], k, rings)
    station, hour = np.nonzero(missed)
    for start in range(0, len(station), BATCH_ROWS):
        at = station[start:start + BATCH_ROWS], hour[start:start + BATCH_ROWS]
        none = stations[at] == 0
        rows = day.select(list(DAY_KEY)).take(pa.array(at[0])).append_column("hour", pa.array(at[1].astype(np.int32)))
        rows = rows.append_column("temperature", pa.array(mean[at], mask=none)).append_column(
            "stations", pa.array(stations[at])).append_column("farthest_km", pa.array(farthest[at], mask=none))
        yield from rows.combine_chunks().to_batches()


def estimated_hours(reports: DataFrame, points: DataFrame, k: int = 3, rings: tuple[int, ...] = RINGS_KM) -> DataFrame:
    """Each missed hour with the mean temperature of the ``k`` nearest stations that reported then.

    A station's reports of a day travel as one row, and Spark brings the stations of each day together.  Missed
    hours are only made there, so neither they nor pairs of stations are ever shuffled.  Neighbours are looked for
    in widening rings: those that find ``k`` within one are done, and only the others go on to the next.  What is
    left after the last has few reports nearby, and is compared with all of its hour.  Of equally near stations,
    the smaller id counts.  Hours without any other report have ``stations`` 0 and no temperature.
    """
    days = reports.groupBy(*DAY_KEY).agg(F.min(F.col("at") - F.col("hour")).alias("start"),
                                         F.collect_list(F.struct("hour", "temperature")).alias("seen"))
    placed = days.join(points.withColumnRenamed("id", "wsid"), "wsid")
    schema = reports.select(*HOUR_KEY, "temperature", F.lit(0).alias("stations"), F.lit(0).alias("farthest_km")).schema
    names = [f"{field.name} {field.dataType.simpleString()}" for field in schema]

    def estimate(day: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _estimate(pa.Table.from_batches(day), k, rings)

    found = placed.groupBy("start").applyInArrow(estimate, ", ".join(names))
    return found.withColumn("temperature", F.round("temperature", 2))


def filled_hours(reports: DataFrame, points: DataFrame, work: str, k: int = 3,
                 rings: tuple[int, ...] = RINGS_KM) -> DataFrame:
    """The :func:`estimated_hours`, written to ``work``."""
    return write_and_read(reports.sparkSession, estimated_hours(reports, points, k, rings), f"{work}/filled")


def weather_filled_hours(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The temperature of hours that stations missed, from the ``k`` nearest that reported."""
    work = run_dir(spark, "weather_filled_hours")
    points = located(stations(spark, tables))
    reports = write_and_read(spark, temperature_reports(weather_latest_reading(spark, tables), points), f"{work}/reports")
    return filled_hours(reports, points, work, k)


# ---------------------------------------------------------------- odd readings

MEASURES = ("temperature", "dewpoint", "pressure")


def odd_readings(readings: DataFrame, min_values: int = 10) -> DataFrame:
    """Readings far from what is usual for the station in that month and hour, over all years.

    ``usual`` is the median of the group's finite values and ``spread`` the median distance from it; a
    value is odd when 0.6745 times its distance exceeds 3.5 times the spread.  Groups of fewer than
    ``min_values`` are left alone.  Medians are exact: Spark counts equal values together before they are
    shuffled, so a group's size is that of its different values.
    """
    group = ["measure", "wsid", "month", "hour"]
    values = readings.select(*HOUR_KEY, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("m")).select(
        *HOUR_KEY, "m.*").where(F.abs("value") < float("inf"))
    middle = values.groupBy(*group).agg(F.median("value").alias("usual"), F.count("*").alias("values")) \
        .where(F.col("values") >= min_values).drop("values")
    near = F.abs(F.col("value") - F.col("usual"))
    key = [F.col(c) for c in group]
    away = values.join(middle, group)
    spread = away.groupBy(*key).agg(F.median(near).alias("spread"))
    return away.join(spread, group).where(0.6745 * near > 3.5 * F.col("spread")).select(
        *HOUR_KEY, "measure", "value", "usual", "spread")


def weather_odd_readings(spark: SparkSession, tables: str, min_values: int = 10) -> DataFrame:
    """Latest readings far from what is usual for their station, month and hour."""
    return odd_readings(weather_latest_reading(spark, tables), min_values)


# ---------------------------------------------------------------- both together

def weather_clean_series(spark: SparkSession, tables: str, out: str | None = None, k: int = 3) -> DataFrame:
    """A temperature for each hour of every station-day with a trustworthy one, measured or estimated.

    Odd temperatures go to the table ``quarantine`` under ``out``; their hours are estimated anew and they
    never serve as a neighbour's value.  The series is the table ``series``, which is returned.
    """
    out = out or run_dir(spark, "weather_clean_series")
    points, work = located(stations(spark, tables)), run_dir(spark, "weather_clean_series_work")
    latest = write_and_read(spark, weather_latest_reading(spark, tables), f"{work}/latest")
    odd = write_and_read(spark, odd_readings(latest), f"{out}/quarantine").where(F.col("measure") == "temperature")
    measured = temperature_reports(latest, points).join(odd.select(*HOUR_KEY), list(HOUR_KEY), "left_anti")
    measured = write_and_read(spark, measured, f"{work}/measured")
    estimated = estimated_hours(measured, points, k)
    series = measured.select(*HOUR_KEY, "temperature", F.lit("measured").alias("origin")).unionByName(
        estimated.select(*HOUR_KEY, "temperature", F.lit("estimated").alias("origin")))
    return write_and_read(spark, series, f"{out}/series")
