"""Hourly temperature forecasts learned from past readings of the feed."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.plans.weather import parsed_feed
from tessera.plans.weather_history import HOUR_MICROS, calendar_hour
from tessera.schemas import MESSAGE_ORDER
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read

CUTOFF = dt.datetime(2026, 5, 25, tzinfo=dt.timezone.utc)
#: A single reading counts as at most this many degrees away from its station's median.
FARTHEST = 30
#: Sums of decimals don't depend on the order of rows, so the same past always gives the same forecast.
EXACT = "decimal(38,12)"


def known_at(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``wsid``, ``at`` (number of the hour), ``past`` and ``temperature`` of each station-hour.

    Hours before ``cutoff`` have the latest temperature that had arrived by then, others the latest of all.
    Readings without a finite temperature or of impossible hours are left out.
    """
    end = F.lit(round(cutoff.timestamp() * 1_000_000))
    past = F.col("at") * HOUR_MICROS < end
    real = readings.withColumn("at", calendar_hour()).where(
        F.col("at").isNotNull() & (F.abs("temperature") < float("inf")))
    usable = real.where(~past | (F.unix_micros("msg_ts") < end))
    return latest_per_key(usable, ["wsid", "at"], MESSAGE_ORDER, ["temperature"]).select(
        "wsid", "at", past.alias("past"), "temperature")


def _hour() -> Column:
    return F.pmod("at", F.lit(24)).cast("int")


def course_of_day(past: DataFrame) -> list[float]:
    """How much warmer each hour of the day is than the day's mean, as all stations have it in common.

    This is the least-squares fit of a level per station plus a value per hour of the day.  Levels drop out
    of its equations, so stations that report only at some hours don't bend the result, and only sums for
    each two hours of the day are left to solve.
    """
    middle = past.groupBy("wsid").agg(F.median("temperature").alias("middle"))
    away = F.greatest(F.least(F.col("temperature") - F.col("middle"), F.lit(FARTHEST)), F.lit(-FARTHEST))
    hourly = past.join(middle, "wsid").groupBy("wsid", _hour().alias("hour")).agg(
        F.count("*").alias("n"), F.sum(away.cast("decimal(18,6)")).cast("double").alias("total"))
    # at most 24 entries for each station
    stations = hourly.groupBy("wsid").agg(F.collect_list(F.struct("hour", "n", "total")).alias("hours"),
                                          F.sum("n").alias("all"))
    pairs = stations.select("all", "hours", F.explode("hours").alias("a")).select("all", "a", F.explode("hours").alias("b"))
    share = F.col("b.n") / F.col("all")
    sums = pairs.groupBy(F.col("a.hour").alias("a"), F.col("b.hour").alias("b")).agg(
        F.sum((F.col("a.n") * share).cast(EXACT)).alias("n"), F.sum((F.col("a.total") * share).cast(EXACT)).alias("spread"),
        F.sum(F.when(F.col("a.hour") == F.col("b.hour"), F.col("a.n"))).alias("own_n"),
        F.sum(F.when(F.col("a.hour") == F.col("b.hour"), F.col("a.total").cast(EXACT))).alias("own_total"))
    matrix, right = np.zeros((24, 24)), np.zeros(24)
    for row in sorted(sums.collect()):                  # at most 24 x 24
        matrix[row.a, row.b] -= float(row.n)
        right[row.b] -= float(row.spread)
        if row.a == row.b:
            matrix[row.a, row.a] += row.own_n
            right[row.a] += float(row.own_total)
    return [float(value) for value in np.linalg.lstsq(matrix, right, rcond=1e-9)[0]]


def temperature_forecast(readings: DataFrame, work: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """``wsid``, ``hour_start``, ``temperature`` and ``forecast`` of each station-hour from ``cutoff`` on.

    A forecast is the station's level, which is the median of its past temperatures without the common course
    of the day, plus that course at the hour.  So a single past reading at any hour is enough; stations
    without any have no rows.  Messages that arrive at or after ``cutoff`` never change a forecast.
    """
    known = write_and_read(readings.sparkSession, known_at(readings, cutoff), f"{work}/known")
    past = known.where("past").drop("past")
    course = F.element_at(F.array(*[F.lit(value) for value in course_of_day(past)]), _hour() + 1)
    levels = past.groupBy("wsid").agg(F.median(F.col("temperature") - course).alias("level"))
    return known.where("not past").join(levels, "wsid").select(
        "wsid", F.timestamp_seconds(F.col("at") * 3600).alias("hour_start"), "temperature",
        (F.col("level") + course).alias("forecast"))


def weather_temperature_forecast(spark: SparkSession, tables: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Forecasts of each station's hourly temperature from ``cutoff`` on, beside what was measured."""
    return temperature_forecast(parsed_feed(spark, tables), run_dir(spark, "weather_temperature_forecast"), cutoff)
