"""Weather jobs on hand-built messages: token rules, latest-per-key, exact daily sums."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir, write_tables
from tessera.operators.merge import upsert
from tessera.plans import weather as w
from tessera.schemas import MESSAGES

# A made-up feed message; the tests below vary or corrupt it on purpose.
BASE = "st:1,2024,1,2,3,5.0,-3.9,1020.4,270,4.6,2,0.6,1.5"
T0 = dt.datetime(2024, 1, 2, 5, 0, 0)


def feed(spark, tmp_path, values, topic="wx.isd.hourly"):
    """Messages at increasing offsets and times; ``values`` are text or None."""
    rows = [(topic, 0, i, T0 + dt.timedelta(minutes=i), None,
             None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return write_tables(spark, tmp_path, weather_messages=(rows, MESSAGES))


def parsed(spark, folder):
    return w.weather_parse(spark, folder).collect()


def reasons(spark, folder):
    return [r["reason"] for r in w.reject_messages(
        w.weather_message_values(spark, folder)).orderBy("msg_offset").collect()]


def test_base_message(spark, tmp_path):
    r = parsed(spark, feed(spark, tmp_path, [BASE]))[0]
    assert (r["wsid"], r["year"], r["hour"], r["sky_condition_text"], r["one_hour_precip"],
            r["six_hour_precip"]) == ("st:1", 2024, 3, "0.6", 0.6, 1.5)


@pytest.mark.parametrize("value,six", [
    (BASE.rsplit(",", 1)[0] + ",", 0.0),
    (BASE.rsplit(",", 1)[0], 0.0),
    (BASE + ",extra", 1.5),
    (BASE.replace(",3,", ", 3,"), 1.5),
    (BASE.replace(",2024,1,2,", ",2024,2,30,"), 1.5),
])
def test_accepted_variations(spark, tmp_path, value, six):
    rows = parsed(spark, feed(spark, tmp_path, [value]))
    assert len(rows) == 1 and rows[0]["six_hour_precip"] == six


@pytest.mark.parametrize("value,reason", [
    (BASE.replace(",2,0.6,", ",2,CLEAR,0.6,"), "bad_number"),
    (BASE.replace(",3,5.0,", ",3.0,5.0,"), "bad_number"),
    (BASE.replace(",5.0,", ",n/a,"), "bad_number"),
    (BASE.replace(",5.0,", ",+-3.0,"), "bad_number"),
    (BASE.replace(",0.6,", ",NaN,"), "bad_number"),
    (BASE.replace(",0.6,", ",1e30,"), "bad_number"),
    (BASE.replace(",0.6,", ",Infinity,"), "bad_number"),
    (BASE.replace(",2024,", ",99999999999,"), "bad_number"),
    (",".join(BASE.split(",")[:11]), "too_few_fields"),
    ("", "too_few_fields"),
    (None, "too_few_fields"),
])
def test_rejected_variations(spark, tmp_path, value, reason):
    folder = feed(spark, tmp_path, [value])
    assert parsed(spark, folder) == []
    assert reasons(spark, folder) == [reason]


def test_nan_and_infinity_allowed_outside_precipitation(spark, tmp_path):
    value = BASE.replace(",5.0,", ",NaN,").replace(",1.5", ",-Infinity")
    r = parsed(spark, feed(spark, tmp_path, [value]))[0]
    assert math.isnan(r["temperature"]) and r["six_hour_precip"] == -math.inf


def test_latest_wins_by_feed_position_and_daily_sums(spark, tmp_path):
    first = BASE.replace(",0.6,1.5", ",2.0,1.5")
    correction = BASE.replace(",0.6,1.5", ",0.4,1.5")
    other_hour = BASE.replace(",2024,1,2,3,", ",2024,1,2,4,")
    folder = feed(spark, tmp_path, [first, first, correction, other_hour])
    latest = w.weather_latest_reading(spark, folder).collect()
    by_hour = {r["hour"]: r["one_hour_precip"] for r in latest}
    assert by_hour == {3: 0.4, 4: 0.6}
    daily = w.weather_daily_precip(spark, folder).collect()[0]["precipitation"]
    assert daily == pytest.approx(2.0 + 2.0 + 0.4 + 0.6, rel=1e-12)
    after = w.weather_daily_precip_after_upsert(spark, folder).collect()[0]["precipitation"]
    assert after == pytest.approx(1.0, rel=1e-12)


def test_counter_truncates_each_increment(spark, tmp_path):
    values = [BASE, BASE.replace(",2024,1,2,3,", ",2024,1,2,4,"),
              BASE.replace(",0.6,", ",-9999.0,")]
    folder = feed(spark, tmp_path, values)
    assert w.weather_daily_precip_counter(spark, folder).collect()[0]["precipitation"] == -9999


def test_latest_is_idempotent(spark, data_root):
    folder = data_dir("odd")
    latest = w.weather_latest_reading(spark, folder)
    again = w.latest_readings(latest.withColumn("msg_ts", F.current_timestamp())
                              .withColumn("topic", F.lit("t"))
                              .withColumn("partition_id", F.lit(0))
                              .withColumn("msg_offset", F.lit(0)))
    assert latest.exceptAll(again).count() == 0 and again.exceptAll(latest).count() == 0


def test_parse_plus_rejects_is_every_message(spark, data_root):
    folder = data_dir("odd")
    values = w.weather_message_values(spark, folder)
    assert w.parse_messages(values).count() + w.reject_messages(values).count() == values.count()


def test_topics_trimmed_and_deduplicated(spark, tmp_path):
    folder = feed(spark, tmp_path, [BASE, BASE])
    assert w.weather_message_source(spark, folder, " wx.isd.hourly ,,wx.isd.hourly").count() == 2
    assert w.weather_message_source(spark, folder, "WX.ISD.HOURLY").count() == 0


def test_table_layout_refuses_to_overwrite(spark, tmp_path):
    folder = feed(spark, tmp_path, [BASE])
    out = str(tmp_path / "layout")
    assert w.weather_table_layout(spark, folder, out=out).count() == 1
    with pytest.raises(Exception):
        w.weather_table_layout(spark, folder, out=out)
    assert w.weather_table_layout(spark, folder, out=out, overwrite=True).count() == 1


def test_upsert_merge_twice_is_the_same(spark, data_root, tmp_path):
    folder = data_dir("odd")
    first = w.weather_upsert_merge(spark, folder, out=str(tmp_path / "m1"))
    assert first.count() == first.select(*w.HOUR_KEY).distinct().count()
    second = upsert(first, w.weather_latest_reading(spark, folder), w.HOUR_KEY)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_percentiles_are_values_within_one_percent_rank(spark, data_root):
    folder = data_dir("sf0.01")
    approx = {r["wsid"]: r for r in w.weather_precip_percentiles_approx(spark, folder).collect()}
    values = (w.weather_latest_reading(spark, folder).groupBy("wsid")
              .agg(F.sort_array(F.collect_list("one_hour_precip")).alias("v")).collect())
    for row in values:
        v, got = row["v"], approx[row["wsid"]]
        n = len(v)
        assert got["readings"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            exact_rank = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == got[name]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


def test_distinct_station_hours_within_five_percent(spark, data_root):
    folder = data_dir("sf0.01")
    approx = {(r[0], r[1]): r[2]
              for r in w.weather_distinct_station_hours_approx(spark, folder).collect()}
    exact = {(r[0], r[1]): r[2] for r in w.weather_parse(spark, folder).groupBy("year", "month")
             .agg(F.countDistinct("wsid", "day", "hour")).collect()}
    assert approx.keys() == exact.keys()
    for k, want in exact.items():
        assert abs(approx[k] - want) <= 0.05 * want


def test_layout_files_hold_stations_newest_first(spark, data_root, tmp_path):
    import glob

    import pyarrow.parquet as pq

    out = str(tmp_path / "layout")
    w.weather_table_layout(spark, data_dir("sf0.01"), out=out)
    files = glob.glob(out + "/year=*/month=*/*.parquet")
    assert files
    for f in files:
        t = pq.read_table(f, columns=["wsid", "day", "hour"]).to_pylist()
        keys = [(r["wsid"], -r["day"], -r["hour"]) for r in t]
        assert keys == sorted(keys)


def test_strict_parse_fails_on_a_bad_message(spark, tmp_path):
    folder = feed(spark, tmp_path, [BASE, BASE.replace(",5.0,", ",n/a,")])
    values = w.weather_message_values(spark, folder)
    assert w.parse_messages(values).count() == 1
    with pytest.raises(Exception, match="unparsable feed message"):
        w.parse_messages(values, strict=True).collect()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = data_dir("odd")
    values = w.weather_message_values(spark, folder)
    results = []
    for parts in (1, 13):
        readings = w.parse_messages(values.repartition(parts))
        results.append((sorted(map(tuple, w.daily_precip(readings).collect())),
                        sorted(map(tuple, w.latest_readings(readings).collect()), key=repr)))
    assert results[0][0] == results[1][0]
    assert repr(results[0][1]) == repr(results[1][1])


def test_daily_mean_temperature_is_exact(spark, tmp_path):
    hours = [BASE.replace(",2024,1,2,3,5.0,", f",2024,1,2,{h},{t},")
             for h, t in ((1, "-4.5"), (2, "3.7"), (3, "0.8"))]
    nan_day = [BASE.replace(",2024,1,2,3,5.0,", ",2024,1,3,1,NaN,"),
               BASE.replace(",2024,1,2,3,5.0,", ",2024,1,3,2,1.0,")]
    rows = {r["day"]: r for r in
            w.weather_daily_temperature_stats(spark, feed(spark, tmp_path, hours + nan_day))
            .collect()}
    assert rows[2]["mean_temperature"] == 0.0 and rows[2]["readings"] == 3
    assert (rows[2]["min_temperature"], rows[2]["max_temperature"]) == (-4.5, 3.7)
    assert math.isnan(rows[3]["mean_temperature"]) and math.isnan(rows[3]["max_temperature"])
    assert rows[3]["min_temperature"] == 1.0


def test_amounts_beyond_twelve_decimals_are_summed(spark, tmp_path):
    tiny = feed(spark, tmp_path, [BASE.replace(",0.6,", ",4e-13,"), BASE.replace(",0.6,", ",4e-13,")])
    assert w.weather_daily_precip(spark, tiny).first()["precipitation"] == pytest.approx(8e-13)
    assert w.weather_top_wet_stations(spark, tiny).first()["precipitation"] == pytest.approx(4e-13)


def test_mean_of_huge_and_tiny_temperatures(spark, tmp_path):
    folder = feed(spark, tmp_path, [BASE.replace(",5.0,", ",3e20,"),
                                    BASE.replace(",2024,1,2,3,5.0,", ",2024,1,2,4,1e20,"),
                                    BASE.replace(",2024,1,2,3,5.0,", ",2024,1,3,4,4e-13,")])
    means = {r["day"]: r["mean_temperature"] for r in w.weather_daily_temperature_stats(spark, folder).collect()}
    assert means == {2: pytest.approx(2e20), 3: pytest.approx(4e-13)}


def test_lateness_in_any_year(spark, tmp_path):
    dates = ["2024,1,1,3", "2024,1,1,5", "2023,12,31,5", "300000,1,1,0", "999999999,1,1,0", "2023,2,29,0",
             "1600,2,29,12", "2023,1,1,24", "-300000,1,2,5"]
    folder = feed(spark, tmp_path, [BASE.replace("2024,1,2,3", date) for date in dates])
    found = {r["msg_offset"]: r["lateness_hours"] for r in w.weather_late_readings(spark, folder).collect()}
    leap = (T0 - dt.datetime(1600, 2, 29, 12)).total_seconds() / 3600
    # -300000 lies 755 whole calendar cycles and 24 years before 2024, 2000 and 2024 being leap years alike
    far = (755 * 146097 + (dt.date(2024, 1, 2) - dt.date(2000, 1, 2)).days) * 24
    assert found == {0: pytest.approx(26), 1: pytest.approx(24 + 1 / 60), 2: pytest.approx(48 + 2 / 60),
                     6: pytest.approx(leap + 0.1), 8: pytest.approx(far + 8 / 60)}


def test_station_history_reads_one_station_and_writes_nothing(spark, data_root):
    history = w.weather_station_history(spark, data_dir("sf0.001"))
    plan = history._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "one_hour_precip" in line]
    assert scans and all("EqualTo(wsid," in line for line in scans)
