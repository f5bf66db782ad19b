"""Physical plans: broadcast only the bounded catalog, top-n without a full sort,
one regex pass per log line, filters and column pruning at the scan, no Python."""

from __future__ import annotations

import pytest

from compare import data_dir
from tessera.plans import access_logs as al
from tessera.plans import battles as b
from tessera.plans import weather as w


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir("sf0.01")


def test_catalog_join_broadcasts(spark, folder):
    p = plan(al.log_catalog_join(spark, folder))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


@pytest.mark.parametrize("job", [al.log_status_class_counts, al.log_status_code_counts,
                                 al.log_line_outcome_counts, al.log_catalog_join,
                                 al.log_unlisted_status, al.log_top_ips])
def test_one_regex_search_per_line(spark, folder, job):
    p = plan(job(spark, folder))
    assert p.count("regexp_extract(line") == 1, p


@pytest.mark.parametrize("job", [al.log_parse, al.log_bytes_by_status_class,
                                 al.log_daily_status_class_counts, al.log_top_requests])
def test_fused_parse_runs_once(spark, folder, job):
    p = plan(job(spark, folder))
    assert p.count("regexp_replace(line") == 1, p


def test_top_n_is_take_ordered(spark, folder):
    assert "TakeOrderedAndProject" in plan(b.battles_top_attackers(spark, folder))
    assert "TakeOrderedAndProject" in plan(al.log_top_ips(spark, folder))


def test_scan_reads_only_needed_columns(spark, folder):
    p = plan(b.battles_by_attacker(spark, folder))
    assert "ReadSchema: struct<attacker_king:string>" in p


def test_topic_filter_reaches_scan(spark, folder):
    p = plan(w.weather_message_source(spark, folder, "wx.isd.hourly"))
    assert "PushedFilters: [In(topic" in p or "PushedFilters: [IsNotNull(topic), EqualTo(topic" in p


ALL_JOBS = [al.log_parse, al.log_status_class_counts, al.log_daily_status_class_counts,
            al.log_distinct_ips_approx, b.battles_duplicate_entries, b.battles_commander_counts,
            w.weather_parse, w.weather_latest_reading, w.weather_daily_precip,
            w.weather_corrections, w.weather_readings_with_station,
            w.weather_precip_percentiles_approx]


@pytest.mark.parametrize("job", ALL_JOBS)
def test_no_python_in_plans(spark, folder, job):
    p = plan(job(spark, folder))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_layout_prunes_partitions_and_pushes_station(spark, folder, tmp_path):
    from pyspark.sql import functions as F

    path = str(tmp_path / "layout")
    w.write_layout(w.weather_latest_reading(spark, folder), path)
    history = plan(w.weather_station_history(spark, folder, merged=path))
    assert "EqualTo(wsid,604417:93120)" in history
    month = plan(w.read_layout(spark, path).where((F.col("year") == 2026) & (F.col("month") == 3)))
    assert "(year#" in month.split("PartitionFilters:")[1].split("]")[0]
