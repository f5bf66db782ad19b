"""Visits given out while lines arrive, over made-up lines."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tessera.schemas import ACCESS_LINES
from tessera.streaming import sessions

START = dt.datetime(2024, 3, 1)


def line(number, minute, client, target="/a", status=200):
    at = (START + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return ("f", number, f'10.0.0.{client} - - [{at}] "GET {target} HTTP/1.1" {status} 5 "-" "made-up"')


@pytest.fixture
def run(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def step(rows):
        spark.createDataFrame(rows, ACCESS_LINES).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(ACCESS_LINES).parquet(landing)
        sessions.start_sessions(stream, out, out + "/_checkpoint", available_now=True, max_delay=3600).awaitTermination()
        return sessions.ended_visits(spark, out).collect()

    return step, out


def test_late_lines_are_set_aside_and_open_visits_are_forgotten(spark, run):
    step, out = run
    assert step([line(0, 0, 1), line(1, 20, 1)]) == []
    assert len(step([line(2, 50, 1), line(3, 200, 2)])) == 1        # over: nothing before minute 140 is accepted
    step([line(4, 60, 1), line(5, 139, 3), line(6, 141, 3)])
    assert sorted(r.line_no for r in sessions.late_requests(spark, out).collect()) == [4, 5]
    assert [(r.ip, r.requests) for r in sorted(sessions.open_visits(spark, out).collect())] == [("10.0.0.2", 1), ("10.0.0.3", 1)]
