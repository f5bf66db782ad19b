"""Paths within visits, the daily report and dry spells on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

from tessera.plans.log_paths import daily_report, visit_paths
from tessera.plans.weather import dry_spells

ROW = "ip string, agent string, request_time timestamp, log_file string, line_no long, status string, target string"


def test_paths_of_long_visits_with_reloads_and_gaps(spark, tmp_path):
    """Made-up requests: often one per slot of time, with equal times, reloads and missing targets."""
    rng, rows = random.Random(5), []
    for visitor in range(12):
        at = datetime(2024, 2, 28, 22)
        for i in range(150):
            at += timedelta(seconds=rng.choice([0, 0, 5, 40, 90, 100, 101, 300]))
            target = rng.choice(["/a", "/a?x=1", "/b#top", "/b", "/c", None])
            rows.append((f"10.0.0.{visitor % 6}", f"agent{visitor // 6}", at, f"f{rng.randrange(3)}", visitor * 1000 + i, "200", target))
    visits, paths, seen = defaultdict(list), Counter(), defaultdict(set)
    for row in sorted(rows, key=lambda r: r[:5]):
        mine = visits[row[:2]]
        if not mine or (row[2] - mine[-1][-1][2]).total_seconds() > 100:
            mine.append([])
        mine[-1].append(row)
    for visitor, mine in visits.items():
        for n, visit in enumerate(mine):
            pages = [page for page, _ in groupby(r[6].split("?")[0].split("#")[0] for r in visit if r[6] is not None)]
            for path in zip(pages, pages[1:], pages[2:]):
                paths[path] += 1
                seen[path].add((visitor, n))
    found = visit_paths(spark.createDataFrame(rows, ROW), 100, str(tmp_path / "work")).collect()
    assert {tuple(r) for r in found} == {(*path, times, len(seen[path])) for path, times in paths.items()}
    assert visit_paths(spark.createDataFrame([], ROW), 100, str(tmp_path / "none")).collect() == []


def test_report_of_days(spark, tmp_path):
    day = [datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 0, 5), datetime(2024, 1, 3, 9)]
    rows = [("a", "x", day[0], "200", "/p?1", 5), ("a", "x", day[1], "404", "/q", None), (None, "x", day[1], "500", "/p", 7),
            ("b", "x", day[2], "200", None, 2**62), ("b", "y", day[2], "200", None, 2**62)]
    frame = spark.createDataFrame(rows, "ip string, agent string, request_time timestamp, status string, target string, "
                                        "bytes long").selectExpr("*", "to_date(request_time) day")
    found = sorted(map(tuple, daily_report(frame, 1800, str(tmp_path / "work")).collect()))
    assert found == [(date(2024, 1, 1), 1, 1, 1, 1, 0, 5, "/p"), (date(2024, 1, 2), 2, 1, 0, 0, 2, 7, "/p"),
                     (date(2024, 1, 3), 2, 1, 1, 2, 0, 2**63, None)]


def test_dry_spells_cross_years_and_add_exactly(spark):
    rows = [("s", 2023, 12, d, 5, 0.2) for d in (30, 31)] + [("s", 2024, 1, 1, 5, 0.0)]
    rows += [("s", 2024, 1, 2, h, 0.1) for h in range(10)]  # exactly 1 mm, so not dry
    rows += [("s", 2024, 1, d, 5, 0.9) for d in (3, 4, 5, 7)] + [("s", 2024, 2, 30, 5, 0.0), ("s", 2024, 1, 6, 5, -1.0)]
    rows += [("wet", 2024, 1, 1, 0, 2.0)]
    frame = spark.createDataFrame(rows, "wsid string, year int, month int, day int, hour int, one_hour_precip double")
    assert [tuple(r) for r in dry_spells(frame).collect()] == [("s", 3, date(2023, 12, 30), date(2024, 1, 1))]
