"""Returning clients, page ranks and line shapes against exact answers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import data_dir, duck
from tessera.plans import log_visitors as v
from tessera.plans.log_archive_sql import ACCESS_LOG_ARCHIVE


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_returning_clients_are_close_to_the_exact_numbers(spark, scale):
    seen = defaultdict(set)
    rows = duck(data_dir(scale)).execute(
        f"SELECT DISTINCT ip, date_trunc('month', day) FROM ({ACCESS_LOG_ARCHIVE}) a WHERE ip IS NOT NULL AND day IS NOT NULL")
    for ip, month in rows.fetchall():
        seen[getattr(month, "date", lambda: month)()].add(ip)
    found = {(r.month, r.later_month): r for r in v.log_returning_clients(spark, data_dir(scale)).collect()}
    assert found.keys() == {(a, b) for a in seen for b in seen if a < b}
    for (a, b), r in found.items():
        allowed = max(1, 0.05 * len(seen[a] | seen[b]))
        assert abs(r.clients - len(seen[a])) <= allowed
        assert abs(r.returned - len(seen[a] & seen[b])) <= allowed
        assert abs(r.lost - len(seen[a] - seen[b])) <= allowed


def test_summaries_beyond_their_size_are_estimates(spark):
    ids = spark.range(60_000).selectExpr("cast(id as string) ip", "explode(array(date'2024-01-05', date'2024-02-07')) day") \
        .where("day < date'2024-02-01' or cast(ip as int) % 3 = 0")
    (row,) = v.returning_clients(v.monthly_clients(ids, bits=12)).collect()
    assert (row.clients, row.returned, row.lost) == (pytest.approx(60_000, abs=3000), pytest.approx(20_000, abs=3000),
                                                     pytest.approx(40_000, abs=3000))


def exact_ranks(links):
    pages = sorted({p for a, b, _ in links for p in (a, b)})
    at = {p: i for i, p in enumerate(pages)}
    move = np.zeros((len(pages), len(pages)))
    for a, b, times in links:
        move[at[b], at[a]] += times
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / len(pages))
    ranks = np.linalg.solve(np.eye(len(pages)) - 0.85 * move, np.full(len(pages), 0.15 / len(pages)))
    return dict(zip(pages, ranks))


def test_ranks_solve_their_equations(spark, tmp_path):
    """A hub, a long chain that ends nowhere, a circle, and random links."""
    rng = random.Random(4)
    links = Counter({("hub", f"p{i}"): 3 for i in range(60)}) + Counter({(f"p{i}", "hub"): 1 for i in range(0, 60, 2)})
    links += Counter({(f"c{i}", f"c{i + 1}"): 5 for i in range(15)}) + Counter({("r1", "r2"): 1, ("r2", "r1"): 9})
    links += Counter((f"p{rng.randrange(60)}", f"c{rng.randrange(15)}") for _ in range(40))
    rows = [(a, b, times) for (a, b), times in links.items()]
    frame = spark.createDataFrame(rows, "source string, page string, times long")
    found = {r.page: r for r in v.page_rank(frame, str(tmp_path / "work")).collect()}
    want = exact_ranks(rows)
    assert {p: r["rank"] for p, r in found.items()} == {p: pytest.approx(rank, rel=0.01) for p, rank in want.items()}
    assert sum(r["rank"] for r in found.values()) == pytest.approx(1)
    assert all(r.followed == sum(t for _, b, t in rows if b == p) for p, r in found.items())


def test_only_links_within_the_site_count(spark):
    site = "https://a.example"
    rows = [("/x?q=1", "200", site + "/y#z"), ("/x", "302", site), ("?q", "200", site + "/x"), ("/x", "404", site + "/y"),
            ("/x", "200", site + ".evil/y"), ("/x", "200", site + "/x?again"), (None, "200", site + "/y"), ("/x", "200", "-")]
    frame = spark.createDataFrame(rows, "target string, status string, referer string")
    assert sorted(map(tuple, v.followed_links(frame, site).collect())) == [("/", "/x", 1), ("/x", "/", 1), ("/y", "/x", 1)]


def test_no_links_and_no_clients(spark, tmp_path):
    links = spark.createDataFrame([], "source string, page string, times long")
    assert v.page_rank(links, str(tmp_path / "none")).collect() == []
    clients = spark.createDataFrame([], "ip string, day date")
    assert v.returning_clients(v.monthly_clients(clients)).collect() == []


def test_varying_pieces_leave_the_shape(spark):
    rows = [("f", "error at 10"), ("g", "error at 11"), ("f", "error at 12"), ("f", "lone"), ("f", ""), ("f", "a  b"), ("f", "a  c")]
    found = {r["shape"]: (r["lines"], r.log_files, r.example) for r in v.line_shapes(
        spark.createDataFrame(rows, "log_file string, line string")).collect()}
    assert found == {"error at <*>": (3, 2, "error at 10"), "<*>": (2, 1, ""), "<*> <*> <*>": (2, 1, "a  b")}
