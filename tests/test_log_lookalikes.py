"""Groups of alike clients, and connected components, against comparisons of all pairs."""

from __future__ import annotations

import random
from itertools import combinations
from tessera.operators.components import connected_components


def components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {x: find(x) for x in root}


def alike_pairs(sets, least=0.8):
    return [(a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= least]


def check(sets, rows, least=0.8):
    """Groups hang together by alike pairs, and hold nine in ten of all alike pairs."""
    group = {r.ip: r.group_ip for r in rows}
    pairs = alike_pairs(sets, least)
    inside = [p for p in pairs if p[0] in group and group[p[0]] == group.get(p[1])]
    assert len(inside) >= 0.9 * len(pairs)
    assert group == components(inside)
    assert all(r.group_size == sum(g == r.group_ip for g in group.values()) and r.pages == len(sets[r.ip]) for r in rows)
    return group


def test_components_of_a_star_a_chain_and_random_links(spark, tmp_path):
    rng = random.Random(7)
    links = [("hub", f"s{i}") for i in range(2000)] + [(f"c{i:02}", f"c{i + 1:02}") for i in range(60)]
    links += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(140)]
    frame = spark.createDataFrame(links + [("x", "x"), (None, "hub"), ("hub", "s1")], "a string, b string")
    found = {r.node: r.root for r in connected_components(frame, str(tmp_path / "work")).collect()}
    assert found == {n: root for n, root in components(links).items() if n != root}
    assert connected_components(frame.limit(0), str(tmp_path / "none")).collect() == []
