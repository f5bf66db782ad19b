import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from tessera.llm.conversation_tree import beginning_tree
from tessera.llm.tree_sums import subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string, part string"


def by_hand(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    original = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in original.items():
        h = crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(original.get(c - c % 20, [])[:h] + turns[h:])
    nodes = defaultdict(set)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes[turns[:d]].add(c)
    children = defaultdict(list)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(nodes, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(nodes[node]) - 1) * words)
    ends = lambda node: ",".join(map(str, sorted(c for c in nodes[node] if rebuilt[c] == node)))
    return sorted(((min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), len(children[n]), *sums[n],
                    sha256(ends(n).encode()).hexdigest()) for n, m in nodes.items()), key=str)


def test_tree_equals_one_built_by_hand(spark):
    """Made-up turns, drawn from few texts so that conversations share beginnings; one is very long."""
    rng = random.Random(4)
    texts = ["a b", "a  b", "one two\tthree", "", None, "é  x", "a"]
    rows = [(c, t, rng.choice(["user", "user", None]), rng.choice(texts), "x", "y")
            for c in range(130) if c % 60 for t in range(rng.randint(1, 6))]
    rows += [(61, t, "user", f"turn {t % 7}", "x", "y") for t in range(40)]
    rows += [(c, t, "user", "a b", "x", "y") for c in range(1000, 1100) for t in range(5)]
    rows += [(7, None, "user", "first", None, None), (7, None, "user", "first", None, None), (9, 0, None, None, None, None)]
    found = beginning_tree(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_no_conversations(spark):
    assert beginning_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sums_of_deep_and_wide_trees(spark):
    rng = random.Random(5)
    parent = {0: None, 1000: None} | {i: i - 1 for i in range(1, 60)}
    parent |= {i: rng.choice([0, 1, i - 1, rng.randrange(i)]) for i in range(60, 200)}
    rows = [(f"n{i}", None if p is None else f"n{p}", i, 1) for i, p in parent.items()]
    expected = {i: [i, 1] for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            expected[parent[i]] = [a + b for a, b in zip(expected[parent[i]], expected[i])]
    found = subtree_sums(spark.createDataFrame(rows, "node string, parent string, weight long, size long"), ["weight", "size"])
    assert sorted(map(tuple, found.collect())) == sorted((f"n{i}", *v) for i, v in expected.items())
