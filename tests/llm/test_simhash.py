import random

import numpy as np
import xxhash

from tessera.llm import simhash
from tessera.operators.components import connected_components


def brute_fingerprint(text):
    words = ("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")).encode().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(rows, prints, radius=4):
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= radius:
                parent[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return [least.get(top(i)) for i in range(len(rows))]


def made_up_rows():
    """Invented texts: copies, near copies, chains, very short, empty, null and one long text."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 150]))]
        for _ in range(rng.choice([1, 2, 6])):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
    texts += [None, "", " \n\t", "One Two", "one  two", "É a b c d", "x " * 30000, "\x1c", texts[0], texts[0]]
    rows = [(i * 3 + 1, text) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "nobody's own words are here today"), (None, texts[0])]


def test_fingerprints_and_components_equal_brute_force(spark):
    rows = made_up_rows()
    prints = [brute_fingerprint(text) for _, text in rows]
    expected = sorted((doc_id is None, doc_id or 0, f"{fp:016x}", component or -1) for (doc_id, _), fp, component
                      in zip(rows, prints, brute_components(rows, prints)))
    documents = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, fp string")
    found = simhash.near_duplicate_report(documents).collect()
    assert sorted((r[0] is None, r[0] or 0, r[1], r[2] or -1) for r in found) == expected


def test_one_row_of_each_component_stays(spark):
    rows = made_up_rows()
    prints = [brute_fingerprint(text) for _, text in rows]
    components = brute_components(rows, prints)
    documents = spark.createDataFrame([(d, t, "kept") for d, t in rows],
                                      "doc_id long, text string, fingerprint_key string")
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    found = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert found == sorted(-1 if c is None else c for c in set(components))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_report(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    rng = np.random.default_rng(3)
    sample = rng.integers(0, 2**63, 200, dtype=np.uint64)
    for total in (100, 10**6, 10**10):
        masks = simhash.plan_masks(sample, total, 4)
        for _ in range(300):
            differ = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(not mask & differ for mask in masks)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch, tmp_path):
    rng = random.Random(5)
    prints = {0}
    while len(prints) < 300:  # a chain-like cloud: each is near some other one
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(62)))
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    monkeypatch.setattr(simhash, "BLOCK", 40)
    roots = connected_components(simhash.near_links(frame, 4), str(tmp_path / "work")).collect()
    assert {r.root for r in roots} == {min(prints)}
    assert len(roots) == len(prints) - 1
