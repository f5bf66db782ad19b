import numpy as np
import pytest

from tessera.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, cell string, query string, ids string"
QUERY = "vec_id % 20 = 0"


def by_hand(rows, count=20):
    """Every query compared with every row."""
    kept = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, query in kept:
        if i % 20 == 0:
            near = sorted((-float((query * v).sum()), j) for j, v in kept if j != i)[:count]
            out[i] = [(j, -score) for score, j in near]
    return out


def collected(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def vectors(count, seed, lengths=False):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((15, 24))
    points = centres[rng.integers(0, 15, count)] + 0.7 * rng.standard_normal((count, 24))
    if not lengths:
        points /= np.linalg.norm(points, axis=1)[:, None]
    return [(i, [float(x) for x in v]) for i, v in enumerate(points)]


@pytest.mark.parametrize("lengths", [False, True])
def test_most_true_neighbours_are_found(spark, monkeypatch, lengths):
    monkeypatch.setattr(nearest, "CELL_ROWS", 500)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 40)
    rows = vectors(3000, 3, lengths)
    found = collected(nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), QUERY))
    truth = by_hand(rows)
    assert found.keys() == truth.keys() and all(len(f) == 20 for f in found.values())
    met = [len({j for j, _ in found[q]} & {j for j, _ in truth[q]}) / 20 for q in truth]
    assert np.mean(met) >= 0.95
    by_id = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    assert all(score == pytest.approx(by_id[q] @ by_id[j], abs=1e-12) for q in found for j, score in found[q])


def test_copies_ties_and_odd_rows(spark):
    """With rows in one leaf, every one is compared, so the answer is exact."""
    grid = [(i, [float(i % 3), float(i % 5 - 2), 1.0]) for i in range(60)]
    copies = [(i, [2.0, 2.0, 1.0]) for i in range(100, 190)]
    odd = [(200, None), (220, [None, 1.0, 1.0]), (240, [float("nan"), 1.0, 1.0]), (260, [0.0, 0.0, 0.0]),
           (280, [float("inf"), 0.0, 0.0])]
    rows = [(*r, "a", "b", "c") for r in grid + copies + odd]
    found = collected(nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7), QUERY))
    truth = by_hand(rows)
    assert {q: [j for j, _ in f] for q, f in found.items()} == {q: [j for j, _ in f] for q, f in truth.items()}
    assert all(a == pytest.approx(b) for q in truth for (_, a), (_, b) in zip(found[q], truth[q]))


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert {q: [j for j, _ in f] for q, f in collected(nearest.nearest_vectors(few, QUERY)).items()} == {
        0: [20, 3], 20: [0, 3]}
    assert nearest.nearest_vectors(few.limit(0), QUERY).collect() == []
    assert nearest.nearest_vectors(few.where("vec_id = 0"), QUERY).collect() == []
