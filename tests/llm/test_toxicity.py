import random
import zlib

import numpy as np
import pytest

from tessera.llm import toxicity


@pytest.fixture(scope="module")
def tables(spark):
    """Invented texts; the made-up stem "grumf" marks toxic ones in ever other forms."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 60))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words[rng.randrange(len(words))] = "Grumf" + rng.choice("aeiou") + rng.choice("xyz")
        rows.append((i, " ".join(words), toxic))
        labels.append((i, toxic))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "tran " * 50_000, 0), (None, "grumf", 1), rows[0]]
    labels += [(0, None), (1, labels[1][1]), (None, 1), (5000, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score int"),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_documents_are_told_apart(spark, tables):
    documents, labels = tables
    machine = toxicity.train_toxicity(documents, labels)
    truth = {(r.doc_id, r.score) for r in documents.collect()}
    found = toxicity.score_toxicity(documents, machine).collect()
    assert len(found) == documents.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    right = sum((r.doc_id, r.predicted) in truth for r in unseen)
    assert len(unseen) > 80 and right / len(unseen) > 0.95
    kept = toxicity.drop_toxic(documents, machine)
    assert kept.columns == documents.columns
    assert kept.count() == sum(not r.predicted for r in found)


def test_without_labels_nothing_is_toxic(spark, tables):
    documents, labels = tables
    machine = toxicity.train_toxicity(documents, labels.limit(0))
    assert toxicity.drop_toxic(documents, machine).count() == documents.count()
    assert toxicity.score_toxicity(documents.limit(0), machine).count() == 0


def test_a_pair_of_terms_can_count_more_than_both():
    rng = np.random.default_rng(1)
    a, b = rng.random(3000) < 0.3, rng.random(3000) < 0.3
    documents = [np.array([7] * int(x) + [9] * int(y)) for x, y in zip(a, b)]
    machine = toxicity.FactorizationMachine.train(documents, (a & b).astype(float), np.array([7, 9]))
    assert machine.factors[0] @ machine.factors[1] > 0


@pytest.mark.parametrize("rule", ["both", "one alone"])
def test_pairs_of_harmless_words_are_learned(spark, rule):
    """Made-up texts: only two words together, or only one without the other, make a text toxic."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        words = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 6))) for _ in range(25)]
        words += ["velmo"] * first + ["karpi"] * second
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(first and second if rule == "both" else first != second)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    truth = {i: toxic for i, _, toxic in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame, machine).collect() if r.doc_id in truth}
    assert np.mean([found[i] == toxic for i, toxic in truth.items()]) >= 0.95
