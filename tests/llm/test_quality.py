import random

from tessera.llm import quality


def brute(text):
    text = text or ""
    blank = " \t\n\r\x0b\x0c"
    words, word = [], ""
    for c in text + " ":
        if c in blank:
            words += [word] if word else []
            word = ""
        else:
            word += c
    seen, dup = set(), 0
    for line in text.split("\n"):
        if line.strip(blank):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(hit), failed)


def made_up(rng):
    """Invented prose, and rows of it spoilt by symbols."""
    rows, labels = [], []
    for i in range(500):
        words = ["".join(rng.choice("aeiouéstrn") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(52, 150))]
        good = int(rng.random() > 0.1)
        rows.append((i, " ".join(w if good else w + rng.choice("#$|&") for w in words).replace("a ", "a\n"), "x"))
        labels.append((i, good))
    return rows, labels


def test_counts_equal_brute_force_and_symbols_are_rejected(spark):
    rng = random.Random(4)
    rows, labels = made_up(rng)
    few = ["a", "b", "é\x1cx", "c\n", "\n\n", "\t#"]
    odd = [None, "", "  \n", "a b c a b c", "x " * 3000] + [" ".join(rng.choice(few) for _ in range(n)) for n in (3, 9, 70, 90)]
    rows += [(1000 + i, t, "x") for i, t in enumerate(odd)] + [(None, odd[6], "x"), rows[3]]
    labels += [(3, None), (None, 1), (4, labels[4][1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    truth = spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality.quality_report(documents, truth).collect()
    assert sorted((str(r[0]), *r[1:7]) for r in found) == sorted((str(d), *brute(t)) for d, t, _ in rows)
    good = dict(labels[:500])
    verdicts = [(good[r.doc_id], r.kept) for r in found if r.doc_id in good]
    assert not any(r.kept and r.base_failed for r in found)
    assert sum(kept for label, kept in verdicts if not label) <= 2
    assert sum(not kept for label, kept in verdicts if label) <= 5


def test_a_verdict_does_not_depend_on_other_documents(spark, monkeypatch):
    rng = random.Random(6)
    rows, labels = made_up(rng)
    good = [row for row, (_, label) in zip(rows, labels) if label]
    spoilt = (1000, " ".join(word + "#" for word in good[0][1].split()), "x")
    extreme = (1001, " ".join("#" * 20_000 + str(i) for i in range(60)), "x")
    truth = spark.createDataFrame([(d, 1) for d, _, _ in good], "doc_id long, quality int")
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 200)
    scores = []
    for others in ([], [extreme]):
        documents = spark.createDataFrame([*good, spoilt, *others], "doc_id long, text string, kept string")
        found = {r.doc_id: r for r in quality.quality_report(documents, truth).collect()}
        assert not found[1000].kept and not any(found[d].kept for d, _, _ in others)
        scores.append(found[1000].score)
    assert scores[0] == scores[1]


def test_all_good_labels_decide_the_threshold(spark, monkeypatch):
    rows, labels = made_up(random.Random(7))
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 40)
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = quality.quality_report(documents, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert sum(not r.kept for r in found if labels[r.doc_id][1]) <= 1


def test_without_labels_only_the_hard_limits_reject(spark):
    rows, labels = made_up(random.Random(5))
    documents = spark.createDataFrame(rows[:20], "doc_id long, text string, kept string")
    none = spark.createDataFrame(labels, "doc_id long, quality int").limit(0)
    assert all(r.kept for r in quality.quality_report(documents, none).collect())
    assert quality.quality_report(documents.limit(0), none).count() == 0


def test_many_distinct_words_are_counted_exactly():
    words = [b"%d" % i for i in range(2_100_000)]
    assert quality.repeated_words(words + words[5:9]) == 8
