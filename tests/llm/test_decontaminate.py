import gc
import hashlib
import random
import re
import tracemalloc
import weakref

from tessera.llm import decontaminate
from tessera.llm.decontaminate import BenchmarkWindows


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    words, hit, found, longest = words_of(text), set(), set(), 0
    for item_id, item in items:
        other = words_of(item)
        n = min(10, len(other))
        for j in range(len(other) - n + 1 if other else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == other[j:j + n]:
                    hit.update(range(i, i + n))
                    found.add(item_id)
                    m = n
                    while i + m < len(words) and j + m < len(other) and words[i + m] == other[j + m]:
                        m += 1
                    longest = max(longest, m)
    ids = ",".join(sorted(str(i) for i in found if i is not None))
    return (len(words), len(hit), len(found - {None}), hashlib.sha256(ids.encode()).hexdigest(), bool(hit), longest)


def made_up_tables():
    """Invented texts of few different words, some quoting the items whole, in part or twice."""
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choice("ab cd Ef gh é1 2x".split()) for _ in range(n))
    items = [(i, some(rng.choice([4, 9, 10, 11, 25, 40]))) for i in range(12)]
    items += [(20, "Only here"), (21, items[0][1]), (22, None), (23, "  ?!"), (22, items[1][1]), (None, some(12)), items[2]]
    texts = [some(rng.choice([1, 30, 200])) for _ in range(20)]
    for _, item in items:
        cut = (item or "").split()
        texts += [f"{some(5)}, {item} -- {some(3)} {item}", " ".join(cut[1:]), " ".join(cut[:12])]
    texts += [None, "", "...", "only HERE", "word " * 5000]
    return [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, items[3][1])], items


def test_matches_equal_brute_force_in_one_block_and_in_several(spark, monkeypatch):
    rows, items = made_up_tables()
    documents = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((str(d), *brute(t, items)) for d, t in rows)
    for size in (decontaminate.BLOCK_BYTES, 400):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = decontaminate.contamination_report(documents, benchmark).collect()
        assert sorted((str(r[0]), *r[1:7]) for r in found) == expected
        kept = decontaminate.remove_contaminated(documents, benchmark)
        assert kept.columns == documents.columns
        assert sorted(str(r[0]) for r in kept.collect()) == sorted(r[0] for r in expected if not r[5])


def test_one_block_is_held_at_a_time(spark, monkeypatch):
    held, most = weakref.WeakSet(), []
    build = decontaminate.BenchmarkWindows.__init__

    def counted(self, *args):
        gc.collect()
        held.add(self)
        most.append(len(held))
        build(self, *args)

    monkeypatch.setattr(decontaminate.BenchmarkWindows, "__init__", counted)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 10)
    documents = spark.createDataFrame([(1, "one two three"), (2, "six")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "four five")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.remove_contaminated(documents, benchmark).collect()] == [2]
    assert len(most) == 3 and max(most) == 1


def test_place_of_the_longest_match(spark):
    documents = spark.createDataFrame([(1, "x y one two three one two three four five")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    row = decontaminate.benchmark_matches(documents, benchmark, window=3).first()
    assert (row.hit, row.items, row.longest, row["at"]) == (list(range(2, 9)), ["1"], 4, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.contamination_report(none, items).count() == 0
    assert decontaminate.contamination_report(some, items).first().contaminated is False
    assert decontaminate.remove_contaminated(some, items).count() == 1


def test_an_instruction_that_all_items_share_stays_small():
    """Made-up items and documents that all hold the same 13 words, and each item's own."""
    shared = " ".join(f"please{i}" for i in range(13))
    items = [(f"q{i:04}", f"{shared} " + " ".join(f"own{i}x{k}" for k in range(12))) for i in range(2000)]
    texts = [f"document {i} {shared} ends".encode() for i in range(1999)] + [f"intro {items[7][1]}".encode()]
    tracemalloc.start()
    found = BenchmarkWindows(items, 10).search(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    ids = [item for item, _ in items]
    assert all(size == 16 and hit.tolist() == list(range(2, 15)) and owners == ids and (length, at) == (13, 2)
               for size, hit, owners, length, at in found[:-1])
    assert found[-1][2] == ids and found[-1][3:] == (25, 1)
