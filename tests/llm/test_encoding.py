import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import chunks, encoding, lengths

ODD = [None, "", " ", "\n\n", "It's we'RE don'T 've", "a b c\x1cd\x85e\x0bf", "ǅ İstanbul ΑΣ ςΣ ﬁ ½ ² ª º µ ß ẞ",
       "é ́x 한글 각 漢字 😀👍🏽 ‍", "<|endoftext|>x<|startoftext|> < |endoftext|>", "$$$ a###b --- ... !!!",
       "x" * 40_000, "né " * 20_000, "\x00 \x7f � \U0010ffff", "ÀÖ×÷ÿ 12345 ٣٤ Ⅷ", "don’t “quote” naïve…"]


@pytest.fixture(scope="module")
def path():
    return encoding.tokenizer_path()


@pytest.fixture(scope="module")
def rows():
    """Invented texts that share passages, and odd ones."""
    rng = random.Random(3)
    pieces = ["".join(rng.choice("abcdeéßö.,'T1#\n\t ") for _ in range(rng.choice([40, 900]))) for _ in range(30)]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))) for _ in range(80)] + ODD
    return [(i, text, "x") for i, text in enumerate(texts)] + [(None, texts[0], "x"), (5, texts[5], "x")]


def expected(path, text):
    library = Tokenizer.from_file(path)
    ids = library.encode(text or "", add_special_tokens=False).ids
    return (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def test_ids_and_decoded_texts_equal_the_library(spark, path, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, cuts string")
    found = chunks.encoding_report(documents, path).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted((str(d), *expected(path, t)) for d, t, _ in rows)
    ids = chunks.encode_documents(documents.where("doc_id = 4 or text is null"), path).collect()
    assert {r.doc_id: len(r.ids) for r in ids}[4] == expected(path, rows[4][1])[0]
    assert chunks.encoding_report(documents.limit(0), path).count() == 0


def test_equal_passages_are_cut_alike():
    rng = random.Random(1)
    passage = "".join(rng.choice("abcdé ") for _ in range(20_000)).encode()
    texts = [passage, b"other words " + passage, b"", b"short"]
    plain, moved, none, short = chunks.cut_places(texts)
    assert len(plain) > 10
    assert set(moved.tolist()) >= set((plain[1:] + 12).tolist())
    assert (none.tolist(), short.tolist()) == ([0], [0, 5])
    for text, cuts in zip(texts, (plain, moved)):
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            text[a:b].decode()


def test_length_histogram_answers_every_limit(spark, path, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    sizes = [expected(path, text)[0] for _, text, _ in rows]
    found = lengths.length_histogram(documents, path).collect()
    assert sorted(r.context_limit for r in found) == sorted(set(sizes))
    for r in found:
        limit = r.context_limit
        assert r.documents == sizes.count(limit)
        assert r.documents_longer == sum(s > limit for s in sizes)
        assert r.tokens_within == sum(s for s in sizes if s <= limit)
        assert r.tokens_truncated == sum(min(s, limit) for s in sizes)
        assert r.share_within == pytest.approx(sum(s <= limit for s in sizes) / len(sizes))
    assert lengths.length_histogram(documents.limit(0), path).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        encoding.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
