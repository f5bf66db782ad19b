import hashlib
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import encoding, token_files, warc
from tessera.session import run_dir


def test_token_files_give_back_every_id_in_order(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdeé.' \n") for _ in range(rng.choice([0, 30, 2000]))) for _ in range(120)]
    rows = [(i * 7 - 30, text, "x") for i, text in enumerate(texts)]
    rows += [(9000, None, "x"), (9001, "w " * 30_000, "x"), rows[4], (rows[5][0], "other", "x"), (None, "no id", "x")]
    rng.shuffle(rows)
    path = encoding.tokenizer_path()
    library, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = token_files.token_file_report(documents, path).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected

    files = token_files.write_token_files(documents, path, run_dir(spark, "tokens"), file_bytes=2000)
    assert files.count() > 1
    file = token_files.TokenFile(files.first().file)
    last = len(file) - 1
    wanted = {(r[0], r[2], r[3]) for r in expected}
    assert (file.index["doc_id"][last].as_py(), len(file[last]), zlib.crc32(file[last].astype("<u4").tobytes())) in wanted
    assert sum(len(r.ids) for r in token_files.read_token_files(files).collect()) == start
    assert token_files.token_file_report(documents.limit(0), path).count() == 0


def test_archives_give_back_every_page(spark):
    rng = random.Random(9)
    body = lambda n: "<p>" + "".join(rng.choice("abcdé \r\n") for _ in range(n))
    rows = [(i, f"http://h/{i}", body(rng.choice([5, 900, 3000])), "x") for i in range(150)]
    rows += [(200 + i, "u r\nl", rows[i % 9][2], "x") for i in range(60)]
    rows += [(-5, None, None, "x"), (301, "", "", "x"), (302, "", "é" * 500, "x"), (303, "", "é" * 500, "x"),
             (None, "", "é" * 500, "x"), (303, "", "é" * 500, "x"), (304, "", "a" * 999, "x"), (305, "", "a" * 999, "x"),
             (None, "", "b" * 2000, "x"), (None, "", "b" * 2000, "x"), (306, "", "c" * 300_000, "x")]
    largest = {}
    for page_id, _, html, _ in rows:
        if page_id is not None:
            largest[html] = max(page_id, largest.get(html, page_id))
    expected = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = largest.get(html) if len(data) >= 1000 else None
        again = first is not None and first != page_id
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response",
                         first if again else None))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    assert sorted(map(str, map(tuple, warc.archive_report(pages).collect()))) == sorted(map(str, expected))
    archives = warc.write_archives(pages, run_dir(spark, "archives"), archive_bytes=50_000)
    assert archives.count() > 1
    assert archives.agg({"n_records": "sum"}).first()[0] == len(rows)
    records = [warc.read_record(r) for a in archives.collect() for r in warc.read_archive(a.file)]
    assert {h["Content-Length"] for _, h, _ in records} == {str(e[1]) for e in expected}
    assert {p.decode() for w, _, p in records if w["WARC-Type"] == "response"} == {r[2] or "" for r in rows}
    assert warc.archive_report(pages.limit(0)).count() == 0
