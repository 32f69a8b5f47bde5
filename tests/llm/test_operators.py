"""Text operators against plain Python, on small rows made up for the tests (the credentials are invented too)."""

import datetime as dt
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierwatch.llm import decontamination, fingerprints, licenses, near_duplicates, packing, secrets, url_lists, warc

WORDS = np.array([a + b for a in ("ka", "lo", "mi", "ru", "té") for b in ("n", "r", "s", "x", "zo", "que")])
DOC = "doc_id long, text string"


def _text(rng, size):
    return " ".join(rng.choice(WORDS, size))


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(1, None), (2, ""), (3, "one two"), (4, "ONE  two"), (5, " \t"), (None, "one two")]
    for group in range(12):
        words = rng.choice(WORDS, 150)
        for _ in range(5):
            copy = words.copy()
            copy[rng.integers(0, 150, int(rng.integers(0, 4)))] = "changed"
            rows.append((len(rows) + 10, " ".join(copy)))
    rows.append(rows[-1])
    sets = {i: _shingles(t) for i, t in rows if i is not None}
    found = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x & y and 100 * len(x & y) >= 85 * len(x | y):
                    found[a] = found[b] = min(found[a], found[b])
        if all(found[found[i]] == found[i] for i in found):
            break
    docs = spark.createDataFrame(rows, DOC).withColumn("component_id", F.lit("clash"))
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == found.get(r.doc_id) and r.n_shingles == len(sets.get(r.doc_id, "x")) for r in got)
    kept = [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(k for k in kept if k) == sorted({c for c in found.values()}) and kept.count(None) == 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_packing_holds_every_id_once(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", "it's ΣΑΣ\tx <|endoftext|>\n日本語", *(_text(rng, int(n)) for n in rng.integers(1, 3000, 40))]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)], DOC + ", source string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack(docs, path).collect()
    for i, text in enumerate(texts):
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes()) and p.doc_tokens == len(ids)
            at += p.length
        assert at == len(ids)
    stream = sorted((p.sequence_id * 4096 + p.offset, p.length) for p in pieces)
    assert [s for s, _ in stream] == np.cumsum([0] + [n for _, n in stream])[:-1].tolist()


def test_secrets_match_plain_expressions(spark):
    texts = [None, "", "é password: hunter22x API_KEY='abc' token=abcdef", "AKIA" + "A1" * 9 + " AKIA12", "0af9" * 6 + " " + "0af9" * 5 + "0af"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOC + "").withColumn("spans", F.lit(1))
    for row in secrets.secret_scan(docs).collect():
        spans = []
        for k, rule in enumerate(secrets.RULES[:3]):
            for m in re.finditer(rule.pattern, texts[row.doc_id] or "", rule.flags):
                if len(m[rule.group]) >= rule.size:
                    spans.append((m.start(), k, m.end()))
        text = ",".join(f"{secrets.RULES[k].kind}:{a}:{b}" for a, k, b in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest() and row.spans == text
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[0] is None and masked[2] == "é password: [secret] API_KEY='abc' token=[secret]"


def test_licenses(spark):
    texts = [None, "x MIT-License mit license apache", "So: Licensed under the Apache License, Version 2.0."]
    rows = sorted(licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), DOC)).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (0, 0, None, None, ""), (6, 2, 1, 3, "mit"), (9, 1, 4, 4, "apache")]
    assert rows[2].labels == "apache,apache-2.0"


def test_edited_notice_with_a_repeated_phrase_is_one_span():
    phrase = "the above notice must be kept"
    clauses = [" ".join(f"c{k}w{n}" for n in range(12)) for k in range(8)]
    scanner = licenses.LicenseScanner([("own", " ".join(f"{phrase} {c}" for c in clauses))], {})
    edited = " ".join(f"{phrase} always {c}" for c in clauses).encode().split()
    assert scanner.spans(edited) == [("own", 0, len(edited) - 1, 1.0)]


def test_benchmark_passages(spark):
    rng = np.random.default_rng(6)
    item, other = " ".join(f"w{k}" for k in range(40)), _text(rng, 50)
    edited = item.replace("w30 ", "").upper()
    docs = spark.createDataFrame([(1, f"{other} {item} {other}"), (2, f"{other} {edited}"), (3, other), (4, None), (5, "")], DOC)
    bench = spark.createDataFrame([(7, item), (8, None), (9, "w1 w2")], "item_id long, text string")
    got = sorted(map(tuple, decontamination.benchmark_passages(docs, bench).distinct().collect()))
    assert got == [(1, 7, 50, 89, 0), (2, 7, 50, 88, 1)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [3, 4, 5]


def test_passages_with_all_allowed_edits_are_found():
    for size in (5, 16, 32, 40):
        rng = np.random.default_rng(size)
        items = rng.integers(0, 1 << 40, (250, size)).astype(str).tolist()
        docs = []
        for item in items:
            words = item.copy()
            for at in sorted(rng.choice(size, size // 5, replace=False), reverse=True):
                words[at : at + 1] = [[], ["new"], ["new", words[at]]][rng.integers(3)]
            around = rng.integers(0, 1 << 40, (2, int(rng.integers(20, 80)))).astype(str).tolist()
            docs.append(" ".join(around[0] + words + around[1]))
        index = decontamination.build_index(list(range(250)), [" ".join(item) for item in items])
        found = {text for text, item, *_ in decontamination.find_passages(index, pa.array(docs)) if text == item}
        assert len(found) >= 0.98 * 250


def test_passages_without_spaces_are_found():
    item = "東京は日本の首都である"
    index = decontamination.build_index([7], [item])
    texts = pa.array([f"See:昨日{item}と聞いたx", "大阪は西の大きな都市", None, "plain words", item])
    assert decontamination.find_passages(index, texts) == [(0, 0, 3, 13, 0), (4, 0, 0, 10, 0)]


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    pages = [(1, "http://a/", "é" * 700), (2, None, "é" * 700), (3, "http://b/", "short"), (4, "http://c/", "short"), (5, "http://d/", None)]
    files = warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = {r.record_id: r for r in warc.read_archives(files, split_bytes=100).collect()}
    assert len(rows) == 5
    for page, _, html in pages:
        row, payload = rows[f"urn:page:{page}"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == ("urn:page:2" if page == 1 else None)
        assert row.payload is None if page == 1 else bytes(row.payload) == payload


def test_archives_are_read_about_once(spark, tmp_path):
    rng, folder = np.random.default_rng(7), f"file://{tmp_path}/archive"
    pages = spark.createDataFrame([(k, "http://a/", rng.bytes(1500).hex()) for k in range(900)], "page_id long, url string, html string")
    written = [r.path for r in warc.write_pages(pages, folder).collect()]
    assert all(path.startswith(f"{folder}/") for path in written)
    store, name = warc.open_store(f"{folder}/all.warc.gz")
    with store.open_output_stream(name, compression=None) as out:  # archives joined together are an archive
        for path in written:
            out.write(store.open_input_file(warc.open_store(path)[1]).read())
    path, size = f"{folder}/all.warc.gz", store.get_file_info(name).size
    assert size > 4 * warc.READ_BYTES

    class Counted:
        def __init__(self, file):
            self.file, self.read = file, 0

        def read_at(self, size, place):
            data = self.file.read_at(size, place)
            self.read += len(data)
            return data

    with store.open_input_file(name) as file:
        counted = Counted(file)
        cuts = [*range(0, size, 300_000), size]
        found = [headers["warc-record-id"] for a, b in zip(cuts, cuts[1:]) for headers, _ in warc.read_range(counted, a, b)]
        assert sorted(found) == sorted(f"<urn:page:{k}>" for k in range(900))
        whole = Counted(file)
        assert len(list(warc.read_range(whole, 0, size))) == 900 and whole.read < 1.1 * size
    assert counted.read < 2 * size + len(cuts) * warc.READ_BYTES
    assert warc.read_archives(spark.createDataFrame([(path, size)], "path string, bytes long"), 200_000).count() == 900


def test_url_lists_hold_at_fetch_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = spark.createDataFrame(
        [("l", "block", "bad.org", day(3), "add"), ("l", "block", "bad.org", day(6), "remove"), ("k", "allow", "bad.org/ok", day(1), "add"), ("l", "block", None, day(1), "add")],
        "list string, verdict string, pattern string, changed_at timestamp, change string")
    urls = [("http://a.bad.org/x", 2, False), ("http://A.bad.org:80/x?q", 3, True), ("http://bad.org/", 6, False), ("http://bad.org/ok/1", 4, False), ("http://notbad.org", 4, False), (None, 4, False)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in url_lists.filter_captures(captures, entries).orderBy("page_id").collect()] == [b for _, _, b in urls]


def test_fingerprints():
    assert fingerprints.phrase_ends([1, 1, 2, 1, 2, 3, 1]) == [1, 3, 6]
    a, b, c, d = fingerprints.fingerprints(pa.array(["a b c d e", "a b c d e", None, "v w x y z"]))
    assert a == b != d and c == ""
