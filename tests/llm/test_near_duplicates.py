"""Near duplicates on tables with odd rows, and pairs of documents to compare."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tierwatch.llm.near_duplicates import _links_between_blocks, _shingle_sets, near_duplicates, shared_counts


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (None, "a b"), (3, "a b"), (4, "A b"), (4, "A b")]])
def test_odd_rows_have_a_defined_result(spark, rows):
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {1: (0, 1, True), 2: (0, 2, True), None: (1, None, True), 3: (1, 3, True), 4: (1, 3, False)}
    assert len(found) == len(rows)
    assert all(tuple(r)[1:] == want[r.doc_id] for r in found)


def test_blocks_find_the_one_link_among_close_texts():
    """Six texts are about equally close to document 1; one of them is linked, and one pair besides."""
    words = [f"w{k}" for k in range(200)]
    edits = [[], [10, 40, 70, 100], [20, 50, 80, 110, 140], [5, 35, 65, 95, 125], [5, 35, 65, 95, 130], [15, 45, 75, 105, 135], [25, 55, 85, 115, 145]]
    texts = [" ".join("new" if k in at else w for k, w in enumerate(words)) for at in edits]
    sets = next(_shingle_sets(pa.RecordBatch.from_pydict({"doc_id": range(1, 8), "text": texts}))).to_pylist()
    rows = [{"component": r["doc_id"], **r} for r in sets]
    for one, other in ((rows[:1], rows), (rows, rows)):
        blocks = pa.RecordBatch.from_pydict({"one": [one], "other": [other]})
        pairs = pa.Table.from_batches(_links_between_blocks(blocks, percent=81)).to_pylist()
        assert sorted(sorted((p["a"], p["b"])) for p in pairs) == [[1, 2], [4, 5]][: 1 if len(one) == 1 else 2]


def test_the_corpus_keeps_one_of_two_texts_that_share_over_80_percent(spark):
    words = [f"w{k}" for k in range(204)]
    edited = [w if k not in (50, 100, 150, 180) else "new" for k, w in enumerate(words)]  # 180 of 220 shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_a_large_family_around_the_threshold_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.integers(0, 1 << 30, 240).astype(str)
    texts = []
    for k in range(500):
        words = base.copy()
        words[rng.choice(240, int(rng.integers(2, 9)), replace=False)] = f"new{k}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(236)} for w in (t.split() for t in texts)]
    found = list(range(500))

    def top(x):
        while found[x] != x:
            x = found[x]
        return x

    links = 0
    for a in range(500):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                links += 1
                x, y = top(a), top(b)
                found[max(x, y)] = min(x, y)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert links and len(set(map(top, range(500)))) > 50
    assert got == {k: top(k) for k in range(500)}


def test_shared_counts_equal_set_intersections(monkeypatch):
    monkeypatch.setattr("tierwatch.llm.near_duplicates.COMPARED_AT_ONCE", 7)
    rng = np.random.default_rng(9)
    left, right = ([np.unique(rng.integers(0, 60, n)).astype(np.uint64) for n in sizes] for sizes in ((0, 5, 40), (30, 1, 0, 20)))
    assert shared_counts(left, right).tolist() == [[len(set(a.tolist()) & set(b.tolist())) for b in right] for a in left]
