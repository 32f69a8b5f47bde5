"""Hard negatives against a plain search, on small vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from tierwatch.llm import hard_negatives
from tierwatch.llm.hard_negatives import BestRows, inner_products

SCHEMA = "vec_id long, embedding array<double>, label int"


def _plain(rows, every):
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, vector, label in {r[0]: r for r in usable if r[0] % every == 0}.values():
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, of) for i, v, of in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fitting)]
    return sorted(out)


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)) + 0.5
    vectors[100:220] = vectors[3]  # many ties
    labels = rng.choice([1, 1, 1, 2, 3], 400).tolist()
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors.tolist(), labels))]
    rows += [(None, [1.0], 1), (500, None, 1), (510, [1.0, None], 1), (520, [math.nan], 1), (530, [math.inf], 2), (540, [1.0], None)]
    rows += [(550, [], 1), (560, [2.0, 1.0], 2), (-10, [0.5] * 8, 3), (570, [1.0] * 8, 9)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("clash")).repartition(5)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _plain(rows, 10)
    assert want and sorted(map(tuple, got.collect())) == want


def test_empty_and_without_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2), (3, [1.0], 1)], SCHEMA)
    assert hard_negatives.hard_negatives(frame, F.col("vec_id") > 9).count() == 0
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") > 0).count() == 0


def test_repeated_rows_and_huge_components(spark):
    rows = [(0, [1e300], 1), (0, [1e300], 1), (1, [1.0], 1), (2, [1.0], 2), (2, [1.0], 2), (3, [-1e300], 2)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in got] == [(1, 1, 2), (1, 2, 2)]
    assert got[0].positive_score == (1 << 63) - 1


def test_inner_products_are_exact():
    rng = np.random.default_rng(3)
    for size in (100, 1 << 20, 1 << 40):
        a, b = rng.integers(-size, size, (5, 6)), rng.integers(-size, size, (7, 6))
        want = [[max(min(sum(int(x) * int(y) for x, y in zip(u, v)), (1 << 63) - 1), 1 - (1 << 63)) for v in b] for u in a]
        assert inner_products(a, b).tolist() == want


def test_best_rows_keep_ties_by_id():
    best, ids = BestRows(1, 3), np.array([9, 4, 7, 1, 8])
    for order in ([0, 1, 2], [3, 4]):
        best.offer(np.array([[5, 5, 5, 5, 6]])[:, order], ids[order], np.ones((1, len(order)), bool))
    assert best.ids.tolist() == [[8, 1, 4]] and best.scores.tolist() == [[6, 5, 5]]
