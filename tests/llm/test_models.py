"""The text classifiers: gradients, messages, held-out accuracy and odd rows. All texts are made up for the tests."""

import itertools

import numpy as np
import pyarrow as pa

from tierwatch.llm import quality, recurrent, toxicity
from tierwatch.llm.batches import split_words

ODD = [(1, None), (2, ""), (3, " \n\n"), (4, "x" * 30_000), (5, "word " * 9_000), (5, "word " * 9_000), (None, "a")]


def _corpus(rng, marked, plain):
    texts, labels = [], []
    for k in range(400):
        words = rng.choice(plain, 60).tolist()
        if k % 4 == 0:
            words[int(rng.integers(60))] = str(rng.choice(marked))
        texts.append(" ".join(words))
        labels.append(float(k % 4 == 0))
    return texts, np.array(labels, np.float32)


def test_gradient_matches_differences():
    words = split_words(pa.array(["a bc def ghij", "x y", "", "foo bar baz a b c d"]), toxicity.LETTERS)
    vocabulary = recurrent.Vocabulary(words)
    windows, _ = toxicity._windows(words.first, vocabulary.index, 6, 3)
    p, labels = recurrent.new_parameters(), np.arange(windows.shape[1]) % 2
    slopes = recurrent.gradient(p, vocabulary, windows, labels)

    def loss():
        z = recurrent.run(p, recurrent.word_inputs(p, vocabulary), windows)[0].astype(float)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    for name, slope in slopes.items():
        at = np.unravel_index(np.argmax(abs(slope)), slope.shape)
        kept, ends = p[name][at], []
        for step in (0.05, -0.05):
            p[name][at] = kept + step
            ends.append(loss())
        p[name][at] = kept
        assert abs((ends[0] - ends[1]) / 0.1 - slope[at]) < 2e-3, name


def test_windows_cover_every_word():
    first = np.array([0, 0, 5, 12])
    windows, owner = toxicity._windows(first, np.arange(1, 13), 4, 3)
    assert owner.tolist() == [0, 1, 1, 2, 2]
    assert set(windows.reshape(-1)) == set(range(13))


def test_toxicity_generalizes_and_takes_odd_rows(spark):
    rng = np.random.default_rng(0)
    plain = np.array(["".join(p) for p in itertools.product(("ka", "lo", "mi", "ru"), repeat=3)])
    model = toxicity.fit(*_corpus(rng, ["zuzzle", "zuzzler"], plain), 0.25)
    texts, labels = _corpus(rng, ["zuzzle", "zuzzler"], plain)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (y > 0) for i, y in enumerate(labels)]) > 0.95
    odd = toxicity.toxicity_scores(spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "1 as score"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_marginals_match_enumeration():
    scores, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.4, -0.2], [0.1, 0.7]])
    good, pairs = quality.marginals(scores, moves, np.array([0, 3, 4]))
    weight = {y: np.exp(np.dot(scores[:3], y) + sum(moves[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=3)}
    total = sum(weight.values())
    assert np.allclose(good[:3], [sum(w for y, w in weight.items() if y[k]) / total for k in range(3)])
    assert np.isclose(good[3], 1 / (1 + np.exp(-0.3)))
    assert np.isclose(pairs[1, 1], sum(w * (y[0] * y[1] + y[1] * y[2]) for y, w in weight.items()) / total)


def test_quality_separates_lines_and_takes_odd_rows(spark):
    rng = np.random.default_rng(1)
    good = lambda: "\n".join(" ".join(rng.choice(["the", "river", "ran", "slowly", "home"], 12)) + "." for _ in range(4))
    bad = lambda: "\n".join(" | ".join(["menu"] * 12) for _ in range(4))
    model = quality.fit([f() for _ in range(60) for f in (good, bad)], np.tile([1, 0], 60).astype(np.float32), 0.5)
    docs = spark.createDataFrame([(k, f()) for k, f in enumerate([good, bad] * 10)], "doc_id long, text string")
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in quality.quality_scores(docs, model).collect())
    odd = quality.quality_scores(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
