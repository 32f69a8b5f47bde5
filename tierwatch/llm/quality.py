"""Document quality from a conditional random field over lines.

Every line gets features of its own and of the lines next to it. A
linear-chain field labels lines good or bad together; the share of the text
that lies in good lines, by their marginals, gives the document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tierwatch.llm.batches import map_batches, mix, split_words, text_chunks
from tierwatch.llm.labels import class_weights, id_remainder, labelled_sample, logistic_fit
from tierwatch.llm.recurrent import Adam
from tierwatch.sources.tables import read_table

FOLDS, HELD_OUT = 5, 0
#: Most labelled documents of bad and of good quality that the field is fitted on.
SAMPLE_PER_CLASS = (1500, 1500)
#: Bytes of sampled text that fitting, which runs on Spark's driver, works on at once.
FIT_BYTES = 500_000
TRAINING_STEPS = 150
GOOD_SCORE = 0.3
BINS = 12


def _byte_class(test) -> np.ndarray:
    return np.array([test(chr(b)) if b < 128 else False for b in range(256)], dtype=np.float32)


#: Bytes that each of the share features counts.
_CLASSES = np.stack(
    [
        _byte_class(str.isalpha),
        _byte_class(str.isupper),
        _byte_class(str.isdigit),
        _byte_class(lambda c: c in ".,;:'\"?()-"),
        _byte_class(lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:'\"?()-"),
    ]
)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths in bytes, and each text's first line (one more at the end).

    Lines end at line feeds; every text has at least one.
    """
    words = split_words(texts)
    data = np.frombuffer(b"".join((t or "").encode() for t in texts.to_pylist()), dtype=np.uint8)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.concatenate([words.offsets[:-1], breaks])
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(words.offsets, breaks - 1, side="right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = np.append(starts[1:], len(data))
    length = (ends - starts).astype(np.float64)
    columns = []
    for table in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.float64)])
        columns.append((sums[ends] - sums[starts]) / np.maximum(length, 1))
    line_of = np.searchsorted(starts, words.starts, side="right") - 1
    count = np.bincount(line_of, minlength=len(starts)).astype(np.float64)
    _, first = np.unique(mix(words.hashes + line_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    distinct = np.bincount(line_of[first], minlength=len(starts)) / np.maximum(count, 1)
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (line_of[1:] == line_of[:-1])) + 1
    stutter = np.bincount(line_of[again], minlength=len(starts)) / np.maximum(count, 1)
    size = words.ends - words.starts
    mean_size = np.bincount(line_of, size, len(starts)) / np.maximum(count, 1)
    short = np.bincount(line_of, size <= 3, len(starts)) / np.maximum(count, 1)
    columns += [np.log1p(length), np.log1p(count), distinct, distinct * np.log1p(count), stutter, mean_size, short]
    return np.stack(columns, axis=1), length, np.searchsorted(owner, np.arange(len(texts) + 1))


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Weight rows of every line: one per feature, then the same for the line before and the line after."""
    own = np.stack([np.searchsorted(e, column) for e, column in zip(edges, features.T)], axis=1)
    own += np.arange(own.shape[1]) * BINS
    width = own.shape[1] * BINS
    return np.concatenate([own, np.roll(own, 1, axis=0) + width, np.roll(own, -1, axis=0) + 2 * width], axis=1)


def _scores(weights: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's score for being good; lines at a text's edge have no neighbour there."""
    parts = weights[rows].reshape(len(rows), 3, -1).sum(axis=2)
    parts[first[:-1], 1] = 0
    parts[first[1:] - 1, 2] = 0
    return parts.sum(axis=1)


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance to be good, and the expected number of each (from, to) pair of neighbouring labels.

    Forward and backward messages run over all texts side by side, the ones
    with most lines first, so each step handles only texts that reach it.
    """
    evidence = np.stack([1 / (1 + np.exp(np.clip(scores, -30, 30))), 1 / (1 + np.exp(-np.clip(scores, -30, 30)))], axis=1)
    step = np.exp(moves)
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    forward, backward = evidence.copy(), np.ones_like(evidence)
    for t, n in enumerate(active):
        at = begin[:n] + t
        message = evidence[at] if t == 0 else (forward[at - 1] @ step) * evidence[at]
        forward[at] = message / message.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        message = (evidence[at] * backward[at]) @ step.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(scores), dtype=bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * step * (evidence[at] * backward[at])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


def _good_share(model: dict, texts: pa.Array) -> np.ndarray:
    """Per text: the logit of the length-weighted share of good lines, and the constant 1."""
    features, length, first = line_features(texts)
    good, _ = marginals(_scores(model["lines"], _binned(features, model["edges"]), first), model["moves"], first)
    weight = length + 1
    share = np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.stack([np.log(share / (1 - share)), np.ones(len(texts))], axis=1)


def fit(texts: list[str], labels: np.ndarray, share: float) -> dict[str, np.ndarray]:
    """Fits the field to documents whose lines all carry the document's label.

    With no texts of one class the score is the share of good labels throughout.
    """
    sample = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    parts = [line_features(c.column("text")) for c in text_chunks(sample, chunk_bytes=FIT_BYTES)] or [line_features(sample.column("text"))]
    features = np.concatenate([p[0] for p in parts])
    first = np.cumsum(np.concatenate([[0]] + [np.diff(p[2]) for p in parts]))
    edges = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(features) else np.zeros((features.shape[1], BINS - 1))
    model = {"lines": np.zeros(3 * features.shape[1] * BINS), "moves": np.zeros((2, 2)), "edges": edges}
    if len(texts) == 0 or labels.min() == labels.max():
        share = min(max(share, 1e-3), 1 - 1e-3)
        return model | {"document": np.array([0, np.log(share / (1 - share))])}
    rows = _binned(features, edges)
    truth = np.repeat(labels, np.diff(first)).astype(np.float64)
    inner = np.ones(len(truth), dtype=bool)
    inner[first[:-1]] = False
    pairs = np.diag([(inner & (truth == k)).sum() for k in (0, 1)]).astype(float)
    edge = np.ones((len(rows), 3))
    edge[first[:-1], 1] = edge[first[1:] - 1, 2] = 0
    edge = np.repeat(edge, features.shape[1], axis=1)
    adam = Adam({k: model[k] for k in ("lines", "moves")}, TRAINING_STEPS, 0.1)
    for _ in range(TRAINING_STEPS):
        good, expected = marginals(_scores(model["lines"], rows, first), model["moves"], first)
        slope = np.bincount(rows.reshape(-1), ((good - truth)[:, None] * edge).reshape(-1), len(model["lines"]))
        # the penalty on moves keeps one line's evidence from deciding a whole text
        adam.update({"lines": slope / len(truth) + 1e-4 * model["lines"], "moves": (expected - pairs) / len(truth) + 0.1 * model["moves"]})
    chunks = text_chunks(sample, chunk_bytes=FIT_BYTES)
    summary = np.concatenate([_good_share(model, c.column("text")) for c in chunks])
    return model | {"document": logistic_fit(summary, labels, class_weights(labels, share))}


def quality_scores(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the chance of good quality, 0 to 1.

    Null and empty texts count as one empty line.
    """

    def score(batch: pa.RecordBatch):
        for chunk in text_chunks(batch):
            logits = _good_share(model, chunk.column("text")) @ model["document"]
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit(*labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, SAMPLE_PER_CLASS))
    return quality_scores(docs, model).select(
        "doc_id",
        (id_remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
