"""Toxicity of documents, from a recurrent network over overlapping windows of words.

The network learns from a bounded sample of labelled documents; every word of
every document then runs through it. A document's score combines its most
toxic window with the mean of its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tierwatch.llm import recurrent
from tierwatch.llm.batches import byte_table, map_batches, split_words, split_words_in_parts, text_chunks
from tierwatch.llm.labels import class_weights, id_remainder, labelled_sample, logistic_fit
from tierwatch.sources.tables import read_table

FOLDS, HELD_OUT = 4, 2
#: Most clean and most toxic labelled documents that the network is fitted on.
SAMPLE_PER_CLASS = (4000, 1000)
#: Windows of each sampled document that the network may learn from.
FIT_WINDOWS = 4
#: Bytes of sampled text that fitting, which runs on Spark's driver, works on at once.
FIT_BYTES = 500_000
#: Words in a window, and words from one window's start to the next one's.
WINDOW, STRIDE = 128, 96
TRAINING_STEPS, TRAINING_BATCH, TRAINING_WINDOW = 400, 256, 64
TOXIC_SCORE = 0.3
#: Longer words are read in pieces of this many bytes.
LONGEST_WORD = 48

#: Words are runs of ASCII letters, digits and any non-ASCII characters.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _windows(first: np.ndarray, index: np.ndarray, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Word rows of every text's windows (time, window), and each window's text.

    The last window of a text ends with its last word; shorter texts are padded.
    """
    counts = np.diff(first)
    per_text = np.maximum(1, -(-(counts - size) // stride) + 1)
    owner = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = np.maximum(0, np.minimum(number * stride, counts[owner] - size))
    place = start + np.arange(size)[:, None]
    inside = place < counts[owner]
    padded = np.concatenate([index, [0]]).astype(np.int32)
    return np.where(inside, padded[np.where(inside, first[:-1][owner] + place, 0)], 0), owner


def _summaries(parameters: dict, texts: pa.Array) -> np.ndarray:
    """Per text: the highest and the mean window logit, and the constant 1."""
    words = split_words(texts, LETTERS, LONGEST_WORD)
    vocabulary = recurrent.Vocabulary(words)
    inputs = recurrent.word_inputs(parameters, vocabulary)
    windows, owner = _windows(words.first, vocabulary.index, WINDOW, STRIDE)
    logits = np.concatenate([recurrent.run(parameters, inputs, windows[:, k : k + 512])[0] for k in range(0, windows.shape[1], 512)])
    starts = np.searchsorted(owner, np.arange(len(texts)))
    counts = np.diff(np.append(starts, len(owner)))
    return np.stack([np.maximum.reduceat(logits, starts), np.add.reduceat(logits, starts) / counts, np.ones(len(texts))], axis=1)


def fit(texts: list[str], labels: np.ndarray, share: float, seed: int = 3) -> dict[str, np.ndarray]:
    """Network parameters, and under "document" the weights that turn window logits into a score.

    With no texts of one class the score is the share of toxic labels throughout.
    """
    parameters = recurrent.new_parameters(seed)
    if len(texts) == 0 or labels.min() == labels.max():
        share = min(max(share, 1e-3), 1 - 1e-3)
        return parameters | {"document": np.array([0, 0, np.log(share / (1 - share))])}
    rng = np.random.default_rng(seed)
    words = split_words_in_parts(pa.array(texts), LETTERS, LONGEST_WORD, FIT_BYTES)
    places, owner = _windows(words.first, np.arange(1, len(words.starts) + 1), TRAINING_WINDOW, TRAINING_WINDOW)
    order = np.lexsort((rng.random(len(owner)), owner))
    begin = np.searchsorted(owner, np.arange(len(texts)))
    kept = np.sort(order[np.arange(len(owner)) - begin[owner] < FIT_WINDOWS])
    places, owner = places[:, kept], owner[kept]
    read = np.unique(places[places > 0]) - 1
    vocabulary = recurrent.Vocabulary(words._replace(starts=words.starts[read], ends=words.ends[read], hashes=words.hashes[read]))
    index = np.zeros(len(words.starts) + 1, dtype=np.int32)
    index[read + 1] = vocabulary.index
    windows = index[places]
    # every fourth document is kept from the network, to weigh its logits on texts it has not seen
    unseen = np.zeros(len(texts), dtype=bool)
    for k in (0, 1):
        unseen[np.flatnonzero(labels == k)[3::4]] = True
    by_class = [np.flatnonzero((labels == k) & ~unseen) for k in (0, 1)]
    begin = np.searchsorted(owner, np.arange(len(texts) + 1))
    adam = recurrent.Adam(parameters, TRAINING_STEPS, 0.01)
    for _ in range(TRAINING_STEPS):
        docs = np.concatenate([rng.choice(rows, TRAINING_BATCH // 2) for rows in by_class])
        picked = windows[:, rng.integers(begin[docs], begin[docs + 1])]
        adam.update(recurrent.gradient(parameters, *_used(vocabulary, picked), labels[docs]))
    del words, places, windows, vocabulary, index
    held = labels[unseen] if len(set(labels[unseen])) == 2 else labels
    judged = [t for t, u in zip(texts, unseen) if u] if held is not labels else texts
    chunks = text_chunks(pa.RecordBatch.from_arrays([pa.array(judged)], names=["text"]), chunk_bytes=FIT_BYTES)
    features = np.concatenate([_summaries(parameters, c.column("text")) for c in chunks])
    return parameters | {"document": logistic_fit(features, held, class_weights(held, share))}


def _used(vocabulary: recurrent.Vocabulary, windows: np.ndarray) -> tuple[recurrent.Vocabulary, np.ndarray]:
    """The part of a vocabulary that the windows use, and the windows in its rows."""
    rows, windows_there = np.unique(np.append(windows.reshape(-1), 0), return_inverse=True)
    part = object.__new__(recurrent.Vocabulary)
    counts = vocabulary.gram_counts
    begin = np.cumsum(counts) - counts
    size = counts[rows]
    part.word_rows, part.gram_counts = vocabulary.word_rows[rows], size
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    part.gram_rows = vocabulary.gram_rows[np.repeat(begin[rows], size) + place]
    return part, windows_there[:-1].reshape(windows.shape)


def toxicity_scores(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text): the chance that it is toxic, 0 to 1.

    Null and empty texts have one window of padding and get its score. Every
    word of a text lies in a window, however long the text is.
    """

    def score(batch: pa.RecordBatch):
        for chunk in text_chunks(batch):
            logits = _summaries(model, chunk.column("text")) @ model["document"]
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, score, "doc_id long, score double")


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """The model fitted on labelled documents (labels: doc_id, toxic) outside the held-out fold."""
    return fit(*labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, SAMPLE_PER_CLASS))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose toxicity score reaches ``TOXIC_SCORE``."""
    scores = toxicity_scores(docs, fit_on_labels(docs, labels))
    toxic = scores.where(F.col("score") >= TOXIC_SCORE).select(F.col("doc_id").alias("toxic_id")).distinct()
    return docs.join(toxic, docs.doc_id == toxic.toxic_id, "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return toxicity_scores(docs, model).select(
        "doc_id",
        (id_remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
