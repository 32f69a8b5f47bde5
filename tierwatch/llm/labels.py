"""Bounded samples of labelled documents, for fitting the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def id_remainder(column: str, divisor: int):
    """crc32 of the id written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: tuple[int, int]):
    """Texts and 0/1 labels of at most ``per_class`` documents with label 0 and with label 1, and the share of ones.

    Only labels outside the held-out fold count, for the sample and for the
    share. Rows are taken in the order of a hash of their id, so the sample is
    random and stable. Null labels are ignored.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & (id_remainder("labelled_id", folds) != held_out)
    )
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class[k]) for k in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))  # at most sum(per_class) rows
    rows = docs.join(chosen, docs.doc_id == F.col("labelled_id")).select("labelled_id", "text", "label").toPandas()
    share = known.agg(F.avg("label")).first()[0]
    rows = rows.sort_values("labelled_id", kind="stable")
    return rows["text"].fillna("").tolist(), rows["label"].to_numpy(np.float32), 0.0 if share is None else float(share)


def logistic_fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression whose last feature is the constant 1, by Newton's method."""
    w = np.zeros(features.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weights * (p - labels)) + ridge @ w
        curve = (features * (weights * p * (1 - p))[:, None]).T @ features + ridge
        w -= np.linalg.solve(curve, slope)
    return w


def class_weights(labels: np.ndarray, share: float) -> np.ndarray:
    """Weights that give a class-wise sample the class shares of all labelled rows."""
    share = min(max(share, 0.01), 0.99)
    ones = max(labels.mean(), 1e-6) if len(labels) else 1.0
    return np.where(labels > 0, share / ones, (1 - share) / max(1 - ones, 1e-6))
