"""Hard negatives for contrastive training, by slots between the positives' scores.

Every anchor wants, for each of its positives, the best rows of other labels that
score no higher than the positive. These windows overlap. Their upper limits
cut the scores into disjoint slots, so one pass that keeps the best few rows of
each slot serves all windows: a window's answer is merged from its own slot
and the slots below it.

Vectors are compared in blocks. A block of anchors meets a block of rows in
one matrix product, and a task keeps only the best rows it has seen, so the rows
it returns don't grow with those it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tierwatch.sources.storage import materialize, ship_package

#: Components are whole numbers of 1 / SCALE.
SCALE = 256
#: Vectors in a block.
BLOCK_VECTORS = 1024
#: Tasks that share the rows met by a block of anchors; each returns the best rows it has seen.
ROW_GROUPS = 64

_BLOCKS = "ids binary, labels binary, limits binary, vectors binary, width int"
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _components(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number components, a row per vector, and which vectors are usable.

    Shorter vectors are filled up with zeros.
    """
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(vectors.offsets.to_numpy())
    row, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    finite = np.isfinite(flat)
    usable = np.ones(len(sizes), dtype=bool)
    usable[row[~finite]] = False
    whole = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    with np.errstate(over="ignore"):
        scaled = np.clip(np.floor(flat[finite] * SCALE), -(2.0**62), 2.0**62)
    whole[row[finite], (np.arange(len(flat)) - first[row])[finite]] = scaled.astype(np.int64)
    return whole, usable


def _blocks(vectors: DataFrame, limited: bool = False) -> DataFrame:
    """Packs (id, label, vector and, with ``limited``, equally many limits each) into rows of up to BLOCK_VECTORS usable vectors."""
    ship_package(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = pa.Table.from_batches([batch.slice(at, BLOCK_VECTORS)]).combine_chunks()
                whole, usable = _components(part["vector"].chunk(0))
                whole = whole[usable]
                small = whole.size == 0 or np.abs(whole).max() < 1 << 15
                limits = part["limits"].chunk(0).flatten().to_numpy().reshape(part.num_rows, -1 if limited else 0)
                columns = [
                    part["id"].to_numpy()[usable].tobytes(),
                    part["label"].to_numpy()[usable].tobytes(),
                    limits[usable].tobytes(),
                    whole.astype(np.int16 if small else np.int64).tobytes(),
                ]
                if usable.any():
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([c], pa.binary()) for c in columns), pa.array([whole.shape[1]], pa.int32())],
                        names=["ids", "labels", "limits", "vectors", "width"],
                    )

    limits = "limits" if limited else F.array().cast("array<long>").alias("limits")
    return vectors.select("id", "label", limits, "vector").mapInArrow(run, _BLOCKS)


def _unpacked(ids: bytes, labels: bytes, limits: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, ...]:
    ids = np.frombuffer(ids, np.int64)
    kind = np.int64 if len(vectors) == 8 * len(ids) * width and width else np.int16
    return (
        ids,
        np.frombuffer(labels, np.int64),
        np.frombuffer(limits, np.int64).reshape(len(ids), len(limits) // (8 * len(ids))),
        np.frombuffer(vectors, kind).reshape(len(ids), width),
    )


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits become the nearest 64-bit number."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    # no sum on the way exceeds the product of the lengths
    lengths = [np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (a, b)]
    bound = lengths[0] * lengths[1] * 1.001
    if bound < 1 << 24:
        return (a.astype(np.float32) @ b.T.astype(np.float32)).astype(np.int32)
    if bound < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), _LOWEST + 1, _HIGHEST).astype(np.int64)


class BestRows:
    """The ``count`` best rows of each anchor: highest score first, ties by smaller id."""

    def __init__(self, anchors: int, count: int):
        self.scores = np.full((anchors, count), _LOWEST, dtype=np.int64)
        self.ids = np.full((anchors, count), _HIGHEST, dtype=np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Takes the allowed rows (a column each) that belong to an anchor's best."""
        count = self.scores.shape[1]
        lowest, highest = np.iinfo(scores.dtype).min, np.iinfo(scores.dtype).max
        least = np.clip(self.scores[:, -1], lowest, highest).astype(scores.dtype)
        better = allowed & (scores >= least[:, None])
        if scores.shape[1] > count and np.count_nonzero(better) > 8 * better.shape[0] * count:
            seen = np.where(better, scores, lowest)
            better &= scores >= np.partition(seen, -count, axis=1)[:, -count, None]
        row, column = np.nonzero(better)
        score, found = scores[row, column].astype(np.int64), ids[column]
        new = (score > self.scores[row, -1]) | (found < self.ids[row, -1])
        if not new.any():
            return
        row, score, found = row[new], score[new], found[new]
        touched = np.unique(row)
        row = np.concatenate([np.repeat(touched, count), row])
        score = np.concatenate([self.scores[touched].reshape(-1), score])
        found = np.concatenate([self.ids[touched].reshape(-1), found])
        order = np.lexsort((found, ~score, row))
        row, score, found = row[order], score[order], found[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < count
        self.scores[row[best], rank[best]], self.ids[row[best], rank[best]] = score[best], found[best]


def _best_in_slots(anchors: DataFrame, rows: DataFrame, count: int, percent: int | None) -> DataFrame:
    """The best rows of each anchor and slot that every task has seen: anchor_id, slot, id, score.

    Without ``percent`` there is one slot, for rows of the anchor's label. With it, rows of other labels
    fall into the slot of the lowest limit they don't exceed, if they reach that part of it.
    """
    met = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns)).crossJoin(rows)

    def run(batches: Iterator[pa.RecordBatch]):
        best: dict[bytes, list[BestRows]] = {}
        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                ids, labels, limits, vectors = _unpacked(*line[:5])
                row_ids, row_labels, _, row_vectors = _unpacked(*line[5:])
                slots = best.setdefault(line[0], [BestRows(len(ids), count) for _ in range(limits.shape[1] or 1)])
                scores = inner_products(vectors, row_vectors)
                same = labels[:, None] == row_labels
                if percent is None:
                    slots[0].offer(scores, row_ids, same & (ids[:, None] != row_ids))
                    continue
                above = np.zeros_like(same)
                for k in range(len(slots) - 1, -1, -1):  # from the lowest limit up: a slot begins above the limit before
                    limit = limits[:, k, None]
                    under = scores <= limit
                    least = limit // 100 * percent - -(limit % 100) * percent // 100
                    slots[k].offer(scores, row_ids, under & ~above & ~same & (scores >= least))
                    above |= under
        for ids, slots in best.items():
            ids = np.frombuffer(ids, np.int64)
            for k, slot in enumerate(slots):
                row, column = np.nonzero(slot.scores > _LOWEST)
                found = [ids[row], np.full(len(row), k + 1), slot.ids[row, column], slot.scores[row, column]]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["anchor_id", "slot", "id", "score"])

    return met.mapInArrow(run, "anchor_id long, slot long, id long, score long")


def _first(rows: DataFrame, keys: list[str], count: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """The best rows of other labels just below each anchor's positives.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. ``is_anchor`` picks the
    anchors by vec_id. Components become floor(SCALE * x), and a score is the inner
    product with the anchor. Higher scores come first, ties by smaller vec_id. An anchor's positives are its first
    ``positives`` other rows of the same label. Each gets the first ``negatives`` rows of other
    labels that score at least ``percent`` % of it and no more than it.

    Rows with a null vec_id, label, vector or component, or one that isn't finite, take no part.
    A shorter vector counts as filled up with zeros. Repeated rows count as often as they occur, but a repeated anchor
    is one anchor and never its own partner. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; anchors without positives or fitting negatives have no row.
    """
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("id"),
        F.xxhash64(F.col("label").cast("string")).alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    anchors = materialize(rows.where("is_anchor").dropDuplicates(["id"]))
    parts = max(1, -(-anchors.count() // BLOCK_VECTORS))
    blocks = materialize(_blocks(rows).repartition(ROW_GROUPS))
    seen = _best_in_slots(_blocks(anchors.repartition(parts)), blocks, positives, None)
    chosen = materialize(_first(seen, ["anchor_id"], positives, "place"))
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("limits"))
    # anchors with fewer positives repeat their lowest limit
    padded = F.concat("limits", F.array_repeat(F.element_at("limits", -1), positives - F.size("limits"))).alias("limits")
    limited = anchors.join(limits, "id").select("id", "label", padded, "vector").repartition(parts)
    slots = _first(_best_in_slots(_blocks(limited, limited=True), blocks, negatives, percent), ["anchor_id", "slot"], negatives, "in_slot")
    windows = (
        chosen.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        .join(slots, "anchor_id")
        .where((F.col("place") <= F.col("slot")) & (F.col("score") <= F.col("positive_score")))
        .where(F.col("score") >= F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100))
    )
    return _first(windows, ["anchor_id", "place"], negatives, "rank").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
