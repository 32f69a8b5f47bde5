"""Benchmark passages in documents, even slightly edited, by embedding edits into mismatches.

A random walk reads words and repeats some of them, the same way for equal
words at equal steps. After an edit two walks soon fall back into step, so texts a
small edit distance apart become sequences with few mismatches. Keys that sample a few
steps of the walk then collide for most copies, and the exact edit distance decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tierwatch.llm.batches import byte_table, map_batches, mix, split_words, text_chunks
from tierwatch.sources.tables import read_table

#: Share of a passage's words that may be inserted, deleted or replaced.
MAX_EDITS = 0.2
#: Random walks per window, keys sampled from each walk, and steps that a key samples:
#: enough to find at least 98 % of the copies that have all the allowed edits.
WALKS, KEYS, SAMPLED = 2, 8, 5
#: Passages with fewer words are not searched: they stand in too many clean texts.
MIN_WORDS = 4
#: Walks taken together.
STARTS_AT_ONCE = 8192
#: Places whose words are counted together before the edit distance is taken.
CANDIDATES_AT_ONCE = 10_000
#: Passages handled in one pass over the documents.
BLOCK = 5000

#: Size of the table that rules out most keys at once, by their highest bits.
FILTER, FILTER_SHIFT = 1 << 21, np.uint64(43)

LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_MATCH = "doc_id long, item_id long, first_word long, last_word long, edits long"


def size_class(words: int) -> int:
    """The largest power of two that a passage of so many words fills."""
    return 1 << (words.bit_length() - 1)


def _sampled_steps(size: int) -> np.ndarray:
    """For each walk and key, the steps it samples among the ``size`` steps of a window."""
    rng = np.random.default_rng(size)
    return np.array([[np.sort(rng.choice(size, min(SAMPLED, size), replace=False)) for _ in range(KEYS)] for _ in range(WALKS)])


def window_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """LSH keys (start, walk and key) of the walks that begin at ``starts``.

    A walk of ``size`` steps reads about half as many words. ``words`` must go
    on for ``size`` words after the last start. A key is a weighted sum of the
    words at its steps; few starts at a time stay in the processor's cache.
    """
    steps = _sampled_steps(size)
    out = np.zeros((WALKS * KEYS, len(starts)), dtype=np.uint64)
    for walk in range(WALKS):
        rng = np.random.default_rng([size, walk])
        turns = rng.integers(0, 1 << 63, size, dtype=np.uint64) | np.uint64(1)
        weights = rng.integers(0, 1 << 63, (KEYS, size), dtype=np.uint64) << np.uint64(1) | np.uint64(1)
        used = [[k for k in range(KEYS) if step in steps[walk, k]] for step in range(int(steps[walk].max()) + 1)]
        for begin in range(0, len(starts), STARTS_AT_ONCE):
            at = starts[begin : begin + STARTS_AT_ONCE].copy()
            keys = out[walk * KEYS : (walk + 1) * KEYS, begin : begin + len(at)]
            for step, readers in enumerate(used):
                word = words[at]
                for k in readers:
                    keys[k] += word * weights[k, step]
                at += (word * turns[step] >> np.uint64(63)).view(np.int64)
    return out.T


def closest_place(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """(edits, first, end) of the part text[first:end] with the smallest word edit distance to ``item``."""
    places = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(text) + 1, dtype=np.int64), places.copy()
    for word in item:
        swap = cost[:-1] + (text != word)
        skip = cost + 1
        best, start = skip.copy(), origin.copy()
        better = swap < best[1:]
        best[1:][better], start[1:][better] = swap[better], origin[:-1][better]
        # words of the text may be passed over: the lowest cost so far, plus one for each step since
        lowest = np.minimum.accumulate((best - places) * (len(text) + 1) + places)
        source = lowest % (len(text) + 1)
        cost, origin = best[source] + places - source, start[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), end


class PassageIndex(NamedTuple):
    """Keys of all windows of a block of passages, by size class: sorted keys, with passage and word offset."""

    ids: list[int]
    flat: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def build_index(ids: list[int], texts: list[str]) -> PassageIndex:
    found = split_words(pa.array(texts, pa.string()), LETTERS, unspaced=True)
    words = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
    tables = {}
    for size in sorted({size_class(len(w)) for w in words if len(w) >= MIN_WORDS}):
        keys, owners, offsets = [], [], []
        for number, own in enumerate(words):
            if len(own) >= MIN_WORDS and size_class(len(own)) == size:
                starts = np.arange(len(own) - size // 2 + 1)
                padded = np.concatenate([own, np.zeros(size, dtype=np.uint64)])
                found_keys = window_keys(padded, starts, size)
                keys.append(found_keys.reshape(-1))
                owners.append(np.full(found_keys.size, number))
                offsets.append(np.repeat(starts, WALKS * KEYS))
        keys, owners, offsets = (np.concatenate(x) for x in (keys, owners, offsets))
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(FILTER, dtype=bool)
        seen[keys >> FILTER_SHIFT] = True
        tables[size] = (keys[order], owners[order], offsets[order], seen)
    return PassageIndex(ids, found.hashes, found.first[:-1], np.diff(found.first), tables)


def _candidates(index: PassageIndex, size: int, words: np.ndarray) -> np.ndarray:
    """Distinct (word where the passage would begin, passage) of all colliding windows."""
    table, owners, offsets, seen = index.tables[size]
    starts = np.arange(0, max(0, len(words) - size), max(1, size // 8))
    keys = window_keys(words, starts, size).T
    column, window = np.nonzero(seen[keys >> FILTER_SHIFT])
    keys = keys[column, window]
    low, high = np.searchsorted(table, keys, side="left"), np.searchsorted(table, keys, side="right")
    count = high - low
    row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    begin = np.repeat(starts[window], count) - offsets[row]
    # one number for both, in the order of (passage, begin); a passage may begin before the first word
    span = len(words) + 2 * size
    both = np.unique(owners[row] * span + begin + 2 * size)
    return np.stack([both // span, both % span - 2 * size], axis=1)


def _spread(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers first to first + size - 1 of every range, and the range that each is of."""
    row = np.repeat(np.arange(len(size)), size)
    return np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + first[row], row


def _words_present(items: PassageIndex, numbers: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many words of passage numbers[k] also stand in words[low[k]:high[k]], for all k at once."""
    begin, row = _spread(items.first[numbers], items.sizes[numbers])
    at, part = _spread(low, high - low)
    # the row number and 40 bits of the word's hash: a rare false match only costs an exact look
    tag = lambda rows, found: rows.astype(np.uint64) << np.uint64(40) | found >> np.uint64(24)
    wanted, held = tag(row, items.flat[begin]), np.append(np.sort(tag(part, words[at])), np.uint64(0))
    present = held[np.searchsorted(held[:-1], wanted)] == wanted
    return np.bincount(row[present], minlength=len(numbers))


def find_passages(index: PassageIndex, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """(text, passage, first word, last word, edits) of every occurrence within the allowed edits."""
    found = split_words(texts, LETTERS, unspaced=True)
    out = []
    for size in index.tables:
        padded = np.concatenate([found.hashes, np.zeros(2 * size, dtype=np.uint64)])
        reach: dict[tuple[int, int], int] = {}
        all_numbers, all_begins = _candidates(index, size, padded).T
        for at in range(0, len(all_numbers), CANDIDATES_AT_ONCE):
            numbers, begins = all_numbers[at : at + CANDIDATES_AT_ONCE], all_begins[at : at + CANDIDATES_AT_ONCE]
            sizes = index.sizes[numbers]
            slack = (MAX_EDITS * sizes).astype(np.int64)
            middle = np.clip(begins + sizes // 2, 0, len(found.hashes) - 1)
            owner = np.searchsorted(found.first, middle, side="right") - 1
            low = np.maximum(found.first[owner], begins - slack)
            high = np.minimum(found.first[owner + 1], begins + sizes + slack)
            fits = np.flatnonzero(high - low >= sizes - slack)
            fits = fits[_words_present(index, numbers[fits], found.hashes, low[fits], high[fits]) >= (sizes - slack)[fits]]
            for number, text, middle, start, stop, most in zip(*(x[fits].tolist() for x in (numbers, owner, begins + sizes // 2, low, high, slack))):
                if middle < reach.get((text, number), -1):
                    continue
                item = index.flat[index.first[number] : index.first[number] + index.sizes[number]]
                edits, first, end = closest_place(item, found.hashes[start:stop])
                if edits <= most:
                    reach[text, number] = start + end
                    begin = start - int(found.first[text])
                    out.append((text, number, begin + first, begin + end - 1, edits))
    return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Occurrences of ``benchmark`` texts (item_id, text) in ``docs`` (doc_id, text).

    Returns doc_id, item_id, first_word, last_word (from 0, words being runs of
    letters and digits, any case, or single characters in scripts without
    spaces) and edits: the words inserted, deleted or replaced, at most a fifth of the passage's. Null and empty texts, and
    passages of under four words, match nothing. Passages are taken in blocks, so
    a task never holds more than one block's keys, and every block meets every
    document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-items.count() // BLOCK)
    found = spark.createDataFrame([], _MATCH)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(build_index([r[0] for r in rows], [r[1] for r in rows]))

        def search(batch: pa.RecordBatch, index=index):
            for chunk in text_chunks(batch):
                ids = chunk.column("doc_id").to_pylist()
                matches = [(ids[m[0]], index.value.ids[m[1]], *m[2:]) for m in find_passages(index.value, chunk.column("text"))]
                columns = list(zip(*matches)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "first_word", "last_word", "edits"]
                )

        found = found.union(map_batches(texts, search, _MATCH))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage."""
    leaked = benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs.doc_id == leaked.leaked_id, "left_anti")


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
