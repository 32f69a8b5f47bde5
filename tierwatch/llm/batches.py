"""Arrow batches of text: running a function over them, and words found with numpy.

``map_batches`` runs a generator function over a frame's Arrow batches.
``split_words`` finds and hashes the words of many texts in a few numpy
passes over their shared UTF-8 buffer, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierwatch.sources.storage import ship_package

#: UTF-8 bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random 64-bit value for each byte, so that word hashes don't depend on byte order in the alphabet.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function of one record batch that yields record batches."""
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            yield from function(batch)
        pa.default_memory_pool().release_unused()  # later stages reuse this worker

    return df.mapInArrow(run, schema)


def text_chunks(batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``chunk_bytes`` of text each (one longer text forms its own)."""
    if batch.num_rows == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + chunk_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


class Words(NamedTuple):
    """Words of a list of texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte that belongs to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
BY_SPACE = byte_table(b"\t\n\x0b\x0c\r ")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


#: Powers are looked up as a coarse and a fine factor, so that no table grows with the text.
_FINE_STEPS = 4096


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_FINE, _FINE_INVERSE = _powers(_BASE, _FINE_STEPS), _powers(_BASE_INVERSE, _FINE_STEPS)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans values[start:end], equal for equal spans wherever they lie."""
    coarse, coarse_inverse = (_powers(pow(base, _FINE_STEPS, 1 << 64), len(values) // _FINE_STEPS + 1) for base in (_BASE, _BASE_INVERSE))
    weighted = np.multiply.outer(coarse, _FINE).reshape(-1)[: len(values)]
    weighted *= values
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(weighted, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * coarse_inverse[starts // _FINE_STEPS] * _FINE_INVERSE[starts % _FINE_STEPS])


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array and each text's offset in it (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last bytes of the characters of scripts written without spaces.

    These are Chinese and Japanese, Thai, Lao, Tibetan, Burmese and Khmer.
    """
    at = np.flatnonzero(data >= 0xE0)
    lead, second = data[at], data[at + 1]
    found = (lead >= 0xE3) & (lead <= 0xE9)
    found |= (lead == 0xE0) & (second >= 0xB8)
    found |= (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    found |= (lead == 0xEF) & (second >= 0xA4) & (second <= 0xAB)
    found |= (lead == 0xF0) & (second >= 0xA0)
    return at[found], at[found] + np.where(lead[found] == 0xF0, 3, 2)


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = BY_SPACE, longest: int | None = None, unspaced: bool = False
) -> Words:
    """Words of every text, with A-Z lower-cased: maximal runs of ``word_bytes``.

    With ``longest``, a longer run counts as several words of that many bytes.
    With ``unspaced``, each character of a script without spaces is a word.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    if unspaced:
        heads, tails = _unspaced(data)
        opens[heads], closes[tails] = True, True
        before, after = heads[heads > 0] - 1, tails[tails < len(data) - 1] + 1
        closes[before], opens[after] = inside[before], inside[after]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if longest and len(starts) and (ends - starts).max() > longest:
        pieces = -(-(ends - starts) // longest)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + number * longest
        ends = np.minimum(starts + longest, np.repeat(ends, pieces))
    hashes = span_hashes(BYTE_VALUES[data], starts, ends)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def split_words_in_parts(texts: pa.Array, word_bytes: np.ndarray, longest: int | None, part_bytes: int) -> Words:
    """``split_words`` for many texts, with working memory for ``part_bytes`` of them at a time."""
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [split_words(p.column("text"), word_bytes, longest) for p in text_chunks(batch, chunk_bytes=part_bytes)]
    if not parts:
        return split_words(texts, word_bytes, longest)
    at = np.cumsum([0] + [len(p.data) for p in parts])
    count = np.cumsum([0] + [len(p.starts) for p in parts])
    return Words(
        np.concatenate([p.data for p in parts]),
        np.concatenate([p.offsets[:-1] + a for p, a in zip(parts, at)] + [at[-1:]]),
        np.concatenate([p.starts + a for p, a in zip(parts, at)]),
        np.concatenate([p.ends + a for p, a in zip(parts, at)]),
        np.concatenate([p.hashes for p in parts]),
        np.concatenate([p.first[:-1] + c for p, c in zip(parts, count)] + [count[-1:]]),
    )


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct hashes of ``size`` consecutive words, sorted.

    A text with fewer words has the hash of its whole word sequence; one without words has none.
    """
    h = words.hashes
    count = max(0, len(h) - size + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_BASE) + h[k : k + count]
    rolled = mix(rolled)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(rolled[a : b - size + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            out.append(found[keep])
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = np.uint64((int(whole) * _BASE + int(x)) % (1 << 64))
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
