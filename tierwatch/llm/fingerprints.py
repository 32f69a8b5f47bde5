"""Fingerprints of documents from the phrases of their Lempel-Ziv parse.

A text's words are cut into the shortest phrases it has not shown before. Texts that
compress well together share phrases; minimum hashes of the phrase sets
estimate the share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

from tierwatch.llm.batches import mix, span_hashes, split_words, text_chunks

#: Minimum hashes in a fingerprint, a power of two; each keeps 8 bits.
SIGNATURE = 128
#: Longer words, and scripts without spaces, are read in pieces of this many bytes.
LONGEST_WORD = 12


def phrase_ends(symbols: list[int]) -> list[int]:
    """Ends of the phrases: each is the shortest sequence of symbols that is no earlier phrase.

    Symbols are below 2**32. What remains at the end repeats an earlier phrase and adds none.
    """
    longer: dict[int, int] = {}  # phrase number and next symbol -> number of the longer phrase
    phrase, ends = 0, []
    for place, symbol in enumerate(symbols, 1):
        step = phrase << 32 | symbol
        if step in longer:
            phrase = longer[step]
        else:
            ends.append(place)
            longer[step] = len(ends)
            phrase = 0
    return ends


def signature(phrases: np.ndarray) -> str:
    """Minimum hashes of a set of 64-bit phrase hashes, in hexadecimal; empty for an empty set.

    The hashes fall into bins by their first bits, and each bin keeps its
    lowest. An empty bin borrows from the next filled one, with the distance
    mixed in.
    """
    if len(phrases) == 0:
        return ""
    hashes = np.sort(phrases)
    bins = (hashes >> np.uint64(64 - SIGNATURE.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    places = np.arange(SIGNATURE)
    lender = np.searchsorted(bins[first], places) % len(first)
    distance = ((bins[first][lender] - places) % SIGNATURE).astype(np.uint64)
    return (mix(hashes[first][lender] + distance) >> np.uint64(56)).astype(np.uint8).tobytes().hex()


def fingerprints(texts: pa.Array) -> list[str]:
    """Every text's fingerprint; texts without words, nulls included, have an empty one."""
    words = split_words(texts, longest=LONGEST_WORD)
    symbols = (words.hashes >> np.uint64(32)).astype(np.int64)
    bounds = words.first.tolist()
    ends = [np.array(phrase_ends(symbols[a:b].tolist()), dtype=np.int64) + a for a, b in zip(bounds, bounds[1:])]
    starts = [np.append(a, e[:-1])[: len(e)] for a, e in zip(bounds, ends)]
    hashes = span_hashes(words.hashes, np.concatenate(starts), np.concatenate(ends))
    cuts = np.cumsum([len(e) for e in ends])[:-1]
    return [signature(h) for h in np.split(hashes, cuts)]


@F.pandas_udf(StringType())
def phrase_fingerprint(texts: pd.Series) -> pd.Series:
    """Column function: the fingerprint of each text. Equal texts have equal fingerprints."""
    chunks = text_chunks(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"]))
    return pd.Series([f for chunk in chunks for f in fingerprints(chunk.column("text"))], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases that two texts have in common, 0 to 1, from their fingerprints.

    Two empty texts are alike (1); an empty text is unlike any other (0).
    """
    places = F.sequence(F.lit(0), F.lit(SIGNATURE - 1))
    pair = lambda text, i: F.substring(text, i * 2 + 1, F.lit(2))
    equal = F.aggregate(places, F.lit(0), lambda n, i: n + (pair(a, i) == pair(b, i)).cast("int"))
    # different minimum hashes still agree in their 8 bits once in 256 times
    share = F.greatest(F.lit(0.0), (equal / F.lit(float(SIGNATURE)) - 1 / 256) / (1 - 1 / 256))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(share)
