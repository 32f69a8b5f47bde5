"""Token counts from a byte-pair vocabulary compiled into finite-state transducers.

Two deterministic transducers read a text. The first cuts it into pieces (a
word with the blank before it, a number, a run of signs or of white space).
It runs over equal chunks of many texts at once: each chunk's map from entry
state to exit state is found without knowing what came before, the maps
compose through a parallel prefix scan, and so every chunk gets its entry state.
The second reads the bytes of a piece. Its transitions carry the number of tokens
by which the piece's encoding grows; it starts anew in every piece, so all
pieces run side by side. Its states are compiled when first met and kept by the
Python worker.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tierwatch.llm.batches import map_batches, text_bytes, text_chunks
from tierwatch.sources.tables import read_table

#: Characters of a chunk of the cutting transducer.
CHUNK = 256
#: Transitions after which a worker compiles its piece transducer anew, to bound its memory.
MAX_TRANSITIONS = 750_000
#: With fewer open pieces than this, each is read to its end alone.
FEW_PIECES = 32

# what a character is to the cutting transducer
LETTER, LONE, PAIRED, L, E, NUMBER, SIGN, QUOTE, BLANK, WHITE = range(10)
CLASSES = 10
# what the cutting transducer has just read; the last three follow a quote that opened a piece
START, WORD, DIGITS, SIGNS, SPACE, SPACES, ENDED, QUOTED, QUOTED_PAIRED, QUOTED_L = range(10)
STATES = 10
HERE, BEFORE = 1, 2  # a piece starts at this character, or at the one before it


def _cut(state: int, kind: int) -> tuple[int, int]:
    """The cutting transducer's next state and output.

    After a quote that opens a piece, s, t, m, d, re, ve and ll end the piece. The last
    of several white characters goes with the next piece if it is a blank.
    """
    if state == QUOTED and kind == LONE or state == QUOTED_PAIRED and kind == E or state == QUOTED_L and kind == L:
        return ENDED, 0
    if state == QUOTED and kind in (PAIRED, L):
        return (QUOTED_L if kind == L else QUOTED_PAIRED), 0
    late = BEFORE if state in (SPACE, SPACES, QUOTED_PAIRED, QUOTED_L) else 0
    if kind in (BLANK, WHITE):
        follows = state in (SPACE, SPACES)
        return (SPACE if kind == BLANK else SPACES), 0 if follows else late | HERE
    reads = {NUMBER: DIGITS, SIGN: SIGNS, QUOTE: SIGNS}.get(kind, WORD)
    before = {QUOTED: SIGNS, QUOTED_PAIRED: WORD, QUOTED_L: WORD}.get(state, state)
    if before == reads or state == SPACE:
        return reads, late
    return (QUOTED if kind == QUOTE else reads), late | HERE


def _cut_tables() -> tuple[np.ndarray, np.ndarray]:
    """Next states and outputs at kind * STATES + state; kinds from CLASSES on open a text."""
    steps = [_cut(s, k) for k in range(CLASSES) for s in range(STATES)]
    for k in range(CLASSES):
        for s in range(STATES):
            unfinished = BEFORE if s in (QUOTED_PAIRED, QUOTED_L) else 0
            steps.append((_cut(START, k)[0], unfinished | HERE))
    return tuple(np.array(x, dtype=np.uint8) for x in zip(*steps))


NEXT, OUTPUT = _cut_tables()


@cache
def _character_classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(0x110000, SIGN, dtype=np.uint8)
    kinds = {"L": LETTER, "N": NUMBER, "Z": WHITE}
    for code in range(0x110000):
        if (kind := kinds.get(unicodedata.category(chr(code))[0])) is not None:
            out[code] = kind
    out[[*range(9, 14), 0x85]] = WHITE
    for text, kind in (("stmd", LONE), ("rv", PAIRED), ("l", L), ("e", E), ("'", QUOTE), (" ", BLANK)):
        out[[ord(c) for c in text]] = kind
    return out


def _code_points(data: np.ndarray, leads: np.ndarray) -> np.ndarray:
    """The characters that begin at ``leads`` in UTF-8 bytes."""
    first = data[leads]
    codes = first.astype(np.int32)
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        at = np.flatnonzero((first >= low) & (first < high))
        value = codes[at] & (0x7F >> size)
        for k in range(1, size):
            value = value << 6 | data[leads[at] + k] & 0x3F
        codes[at] = value
    return codes


def chunk_entries(kinds: np.ndarray) -> np.ndarray:
    """The cutting transducer's state before each chunk; ``kinds`` has a row per character and a column per chunk."""
    maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], kinds.shape[1], axis=1)
    for row in kinds:
        maps = NEXT[row * np.uint8(STATES) + maps]
    reach = 1
    while reach < maps.shape[1]:  # maps[:, i] covers the chunks i - reach + 1 to i
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    return np.append(np.uint8(START), maps[START, :-1])


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Which characters start a piece."""
    size = len(kinds)
    columns = np.full(-(-size // CHUNK) * CHUNK, CLASSES + SIGN, dtype=np.uint8)
    columns[:size] = kinds
    columns = np.ascontiguousarray(columns.reshape(-1, CHUNK).T)
    state = chunk_entries(columns)
    outputs = np.empty_like(columns)
    for row, out in zip(columns, outputs):
        step = row * np.uint8(STATES) + state
        state = NEXT[step]
        out[:] = OUTPUT[step]
    outputs = outputs.T.reshape(-1)
    starts = outputs & HERE > 0
    starts[:-1] |= outputs[1:] & BEFORE > 0
    if size == len(outputs) and state[-1] in (QUOTED_PAIRED, QUOTED_L):
        starts[-1] = True
    return starts[:size]


class PieceTransducer:
    """Counts the tokens of a piece while it reads the piece's bytes.

    An encoding is right exactly if each two tokens in a row are the encoding of
    their joint bytes. So the encoding of a beginning of the piece is its last
    token behind the encoding of what stands before that token. A state holds,
    for every ending of the bytes read that begins a token, the last token
    before that ending and the number of tokens since.
    """

    def __init__(self, tokens: dict[bytes, int], merges: dict[tuple[bytes, bytes], int]):
        self.merges = merges
        self.tokens = {t for t in tokens if self.encoded(t) == [t]}
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.clear()

    def clear(self) -> None:
        self.states = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.valid: dict[tuple[bytes, bytes], bool] = {}
        self.size = 0
        self._make_room(16)

    def _make_room(self, bits: int) -> None:
        old = (self.keys, self.targets, self.changes) if self.size else None
        self.bits = bits
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.targets = np.zeros(1 << bits, dtype=np.int32)
        self.changes = np.zeros(1 << bits, dtype=np.int8)
        if old:
            filled = np.flatnonzero(old[0] >= 0)
            self._store(*(x[filled] for x in old))

    def encoded(self, data: bytes) -> list[bytes]:
        """The encoding of ``data`` by its merges, best first."""
        parts = [data[k : k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, len(self.merges)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.merges):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, last: bytes, token: bytes) -> bool:
        if not last:
            return True
        if (last, token) not in self.valid:
            self.valid[last, token] = self.encoded(last + token) == [last, token]
        return self.valid[last, token]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and by how much the number of tokens grows."""
        read = bytes([byte])
        longer = [(begun + read, last, since) for begun, last, since in self.states[state]]
        token, since = next((t, n) for t, last, n in longer if t in self.tokens and self._follows(last, t))
        change = 1 - since
        found = (*((t, last, n + change) for t, last, n in longer if t in self.beginnings), (b"", token, 0))
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
        return number, change

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the table, or the free place where it belongs."""
        at = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)
        held = self.keys[at]
        taken = np.flatnonzero((held != keys) & (held >= 0))
        while len(taken):
            at[taken] = (at[taken] + 1) & ((1 << self.bits) - 1)
            held = self.keys[at[taken]]
            taken = taken[(held != keys[taken]) & (held >= 0)]
        return at

    def _store(self, keys: np.ndarray, targets: np.ndarray, changes: np.ndarray) -> None:
        left = np.arange(len(keys))
        while len(left):  # of several new keys for one free place, one gets it in each turn
            at = self._slots(keys[left])
            self.keys[at] = keys[left]
            won = self.keys[at] == keys[left]
            self.targets[at[won]], self.changes[at[won]] = targets[left[won]], changes[left[won]]
            left = left[~won]

    def step(self, states: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes for many pieces; compiles the transitions that are new."""
        keys = states.astype(np.int64) << 8 | read
        at = self._slots(keys)
        new = self.keys[at] < 0
        if new.any():
            wanted = np.unique(keys[new])
            made = np.array([self.compile(k >> 8, k & 255) for k in wanted.tolist()])
            self.size += len(wanted)
            if 2 * self.size > 1 << self.bits:
                self._make_room(self.bits + 2)
            self._store(wanted, made[:, 0], made[:, 1])
            at = self._slots(keys)
        return self.targets[at], self.changes[at]

    def _rest(self, state: int, data: bytes) -> int:
        """How many tokens the rest of one piece adds."""
        known, count = {}, 0
        for byte in data:
            if (step := known.get((state, byte))) is None:
                targets, changes = self.step(np.array([state]), np.array([byte]))
                step = known[state, byte] = int(targets[0]), int(changes[0])
            state, change = step
            count += change
        return count

    def counts(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece data[start : start + size]."""
        if self.size > MAX_TRANSITIONS:
            self.clear()
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        states, found = np.zeros(len(order), dtype=np.int32), np.zeros(len(order), dtype=np.int64)
        at, left = 0, int(np.searchsorted(-sizes, 0))
        while left > FEW_PIECES:
            states[:left], changes = self.step(states[:left], data[starts[:left] + at])
            found[:left] += changes
            at += 1
            left = int(np.searchsorted(-sizes, -at))
        for k in range(left):
            found[k] += self._rest(int(states[k]), data[starts[k] + at : starts[k] + sizes[k]].tobytes())
        out = np.empty_like(found)
        out[order] = found
        return out


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenCounter:
    """Token counts of texts under a byte-level byte-pair tokenizer, given as its JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        cutter, model = config["pre_tokenizer"] or {}, config["model"]
        options = [model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")]
        plain = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
        if not plain or config["normalizer"] or model["type"] != "BPE" or any(options):
            raise ValueError("only byte-level byte-pair tokenizers without a normalizer or prefix blank can be compiled")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in config["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings can't be compiled")
        letters = _byte_letters()
        spell = cache(lambda token: bytes(letters[c] for c in token))
        added = {t["content"] for t in config["added_tokens"]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.pieces = PieceTransducer(
            {spell(t): n for t, n in model["vocab"].items() if t not in added}, {(spell(a), spell(b)): k for k, (a, b) in enumerate(pairs)}
        )
        words = sorted((t.encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, words))) if words else None

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; nulls have none."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), dtype=np.int64)
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = _character_classes()[_code_points(data, leads)]
        opens = np.zeros(len(data) + 1, dtype=bool)
        opens[offsets] = True
        # strings of added tokens are one token each, and cut the text around them
        spans = np.array([m.span() for m in self.added.finditer(data)] if self.added else [], dtype=np.int64).reshape(-1, 2)
        first, last = (np.searchsorted(offsets, at, side="right") for at in (spans[:, 0], spans[:, 1] - 1))
        spans = spans[first == last]
        opens[spans.reshape(-1)] = True
        kinds[opens[leads]] += CLASSES
        starts = leads[piece_starts(kinds)]
        span = np.searchsorted(spans[:, 0], starts, side="right") - 1
        if len(spans):
            starts = starts[(span < 0) | (starts == spans[span, 0]) | (starts >= spans[span, 1])]
        sizes = np.diff(starts, append=len(data))
        found = self.pieces.counts(data, starts, sizes)
        found[np.searchsorted(starts, spans[:, 0])] = 1
        sums = np.append(0, np.cumsum(found))[np.searchsorted(starts, offsets)]
        return np.diff(sums)


@cache
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Token counts of ``docs`` (doc_id, text; other columns are ignored), a row per input row.

    ``tokenizer_file`` is a byte-level byte-pair tokenizer in the JSON format of the
    ``tokenizers`` library; counts are those of its ``encode`` without added
    special tokens. Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``
    tokens). Null and empty texts have no bytes and no tokens; repeated rows each
    keep their row; a null doc_id stays null.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batch: pa.RecordBatch):
        counter = _counter(shared.value)
        for chunk in text_chunks(batch):
            sizes = np.diff(text_bytes(chunk.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counter.count(chunk.column("text")))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = map_batches(texts, run, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 512 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer())
