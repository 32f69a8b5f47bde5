"""Credentials in documents, found through a trigram index.

Each rule's regular expression yields a Boolean query over the three-byte
sequences that any match must contain. Every block of documents gets an
inverted index of the sequences that the rules ask for; intersected postings
name the documents on which a rule's expression runs. Rules with no such
sequence run on every document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from re import _constants as ops, _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from tierwatch.llm.batches import map_batches, text_bytes, text_chunks
from tierwatch.sources.storage import ship_package
from tierwatch.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``size`` characters are secrets."""

    kind: str
    pattern: str
    group: int = 0
    size: int = 1
    base: bool = False
    flags: int = re.ASCII


RULES = [
    Rule("assign", r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6, True, re.A | re.I),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, True),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24, True),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
#: Most strings that a part of an expression may stand for and still be spelled out.
MAX_SPELLINGS = 64

#: All of these must hold: one of these strings' sequences must all occur.
Query = list[list[frozenset[int]]]


def trigrams(text: str) -> frozenset[int]:
    """Three-byte sequences of a text, with A-Z lower-cased, as integers."""
    b = text.lower().encode()
    return frozenset(b[i] << 16 | b[i + 1] << 8 | b[i + 2] for i in range(len(b) - 2))


def _spellings(item) -> set[str] | None:
    """Every string that one parsed item can match, or None if there are too many."""
    op, value = item
    if op is ops.LITERAL:
        return {chr(value)}
    if op is ops.SUBPATTERN:
        return _joined(value[3])
    if op is ops.BRANCH:
        parts = [_joined(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.IN and all(x[0] is ops.LITERAL for x in value):
        return {chr(x[1]) for x in value}
    if op is ops.MAX_REPEAT and value[:2] == (0, 1):
        inner = _joined(value[2])
        return None if inner is None else inner | {""}
    return None


def _joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        more = _spellings(item)
        if more is None or len(out) * len(more) > MAX_SPELLINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> Query:
    """The sequences that every match of ``pattern`` contains; empty if there are none to rely on."""
    query: Query = []
    run = {""}

    def close():
        if min(map(len, run)) >= 3:
            query.append(sorted({trigrams(s) for s in run}, key=sorted))

    for item in parser.parse(pattern):
        more = _spellings(item)
        if more is not None and len(run) * len(more) <= MAX_SPELLINGS:
            run = {a + b for a in run for b in more}
        else:
            close()
            run = more if more is not None else {""}
    close()
    return query


class SecretFinder:
    """Compiled rules with their trigram queries."""

    def __init__(self, rules: list[Rule] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, rule.flags), trigram_query(rule.pattern)) for rule in rules]
        self.wanted = np.zeros(1 << 24, dtype=bool)
        for _, _, query in self.rules:
            for choice in query:
                for sequences in choice:
                    self.wanted[list(sequences)] = True

    def postings(self, texts: pa.Array) -> dict[int, np.ndarray]:
        """For each sequence that a rule asks for, the texts that contain it."""
        data, offsets = text_bytes(texts)
        if len(data) < 3:
            return {}
        lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint32)
        codes = lower[:-2] << np.uint32(16) | lower[1:-1] << np.uint32(8) | lower[2:]
        at = np.flatnonzero(self.wanted[codes])
        owner = np.searchsorted(offsets, at, side="right") - 1
        within = at + 3 <= offsets[owner + 1]
        pairs = np.unique(codes[at[within]].astype(np.int64) << 32 | owner[within])
        sequences, first = np.unique(pairs >> 32, return_index=True)
        return dict(zip(sequences.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:])))

    def candidates(self, query: Query, postings: dict[int, np.ndarray], count: int) -> np.ndarray:
        """Texts that can match: for every part of the query, all sequences of one of its choices."""
        found, none = np.arange(count), np.zeros(0, dtype=np.int64)
        for choice in query:
            either = none
            for sequences in choice:
                own = found
                for s in sequences:
                    own = np.intersect1d(own, postings.get(s, none), assume_unique=True)
                either = np.union1d(either, own)
            found = either
        return found

    def find(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """Per text the secrets: (start, rule number, end, start of the secret value), in code points, in order."""
        out: list[list] = [[] for _ in range(len(texts))]
        bodies, postings = texts.to_pylist(), self.postings(texts)
        for number, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, postings, len(texts)).tolist():
                for m in pattern.finditer(bodies[i] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.size:
                        out[i].append((m.start(), number, m.end(), m.start(rule.group)))
        for spans in out:
            spans.sort()
        return out


def _described(spans: list[tuple], rules: list[Rule]) -> str:
    return ",".join(f"{rules[number].kind}:{start}:{end}" for start, number, end, _ in spans)


def secret_scan(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text); null texts are empty.

    Returns doc_id, a count n_<kind> for every base rule, base_sha256 (SHA-256 of
    the base rules' spans) and spans: kind:start:end of every secret, in code
    points with the end exclusive, ordered by start and then by rule.
    """
    base = [rule.kind for rule in rules if rule.base]

    def scan(batch: pa.RecordBatch):
        finder = SecretFinder(rules)
        for chunk in text_chunks(batch):
            found = finder.find(chunk.column("text"))
            kinds = [[rules[s[1]].kind for s in spans] for spans in found]
            of_base = [_described([s for s in spans if rules[s[1]].base], rules) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id")]
                + [pa.array([k.count(kind) for k in kinds], pa.int64()) for kind in base]
                + [
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in of_base], pa.string()),
                    pa.array([_described(spans, rules) for spans in found], pa.string()),
                ],
                names=["doc_id", *(f"n_{k}" for k in base), "base_sha256", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = "".join(f"n_{k} long, " for k in base)
    return map_batches(texts, scan, f"doc_id long, {counts}base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with the secret values in column text replaced by ``mask``; n_chars follows if it is there."""
    ship_package(docs.sparkSession)

    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = SecretFinder(rules)
        for series in batches:
            texts = pa.array(series, pa.string())
            out = []
            for chunk in text_chunks(pa.RecordBatch.from_arrays([texts], names=["text"])):
                bodies = chunk.column("text").to_pylist()
                for body, spans in zip(bodies, finder.find(chunk.column("text"))):
                    parts, at = [], 0
                    for start, end in sorted((s[3], s[2]) for s in spans):
                        if end > at:
                            parts += [body[at : max(at, start)], mask if start >= at else ""]
                            at = end
                    out.append("".join(parts) + body[at:] if parts else body)
            yield pd.Series(out, dtype=object)

    # the iterator form lets a task build the rules' table once
    replace = F.pandas_udf(masked, StringType())
    out = docs.withColumn("text", replace(F.col("text").cast("string")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of each base kind and all spans."""
    return secret_scan(read_table(spark, tables_dir, "documents"))
