"""Licence notices in documents, by a generalised suffix automaton of licence texts.

The automaton holds every word sequence of every notice. A text streams
through it and yields, at each word, the longest sequence of words ending there
that some notice contains; long matches that follow one notice's order are
chained into one covered span.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tierwatch.llm.batches import map_batches
from tierwatch.llm.license_texts import NAMES, TEMPLATES
from tierwatch.sources.tables import read_table

#: Words that a match needs, and that may lie between two matches of a chain, in the text and in the notice.
MIN_MATCH, MAX_GAP = 5, 12
#: Share of a notice's words that its chain must cover.
MIN_COVERAGE = 0.6

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_SPANS = "array<struct<label: string, first_word: long, last_word: long, coverage: double>>"
_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    f"base_labels string, labels string, score double, spans {_SPANS}"
)


def fold_words(text: str) -> list[bytes]:
    """Lower-cased words (ASCII letters, digits and all non-ASCII characters) as UTF-8."""
    return text.encode().translate(_FOLD).split()


class SuffixAutomaton:
    """All word sequences of several texts, with the places where each ends."""

    def __init__(self, texts: list[list[bytes]]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.links)), key=lambda s: -self.lengths[s]):
            self.ends[self.links[state]] |= self.ends[state]
        self.words = {word for words in texts for word in words}

    def _new(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        self.ends.append(set())
        return len(self.links) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the words of ``state`` and ``word``, set apart from longer sequences if needed."""
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._new(dict(self.steps[target]), self.links[target], self.lengths[state] + 1)
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new, state = self._new({}, 0, self.lengths[last] + 1), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, word, self.steps[state][word])
        return new

    def longest_matches(self, words: Iterable[bytes], at_least: int) -> list[tuple[int, int, int]]:
        """(end, length, state) of every match of ``at_least`` words that the next word doesn't prolong."""
        out, state, length, place = [], 0, 0, -1
        for place, word in enumerate(words):
            if word not in self.steps[state]:
                if length >= at_least:
                    out.append((place - 1, length, state))
                while state > 0 and word not in self.steps[state]:
                    state = self.links[state]
                length = self.lengths[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
        if length >= at_least:
            out.append((place, length, state))
        return out


class LicenseScanner:
    """Finds licence names and notices in word lists."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, names: dict[str, str] = NAMES):
        self.labels = [label for label, _ in templates]
        texts = [fold_words(text) for _, text in templates]
        self.sizes = [len(t) for t in texts]
        self.automaton = SuffixAutomaton(texts)
        self.names = [(b" " + b" ".join(fold_words(n)) + b" ", label) for n, label in names.items()]
        self.run = re.compile(b"\x01{%d,}" % MIN_MATCH)

    def name_places(self, words: list[bytes], folded: bytes) -> list[tuple[int, str]]:
        """(first word, label) of every place where a licence's name stands."""
        out, line = [], b""
        for name, label in self.names:
            if all(word in folded for word in name.split()):
                line = line or b" " + b" ".join(words) + b" "
                at, seen, before = line.find(name), 0, 0
                while at >= 0:
                    before += line.count(b" ", seen, at)
                    seen = at
                    out.append((before, label))
                    at = line.find(name, at + 1)
        return sorted(out)

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, first word, last word, share of the notice) of every covered notice."""
        known = bytes(map(self.automaton.words.__contains__, words))
        chains: dict[int, list[list[int]]] = {}
        near: dict[int, list[list[int]]] = {}
        for run in self.run.finditer(known):
            for end, length, state in self.automaton.longest_matches(words[run.start() : run.end()], MIN_MATCH):
                end += run.start()
                for number, place in sorted(self.automaton.ends[state]):
                    own = chains.setdefault(number, []), near.setdefault(number, [])
                    self._chain(*own, end - length + 1, end, place - length + 1, place)
        found = [
            (self.labels[number], first, last, covered / self.sizes[number])
            for number, own in chains.items()
            for first, last, _, covered in own
            if covered >= MIN_COVERAGE * self.sizes[number]
        ]
        return sorted(found, key=lambda s: (s[1], s[2], s[0]))

    @staticmethod
    def _chain(chains: list[list[int]], near: list[list[int]], first: int, last: int, start: int, end: int) -> None:
        """Appends a match to the notice's first chain that it continues, else begins a chain.

        A chain is [first word, last word, last place in the notice, words covered].
        ``near`` holds those that a match can still reach; matches come in text order.
        """
        near[:] = [chain for chain in near if first - chain[1] - 1 <= MAX_GAP]
        for chain in near:
            gap, jump = first - chain[1] - 1, start - chain[2] - 1
            overlap = max(0, -gap, -jump)
            if gap <= MAX_GAP and jump <= MAX_GAP and last > chain[1] and end > chain[2] and overlap <= last - first:
                chain[1:] = [last, end, chain[3] + last - first + 1 - overlap]
                return
        near.append([first, last, end, last - first + 1])
        chains.append(near[-1])


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence names and notices in every row of ``docs`` (doc_id, text); null texts are empty.

    Returns doc_id; n_words; n_base, first_word and last_word (count, smallest
    and largest first word of the places where a licence's name stands, words
    counted from 0); base_labels (of the names) and labels (of names and
    notices), sorted and comma-joined; score (largest covered share of a notice,
    at least 0.5 where a name stands, else 0 without a notice) and the notices' spans.
    """

    def scan(batch: pa.RecordBatch):
        scanner, rows = LicenseScanner(), []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            folded = (text.as_py() or "").encode().translate(_FOLD)
            words = folded.split()
            places, spans = scanner.name_places(words, folded), scanner.spans(words)
            base = {label for _, label in places}
            rows.append(
                {
                    "doc_id": doc_id,
                    "n_words": len(words),
                    "n_base": len(places),
                    "first_word": places[0][0] if places else None,
                    "last_word": places[-1][0] if places else None,
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {s[0] for s in spans})),
                    "score": max([0.5 * bool(base), *(min(1.0, s[3]) for s in spans)]),
                    "spans": [dict(zip(("label", "first_word", "last_word", "coverage"), s)) for s in spans],
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, scan, _SCHEMA)


_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64())]
    + [("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    + [("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())])))]
)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names, labels and score of every document."""
    return license_scan(read_table(spark, tables_dir, "documents")).drop("spans")
