"""Packs tokenized documents into full training sequences with an even mixture of sources.

Every source is a queue. A deficit round-robin fills each window from all
queues in proportion to the sources' shares of the corpus; what a queue is owed
or has taken too much carries over to the next window, and from one partition
to the next. Only lengths are planned; token ids move once.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from tierwatch.llm.batches import map_batches, text_chunks
from tierwatch.sources.storage import new_work_dir
from tierwatch.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: A queue waits until it is owed this many tokens, so documents aren't cut into crumbs.
MIN_PIECE = 128
#: Tokens that one task lays out.
SHARD_TOKENS = 2_000_000
#: Groups in which a source's running token count is taken.
BLOCKS = 1000
#: Spellings whose ids a task remembers.
REMEMBERED = 1_000_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_PLAN = "row long, starts array<long>, lengths array<long>, places array<long>"


class WordTokenizer:
    """Token ids of texts, for tokenizers that read words one by one.

    They must never join characters across a blank or a line feed, nor a
    letter with punctuation that follows it, apostrophes aside. A text then has
    the ids of its parts, so each distinct part is tokenized once and
    remembered.
    """

    #: An ASCII word, which needs no splitting and at most lower-casing, and the punctuation after it.
    PLAIN = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids are kept as 16-bit integers: the vocabulary must not exceed 65,536 tokens")
        self.model = self.tokenizer.model
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("Az") == "az"
        self.known: dict[str, bytes] = {"": b""}

    def _plain(self, word: str) -> bytes:
        if word not in self.known:
            self.known[word] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(word))
        return self.known[word]

    def _learn(self, spellings: list[str]) -> None:
        split, others = [], set()
        for spelling in spellings:
            if m := self.PLAIN.fullmatch(spelling):
                word, rest = m.groups()
                split.append((spelling, word.lower() if self.lowers else word, rest))
                others.add(rest)
            else:
                others.add(spelling)
        new = [s for s in others if s not in self.known]
        for spelling, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[spelling] = np.array(found.ids, "<u4").tobytes()
        for spelling, word, rest in split:
            self.known[spelling] = self._plain(word) + self.known[rest]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = parts.flatten().dictionary_encode()
        spellings, index = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        self._learn([s for s in spellings if s not in self.known])
        found = [self.known[s] for s in spellings]
        flat = np.frombuffer(b"".join(found), "<u4")
        sizes = np.array([len(f) // 4 for f in found], dtype=np.int64)
        begin, counts = (np.cumsum(sizes) - sizes)[index], sizes[index]
        ends = np.append(0, np.cumsum(counts))
        ids = flat[np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])]
        return np.split(ids, ends[parts.offsets.to_numpy()[1:-1] - parts.offsets[0].as_py()])


def tokenized(docs: DataFrame, definition: str, folder: str) -> DataFrame:
    """Writes every row's ids, closed with the end token, to ``folder`` and returns that table.

    Columns: row (unique), doc_id, source (null: empty), n_tokens and ids (16-bit integers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        source.alias("source"),
        F.col("text").cast("string").alias("text"),
    )
    state: dict[str, WordTokenizer] = {}

    def encode(batch: pa.RecordBatch):
        tokenizer = state.setdefault("tokenizer", None) or WordTokenizer(shared.value)
        state["tokenizer"] = tokenizer
        for chunk in text_chunks(batch):
            ids = [np.append(i, END_TOKEN) for i in tokenizer.encode(chunk.column("text"))]
            small = [i.astype("<u2").tobytes() for i in ids]
            yield pa.RecordBatch.from_arrays(
                [*(chunk.column(c) for c in ("row", "doc_id", "source")), pa.array([len(i) for i in ids], pa.int64()), pa.array(small, pa.binary())],
                names=["row", "doc_id", "source", "n_tokens", "ids"],
            )

    map_batches(rows, encode, "row long, doc_id long, source string, n_tokens long, ids binary").write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def lay_out(docs: pd.DataFrame) -> pd.DataFrame:
    """Places one shard's documents in the token stream by deficit round-robin.

    ``docs`` has row, source, position (in the source's queue), start and n_tokens
    (the part of the document that lies in this shard); share
    and served (the source's part of the corpus, and its tokens in earlier
    shards); and begin (all tokens in earlier shards). Returns each document's
    pieces: starts within the document, lengths and places in the stream.
    """
    docs = docs.sort_values(["source", "position"], kind="stable")
    queues = [group for _, group in docs.groupby("source", sort=True)]
    sizes = [q["n_tokens"].tolist() for q in queues]
    rows = [list(zip(q["row"], q["start"])) for q in queues]
    left = np.array([sum(s) for s in sizes])
    share = np.array([q["share"].iloc[0] for q in queues])
    place = int(docs["begin"].iloc[0])
    owed = share * place - np.array([q["served"].iloc[0] for q in queues])
    at, done = [0] * len(queues), [0] * len(queues)
    pieces: dict[tuple[int, int], tuple[list, list, list]] = {}
    while left.any():
        room = min(SEQUENCE_TOKENS - place % SEQUENCE_TOKENS, int(left.sum()))
        owed += share * room
        amounts = np.minimum(np.floor(np.maximum(owed, 0)).astype(np.int64), left)
        amounts[(amounts < MIN_PIECE) & (amounts < left)] = 0
        order = np.argsort(-owed, kind="stable")
        over = np.cumsum(amounts[order]) - room
        amounts[order] -= np.clip(over, 0, amounts[order])
        spare = room - int(amounts.sum())
        for k in order:  # rounding, waiting queues and empty ones leave room: the one owed most fills it
            more = min(spare, int(left[k] - amounts[k]))
            amounts[k] += more
            spare -= more
        owed -= amounts
        left -= amounts
        for k in np.flatnonzero(amounts).tolist():
            wanted = int(amounts[k])
            while wanted:
                length = min(wanted, sizes[k][at[k]] - done[k])
                starts, lengths, places = pieces.setdefault(rows[k][at[k]], ([], [], []))
                starts.append(rows[k][at[k]][1] + done[k])
                lengths.append(length)
                places.append(place)
                place += length
                wanted -= length
                done[k] += length
                if done[k] == sizes[k][at[k]]:
                    at[k], done[k] = at[k] + 1, 0
    return pd.DataFrame([(row, *p) for (row, _), p in pieces.items()], columns=["row", "starts", "lengths", "places"])


def _planned(lengths: DataFrame) -> DataFrame:
    """Pieces of every document, from (row, source, n_tokens)."""
    by_block = Window.partitionBy("source", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    total = lengths.agg(F.sum("n_tokens")).first()[0] or 0
    shards = max(1, -(-total // SHARD_TOKENS))
    blocked = lengths.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(BLOCKS)))
    blocks = blocked.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    blocks = blocks.withColumn("ahead", before("block_tokens", earlier)).withColumn(
        "source_tokens", F.sum("block_tokens").over(Window.partitionBy("source"))
    )
    # shards cut each queue into equal parts, so all queues of a shard run out together
    width = F.ceil(F.col("source_tokens") / shards)
    low = F.greatest(F.col("position"), F.col("shard") * F.col("width"))
    high = F.least(F.col("position") + F.col("n_tokens"), (F.col("shard") + 1) * F.col("width"))
    placed = (
        blocked.withColumn("within", before("n_tokens", by_block))
        .join(blocks, ["source", "block"])
        .withColumn("position", F.col("ahead") + F.col("within"))
        .withColumn("width", width)
        .withColumn("shard", F.explode(F.expr("sequence(position div width, (position + n_tokens - 1) div width)")))
        .select(
            "row",
            "source",
            "shard",
            low.alias("position"),
            (low - F.col("position")).alias("start"),
            (high - low).alias("n_tokens"),
            (F.col("source_tokens") / total).alias("share"),
        )
    )
    sums = placed.groupBy("shard", "source").agg(F.sum("n_tokens").alias("tokens"))
    served = sums.withColumn("served", before("tokens", Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)))
    # one row per shard of SHARD_TOKENS tokens
    stream = sums.groupBy("shard").agg(F.sum("tokens").alias("tokens")).withColumn(
        "begin", before("tokens", Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    )
    carried = placed.join(served.drop("tokens"), ["shard", "source"]).join(stream.drop("tokens"), "shard")
    return carried.groupBy("shard").applyInPandas(lay_out, _PLAN)


def pack(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Packs ``docs`` (doc_id, text and, if there, source) into sequences of 4096 tokens.

    Every row's ids and one end token lie in the sequences exactly once, cut
    where a window or a queue's turn ends; only the last sequence can be
    shorter. Null and empty texts have the end token alone; a null or missing source is
    a source of its own; repeated rows are packed as often as they occur.
    Returns a row per piece: doc_id, start, length, ids_crc32 (of the ids as
    little-endian 32-bit integers), doc_tokens, sequence_id and offset.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = tokenized(docs, file.read(), new_work_dir(spark, "packing"))
    plan = _planned(tokens.select("row", "source", "n_tokens"))

    def cut(batch: pa.RecordBatch):
        out = []
        for doc_id, size, ids, starts, lengths, places in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            ids = np.frombuffer(ids, "<u2").astype("<u4")
            for start, length, place in zip(starts, lengths, places):
                crc = zlib.crc32(ids[start : start + length])
                out.append((doc_id, start, length, crc, size, place // SEQUENCE_TOKENS, place % SEQUENCE_TOKENS))
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*out)) or [[]] * 7], names=names)

    return map_batches(tokens.join(plan, "row").select("doc_id", "n_tokens", "ids", "starts", "lengths", "places"), cut, _PIECES)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents, packed into training sequences."""
    return pack(read_table(spark, tables_dir, "documents"), default_tokenizer())
