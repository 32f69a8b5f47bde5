"""Near-duplicate documents: MinHash with tensored banding, links confirmed on full shingle sets.

A table key combines one key from each of two small collections of half keys,
so 2 x 10 half keys of 4 minhashes give 100 tables of 8 minhashes: 80 minhash
functions instead of 800. Lower thresholds take more half keys. In every table bucket the most typical documents
lead, and each member is compared with the leaders, so a bucket of copies
costs as many comparisons as it has documents. Most documents are then in the
component of their bucket's leaders. Those outside meet all members with their
full shingle sets, block against block, so no link within a bucket is lost, while
only links that join components ever become rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tierwatch.llm.batches import map_batches, mix, shingles, split_words, text_chunks
from tierwatch.llm.components import connected_components
from tierwatch.llm.id_filters import split_by_ids
from tierwatch.sources.storage import materialize
from tierwatch.sources.tables import read_table

SHINGLE_WORDS = 5
#: Percentage of the union that two sets must share, unless the caller sets another.
MIN_SHARED_PERCENT = 85
ROWS_PER_HALF = 4
#: Chance that two sets just at the threshold share no half key of one collection.
MISSED = 1 / 1600
#: Members of each bucket that all its members are compared with.
LEADERS = 3

#: Shingles and documents of a block that is compared with another block (a longer document is a block of its own).
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 100_000, 500
#: UTF-8 bytes of text whose shingles are found at once (a longer text is handled alone).
PART_BYTES = 1_000_000
#: Distinct shingles that two blocks are compared by at once.
COMPARED_AT_ONCE = 4096

_SKETCH = "doc_id long, n_shingles long, digest1 long, digest2 long, halves array<long>, minhashes binary"


def half_keys_for(percent: int) -> int:
    """Half keys in each collection, so that links at the threshold meet in some table: 10 for 85 %, 15 for 80 %."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.999) ** ROWS_PER_HALF)))


def _hash_functions(half_keys: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    count = 2 * half_keys * ROWS_PER_HALF
    draw = rng.integers(0, 1 << 32, (2, count), dtype=np.uint32)
    return (draw[0] | np.uint32(1))[:, None], draw[1][:, None]


def _minhashes(found: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    out = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(out, (short[at : at + 4096] * factors + shifts).min(axis=1), out=out)
    return out


def _sketch(batch: pa.RecordBatch, half_keys: int):
    factors, shifts = _hash_functions(half_keys)
    for chunk in text_chunks(batch, chunk_bytes=PART_BYTES):
        sets = shingles(split_words(chunk.column("text")), SHINGLE_WORDS)
        signatures = np.stack([_minhashes(s, factors, shifts) for s in sets])
        rows = signatures.reshape(len(sets), 2 * half_keys, ROWS_PER_HALF).astype(np.uint64)
        halves = np.broadcast_to(np.arange(2 * half_keys, dtype=np.uint64), rows.shape[:2])
        for k in range(ROWS_PER_HALF):
            halves = mix(halves * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        digests = np.array([[s.sum(), mix(s).sum()] for s in sets], dtype=np.uint64).view(np.int64)
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(len(sets) + 1) * 2 * half_keys, pa.int32()), pa.array(halves.reshape(-1).view(np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [
                chunk.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests[:, 0]),
                pa.array(digests[:, 1]),
                lists,
                pa.array([x.tobytes() for x in signatures.astype(np.uint16)], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "digest1", "digest2", "halves", "minhashes"],
        )


def _least_agreement(count: int, percent: int) -> float:
    """How many of ``count`` minhashes a linked pair shares, but for a chance of one in ten million.

    A link at the threshold agrees in that share of the functions; the cut lies over
    five standard deviations below that.
    """
    share = percent / 100
    return share * count - 5.2 * (share * (1 - share) * count) ** 0.5


def _signatures(minhashes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(minhashes.to_pylist()), np.uint16).reshape(len(minhashes), -1)


def _likely(batch: pa.RecordBatch, percent: int):
    """Keeps pairs whose minhashes agree about as often as a link's would."""
    if batch.num_rows:
        a, b = _signatures(batch.column("ma")), _signatures(batch.column("mb"))
        keep = (a == b).sum(axis=1) >= _least_agreement(a.shape[1], percent)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _shingle_sets(batch: pa.RecordBatch):
    """Each text's full shingle set, as sorted 64-bit hashes."""
    for chunk in text_chunks(batch, chunk_bytes=PART_BYTES):
        sets = shingles(split_words(chunk.column("text")), SHINGLE_WORDS)
        yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array([x.tobytes() for x in sets], pa.binary())], names=["doc_id", "hashes"])


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    flat = [np.concatenate(sets) for sets in (left, right)]
    common = np.intersect1d(*flat)
    places, rows = [], []
    for sets, values in zip((left, right), flat):
        at = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
        found = common[at] == values if len(common) else np.zeros(len(values), dtype=bool)
        places.append(at[found])
        rows.append(np.repeat(np.arange(len(sets)), [len(s) for s in sets])[found])
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(common), COMPARED_AT_ONCE):
        held = []
        for sets, place, row in zip((left, right), places, rows):
            part = (place >= start) & (place < start + COMPARED_AT_ONCE)
            held.append(np.zeros((len(sets), COMPARED_AT_ONCE), dtype=np.float32))
            held[-1][row[part], place[part] - start] = 1
        out += held[0] @ held[1].T
    return out.astype(np.int64)


def _links_between_blocks(batch: pa.RecordBatch, percent: int):
    """Enough links between the documents of two blocks to join all components that any link joins."""
    for row in range(batch.num_rows):
        blocks = [batch.column(side)[row].values for side in ("one", "other")]
        ids, components = ([x.field(c).to_numpy() for x in blocks] for c in ("doc_id", "component"))
        sets = [[np.frombuffer(h, np.uint64) for h in x.field("hashes").to_pylist()] for x in blocks]
        shared = shared_counts(*sets)
        sizes = [np.array([len(s) for s in x]) for x in sets]
        linked = 100 * shared >= percent * (sizes[0][:, None] + sizes[1] - shared)
        i, j = np.nonzero(linked & (shared > 0) & (components[0][:, None] != components[1]))
        joined = np.stack([components[0][i], components[1][j]])
        _, first = np.unique(np.sort(joined, axis=0), axis=1, return_index=True)
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while x in above:
                x = above[x]
            return x

        kept = []
        for k in first.tolist():
            x, y = top(int(joined[0, k])), top(int(joined[1, k]))
            if x != y:
                above[max(x, y)] = min(x, y)
                kept.append(k)
        yield pa.RecordBatch.from_arrays([pa.array(ids[0][i[kept]]), pa.array(ids[1][j[kept]])], names=["a", "b"])


def _confirmed(batch: pa.RecordBatch, percent: int):
    """Keeps pairs of texts whose full shingle sets overlap enough."""
    for part in text_chunks(batch, "text_b", PART_BYTES):
        left = shingles(split_words(part.column("text_a")), SHINGLE_WORDS)
        right = shingles(split_words(part.column("text_b")), SHINGLE_WORDS)
        keep = []
        for x, y in zip(left, right):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared) and shared > 0)
        yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _tables(classes: DataFrame, half_keys: int) -> DataFrame:
    """The buckets of every document: doc_id, typical (how common its half keys are), fine and bucket.

    Half keys that one document alone holds can't meet in a table, so they form
    no table keys. Each table also has a finer key of 12 minhashes (fine = 1),
    which gives the subgroups of a large bucket leaders of their own.
    """
    following = F.element_at("halves", (F.col("side") + 1) % half_keys + 1)
    halves = classes.select("doc_id", "halves", F.posexplode("halves").alias("side", "half")).select(
        "doc_id", "side", "half", F.when(F.col("side") < half_keys, following).alias("next")
    )
    shared = halves.groupBy("half").agg(F.count("*").alias("holders")).where("holders > 1")
    live = (
        halves.join(shared, "half")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("side") < half_keys, F.struct("half", "next"))).alias("u"),
            F.collect_list(F.when(F.col("side") >= half_keys, F.col("half"))).alias("v"),
            F.sum("holders").alias("typical"),
        )
    )
    keys = F.array(F.xxhash64("u.half", "v"), F.xxhash64("u.half", "v", "u.next"))
    return (
        live.select("doc_id", "typical", F.explode("u").alias("u"), "v")
        .select("doc_id", "typical", "u", F.explode("v").alias("v"))
        .select("doc_id", "typical", F.posexplode(keys).alias("fine", "bucket"))
    )


def _with_leaders(tables: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents to compare: every bucket member with the bucket's leaders."""
    order = Window.partitionBy("bucket").orderBy(F.desc("typical"), "doc_id")
    leaders = (
        tables.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= LEADERS)
        .select("bucket", F.col("doc_id").alias("b"), F.col("typical").alias("typical_b"))
    )
    ahead = (F.col("typical_b") > F.col("typical")) | ((F.col("typical_b") == F.col("typical")) & (F.col("b") < F.col("doc_id")))
    return tables.join(leaders, "bucket").where(ahead).select(F.col("doc_id").alias("a"), "b").distinct()


def _between_components(texts: DataFrame, tables: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join components whose documents share a bucket.

    In each bucket the members outside its largest component must meet all
    members. Documents are put into blocks with others that have the same
    typical document in a bucket, so a bucket is few blocks, and two blocks that share many
    buckets meet once. They meet with their full shingle sets, and only links that join components
    become rows: fewer than there are documents.
    """
    placed = tables.where("fine = 0").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = placed.select("bucket", "doc_id", "typical", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mixed = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"), F.max(F.struct("typical", "doc_id")).alias("leader"))
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.max("leader").alias("leader"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    outside = (F.col("component") != F.col("largest")).alias("outside")
    met = materialize(members.join(mixed, "bucket").select("bucket", "doc_id", "n_shingles", "component", "leader", outside))
    documents = met.groupBy("doc_id").agg(
        F.max("leader").alias("leader"), F.max("outside").alias("ever_outside"), F.first("n_shingles").alias("n_shingles"), F.first("component").alias("component")
    )
    group = ["leader", "ever_outside"]
    sizes = documents.groupBy(*group).agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"))
    block = F.xxhash64(*group, F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    blocked = materialize(documents.join(sizes, group).select("doc_id", "component", block.alias("block")))
    sets = map_batches(_texts_of(texts, blocked.select("doc_id")), _shingle_sets, "doc_id long, hashes binary")
    blocks = materialize(sets.join(blocked, "doc_id").groupBy("block").agg(F.collect_list(F.struct("doc_id", "component", "hashes")).alias("members")))
    in_buckets = met.join(blocked.select("doc_id", "block"), "doc_id").groupBy("bucket", "block").agg(F.max("outside").alias("outside"))
    pairs = (
        in_buckets.where("outside").select("bucket", F.col("block").alias("x"))
        .join(in_buckets.select("bucket", F.col("block").alias("y")), "bucket")
        .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
        .distinct()
    )
    compared = pairs.join(blocks.toDF("x", "one"), "x").join(blocks.toDF("y", "other"), "y").select("one", "other")
    return map_batches(compared, partial(_links_between_blocks, percent=percent), "a long, b long")


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``texts`` for each of the distinct ``ids``; few other texts are shuffled."""
    return split_by_ids(texts, ids)[0].join(ids, "doc_id").dropDuplicates(["doc_id"])


def _links(texts: DataFrame, likely: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``likely`` whose full shingle sets overlap enough."""
    compared = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    bodies = materialize(_texts_of(texts, compared))
    with_texts = likely.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
    return map_batches(with_texts.select("a", "b", "text_a", "text_b"), partial(_confirmed, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = MIN_SHARED_PERCENT) -> DataFrame:
    """Near-duplicate components of ``docs`` (doc_id, text; other columns are ignored).

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Two documents are linked when they share at least ``percent`` % of the union of
    their distinct 5-word shingles; a text of one to four words counts as one
    shingle. Returns one row per input row: doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links) and kept (doc_id equals
    component_id). Texts without words, nulls included, have no shingles and
    no links. A null doc_id gives a null component and is kept. Rows that
    repeat a doc_id should be copies; they get equal results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    half_keys = half_keys_for(percent)
    sketches = materialize(map_batches(texts, partial(_sketch, half_keys=half_keys), _SKETCH))
    same = ["digest1", "digest2", "n_shingles"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(
        filled.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.min_by("halves", "doc_id").alias("halves"), F.min_by("minhashes", "doc_id").alias("minhashes"))
    )
    signatures = classes.select("doc_id", "minhashes")
    tables = materialize(_tables(classes, half_keys))
    pairs = (
        _with_leaders(tables)
        .join(signatures.toDF("a", "ma"), "a")
        .join(signatures.toDF("b", "mb"), "b")
        .select("a", "b", "ma", "mb")
    )
    likely = materialize(map_batches(pairs, partial(_likely, percent=percent), "a long, b long"))
    components = connected_components(_links(texts, likely, percent))
    between = _between_components(texts, tables.join(classes.select("doc_id", "n_shingles"), "doc_id"), components, percent)
    components = connected_components(between.union(components.select("node", "component")))
    of_class = classes.join(components, classes.doc_id == components.node, "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", *same)
        .join(of_class, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, percent: int = MIN_SHARED_PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, all columns kept.

    Rows that repeat a doc_id are reduced to one.
    """
    found = materialize(near_duplicates(docs, percent).where("doc_id is not null"))
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    touched, others = split_by_ids(docs, found.where("not kept").select("doc_id").union(repeated))
    left = touched.join(dropped, touched["doc_id"] == dropped["dropped_id"], "left").where(dropped["dropped_id"].isNull())
    return left.drop(dropped["dropped_id"]).dropDuplicates(["doc_id"]).unionByName(others)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components over the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
