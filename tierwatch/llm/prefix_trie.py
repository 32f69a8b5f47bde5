"""The trie of shared conversation beginnings, and the tokens that sharing them saves.

Identical conversations first collapse into one weighted sequence. Only one
conversation of each sequence is spread out into its beginnings, whose weights
then add up to the nodes of the trie. Sequences that are the beginning of another
one drop out by an anti-join; the rest are the leaves.

A beginning is known by 128 bits of hash over its turns, so texts are read
once and never joined. The sum over a node's subtree needs no walk either: over the
sequences through the node it is their weighted length below it, less the length of
the distinct turns, each of which counts for one sequence alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tierwatch.sources.storage import materialize, ship_package

NODE = ["depth", "hash1", "hash2"]
EMPTY_LIST = hashlib.sha256().hexdigest()


def turn_code(seed: int = 0) -> Column:
    """A 64-bit hash of a turn's role and text (nulls are empty)."""
    return F.xxhash64(F.lit(seed), *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")))


def _running(rows: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Running totals within each conversation, from pieces (part) of it that are summed side by side.

    Nearly every conversation lies in one part. Only those that go on in the next
    one add what their earlier parts hold.
    """
    within = Window.partitionBy("part", "conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plus = {name: (lambda a, b: a.bitwiseXOR(b)) if name.startswith("hash") else (lambda a, b: a + b) for name in totals}
    over = {name: F.bit_xor if name.startswith("hash") else F.sum for name in totals}
    parts = rows.groupBy("conv_id", "part").agg(*(over[n](x).alias(n) for n, x in totals.items()))
    ahead = parts.select("conv_id", "part", *(over[n](n).over(earlier).alias(f"{n}_ahead") for n in totals))
    ahead = ahead.where(" or ".join(f"{n}_ahead is not null" for n in totals))
    summed = rows.select("*", *(over[n](x).over(within).alias(n) for n, x in totals.items())).join(ahead, ["conv_id", "part"], "left")
    for name in totals:
        summed = summed.withColumn(name, plus[name](F.col(name), F.coalesce(f"{name}_ahead", F.lit(0))))
    return summed.drop(*(f"{n}_ahead" for n in totals))


def _beginnings(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Every beginning of every conversation: its node, the node before it, and the text bytes of its last turn and in all."""
    keys = [f"order{k}" for k in range(len(order))]
    read = materialize(
        turns.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            *(F.col(c).alias(k) for c, k in zip(order, keys)),
            turn_code().alias("code1"),
            turn_code(1).alias("code2"),
            F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("bytes"),
        )
    )
    # a range of turns per task, so that one endless conversation is many tasks' work
    order = [*keys, "code1", "code2"]
    parts = materialize(read.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    placed = _running(parts, order, {"depth": F.lit(1)}).withColumn("depth", F.col("depth").cast("long"))
    turn = [F.xxhash64("depth", c) for c in ("code1", "code2")]
    summed = _running(placed, order, {"hash1": turn[0], "hash2": turn[1], "total": F.col("bytes")})
    before = [F.col(n).bitwiseXOR(t).alias(f"{n}_before") for n, t in zip(("hash1", "hash2"), turn)]
    return summed.select("conv_id", *NODE, *before, "bytes", "total")


def _end_lists(ends: DataFrame) -> DataFrame:
    """The hash of the conversations that end at each node: their ids in ascending order, comma-joined.

    Ids are joined in ranges first, so the task that hashes a very common
    conversation reads few rows, one after another.
    """
    ship_package(ends.sparkSession)
    ranges = ends.repartitionByRange(*NODE, "conv_id").withColumn("part", F.spark_partition_id())
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    joined = ranges.groupBy(*NODE, "part").agg(F.array_join(ids, ",").alias("ids")).repartition(*NODE).sortWithinPartitions(*NODE, "part")

    def run(batches: Iterator[pa.RecordBatch]):
        node, digest = None, None
        for batch in batches:
            found = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield _hashed(found)
        yield _hashed([(*node, digest.hexdigest())] if node else [])

    return joined.mapInArrow(run, "depth long, hash1 long, hash2 long, ends_sha256 string")


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, order: Sequence[str] = ("turn",)) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, role, text and the columns of ``order``; others are ignored).

    A node is a distinct beginning of a conversation, the root being the empty
    one. Turns are read by ``order``, nulls first; turns in the same place, by their hash. Null roles
    and texts are empty. Repeated turns are turns of their own. Conversations
    without turns belong to the root; ``conversations`` (conv_id) names them. Null ids are left out.

    Returns, per node: conv_id (its smallest member), depth, parent_conv_id (of the parent node;
    null for the root), n_convs (members), n_children, n_leaves (nodes without children in its subtree, itself
    included), saved_tokens (over its subtree, the UTF-8 bytes of each node's last text, times its members
    but one) and ends_sha256 (of the comma-joined ids of the members that end here, in ascending order).
    """
    beginnings = materialize(_beginnings(turns, order))
    last = beginnings.groupBy("conv_id").agg(F.max_by(F.struct(*NODE, "total"), "depth").alias("last")).select("conv_id", "last.*")
    root = [F.lit(0).cast("long").alias(c) for c in (*NODE, "total")]
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = last.unionByName(ids.join(last, "conv_id", "left_anti").select("conv_id", *root))
    ends = materialize(last)

    sequences = materialize(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("length")))
    empty = sequences.select("conv_id", *root[:3], *(x.alias(n) for x, n in zip(root, ("hash1_before", "hash2_before", "bytes", "total"))))
    spread = beginnings.join(sequences.select("conv_id"), "conv_id", "left_semi").unionByName(empty)
    nodes = materialize(
        spread.join(sequences.select("conv_id", "weight", F.col("depth").alias("end")), "conv_id")
        .groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.max("end").alias("deepest"),
            *(F.first(c).alias(c) for c in ("hash1_before", "hash2_before", "bytes")),
        )
    )
    leaves = sequences.join(nodes.where("deepest > depth"), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # each node's bytes count for its smallest member, which then also owns all nodes further down its way
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.sum("bytes").alias("owned"))
    shares = sequences.select("conv_id", "weight", "length").join(leaves, "conv_id", "left").join(owned, "conv_id", "left")
    below = F.col("length") - F.col("total") + F.col("bytes")
    distinct = F.when(F.col("depth") >= F.col("owned_from"), below).otherwise(F.coalesce("owned", F.lit(0)))
    sums = (
        spread.join(shares, "conv_id")
        .groupBy(*NODE)
        .agg(F.count("leaf").alias("n_leaves"), F.sum(F.col("weight") * below - distinct).alias("saved_tokens"))
    )
    above = [(F.col("depth") - 1).alias("depth"), F.col("hash1_before").alias("hash1"), F.col("hash2_before").alias("hash2")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    whole = nodes.join(sums, NODE).join(children, NODE, "left").join(_end_lists(ends.select("conv_id", *NODE)), NODE, "left")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *(F.col(h).alias(f"{h}_before") for h in ("hash1", "hash2")), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(parents, ["depth", "hash1_before", "hash2_before"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY_LIST)).alias("ends_sha256"),
    )
