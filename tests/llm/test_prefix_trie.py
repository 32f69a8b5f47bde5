"""The prefix trie against plain Python, on small conversations made up for the tests."""

import random

from plain_trie import plain_trie
from pyspark.sql import functions as F

from tierwatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def test_equals_plain_python(spark):
    rng, conversations = random.Random(5), {}
    for c in range(-3, 300):
        turns = tuple((rng.choice("ua"), rng.choice(["hi", "né", ""])) for _ in range(rng.randint(1, 5)))
        conversations[c * 7] = turns if c % 3 else (("u", "hi"), ("a", "hi"))  # a third are equal
    conversations[9000] = tuple(("u", f"turn {k % 3}") for k in range(300))  # and one is a third of the rows
    rows = [(c, k if k else None, r if r != "u" else None, t or None) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    conversations = {c: tuple(("" if r == "u" else r, t) for r, t in turns) for c, turns in conversations.items()}
    conversations[5000] = ()
    turns = spark.createDataFrame(rows + [(None, 1, "u", "lost")], SCHEMA).withColumn("depth", F.lit("clash"))
    ids = spark.createDataFrame([(5000,), (5000,), (7,), (None,)], "conv_id long")
    got = prefix_trie(turns.repartition(4), ids).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(conversations), key=str)


def test_repeated_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 1, "u", "a"), (1, 1, "u", "a"), (2, 1, "u", "a")], SCHEMA)
    got = sorted((r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in prefix_trie(turns).collect())
    assert got == [(0, 1, 2, 1, 1, 1), (1, 1, 2, 1, 1, 1), (2, 1, 1, 0, 1, 0)]
    assert prefix_trie(turns.limit(0)).count() == 0
