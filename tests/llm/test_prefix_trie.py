"""Tree of conversation beginnings on small made-up chats, with odd rows."""

import hashlib
import random

from pyspark.sql import functions as F

from failcast.llm.prefix_trie import conversation_keys, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, parent string"


def sha(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def nodes(spark, rows):
    return sorted(tuple(r) for r in prefix_nodes(conversation_keys(spark.createDataFrame(rows, SCHEMA))).na.fill(-1).collect())


def test_hand_worked_tree(spark):
    # made-up chats: 1 and 2 share one turn, 3 ends there, 4 begins otherwise, the row without a conversation counts nowhere
    rows = [(1, 0, "u", "hé", "x"), (1, 1, "a", "one", "x"), (2, 0, "u", "hé", None), (2, None, "u", "hé", None), (2, 1, "b", "one", None),
            (3, 5, "u", "hé", "x"), (4, 0, None, None, "x"), (None, 0, "u", "lost", "x")]
    assert nodes(spark, rows) == [
        (1, 0, -1, 4, 2, 3, 6, sha()),
        (1, 1, 1, 3, 2, 2, 6, sha(3)),
        (1, 2, 1, 1, 0, 1, 0, sha(1)),
        (2, 2, 1, 1, 1, 1, 0, sha()),
        (2, 3, 2, 1, 0, 1, 0, sha(2)),
        (4, 1, 1, 1, 0, 1, 0, sha(4))]
    assert nodes(spark, []) == []


def test_repeated_and_turnless_conversations(spark):
    rows = [(c, t, "u", str(t), None) for c in range(20) for t in range(3)] + [(3, 2, "u", "2", None)]
    assert nodes(spark, rows) == [(0, 0, -1, 20, 1, 1, 19 * 3, sha()), (0, 1, 0, 20, 1, 1, 19 * 3, sha()), (0, 2, 0, 20, 1, 1, 19 * 2, sha()),
                                  (0, 3, 0, 20, 1, 1, 19, sha(*(c for c in range(20) if c != 3))), (3, 4, 0, 1, 0, 1, 0, sha(3))]
    bare = spark.range(2).select(F.col("id").alias("conv_id"), F.array().cast("array<binary>").alias("turns"))
    assert [tuple(r) for r in prefix_nodes(bare).collect()] == [(0, 0, None, 2, 0, 1, 0, sha(0, 1))]


def test_ranges_do_not_matter(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(c, t, "u", rng.choice("ab"), None) for c in range(300) for t in range(rng.choice([1, 3, 9]))] + [(7, t, "u", "long", None) for t in range(10, 2000)]
    expected = nodes(spark, rows)
    monkeypatch.setattr("failcast.llm.prefix_trie.TURNS_PER_RANGE", 50)
    assert nodes(spark, rows) == expected
