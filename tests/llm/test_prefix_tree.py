import hashlib
import random

import pytest

from sitelens.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(conversations: dict) -> list[tuple]:
    """The same nodes from a dictionary of all beginnings."""
    members, children = {}, {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(key)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[c] for c in below) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[path]) if conversations[c] == path)
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                     leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("shards", [1, 7, 60])
def test_equals_all_beginnings(spark, shards):
    # Made-up turns; a third of the conversations are copies of one.
    draw = random.Random(shards)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "a b c"), ("assistant", "é 日本 x")]
    long = tuple(said[i % 2] for i in range(300))
    conversations = {i: tuple(draw.choice(said) for _ in range(draw.randrange(7))) for i in range(150)}
    conversations |= {i: (said[0], said[1], said[4]) for i in range(150, 230)} | {230: long, 231: long + (said[4],)}
    rows = [(key, n, role or None, text or None, "x") for key, turns in conversations.items()
            for n, (role, text) in enumerate(turns)] + [(None, 0, "user", "no conversation", "x")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        keys = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
        found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), conversations=keys).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == plain_tree(conversations)


def test_order_repeats_and_empty_table(spark):
    # Made-up turns: a repeated row is a repeated turn, and a null number comes first.
    rows = [(5, None, "user", "a", ""), (5, 2, "user", "b", ""), (5, 2, "user", "b", ""), (7, 1, "user", "a", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {(r.conv_id, r.depth): r for r in prefix_tree(turns).collect()}
    assert {k: r.n_convs for k, r in found.items()} == {(5, 0): 2, (5, 1): 2, (5, 2): 1, (5, 3): 1}
    assert found[5, 0].saved_tokens == 1 and found[5, 3].parent_conv_id == 5
    assert prefix_tree(turns.limit(0)).collect() == []
