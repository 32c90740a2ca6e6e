"""The conversation trie against a plain one, and the queue that spills."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardlake.llm.prefix_trie import SpillingQueue, pass_up, prefix_trie


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(child) for child in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    out = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals(node),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("most_top", [3, 40, 2000])
def test_equals_a_plain_trie(spark, most_top):
    """Made-up chat turns: copies, one very common first turn, a long chain, nulls and a conversation without turns."""
    rng = random.Random(5)
    talks = {i: [("user", "hello")] * (i % 3 > 0) + [(rng.choice(["user", "bot"]), rng.choice(["a", "é" * 9, "", "yes"])) for _ in range(rng.randint(0, 6))]
             for i in range(150)}
    talks |= {i: [("user", "hello"), ("bot", "same")] for i in range(200, 320)}
    talks[400] = [("user", str(i)) for i in range(300)]
    talks |= {i: [("user", f"other {i}")] for i in range(500, 510)}
    rows = [(i, n if n or i % 2 else None, role or None, text or None, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id bigint, turn bigint, role string, text string, node string")
    ids = spark.createDataFrame([(i,) for i in talks] * 2, "conv_id bigint")
    assert sorted(map(tuple, prefix_trie(turns, ids, most_top).collect()), key=str) == sorted(plain_trie(talks), key=str)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie(none).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(none, spark.range(7, 9).toDF("conv_id")).collect()] == [(7, 0, None, 2, 0, 1, 0)]


def test_queue_spills_and_keeps_order():
    rng = random.Random(1)
    queue = SpillingQueue(most=10)
    messages = [(-rng.randint(0, 5), bytes([rng.randint(0, 9)]), i) for i in range(2500)]
    for message in messages:
        queue.push(message)
    assert len(queue.runs) > 100
    keys = sorted({m[:2] for m in messages})
    assert [m for key in keys for m in sorted(queue.take(key))] == sorted(messages)
    assert not queue.waiting and not queue.runs


def test_totals_pass_through_spilled_queues(spark):
    """A root with 5,000 children that have one child each."""
    def name(c):
        return F.concat(F.lit("n"), c.cast("string")).cast("binary")

    i = F.col("id")
    nodes = spark.range(1, 10_001).select(
        name(i).alias("node"), F.when(i <= 5000, name(F.lit(0))).otherwise(name(i - 5000)).alias("parent"), F.when(i <= 5000, 1).otherwise(2).alias("depth"))
    root = spark.range(1).select(name(i).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"))
    zero = F.lit(0).cast("bigint")
    nodes = nodes.union(root).select("node", "parent", F.col("depth").cast("bigint"), name(F.lit(0)).alias("shard"), zero.alias("n_children"),
                                     zero.alias("n_leaves"), (zero + 1).alias("saved_tokens"))
    up = pass_up(nodes.repartition(1).sortWithinPartitions(F.desc("depth"), "node"), most=100)
    assert [tuple(r) for r in up.where("depth = 0").select("n_children", "n_leaves", "saved_tokens").collect()] == [(5000, 5000, 10_001)]
