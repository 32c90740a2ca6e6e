"""The trie of conversations that begin alike, with totals of every subtree.

A node stands for a sequence of first turns. Subtree totals flow from the leaves to
the root by time-forward processing: nodes are read in reverse level order, and each
sends its totals ahead to its parent through a priority queue that spills to disk, so
no tree is ever held in memory.

Nodes that more than a small share of all turns pass through form the top of the trie.
There are few of them. Every subtree that hangs off the top is a shard of its own; its
root's totals are summed up for the top, which is worked through last.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage

MOST_TOP = 2000  # nodes in the top at most, beside the root and those of very small inputs
QUEUE_MESSAGES = 200_000  # kept in memory by a task at most
IDS_PER_PIECE = 4096
ROOT = bytes(16)
TOTALS = "n_children bigint, n_leaves bigint, saved_tokens bigint"


class SpillingQueue:
    """A priority queue that writes sorted runs to the task's temporary folder when it grows large."""

    def __init__(self, most: int = QUEUE_MESSAGES):
        self.most, self.waiting, self.runs, self.numbers = most, [], [], count()

    @staticmethod
    def _run(messages: list) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for start in range(0, len(messages), 1000):
                pickle.dump(messages[start:start + 1000], file)
            file.seek(0)
            yield None  # the run is written
            for _ in range(0, len(messages), 1000):
                yield from pickle.load(file)

    def push(self, message: tuple) -> None:
        heapq.heappush(self.waiting, message)
        if len(self.waiting) > self.most:
            run = self._run(sorted(self.waiting))
            next(run)
            self.waiting = []
            heapq.heappush(self.runs, (next(run), next(self.numbers), run))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return all messages that begin with ``key``; smaller ones must have been taken before."""
        while self.waiting and self.waiting[0][:len(key)] == key:
            yield heapq.heappop(self.waiting)
        while self.runs and self.runs[0][0][:len(key)] == key:
            message, number, run = self.runs[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, run))
            yield message


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, node, parent, depth, size, ends): every conversation with each of its nodes, the root first."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.lit(True).alias("spoken"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("spoken")), allowMissingColumns=True)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, names = None, ["conv_id", "node", "parent", "depth", "size", "ends"]
        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), ("node", pa.binary()), ("parent", pa.binary()),
                                          ("depth", pa.int64()), ("size", pa.int64()), ("ends", pa.bool_())])
            out = []
            for conv_id, spoken, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "spoken", "role", "text"))):
                if last is None or last[0] != conv_id:
                    if last is not None:
                        out.append((*last, True))
                    last = (conv_id, ROOT, None, 0, 0)
                if spoken:
                    out.append((*last, False))
                    role_bytes = role.encode()
                    node = hashlib.blake2b(b"%b%d:%b%b" % (last[1], len(role_bytes), role_bytes, text.encode()), digest_size=16)
                    last = (conv_id, node.digest(), last[1], last[3] + 1, len(text))
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*last, True)))], schema)

    return (rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "spoken", "turn", "role", "text")
            .mapInArrow(walk, f"conv_id {kind}, node binary, parent binary, depth bigint, size bigint, ends boolean"))


def pass_up(nodes: DataFrame, most: int = QUEUE_MESSAGES) -> DataFrame:
    """Add every node's totals to those of its parent, for nodes sorted by falling depth and then by ``node``.

    ``nodes`` has node, parent, depth, shard and the totals so far. Nothing is sent
    on from a node that is its shard's root.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(most)
        for batch in batches:
            totals = []
            for node, parent, depth, shard, children, leaves, saved in zip(*(batch.column(c).to_pylist() for c in (
                    "node", "parent", "depth", "shard", "n_children", "n_leaves", "saved_tokens"))):
                for _, _, more_leaves, more_saved in queue.take((-depth, node)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves if children else 1
                totals.append((children, leaves, saved))
                if node != shard:
                    queue.push((1 - depth, parent, leaves, saved))
            columns = dict(zip(("n_children", "n_leaves", "saved_tokens"), map(pa.array, zip(*totals)))) if totals else {}
            yield pa.RecordBatch.from_arrays([columns.get(f.name, batch.column(f.name)) for f in batch.schema], schema=batch.schema)

    return nodes.mapInArrow(run, nodes.schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) over the sorted conv_ids of each node, joined by commas.

    Ids are first joined to longer pieces by many tasks, so a node at which very many
    conversations end costs its last task only a few rows.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids = None, None, []
        schema = None

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([first], schema.field("conv_id").type),
                                               pa.array([",".join(map(str, ids))])], ["node", "conv_id", "ids"])

        for batch in batches:
            schema = batch.schema
            for own, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (own != node or len(ids) == IDS_PER_PIECE):
                    yield piece()
                    ids = []
                if not ids:
                    node, first = own, conv_id
                ids.append(conv_id)
        if ids:
            yield piece()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([digest.hexdigest()])})

    kind = ends.schema["conv_id"].dataType.simpleString()
    joined = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(pieces, f"node binary, conv_id {kind}, ids string"))
    return (joined.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "ids")
            .mapInArrow(digests, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_top: int = MOST_TOP) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, null first, then by role and text; repeated rows are
    turns of their own. A null role or text counts as empty. Rows without a conv_id
    are left out. ``conversations`` (conv_id) adds those that may have no turns at all;
    they end at the root. Without any conversation there is no node.

    conv_id is the node's smallest member and parent_conv_id its parent's, n_convs
    counts members, n_children children and n_leaves childless nodes of the subtree.
    saved_tokens sums over the subtree what storing each last text once saves, in
    characters. ends_sha256 covers the members that end at the node.

    A conversation's turns form a chain and are read in order by one task, a few at a time.
    """
    prefixes = storage.materialize(_prefixes(turns, conversations), "conversation-prefixes")
    nodes = storage.materialize(
        prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("depth").alias("depth"),
                                     F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size"))
        .select("node", "conv_id", "parent", "depth", "n_convs", F.lit(0).cast("bigint").alias("n_children"), F.lit(0).cast("bigint").alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "trie-nodes")
    # A top node takes more than 1/most_top of all rows of ``prefixes``, so there are fewer than most_top.
    share = max(1, prefixes.count() // most_top)
    top = storage.materialize(nodes.where((F.col("n_convs") > share) | (F.col("depth") == 0)).coalesce(1), "trie-top")
    in_top = F.broadcast(top.select("node"))
    shards = (prefixes.select("conv_id", "depth", "node").join(in_top, "node", "left_anti")
              .groupBy("conv_id").agg(F.min(F.struct("depth", "node")).getField("node").alias("shard")))
    below = nodes.join(in_top, "node", "left_anti").join(shards, "conv_id")
    below = storage.materialize(pass_up(below.repartition("shard").sortWithinPartitions(F.desc("depth"), "node")), "trie-shards")

    sent = below.where("node = shard").groupBy("parent").agg(
        F.count(F.lit(1)).alias("more"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    heads = top.join(sent.withColumnRenamed("parent", "node"), "node", "left").select(
        "node", "conv_id", "parent", "depth", "n_convs", F.coalesce("more", F.lit(0)).alias("n_children"),
        F.coalesce("leaves", F.lit(0)).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"),
        F.lit(ROOT).alias("shard"))
    heads = storage.materialize(pass_up(heads.repartition(1).sortWithinPartitions(F.desc("depth"), "node")), "trie-heads")

    def parents(of: DataFrame) -> DataFrame:
        return of.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    # Below the top no node has many children; the others look their parent up in the small top.
    whole = (below.where("node <> shard").join(parents(below), "parent")
             .unionByName(below.where("node = shard").unionByName(heads).join(F.broadcast(parents(top)), "parent", "left")))
    return whole.join(_end_digests(prefixes.where("ends")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
