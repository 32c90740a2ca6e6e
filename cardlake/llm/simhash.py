"""Group near-copies of texts by SimHash fingerprints that differ in few bits.

Candidates come from covering masks: with radius r, every bit position gets a
non-zero code of r+1 bits, and each non-zero code v keeps the positions whose code
shares an odd number of ones with v. For any r positions some v shares an even
number with all of them, so two fingerprints that differ there only are equal
under that mask: no pair within the radius is missed.

Only distinct fingerprints are compared. Those that agree under a mask form a
bucket; a large bucket is cut into tiles, and every two tiles are compared on
their own. A comparison returns links that join its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from cardlake import storage
from cardlake.llm.batches import map_texts, texts
from cardlake.llm.forest import roots, unite
from cardlake.operators.graph import connected_components
from cardlake.operators.lookup import shuffled

SEED = 42
SEGMENT = 1 << 16
TILE = 128


def fingerprint(text: str, words: int = 3) -> int:
    """A 64-bit SimHash over the text's shingles; 0 for a text without words.

    A-Z count as a-z, and only ASCII white space separates words. A text of
    fewer words is one shingle.
    """
    tokens = text.encode().lower().split()
    if len(tokens) < words:
        shingles, total = iter([b" ".join(tokens)] if tokens else []), min(1, len(tokens))
    else:
        shingles, total = map(b" ".join, zip(*(tokens[i:] for i in range(words)))), len(tokens) - words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SEGMENT):
        bits = np.unpackbits(hashes[start:start + SEGMENT].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row; a null text counts as empty."""
    docs = docs.select("doc_id", "text")

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        values = pa.array([fingerprint(t, words) for t in texts(block)], pa.int64())
        return pa.RecordBatch.from_arrays([block.column("doc_id"), values], ["doc_id", "fingerprint"])

    return map_texts(docs, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def covering_masks(radius: int) -> list[int]:
    """2**(radius+1) - 1 masks, as signed 64-bit numbers, that miss no pair within the radius."""
    codes = range(1, 1 << (radius + 1))
    masks = [sum(1 << i for i in range(64) if (codes[i % len(codes)] & v).bit_count() % 2) for v in codes]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(classes: DataFrame, distance: int, tile: int = TILE) -> DataFrame:
    """(src, dst): links between ``classes`` (node, fingerprint) that join all within ``distance`` bits."""
    masks = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                      for i, m in enumerate(covering_masks(distance))))
    coded = classes.select("node", "fingerprint", F.explode(masks).alias("bucket"))
    sizes = coded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / tile).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    groups = (coded.join(shuffled(sizes), "bucket")
              .select("node", "fingerprint", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
              .select("node", "fingerprint", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group")))
    node = classes.schema["node"].dataType.simpleString()
    return (groups.repartition("group").sortWithinPartitions("group")
            .mapInArrow(lambda batches: _links(batches, distance), f"src {node}, dst {node}"))


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each run of equal groups; the last run waits for the next batch."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        group = batch.column("group").to_numpy()
        if not len(group):
            continue
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield _compare(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), distance)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield _compare(pa.Table.from_batches(waiting), distance)


def _compare(rows: pa.Table, distance: int) -> pa.RecordBatch:
    group, value = rows["group"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    parent = np.arange(len(group))
    left = parent
    for lag in range(1, len(group)):  # ends with the longest run
        left = left[left + lag < len(group)]
        left = left[group[left] == group[left + lag]]
        if not len(left):
            break
        near = left[np.bitwise_count(value[left] ^ value[left + lag]) <= distance]
        unite(parent, near, near + lag)
    top = roots(parent, parent)
    joined = np.flatnonzero(top != np.arange(len(top)))
    node = rows["node"].combine_chunks()
    return pa.RecordBatch.from_arrays([node.take(pa.array(joined)), node.take(pa.array(top[joined]))], ["src", "dst"])


def _groups(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """(doc_id, fingerprint, first) for every row; ``first`` is the smallest doc_id and fingerprint of its group.

    Nodes are pairs of both, as one doc_id may occur with several texts.
    """
    prints = storage.materialize(fingerprints(docs, words), "fingerprints")
    classes = storage.materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
                                  .select("fingerprint", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "fingerprint")).alias("node")),
                                  "fingerprint-classes")
    named = classes.where("node IS NOT NULL")
    components = connected_components(named, link_fingerprints(named, distance))
    labels = storage.materialize(classes.join(shuffled(components), "node", "left").select("fingerprint", F.col("component").alias("first")),
                                 "fingerprint-components")
    return prints.join(shuffled(labels), "fingerprint").select("doc_id", "fingerprint", "first")


def near_copies(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id that can be reached over fingerprints
    which differ in ``distance`` bits or fewer. Texts without words share the
    fingerprint 0. A row without a doc_id takes its group's component_id.
    """
    return _groups(docs, words, distance).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_copy(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id, with all its columns.

    Rows without a doc_id stay. Where a doc_id occurs more than once, its rows
    are told apart by their fingerprints.
    """
    stays = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.fingerprint") == F.col("fingerprint"))
    # A doc_id of a single row that stays needs no entry.
    changed = storage.materialize(
        _groups(docs, words, distance).where("doc_id IS NOT NULL").groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.collect_set(F.when(stays, F.col("fingerprint"))).alias("_kept_prints"))
        .where("rows > 1 OR size(_kept_prints) = 0").select("doc_id", "_kept_prints"), "spare-copies")
    rest = docs.join(changed.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    mixed = changed.where("size(_kept_prints) > 0")
    if not mixed.limit(1).count():
        return rest
    repeated = docs.join(mixed.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    schema = StructType([*repeated.schema.fields, StructField("_fingerprint", LongType())])

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        values = pa.array([fingerprint(t, words) for t in texts(block)], pa.int64())
        return pa.RecordBatch.from_arrays([*block.columns, values], [*block.schema.names, "_fingerprint"])

    chosen = (map_texts(repeated, run, schema).join(mixed, "doc_id").where(F.array_contains("_kept_prints", F.col("_fingerprint")))
              .dropDuplicates(["doc_id", "_fingerprint"]))
    return rest.unionByName(chosen.select(docs.columns))
