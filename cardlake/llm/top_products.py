"""Exact top-k search by inner product, for many queries at once.

Queries and candidates are packed into blocks. Every tile, a block of queries
against a block of candidates, is one matrix product from which each query's best
k are taken; the lists of a query block are then merged in a tree, a bounded
number at a time. No step holds more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.llm import vectors

QUERY_ROWS, CANDIDATE_ROWS = 1024, 4096
STRIP = 128
FAN_IN = 16
EXACT = 2.0 ** 53


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles are exact up to 2**53, larger products take Python's integers.

    A product beyond 64 bits counts as the nearest 64-bit number.
    """
    queries, candidates = vectors.same_width(queries, candidates)
    if not queries.shape[1]:
        return np.zeros((len(queries), len(candidates)), np.int64)
    if np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1] < EXACT:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object) for m in (queries, candidates)]
    return np.clip(whole[0] @ whole[1].T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Numbers of each query's k best entries; of equal scores the smaller vec_id is better."""
    order = np.lexsort([vec, ~score, query])
    query = query[order]
    first = np.flatnonzero(np.diff(query, prepend=query[0] - 1)) if len(query) else np.zeros(0, np.int64)
    rank = np.arange(len(query)) - np.repeat(first, np.diff([*first, len(query)]))
    return order[rank < k]


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best k candidates of each query in a tile: query_id, vec_id and score in a row."""
    found = []
    for start in range(0, len(query_ids), STRIP):
        own = query_ids[start:start + STRIP]
        score = products(queries[start:start + STRIP], candidates)
        other = own[:, None] != ids
        if score.shape[1] > k:
            least = np.partition(np.where(other, score, score.min()), score.shape[1] - k, axis=1)[:, -k]
            other &= score >= least[:, None]
        row, column = np.nonzero(other)
        entries = own[row], ids[column], score[row, column]
        kept = best(*entries, k)
        found.append([e[kept] for e in entries])
    return tuple(np.concatenate(parts) for parts in zip(*found))


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best candidates, all if there are fewer.

    Both tables have vec_id and embedding. Components count as
    floor(scale * x); a query is no candidate of its own. Vectors that are
    null or hold a null or non-finite component take no part, shorter ones
    count as filled up with zeros, and equal scores go to the smaller vec_id.
    Of queries with one vec_id the smallest vector counts; repeated candidates
    are candidates of their own.
    """
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def scaled(points: np.ndarray) -> np.ndarray:
        return np.floor(scale * points)

    asked = storage.materialize(vectors.pack(queries, QUERY_ROWS, scaled).select(
        F.col("block").alias("queries"), F.col("ids").alias("query_ids"), F.col("width").alias("query_width"),
        F.col("points").alias("query_points")), "query-blocks")
    shards = storage.materialize(vectors.pack(candidates, CANDIDATE_ROWS, scaled), "candidate-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                query_ids, ids = vectors.ids_of(row["query_ids"]), vectors.ids_of(row["ids"])
                lists = tile(query_ids, vectors.points_of(row["query_points"], row["query_width"], len(query_ids)),
                             ids, vectors.points_of(row["points"], row["width"], len(ids)), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["queries"]]), pa.array([row["block"]]), *(pa.array([x.tobytes()], pa.binary()) for x in lists)],
                    ["queries", "block", "query_id", "vec_id", "score"])

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        joined = [np.frombuffer(b"".join(lists[c]), np.int64) for c in ("query_id", "vec_id", "score")]
        kept = best(*joined, k)
        return pd.DataFrame([[lists["queries"].iloc[0], lists["block"].min(), *(x[kept].tobytes() for x in joined)]],
                            columns=["queries", "block", "query_id", "vec_id", "score"])

    lists_type = "queries bigint, block bigint, query_id binary, vec_id binary, score binary"
    # A stated set of queries meets all rows, block by block.
    lists, count = asked.crossJoin(shards).mapInArrow(search, lists_type), shards.count()
    while True:
        count = -(-count // FAN_IN)
        lists = lists.groupBy("queries", F.pmod(F.xxhash64("block"), F.lit(max(1, count)))).applyInPandas(merge, lists_type)
        if count <= 1:
            break

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query, vec, score = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("query_id", "vec_id", "score"))
                first = np.flatnonzero(np.diff(query, prepend=query[0] - 1)) if len(query) else query
                rank = 1 + np.arange(len(query)) - np.repeat(first, np.diff([*first, len(query)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(rank.astype(np.int32)), pa.array(vec), pa.array(score)],
                    ["query_id", "rank", "vec_id", "score"])

    return lists.mapInArrow(rows, "query_id bigint, rank int, vec_id bigint, score bigint")
