"""A bounded sample of labelled texts to fit a classifier on, and filters that apply one."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.llm.batches import map_texts, texts


SAMPLE_CHARACTERS = 8_000_000  # of each class that a classifier is fitted on at most


def sample(docs: DataFrame, labels: DataFrame, target: str, usable: Column, per_class: int,
           characters: int = SAMPLE_CHARACTERS) -> tuple[list[str], np.ndarray]:
    """Whole texts and 0/1 targets of labelled documents that exist, a bounded number of each class.

    ``usable`` says which labelled doc_ids may be learnt from. Documents are taken
    in the order of a hash of doc_id, until a class has ``per_class`` texts or
    the next would bring it over ``characters``; the first is always taken.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col(target).alias("target"))
    known = known.where("target IN (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("target = 0").orderBy(*order).limit(per_class).unionByName(
        known.where("target = 1").orderBy(*order).limit(per_class))
    texts_of = storage.materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-sample")  # at most 2 * per_class ids
    before = Window.partitionBy("target").orderBy(*order, "text")  # at most per_class documents
    size = F.coalesce(F.length("text"), F.lit(0))
    rows = (texts_of.withColumn("_total", F.sum(size).over(before)).withColumn("_rank", F.row_number().over(before))
            .where(((F.col("_total") <= characters) & (F.col("_rank") <= per_class)) | (F.col("_rank") == 1))
            .select("doc_id", "text", "target").toArrow().sort_by("doc_id"))
    return [t or "" for t in rows["text"].to_pylist()], rows["target"].to_numpy().astype(np.float64)


def score_texts(docs: DataFrame, score: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """(doc_id, score) for every row; null texts are scored as empty ones."""
    docs = docs.select("doc_id", "text")

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(score(texts(block)), pa.float64())], ["doc_id", "score"])

    return map_texts(docs, run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_texts(docs: DataFrame, score: Callable[[list[str]], np.ndarray], low: float = 0.0, high: float = 1.0) -> DataFrame:
    """The rows, with all their columns, whose score is in [low, high)."""

    def run(block: pa.RecordBatch) -> pa.RecordBatch:
        scores = score(texts(block))
        return block.filter(pa.array((scores >= low) & (scores < high)))

    return map_texts(docs, run, docs.schema)
