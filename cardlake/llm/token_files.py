"""Write a corpus as token files in document order, and read it back.

Each file holds one shard: a wavelet matrix of the ids of consecutive documents
(see :mod:`cardlake.llm.wavelet`) with the documents' ids and lengths. Spark
writes the files as one-row Parquet files, so they can lie in any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.llm import vocabulary_ids
from cardlake.llm.batches import text_blocks
from cardlake.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 20


def write_tokens(docs: DataFrame, vocabulary_path: str, path: str, end_id: int = vocabulary_ids.END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of doc_id.

    A null or empty text is an end id alone. Null doc_ids come first; rows
    with equal doc_ids stay separate documents. A shard ends with the document
    that brings it to ``shard_tokens``. Other columns are not read.
    """
    vocabulary = vocabulary_ids.ship(docs.sparkSession, vocabulary_path)
    docs = docs.select("doc_id", "text")
    id_type, end = docs.schema["doc_id"].dataType.simpleString(), end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary_ids.word_ids(vocabulary.value).encode
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": number, "n_tokens": matrix.size, "doc_ids": doc_ids,
                "lengths": [len(i) // 4 for i in ids], "tokens": matrix.to_bytes()}], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary())])
            for block in text_blocks(batch):
                for doc_id, text_ids in zip(block.column("doc_id").to_pylist(), encode(block.column("text"))):
                    doc_ids.append(doc_id)
                    ids.append(text_ids + end)
                    size += len(ids[-1]) // 4
                    if size >= shard_tokens:
                        yield shard()
                        number, doc_ids, ids, size = number + 1, [], [], 0
        if doc_ids:
            yield shard()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, f"part int, shard int, n_tokens bigint, doc_ids array<{id_type}>, lengths array<bigint>, tokens binary")
     .write.option("maxRecordsPerFile", 1).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in token files; ``start`` counts the ids of all documents before it."""
    shards = spark.read.parquet(path)
    # One small row per shard tells where it starts; storing these lets Spark see how small they are.
    starts = storage.materialize(shards.select("part", "shard", (F.sum("n_tokens").over(
        Window.orderBy("part", "shard")) - F.col("n_tokens")).alias("first")), "token-starts")
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1)
                data = WaveletMatrix.from_bytes(shard.column("tokens")[0].as_py()).decode()
                lengths = shard.column("lengths").flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(lengths)])
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [shard.column("doc_ids").flatten(), pa.array(ends[:-1] + shard.column("first")[0].as_py(), pa.int64()),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (shards.join(starts, ["part", "shard"]).select("first", "doc_ids", "lengths", "tokens")
            .mapInArrow(decode, f"doc_id {id_type}, start bigint, ids binary"))
