"""Pack tokenized documents into training sequences of limited size.

Documents become token ids with an end id; only those longer than a sequence
are cut. Placing a piece uses up three capacities of a sequence: tokens, number
of documents, and attention cost (the sum of squared lengths, as attention stays
within a document). Pieces are dealt by hash into groups of bounded size, and
each group is packed by itself, longest piece first, into the sequence that the
piece leaves with the smallest weighted residual. A group leaves at most a few
sequences part-filled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardlake import storage
from cardlake.llm import vocabulary_ids
from cardlake.llm.batches import map_texts

GROUP_PIECES = 12_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold; ``documents`` and ``cost`` default to what ``tokens`` allows anyway."""

    tokens: int = 4096
    documents: int | None = None
    cost: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.cost or self.tokens ** 2], np.int64)


def cut_documents(docs: DataFrame, vocabulary_path: str, tokens: int = 4096,
                  end_id: int = vocabulary_ids.END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row: ids are little-endian unsigned 32-bit numbers.

    A null or empty text is a piece that holds only the end id. ``start``
    counts the document's ids before the piece.
    """
    vocabulary = vocabulary_ids.ship(docs.sparkSession, vocabulary_path)
    docs = docs.select("doc_id", "text")
    end, width = end_id.to_bytes(4, "little"), 4 * tokens

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        encode = vocabulary_ids.word_ids(vocabulary.value).encode
        rows, pieces, starts, ids = [], [], [], []
        for row, text_ids in enumerate(encode(block.column("text"))):
            whole = text_ids + end
            for piece, at in enumerate(range(0, len(whole), width)):
                rows.append(row)
                pieces.append(piece)
                starts.append(at // 4)
                ids.append(whole[at:at + width])
        return pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
             pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; one over a capacity gets a sequence of its own."""
    limits, weights = capacity.limits, np.array(capacity.weights)
    scale = weights / limits.astype(float) ** 2
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((3, len(lengths)), np.int64)
    number = np.zeros(len(lengths), np.int64)  # of the sequence that each open place stands for
    opened = places = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2])
        left = room[:, :places] - need[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            place = fits[np.argmin(scale @ left[:, fits].astype(float) ** 2)]
            offset[i] = limits[0] - room[0, place]
            room[:, place] -= need
            sequence[i] = number[place]
        else:
            sequence[i] = opened
            if (need < limits).all():
                room[:, places], number[places] = limits - need, opened
                places += 1
            opened += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence without gaps.

    ``pieces`` has doc_id, piece and length, and keeps its other columns;
    columns that are already called sequence_id or offset are replaced. It is
    read twice, so pass a stored table. A null length counts as 0.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "_row"]).drop(columns="_row")  # the same result when a task runs again
        sequence, offset = best_fit(group["length"].fillna(0).to_numpy(np.int64), capacity)
        return group.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    # The row's number spreads pieces without a doc_id, or with the same one, over all groups.
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    return numbered.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "_row"), F.lit(groups))).applyInPandas(place, schema)


def pack_in_order(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces of :func:`cut_documents` with their place, sorted by it: a sequence's ids are those of its rows in a row.

    Only the pieces' lengths are needed to place them, so their ids are moved once, straight to their place.
    """
    stored = storage.materialize(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    places = pack(stored.select("doc_id", "piece", "length", "_piece"), capacity, group_pieces).select("_piece", "sequence_id", "offset")
    return (stored.join(places, "_piece").drop("_piece")
            .repartitionByRange("sequence_id").sortWithinPartitions("sequence_id", "offset"))
