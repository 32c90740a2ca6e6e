"""Embedding columns as numpy matrices, and their rows packed into blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values (as doubles) of the vectors that are whole and finite.

    Vectors that are null or hold a null or non-finite value are left out;
    shorter ones are filled up with zeros.
    """
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    lengths = column.value_lengths().drop_null().to_numpy().astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    out = np.zeros((len(rows), int(lengths.max(initial=0))))
    row = np.repeat(np.arange(len(rows)), lengths)
    out[row, np.arange(len(values)) - starts[row]] = values
    whole = np.isfinite(out).all(axis=1)
    return rows[whole], out[whole]


def pack(vectors: DataFrame, rows: int, change: Callable[[np.ndarray], np.ndarray] = lambda m: m) -> DataFrame:
    """(block, ids, width, points): up to ``rows`` vectors in a row, as doubles that ``change`` has made.

    ``vectors`` has vec_id and embedding; rows without a vec_id are left out.
    """
    vectors = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                kept, points = matrix(part.column("embedding"))
                if len(kept):
                    ids = part.column("vec_id").to_numpy()[kept].astype(np.int64)
                    yield pa.RecordBatch.from_pylist([{
                        "block": number, "ids": ids.tobytes(), "width": points.shape[1], "points": change(points).tobytes()}],
                        pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("width", pa.int32()), ("points", pa.binary())]))
                    number += 1

    return vectors.mapInArrow(blocks, "block bigint, ids binary, width int, points binary")


def ids_of(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def points_of(data: bytes, width: int, count: int) -> np.ndarray:
    return np.frombuffer(data, np.float64).reshape(count, width)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
