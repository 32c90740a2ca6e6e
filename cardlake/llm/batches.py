"""Arrow batches of text in pieces of bounded size, so that Python workers stay small."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 4 << 20  # sent to a worker at once; by default it is some 10,000 rows, whatever their size
RELEASE_BYTES = 32 << 20  # a worker gives back memory after so many bytes of input


def text_blocks(batch: pa.RecordBatch, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``block_bytes``; one longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes + 64) // block_bytes
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def release_memory() -> None:
    """Give memory that was freed back to the system: Spark keeps its Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text counts as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema,
              column: str = "text") -> DataFrame:
    """Apply ``function`` to every block of rows; it returns a batch of ``schema`` (None: no rows).

    Where the session does not bound the bytes of an Arrow batch, they are bounded from here on.
    """
    conf = docs.sparkSession.conf
    if conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = 0
        for batch in batches:
            for block in text_blocks(batch, column):
                out = function(block)
                if out is not None:
                    yield out
            taken += batch.nbytes
            if taken >= RELEASE_BYTES:
                release_memory()
                taken = 0
        release_memory()

    return docs.mapInArrow(run, schema)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one of its columns replaced."""
    columns = [values if field == name else batch.column(i) for i, field in enumerate(batch.schema.names)]
    return pa.RecordBatch.from_arrays(columns, schema=batch.schema)
