"""Files that each hold one JSON array of any size, read by many tasks.

A task that starts in the middle of such a file cannot tell where a record begins: it may
be within a string or deep inside a record. So the text is read in pieces that end at
commas, and each piece notes how many quotes and brackets it has, for both cases. Sums of
these over all earlier pieces tell in which state every piece begins. Then each piece is
cut at the commas between records, and records that lie across pieces are put together.

Texts of records are kept character for character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake import storage

SPACE = " \t\r\n"  # white space in JSON
STEPS = np.zeros(256, np.int64)
STEPS[[ord("["), ord("{")]], STEPS[[ord("]"), ord("}")]] = 1, -1
PLACE = ["_start", "_number"]


def write_array_files(lists: DataFrame, path: str, file: str, order: list[str], text: str = "body") -> None:
    """Write one file per value of ``file``, in a folder ``file=value``: the elements of all its lists in ``order``, as one array.

    ``text`` holds JSON lists. As a file is written from its beginning to its end, one
    task writes it, row by row.
    """
    trimmed = F.btrim(text, F.lit(SPACE))
    inner = F.btrim(F.substr(trimmed, F.lit(2), F.char_length(trimmed) - 2), F.lit(SPACE))
    rows = lists.select(file, F.struct(*order).alias("_order"), inner.alias("value"))
    full = rows.where("value <> ''")
    first = full.groupBy(file).agg(F.min("_order").alias("_first"))
    lines = full.join(first, file).select(file, F.lit(1).alias("_part"), "_order", F.when(F.col("_order") == F.col("_first"), F.col("value"))
                                          .otherwise(F.concat(F.lit(","), "value")).alias("value"))
    for part, bracket in ((0, "["), (2, "]")):
        edge = rows.select(file).distinct().select(file, F.lit(part).alias("_part"), F.lit(bracket).alias("value"))
        lines = lines.unionByName(edge, allowMissingColumns=True)
    (lines.repartition(file).sortWithinPartitions(file, "_part", "_order").select(file, "value")
     .write.partitionBy(file).text(path))


def _characters(text: bytes, quotes: int) -> tuple[np.ndarray, np.ndarray]:
    """Each character's step in depth, 0 within strings, and whether it is within a string that began before or here."""
    plain = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    inside = (np.cumsum(plain == ord('"')) + quotes) & 1
    return np.where(inside, 0, STEPS[plain]), inside


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces between commas to larger blocks that do not cross files, with their quotes and brackets."""
    number = 0
    for batch in batches:
        file, start, value = batch.columns
        if not len(value):
            continue
        new = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(start[1:], start[:-1])).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(value)]
        for begin, end in zip(edges, edges[1:]):
            text = b",".join(value[begin:end].to_pylist()) + b","
            steps, inside = _characters(text, 0)
            within = _characters(text, 1)[0]
            yield pa.RecordBatch.from_arrays(
                [file[begin:begin + 1], start[begin:begin + 1], pa.array([number], pa.int64()), pa.array([text], pa.binary()),
                 *(pa.array([int(n)], pa.int64()) for n in (inside[-1], steps.sum(), within.sum()))],
                [batch.schema.names[0], *PLACE, "_text", "_quotes", "_outside", "_inside"])
            number += 1


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each block at the commas between records; what is outside the array becomes white space."""
    for batch in batches:
        for row in range(batch.num_rows):
            text, quotes, depth = (batch.column(c)[row].as_py() for c in ("_text", "_quotes", "_depth"))
            steps, inside = _characters(text, quotes)
            depths = depth + np.cumsum(steps)
            characters = np.frombuffer(text, np.uint8).copy()
            cuts = np.flatnonzero((characters == ord(",")) & (depths == 1) & (inside == 0)).tolist()
            characters[(depths == 0) | ((depths == 1) & (steps == 1))] = ord(" ")
            text = characters.tobytes()
            parts = [text[begin:end] for begin, end in zip([0, *(c + 1 for c in cuts)], [*cuts, len(text)])]
            same = pa.array(np.full(len(parts), row))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(same) for i in range(3)), pa.array(np.arange(len(parts)), pa.int64()),
                 pa.array(np.full(len(parts), len(cuts)), pa.int64()), pa.array(parts, pa.binary())],
                [*batch.schema.names[:3], "_index", "_last", "_piece"])


def read_array_files(spark: SparkSession, path: str, file: str) -> DataFrame:
    """(file, position, record): the text of every element, counted from 1, of the array files in folders ``file=value``.

    A folder holds one file of valid JSON. Empty arrays give no row.
    """
    pieces = spark.read.option("lineSep", ",").text(path).select(
        file, F.col("_metadata.file_block_start").alias("_start"), F.col("value").cast("binary").alias("value"))
    kind = f"`{file}` {pieces.schema[file].dataType.simpleString()}, _start bigint, _number bigint"
    blocks = storage.materialize(pieces.mapInArrow(
        _blocks, f"{kind}, _text binary, _quotes bigint, _outside bigint, _inside bigint"), "array-blocks")
    # One small row for each block of a file.
    before = Window.partitionBy(file).orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, -1)

    def so_far(count):
        return F.coalesce(F.sum(count).over(before), F.lit(0))

    states = (blocks.drop("_text").withColumn("_quotes", so_far("_quotes") % 2)
              .withColumn("_steps", F.when(F.col("_quotes") == 0, F.col("_outside")).otherwise(F.col("_inside")))
              .select(file, *PLACE, "_quotes", so_far("_steps").alias("_depth")))
    cut = storage.materialize(blocks.select(file, *PLACE, "_text").join(states, [file, *PLACE]).mapInArrow(
        _cut, f"{kind}, _index bigint, _last bigint, _piece binary"), "array-pieces")
    firsts = cut.where("_index = 0").select(file, *PLACE, so_far("_last").alias("_before"))
    placed = cut.join(firsts, [file, *PLACE]).withColumn("position", F.col("_before") + F.col("_index") + 1).withColumn(
        "_piece", F.col("_piece").cast("string"))
    whole = F.col("_index").between(1, F.col("_last") - 1)
    # The first and last piece of a block belong to records that may go on in others.
    joined = placed.where(~whole).groupBy(file, "position").agg(F.sort_array(F.collect_list(F.struct(*PLACE, "_piece"))).alias("_pieces")).select(
        file, "position", F.array_join("_pieces._piece", "").alias("record"))
    return (placed.where(whole).select(file, "position", F.col("_piece").alias("record")).unionByName(joined)
            .withColumn("record", F.btrim("record", F.lit(SPACE))).where("record <> ''"))
