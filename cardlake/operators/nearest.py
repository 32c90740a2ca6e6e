"""Nearest unit vectors, found in lists around sampled centres.

Every vector is stored in the list of the centre nearest to it, and looks for its
neighbours in the lists of the ``PROBES`` nearest centres. There are as many centres as
keep a list at some ``LIST_ROWS`` vectors, so the work grows with the number of vectors
and not with its square. A list with many more is cut into tiles that are all compared.
A comparison returns each vector's best neighbours only, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage

LIST_ROWS = 1000
MOST_CENTRES = 8192  # sent to every task; beyond them lists grow longer
PROBES = 6
TILE = 1 << 14
STRIP = 256


def _points(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores; of equal ones the first columns."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else scores.min(axis=1)
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def _in_lists(entries: DataFrame, centres: np.ndarray, probes: int) -> DataFrame:
    """(entry, point, lists): every vector's nearest centres, the nearest first."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STRIP):
                part = batch.slice(start, STRIP)
                points = part.column("unit").flatten().to_numpy().reshape(part.num_rows, -1)
                lists = _best(points @ centres.T, probes)[1].astype(np.int32).reshape(part.num_rows, probes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("entry"), pa.array([p.tobytes() for p in points], pa.binary()), pa.array(list(lists), pa.list_(pa.int32()))],
                    ["entry", "point", "lists"])

    return entries.select("entry", "unit").mapInArrow(
        place, f"entry {entries.schema['entry'].dataType.simpleString()}, point binary, lists array<int>")


def nearest_entries(entries: DataFrame, k: int, probes: int = PROBES, list_rows: int = LIST_ROWS, tile: int = TILE) -> DataFrame:
    """(entry, neighbour, similarity): up to ``k`` rows of the highest cosine for each of the stored ``entries``, itself included.

    ``entries`` has distinct values in ``entry`` and unit vectors of one length in ``unit``.
    """
    wanted = min(MOST_CENTRES, max(1, -(-entries.count() // list_rows)))
    sample = entries.orderBy(F.xxhash64("entry"), "entry").limit(wanted).select("unit").toArrow()["unit"]
    centres = np.array(sample.to_pylist())
    placed = storage.materialize(_in_lists(entries, centres, min(probes, len(centres))), "vector-lists")

    # A row for each list in which a vector is stored or asks, and the number of tiles of each kind.
    stored = placed.select("entry", "point", F.col("lists")[0].alias("list"), F.lit(False).alias("asks"))
    asked = placed.select("entry", "point", F.explode("lists").alias("list"), F.lit(True).alias("asks"))
    rows = stored.unionByName(asked)
    tiles = rows.groupBy("list").agg(*[F.ceil(F.count_if(kind) / tile).cast("int").alias(name) for name, kind in (
        ("stored", ~F.col("asks")), ("asking", F.col("asks")))]).where("stored > 0")  # at most MOST_CENTRES rows
    own, other = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("asking", "stored"), ("stored", "asking")))
    met = (rows.join(F.broadcast(tiles), "list")
           .select("entry", "point", "list", "asks", F.pmod(F.xxhash64("entry"), own).cast("int").alias("own"),
                   F.explode(F.sequence(F.lit(0), other - 1)).alias("other"))
           .select("entry", "point", "asks", "list", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("asking"),
                   F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("stored")))

    def compare(group: pa.Table) -> pa.Table:
        here, asking = group.filter(pc.invert(group["asks"])).sort_by("entry"), group.filter(group["asks"])
        names, points, found = here["entry"].combine_chunks(), _points(here["point"]), []
        for start in range(0, asking.num_rows if len(names) else 0, STRIP):
            part = asking.slice(start, STRIP)
            scores = _points(part["point"]) @ points.T
            row, column = _best(scores, k)
            found.append(pa.table([part["entry"].combine_chunks().take(pa.array(row)), names.take(pa.array(column)), pa.array(scores[row, column])],
                                  ["entry", "neighbour", "similarity"]))
        return pa.concat_tables(found) if found else pa.table(
            [names.slice(0, 0), names.slice(0, 0), pa.array([], pa.float64())], ["entry", "neighbour", "similarity"])

    key = entries.schema["entry"].dataType.simpleString()
    close = met.groupBy("list", "asking", "stored").applyInArrow(compare, f"entry {key}, neighbour {key}, similarity double")
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "neighbour")))
    return (close.groupBy("entry").agg(F.slice(ranked, 1, k).alias("best")).select("entry", F.explode("best").alias("b"))
            .select("entry", "b.neighbour", (-F.col("b.distance")).alias("similarity")))
