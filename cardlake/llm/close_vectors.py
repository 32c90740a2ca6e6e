"""Group embeddings by cosine similarity, comparing all pairs in ordered tiles.

Vectors are scaled to length 1 and turned so that their principal components come
first. Sorted by the first component they fall into tiles; tiles too far apart in
it are never compared. Within two tiles the leading components are multiplied
first. The product of the remaining lengths bounds what the other components can
add, so a pair is dropped as soon as it cannot reach the threshold.

Equal vectors are compared once. Two tiles return link counts and just enough
links to join their groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.llm import vectors
from cardlake.llm.forest import roots, unite
from cardlake.operators.graph import connected_components

TILE_ROWS = 4096
STRIP = 128
AXES_SAMPLE = 4096  # vectors that the principal axes are taken from; any axes give the same links
LEADING_SHARE = 0.4  # of the vectors' energy in the components that are multiplied first
STEP = 8
ROUNDING = 1e-9
LAST_DIGITS = 1e-14  # what turning and adding up in doubles can take from a cosine


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Axes by falling energy, as columns, and how many of them hold LEADING_SHARE of it."""
    energy, axes = np.linalg.eigh(points.T @ points)
    energy = np.maximum(energy[::-1], 0)
    return axes[:, ::-1], 1 + int(np.searchsorted(np.cumsum(energy), LEADING_SHARE * energy.sum()))


def unit(points: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; no row is zero."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, leading: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` with a cosine of at least ``threshold``, strip by strip.

    After each step of components, what is left of a pair's product is at most
    the product of the lengths of the rest of both vectors.
    """
    width = a.shape[1]
    steps = [0, *range(min(leading, width), width, STEP), width]
    rest_a, rest_b = (np.sqrt(np.cumsum((m * m)[:, ::-1], axis=1)[:, ::-1]) for m in (a, b))
    rest_a, rest_b = (np.pad(m, ((0, 0), (0, 1))) for m in (rest_a, rest_b))
    for start in range(0, len(a), STRIP):
        part, rest = a[start:start + STRIP], rest_a[start:start + STRIP]
        product = part[:, :steps[1]] @ b[:, :steps[1]].T
        i, j = np.nonzero(product + np.outer(rest[:, steps[1]], rest_b[:, steps[1]]) >= threshold - ROUNDING)
        product = product[i, j]
        for low, high in zip(steps[1:], steps[2:]):
            product = product + np.einsum("nk,nk->n", part[i, low:high], b[j, low:high])
            kept = product + rest[i, high] * rest_b[j, high] >= threshold - ROUNDING
            i, j, product = i[kept], j[kept], product[kept]
        kept = product >= threshold - LAST_DIGITS
        yield start + i[kept], j[kept]


def _tiles(classes: DataFrame, width: int, threshold: float) -> tuple[DataFrame, int]:
    """Turned unit vectors in blocks sorted by their first component, and the number of leading components."""
    sample = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(AXES_SAMPLE).select("embedding").toArrow()
    points = unit(vectors.matrix(sample["embedding"].combine_chunks())[1])
    axes, leading = principal_axes(np.pad(points, ((0, 0), (0, width - points.shape[1]))))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit(vectors.matrix(batch.column("embedding"))[1])
            turned = points @ axes[:points.shape[1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("class_id"), batch.column("size"), pa.array(turned[:, 0]), pa.array([r.tobytes() for r in turned], pa.binary())],
                ["class_id", "size", "lead", "point"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                lead, ids = part.column("lead").to_numpy(), part.column("class_id").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pylist([{
                    "tile": int(ids.min()), "low": lead[0], "high": lead[-1], "ids": ids.tobytes(),
                    "sizes": part.column("size").to_numpy().tobytes(), "points": b"".join(part.column("point").to_pylist())}],
                    pa.schema([("tile", pa.int64()), ("low", pa.float64()), ("high", pa.float64()), ("ids", pa.binary()),
                               ("sizes", pa.binary()), ("points", pa.binary())]))

    turned = classes.select("class_id", "size", "embedding").mapInArrow(turn, "class_id bigint, size bigint, lead double, point binary")
    parts = max(1, -(-classes.count() // (TILE_ROWS * 3 // 4)))
    packed = turned.repartitionByRange(parts, "lead").sortWithinPartitions("lead").mapInArrow(
        tiles, "tile bigint, low double, high double, ids binary, sizes binary, points binary")
    return storage.materialize(packed, "vector-tiles"), leading


def link_vectors(classes: DataFrame, width: int, threshold: float) -> DataFrame:
    """(class_id, root, links) per class and pair of tiles in which it has links.

    ``links`` counts vectors, so a linked class counts as often as it occurs;
    joining every class_id with its root gives the groups.
    """
    tiles, leading = _tiles(classes, width, threshold)
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + ROUNDING  # how far apart two linked unit vectors can be
    left = tiles.select(*(F.col(c).alias(f"a_{c}") for c in tiles.columns))
    right = tiles.select(*(F.col(c).alias(f"b_{c}") for c in tiles.columns))
    pairs = left.join(right, (F.col("a_tile") <= F.col("b_tile")) & (F.col("a_low") <= F.col("b_high") + reach)
                      & (F.col("b_low") <= F.col("a_high") + reach))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = [vectors.ids_of(row[f"{side}_ids"]) for side in "ab"]
                sizes = [vectors.ids_of(row[f"{side}_sizes"]) for side in "ab"]
                a, b = (vectors.points_of(row[f"{side}_points"], width, len(n)) for side, n in zip("ab", ids))
                same = row["a_tile"] == row["b_tile"]
                # Places: the left tile's rows, then the right one's; one tile with itself has its rows once.
                shift = 0 if same else len(a)
                names = ids[0] if same else np.concatenate(ids)
                links, parent = np.zeros(len(names), np.int64), np.arange(len(names))
                for p, q in close_pairs(a, b, threshold, leading):
                    if same:
                        p, q = p[p != q], q[p != q]
                    np.add.at(links, p, sizes[1][q])
                    if not same:
                        np.add.at(links, q + shift, sizes[0][p])
                    unite(parent, p, q + shift)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[linked]), pa.array(names[roots(parent, parent)[linked]]), pa.array(links[linked])],
                    ["class_id", "root", "links"])

    return pairs.mapInArrow(compare, "class_id bigint, root bigint, links bigint")


def near_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``embeddings``.

    n_links counts the other vectors with a cosine of at least ``threshold``,
    computed in doubles, whose last digits never decide; component_id is the smallest vec_id reachable over
    such links, the row's own included. Vectors that are null, empty or zero,
    or hold a null or non-finite component, link with nothing. Shorter vectors
    count as filled up with zeros. Repeated rows are vectors of their own. Different
    vectors under one vec_id count as one that has the links of all.
    """
    rows = embeddings.select("vec_id", "embedding")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(whole & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    classes = storage.materialize(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").cast("bigint").alias("class_id"), F.count(F.lit(1)).alias("size")), "vector-classes")
    width = classes.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").cast("bigint").alias("component_id"))
    links = storage.materialize(link_vectors(classes, width, threshold), "vector-links")
    components = connected_components(classes.select(F.col("class_id").alias("node")),
                                      links.select(F.col("class_id").alias("src"), F.col("root").alias("dst")))
    counts = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    found = storage.materialize(
        classes.join(counts, "class_id", "left").join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("embedding", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component"), "vector-groups")
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", F.col("vec_id").cast("bigint")).alias("component_id"))
