"""Joins to a table of unique keys that stay even when a few keys hold most rows.

A plain shuffle join sends all rows of a key to one task. Here the keys that hold
more than a thousandth of the rows are found first. There are fewer than a thousand
of them, so their entries can be broadcast; all other rows are shuffled.

Spark would broadcast a stored table by the size of its files. Rows that compress well
take many times that in the driver's memory, so such tables are marked as :func:`shuffled`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import storage

MOST_HOT = 1000
LEAST_ROWS = 1000  # keys of fewer rows are never worth a broadcast


def hot_keys(rows: DataFrame, key: str, least: int = LEAST_ROWS) -> DataFrame | None:
    """The keys of stored ``rows`` that hold more than ``1/MOST_HOT`` of them, or None."""
    limit = max(rows.count() // MOST_HOT, least)
    found = storage.materialize(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
                                .where(F.col("_rows") > limit).select(key), "hot-keys")
    return None if found.isEmpty() else found


def shuffled(table: DataFrame) -> DataFrame:
    """``table`` marked so that a join shuffles it, however small its files are."""
    return table.hint("merge")


def lookup(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame | None) -> DataFrame:
    """``rows`` with the columns of the entry of ``table`` that has their key; rows without an entry are left out.

    ``table`` has one row per key. ``hot`` comes from :func:`hot_keys`.
    """
    if hot is None:
        return rows.join(shuffled(table), key)
    # At most MOST_HOT keys, each with one entry.
    hot = F.broadcast(hot)
    few = rows.join(F.broadcast(table.join(hot, key, "left_semi")), key)
    return few.unionByName(rows.join(hot, key, "left_anti").join(shuffled(table), key))
