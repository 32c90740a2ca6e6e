"""Ranking operators that stay safe when one group holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt_col: str, buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered in ``rank``.

    Ranks in two steps so that no task has to sort a whole group: rows are
    first ranked inside (group, hash of ``salt_col`` mod ``buckets``) and cut
    to ``k``; the survivors (at most ``k * buckets`` per group) are ranked
    again. ``order`` must be a total order for the result to be exact.
    """
    salt = (F.abs(F.xxhash64(F.col(salt_col))) % buckets).alias("_salt")
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return kept.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
