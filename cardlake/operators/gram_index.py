"""A stored substring index over the versions of a keyed table.

Each version adds the grams of the rows that it changed, in a folder of its own, and
stored folders never change. A row's grams hold from the version that brought them until
the next version that changes the row. So any version's index can be read from what is
stored, and adding a version reads only its changed rows.

A row's grams are stored together, beside its key. So versions are worked out once per
row, and only then does each gram get a row of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.functions.patterns import folded
from cardlake.operators.search import MAX_GRAM, SEARCH_COLUMNS, distinct_grams


class GramIndex:
    """Grams of up to ``longest`` characters of ``columns``, each character lower-cased by itself."""

    def __init__(self, spark: SparkSession, root: str, key: str = "card_id", columns: Sequence[str] = SEARCH_COLUMNS,
                 longest: int = MAX_GRAM):
        self.spark, self.key, self.columns, self.longest = spark, key, list(columns), longest
        self.log = storage.VersionedTable(spark, root)

    def add_version(self, changed: DataFrame) -> int:
        """Index the rows (one per key) that the next version adds or replaces; the first version gets all rows."""
        path = f"{self.log.root}/version-{uuid.uuid4().hex}"
        # Taking texts apart is slow for their size: spread them over all cores, however few files they come from.
        rows = changed.select(self.key, *[folded(F.col(c)).alias(c) for c in self.columns]).repartition(self.key)
        rows.select(self.key, distinct_grams(self.columns, self.longest).alias("grams")).write.parquet(path)
        self.log.point_to(path)
        return len(self.log.history()) - 1

    def _stored(self, first: int, last: int | None) -> DataFrame | None:
        """(key, grams, since) of all versions from ``first`` to ``last``; ``since`` is the version that brought the row."""
        versions = self.log.history()[first:None if last is None else last + 1]
        parts = [self.spark.read.parquet(v["path"]).withColumn("since", F.lit(v["version"])) for v in versions]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def postings(self, version: int) -> DataFrame:
        """(gram, key) of one version."""
        stored, changed = self._stored(0, version), self._stored(1, version)
        if changed is not None:
            latest = changed.groupBy(self.key).agg(F.max("since").alias("latest"))
            stored = stored.join(latest, self.key, "left").where(F.col("since") == F.coalesce("latest", F.lit(0)))
        return stored.select(F.explode("grams").alias("gram"), self.key)

    def all_versions(self) -> DataFrame:
        """(version, gram, key) of every version."""
        stored, changed, last = self._stored(0, None), self._stored(1, None), len(self.log.history()) - 1
        if changed is None:
            return stored.select(F.col("since").alias("version"), F.explode("grams").alias("gram"), self.key)
        changes = changed.groupBy(self.key).agg(F.collect_set("since").alias("changes"))  # at most one per version
        ends = F.coalesce(F.array_min(F.filter("changes", lambda v: v > F.col("since"))) - 1, F.lit(last))
        held = stored.join(changes, self.key, "left").select(self.key, "grams", F.sequence("since", ends).alias("versions"))
        return held.select(self.key, "versions", F.explode("grams").alias("gram")).select(
            F.explode("versions").alias("version"), "gram", self.key)
