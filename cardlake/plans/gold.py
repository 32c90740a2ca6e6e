"""The serving table stored by key, with the changes that each of its versions brought.

Every upsert first works out which keys it inserts or changes, then applies only
these. Both the changes and the new table are written before one entry in the table's
log makes them valid together. So the changes of all versions form a feed that
downstream consumers can read from any version on: no entry is ever altered, and a
day that was applied is not applied again.

The table is kept in buckets of its key: an upsert shuffles the day's records, not gold.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.buckets import read_buckets, write_buckets
from cardlake.operators import keys
from cardlake.schema import SERVING_COLUMNS, SERVING_SCHEMA

FEED_SCHEMA = "snapshot_day date, card_id string, change string, name string, text string, artist string, image_url string"


class GoldTable:
    """Gold under ``root``; ``buckets`` (default: the session's shuffle partitions) counts when it is first written."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.log = spark, storage.VersionedTable(spark, root)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def initialize(self, serving_path: str) -> None:
        """Begin with an existing serving table, which is not copied; without effect if gold has a version."""
        self.log.initialize(serving_path)

    def last_day(self) -> dt.date | None:
        day = self.log.state().get("last_day")
        return dt.date.fromisoformat(day) if day else None

    def read(self) -> DataFrame:
        buckets = self.log.state().get("buckets")
        if buckets is None:
            return self.log.read(SERVING_SCHEMA).select(*SERVING_COLUMNS)
        return read_buckets(self.spark, self.log.current_path(), SERVING_SCHEMA, "card_id", buckets)

    def upsert(self, winners: DataFrame, day: dt.date) -> None:
        """Apply a day's rows, one per key; nothing happens if this day or a later one was applied."""
        if self.last_day() is not None and day <= self.last_day():
            return
        current, run = self.read(), uuid.uuid4().hex
        changes, data = f"{self.log.root}/changes-{run}", f"{self.log.root}/data-{run}"
        keys.changes(current, winners).select(F.lit(day).alias("snapshot_day"), "card_id", "change", *keys.SERVING_VALUES).write.parquet(changes)
        changed = self.spark.read.schema(FEED_SCHEMA).parquet(changes)
        buckets = self.log.state().get("buckets") or self.buckets
        write_buckets(keys.upsert(current, changed), data, "card_id", buckets)
        self.log.point_to(data, {"buckets": buckets, "changes": changes, "last_day": day.isoformat()})

    def changes(self, after: dt.date | None = None) -> DataFrame:
        """The feed: every inserted or updated key of each day (of those later than ``after``)."""
        states = [entry["state"] for entry in self.log.history()]
        paths = [s["changes"] for s in states if "changes" in s and (after is None or s["last_day"] > after.isoformat())]
        if not paths:
            return self.spark.createDataFrame([], FEED_SCHEMA)
        return self.spark.read.schema(FEED_SCHEMA).parquet(*paths)
