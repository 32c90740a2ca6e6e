"""Raw JSON snapshots: records written as JSON Lines with explicit nulls.

Strings are written unescaped as UTF-8, timestamps with microseconds, and a
null as ``null`` (no field is ever left out). Reads use the fixed record
schema in FAILFAST mode, so unreadable JSON fails the job instead of turning
into null rows. Each snapshot is written to a new folder and becomes current
through a new version entry only after the write succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import storage
from cardlake.operators.normalize import nan_to_null

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}
READ_OPTIONS = {"mode": "FAILFAST", "timestampFormat": TIMESTAMP_FORMAT, "multiLine": "false"}


def write_raw(df: DataFrame, path: str) -> None:
    """Write records as JSON Lines; floating NaN is written as null."""
    nan_to_null(df).write.mode("errorifexists").options(**WRITE_OPTIONS).json(path)


def read_raw_path(spark: SparkSession, path, schema: T.StructType | None = None,
                  multiline: bool = False) -> DataFrame:
    """Read JSON records; any unreadable record fails the read.

    With a ``schema`` the reader skips inference; without one Spark infers
    the schema in an extra pass (names sorted, integers and fractions widened
    to double, other mixtures to string, all-null fields to string).
    ``multiline`` reads files that each hold one JSON array (one task per file).
    """
    options = dict(READ_OPTIONS, multiLine=str(multiline).lower())
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_raw_snapshot(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Replace the snapshot under ``root`` with ``df``; returns the new version's path."""
    table = storage.VersionedTable(spark, root)
    return table.commit(nan_to_null(df), fmt="json", options=WRITE_OPTIONS)


def read_raw_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return storage.VersionedTable(spark, root).read(schema, fmt="json", options=READ_OPTIONS)


def write_raw_by_day(spark: SparkSession, records: DataFrame, root: str, day_col: str = "snapshot_day") -> None:
    """Write one snapshot per day in one job, then make each day's folder its current version.

    A day's previous snapshot stays current until the whole new write has
    succeeded; days absent from ``records`` keep their snapshot.
    """
    staging = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    (nan_to_null(records).withColumn("_day", F.col(day_col)).write.mode("errorifexists")
     .options(**WRITE_OPTIONS).partitionBy("_day").json(staging))
    for name in storage.list_names(spark, staging):
        if name.startswith("_day="):
            storage.VersionedTable(spark, f"{root.rstrip('/')}/days/{name[5:]}").point_to(f"{staging}/{name}")


def raw_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days that have a snapshot under ``root``, in order."""
    return [dt.date.fromisoformat(name) for name in storage.list_names(spark, f"{root.rstrip('/')}/days")]


def read_raw_day(spark: SparkSession, root: str, day: dt.date, schema: T.StructType) -> DataFrame:
    return read_raw_path(spark, storage.VersionedTable(spark, f"{root.rstrip('/')}/days/{day.isoformat()}").current_path(), schema)


def read_raw(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current snapshot of every day under ``root``."""
    days = storage.list_names(spark, f"{root.rstrip('/')}/days")
    paths = [storage.VersionedTable(spark, f"{root.rstrip('/')}/days/{d}").current_path() for d in days]
    if not paths:
        return spark.createDataFrame([], schema)
    return read_raw_path(spark, paths, schema)
