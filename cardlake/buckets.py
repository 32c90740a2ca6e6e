"""Parquet folders in buckets of a key of one or more columns, so that joins and groupings on the key need not move their rows.

Spark keeps the number of buckets in its catalog only. Here the caller keeps it beside
the path, and the catalog entry lasts just as long as it takes to plan the read or write:
the files stay where they are, and any session can read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def write_buckets(df: DataFrame, path: str, key: str | Sequence[str], buckets: int) -> None:
    """Write ``df`` to a new folder in ``buckets`` buckets, each sorted by ``key``.

    A result that is already partitioned by the key in as many parts is not shuffled again.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, _columns(key)).sortBy(_columns(key)).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_buckets(spark: SparkSession, path: str, schema: StructType, key: str | Sequence[str], buckets: int) -> DataFrame:
    name = f"buckets_{uuid.uuid4().hex}"
    by = ", ".join(f"`{c}`" for c in _columns(key))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) "
              f"INTO {buckets} BUCKETS LOCATION '{place}'")
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows
