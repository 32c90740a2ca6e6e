"""What follows what in a session, also when one session holds much of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_requests(requests: DataFrame, session: str, time: str, request: str, value: str, chunk_seconds: int = 600) -> DataFrame:
    """(session, value, next_value): every request of a session with the one after it.

    Requests are ordered by ``time``, then by ``request``; ``value`` must not be null.
    A session is cut into chunks of ``chunk_seconds``, which are different tasks' work.
    The last request of a chunk is followed by the first of the session's next chunk,
    and for that only one row per chunk is looked at.
    """
    following = f"next_{value}"
    chunk = F.floor(F.unix_micros(time) / (chunk_seconds * 1_000_000)).alias("_chunk")
    rows = requests.select(session, time, request, value, chunk)
    within = rows.withColumn(following, F.lead(value).over(Window.partitionBy(session, "_chunk").orderBy(time, request)))
    row = F.struct(time, request, value)
    chunks = rows.groupBy(session, "_chunk").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    across = chunks.select(session, F.col("_last")[value].alias(value), F.lead(F.col("_first")[value]).over(
        Window.partitionBy(session).orderBy("_chunk")).alias(following))
    return within.select(session, value, following).unionByName(across).where(F.col(following).isNotNull())
