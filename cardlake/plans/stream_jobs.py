"""Streaming jobs over the given tables.

Each job streams one input table as it arrives in its folder, runs until all
available input is processed, and returns the final result read from its
sink. The stream's progress lives in a checkpoint folder next to the sink,
so a restart of the same run resumes without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake import storage
from cardlake.schema import API_PAGE_SCHEMA, CARD_RECORD_SCHEMA, SEARCH_LOG_SCHEMA
from cardlake.sources.tables import table_path
from cardlake.plans.api_jobs import COLLECT_RAW_SNAPSHOT_SQL
from cardlake.streaming import streams


BATCH_BYTES = 8 << 30  # a batch has several jobs whatever its size, so small files are taken together


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """The table as a stream of its files: those in its folder, or the one file that it is."""
    path = table_path(tables_dir, name)
    if storage.is_folder(spark, path):
        return streams.read_stream(spark, path, schema, max_bytes_per_trigger=BATCH_BYTES)
    return streams.read_stream(spark, tables_dir, schema, file_glob=f"{name}.parquet", max_bytes_per_trigger=BATCH_BYTES)


def _run(spark: SparkSession, name: str) -> streams.StreamRun:
    return streams.StreamRun(storage.new_work_dir(spark, name))


def stream_land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land arriving card records into set-partitioned bronze, exactly once."""
    run = _run(spark, "stream-bronze")
    streams.land_bronze_stream(_stream(spark, tables_dir, "card_records", CARD_RECORD_SCHEMA), run)
    return streams.read_stream_bronze(spark, run)


def stream_gold_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep gold current from arriving card records; the newest record per key wins."""
    run = _run(spark, "stream-gold")
    streams.gold_upsert_stream(_stream(spark, tables_dir, "card_records", CARD_RECORD_SCHEMA), run,
                               table_path(tables_dir, "serving_cards"))
    return streams.read_stream_gold(spark, run)


def stream_dedup_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each search request once from log lines that may arrive twice."""
    run = _run(spark, "stream-dedup")
    streams.dedup_log_stream(_stream(spark, tables_dir, "search_log", SEARCH_LOG_SCHEMA), run)
    return streams.read_deduplicated_log(spark, run)


def stream_search_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly request counts from the streaming log, dropping lines more than two hours late."""
    run = _run(spark, "stream-hourly")
    streams.hourly_counts_stream(_stream(spark, tables_dir, "search_log", SEARCH_LOG_SCHEMA), run)
    return streams.read_hourly_counts(spark, run)


def stream_session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per browser session from the streaming log (30 minutes of silence ends one).

    The stream stores each request once; sessions are formed from the stored
    requests when they are read, because a line that arrives late may join two of them.
    """
    run = _run(spark, "stream-sessions")
    streams.dedup_log_stream(_stream(spark, tables_dir, "search_log", SEARCH_LOG_SCHEMA), run)
    return streams.session_windows(streams.read_deduplicated_log(spark, run))


def stream_collect_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse arriving API responses into conformed records, quarantining unusable ones."""
    run = _run(spark, "stream-pages")
    streams.collect_pages_stream(_stream(spark, tables_dir, "api_pages", API_PAGE_SCHEMA), run)
    return streams.read_collected_pages(spark, run)


STREAM_LAND_BRONZE_SQL = "SELECT * REPLACE (nullif(set_name, '') AS set_name) FROM card_records"

STREAM_GOLD_UPSERT_SQL = """
WITH winners AS (
  SELECT id AS card_id, name, text, artist, image_url FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_day DESC NULLS LAST,
             fetched_at DESC NULLS LAST, name DESC NULLS LAST, text DESC NULLS LAST,
             artist DESC NULLS LAST, image_url DESC NULLS LAST) AS rn
    FROM card_records WHERE id IS NOT NULL) WHERE rn = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM serving_cards s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.card_id = s.card_id)
"""

STREAM_DEDUP_SEARCH_LOG_SQL = "SELECT DISTINCT ON (request_id) * FROM search_log ORDER BY request_id"

STREAM_SEARCH_COUNTS_HOURLY_SQL = """
WITH k AS (SELECT DISTINCT ON (request_id) * FROM search_log
           WHERE logged_at <= requested_at + INTERVAL 2 HOUR ORDER BY request_id)
SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE term IS NULL OR length(term) = 0) AS blank_requests,
       count(DISTINCT session_id) AS sessions
FROM k GROUP BY 1
"""

STREAM_SESSION_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_log WHERE session_id IS NOT NULL ORDER BY request_id),
g AS (SELECT *, CASE WHEN requested_at - lag(requested_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS brk
      FROM r WINDOW w AS (PARTITION BY session_id ORDER BY requested_at)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY session_id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT session_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS requests, count(DISTINCT term) AS distinct_terms
FROM s GROUP BY session_id, sid
"""

# The stream ends with the same records as the batch parse of all responses.
STREAM_COLLECT_PAGES_SQL = COLLECT_RAW_SNAPSHOT_SQL
