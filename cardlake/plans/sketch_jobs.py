"""Approximate counts and percentiles with bounded error, from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are partial aggregates: each task builds a
small sketch and only sketches are shuffled, whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.time import utc_date
from cardlake.plans.search_jobs import unique_requests
from cardlake.sources.tables import card_records, search_log

# Relative standard deviation of the HyperLogLog++ estimates; the stated
# tolerance of 5% is five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_distinct_terms_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-blank search terms per UTC day."""
    log = search_log(spark, tables_dir).where(F.col("term").isNotNull() & (F.length("term") > 0))
    return log.groupBy(utc_date(F.col("requested_at")).alias("day")).agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("approx_terms"))


def approx_distinct_cards_per_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct printings (ids) per set code."""
    records = card_records(spark, tables_dir).where(F.col("id").isNotNull())
    return records.groupBy("set").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("approx_cards"))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rarity: exact row count and approximate 50th, 90th and 99th percentiles of text length."""
    records = card_records(spark, tables_dir).where(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return records.groupBy("rarity").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "rarity", "rows", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_terms(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Terms making up at least ``share`` of non-blank requests, with their request counts.

    Counts are combined map-side per term before the shuffle, so the hot
    term costs one partial count per task; the reported counts are exact,
    which is within any stated estimation error.
    """
    requests = unique_requests(search_log(spark, tables_dir).where(
        F.col("term").isNotNull() & (F.length("term") > 0)))
    counts = requests.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = requests.select(F.count(F.lit(1)))
    return counts.where(F.col("n") >= F.lit(share) * total.scalar()).select(
        "term", F.col("n").cast("double").alias("approx_requests"))


HEAVY_HITTER_TERMS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM search_log
           WHERE term IS NOT NULL AND length(term) > 0 ORDER BY request_id),
c AS (SELECT term, count(*) AS n FROM r GROUP BY term)
SELECT term, CAST(n AS DOUBLE) AS approx_requests FROM c WHERE n >= 0.01 * (SELECT count(*) FROM r)
"""
