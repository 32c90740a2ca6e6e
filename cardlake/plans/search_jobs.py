"""Search jobs over the serving table and the search request log.

The single-term search is what the search endpoint answers for one request.
The batch jobs answer every distinct logged term at once with the n-gram
index join of :func:`cardlake.operators.search.match_terms`, then aggregate
the matches into outcome and traffic reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.functions.patterns import contains_pattern_text, folded
from cardlake.functions.time import utc_date
from cardlake.operators.fuzzy import closest_names
from cardlake.operators.ranking import top_k_per_group
from cardlake.operators.relevance import most_relevant
from cardlake.operators.search import TermIndex, distinct_terms, match_terms, search
from cardlake.operators.sessions import next_requests
from cardlake.sources.tables import card_records, search_log, serving_cards


def unique_requests(log: DataFrame) -> DataFrame:
    """One row per request: log lines repeated on delivery share a request_id."""
    return log.dropDuplicates(["request_id"])


def _is_blank(term_col: str = "term"):
    return F.col(term_col).isNull() | (F.length(term_col) == 0)


def search_cards(spark: SparkSession, tables_dir: str, term: str = "RED") -> DataFrame:
    """Serving cards whose name, text or artist contains ``term`` ignoring case."""
    return search(serving_cards(spark, tables_dir), term)


SEARCH_CARDS_SQL = r"""
SELECT card_id, name, image_url FROM serving_cards
WHERE name ILIKE regexp_replace('%RED%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\'
   OR text ILIKE regexp_replace('%RED%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\'
   OR artist ILIKE regexp_replace('%RED%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\'
"""


def _term_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = distinct_terms(search_log(spark, tables_dir))
    return match_terms(serving_cards(spark, tables_dir), terms)


def _found_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct logged terms that find at least one serving card."""
    return TermIndex(serving_cards(spark, tables_dir)).found(distinct_terms(search_log(spark, tables_dir)))


def search_terms_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct logged term with each serving card it finds."""
    terms = distinct_terms(search_log(spark, tables_dir))
    matches = match_terms(serving_cards(spark, tables_dir), terms, carry=("name", "image_url"))
    return matches.select("term", "card_id", "name", "image_url")


# Distinct logged terms joined to every serving card they match.
_TERM_PAIRS_SQL = r"""
WITH terms AS (
  SELECT DISTINCT term FROM search_log WHERE term IS NOT NULL AND length(term) > 0
), pats AS (
  SELECT term, regexp_replace('%' || term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') AS p FROM terms
), pairs AS (
  SELECT pats.term, s.card_id, s.name, s.image_url,
         coalesce(s.name ILIKE pats.p ESCAPE '\', false) AS matched_name,
         coalesce(s.text ILIKE pats.p ESCAPE '\', false) AS matched_text,
         coalesce(s.artist ILIKE pats.p ESCAPE '\', false) AS matched_artist
  FROM pats CROSS JOIN serving_cards s
)
"""

SEARCH_TERMS_BATCH_SQL = _TERM_PAIRS_SQL + r"""
SELECT term, card_id, name, image_url FROM pairs
WHERE matched_name OR matched_text OR matched_artist
"""


def search_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct logged term: how many serving cards it finds, and whether any."""
    terms = distinct_terms(search_log(spark, tables_dir))
    hits = _term_matches(spark, tables_dir).groupBy("term").agg(F.count(F.lit(1)).alias("hits"))
    return (terms.join(hits, "term", "left")
            .select("term", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("found", F.col("hits") > 0))


SEARCH_OUTCOMES_SQL = _TERM_PAIRS_SQL + r"""
SELECT t.term, count(p.card_id) AS hits, count(p.card_id) > 0 AS found
FROM terms t LEFT JOIN pairs p
  ON p.term = t.term AND (p.matched_name OR p.matched_text OR p.matched_artist)
GROUP BY t.term
"""


def search_match_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each logged term and matching serving card, which searched columns matched."""
    return _term_matches(spark, tables_dir).select(
        "term", "card_id", "matched_name", "matched_text", "matched_artist")


SEARCH_MATCH_COLUMNS_SQL = _TERM_PAIRS_SQL + r"""
SELECT term, card_id, matched_name, matched_text, matched_artist FROM pairs
WHERE matched_name OR matched_text OR matched_artist
"""


def _term_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a request share its term, so blank lines can go before the dedup shuffle.
    requests = unique_requests(search_log(spark, tables_dir).where(~_is_blank()))
    return requests.groupBy("term").agg(F.count(F.lit(1)).alias("requests"),
                                        F.min("requested_at").alias("first_requested_at"))


def zero_hit_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged terms that find no serving card, with request counts and first request time."""
    found = _found_terms(spark, tables_dir)
    return (_term_requests(spark, tables_dir).join(found, "term", "left_anti")
            .select("term", "requests", "first_requested_at"))


ZERO_HIT_TERMS_SQL = _TERM_PAIRS_SQL + r"""
, req AS (
  SELECT term, count(*) AS requests, min(requested_at) AS first_requested_at
  FROM (SELECT DISTINCT ON (request_id) * FROM search_log ORDER BY request_id)
  WHERE term IS NOT NULL AND length(term) > 0 GROUP BY term
)
SELECT term, requests, first_requested_at FROM req
WHERE term NOT IN (SELECT term FROM pairs WHERE matched_name OR matched_text OR matched_artist)
"""


def card_search_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each serving card: how many logged requests return it, over how many terms."""
    # Written first, its size is known: a table of few terms is broadcast, and no match is shuffled.
    term_requests = storage.materialize(_term_requests(spark, tables_dir).select("term", "requests"), "term-requests")
    return (match_terms(serving_cards(spark, tables_dir), term_requests.select("term")).select("term", "card_id")
            .join(term_requests, "term")
            .groupBy("card_id")
            .agg(F.sum("requests").cast("bigint").alias("requests"),
                 F.count(F.lit(1)).alias("distinct_terms")))


CARD_SEARCH_EXPOSURE_SQL = _TERM_PAIRS_SQL + r"""
, req AS (
  SELECT term, count(*) AS requests
  FROM (SELECT DISTINCT ON (request_id) * FROM search_log ORDER BY request_id)
  WHERE term IS NOT NULL AND length(term) > 0 GROUP BY term
)
SELECT p.card_id, sum(r.requests)::BIGINT AS requests, count(*) AS distinct_terms
FROM pairs p JOIN req r ON r.term = p.term
WHERE p.matched_name OR p.matched_text OR p.matched_artist
GROUP BY p.card_id
"""


def search_log_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: requests, blank requests, distinct terms and requests that found nothing."""
    requests = unique_requests(search_log(spark, tables_dir)).withColumn(
        "day", utc_date(F.col("requested_at")))
    found = _found_terms(spark, tables_dir).withColumn("found", F.lit(True))
    blank = _is_blank()
    flagged = requests.join(found, "term", "left")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(blank, 1)).alias("blank_requests"),
        F.countDistinct(F.when(~blank, F.col("term"))).alias("distinct_terms"),
        F.count(F.when(~blank & F.col("found").isNull(), 1)).alias("zero_hit_requests"))


SEARCH_LOG_DAILY_OUTCOMES_SQL = _TERM_PAIRS_SQL + r"""
, found AS (SELECT DISTINCT term FROM pairs WHERE matched_name OR matched_text OR matched_artist)
, req AS (SELECT DISTINCT ON (request_id) *, CAST(timezone('UTC', requested_at) AS DATE) AS day FROM search_log ORDER BY request_id)
SELECT day, count(*) AS requests,
       count(*) FILTER (WHERE term IS NULL OR length(term) = 0) AS blank_requests,
       count(DISTINCT term) FILTER (WHERE term IS NOT NULL AND length(term) > 0) AS distinct_terms,
       count(*) FILTER (WHERE term IS NOT NULL AND length(term) > 0
                        AND term NOT IN (SELECT term FROM found)) AS zero_hit_requests
FROM req GROUP BY day
"""


def search_refinements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that found nothing, with the terms that were tried next in the same session and found something."""
    log = search_log(spark, tables_dir)
    found = storage.materialize(_found_terms(spark, tables_dir), "found-terms")
    requests = unique_requests(log.where(~_is_blank() & F.col("session_id").isNotNull()))
    pairs = (next_requests(requests, "session_id", "requested_at", "request_id", "term")
             .groupBy("session_id", "term", "next_term").agg(F.count(F.lit(1)).alias("times"))
             .groupBy("term", "next_term").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("sessions")))
    return pairs.join(found, "term", "left_anti").join(found.withColumnRenamed("term", "next_term"), "next_term", "left_semi").select(
        "term", "next_term", "times", "sessions")


SEARCH_REFINEMENTS_SQL = _TERM_PAIRS_SQL + r"""
, found AS (SELECT DISTINCT term FROM pairs WHERE matched_name OR matched_text OR matched_artist)
, req AS (SELECT DISTINCT ON (request_id) * FROM search_log WHERE session_id IS NOT NULL AND term <> '' ORDER BY request_id)
, steps AS (SELECT session_id, term, lead(term) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS next_term FROM req)
SELECT term, next_term, count(*) AS times, count(DISTINCT session_id) AS sessions FROM steps
WHERE term NOT IN (SELECT term FROM found) AND next_term IN (SELECT term FROM found)
GROUP BY term, next_term
"""


def top_search_terms_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested terms of each UTC day, ties broken by term."""
    requests = unique_requests(search_log(spark, tables_dir).where(~_is_blank()))
    counts = (requests.groupBy(utc_date(F.col("requested_at")).alias("day"), "term")
              .agg(F.count(F.lit(1)).alias("requests")))
    ranked = top_k_per_group(counts, ["day"], [F.col("requests").desc(), F.col("term").asc()], k,
                             salt_col="term")
    return ranked.select("day", "rank", "term", "requests")


TOP_SEARCH_TERMS_PER_DAY_SQL = r"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM search_log ORDER BY request_id),
counts AS (
  SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, term, count(*) AS requests FROM req
  WHERE term IS NOT NULL AND length(term) > 0 GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, term ASC) AS INTEGER) AS rank,
         term, requests FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""


def search_foreign_names(spark: SparkSession, tables_dir: str, term: str = "STEIN") -> DataFrame:
    """Cards whose translated name or text contains ``term`` ignoring case."""
    pattern = folded(F.lit(contains_pattern_text(term)))
    elements = (card_records(spark, tables_dir).where(F.col("id").isNotNull())
                .select(F.col("id").alias("card_id"), F.explode("foreign_names").alias("f")))
    hit = F.like(folded(F.col("f.name")), pattern) | F.like(folded(F.col("f.text")), pattern)
    return (elements.where(hit)
            .select("card_id", F.col("f.language").alias("language"), F.col("f.name").alias("foreign_name"))
            .distinct())


SEARCH_FOREIGN_NAMES_SQL = r"""
WITH e AS (SELECT id AS card_id, unnest(foreign_names) AS f FROM card_records WHERE id IS NOT NULL)
SELECT DISTINCT card_id, f.language AS language, f.name AS foreign_name FROM e
WHERE f.name ILIKE regexp_replace('%STEIN%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\'
   OR f.text ILIKE regexp_replace('%STEIN%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') ESCAPE '\'
"""


def did_you_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each logged term that finds nothing, the served names closest to it by edit distance."""
    found = _found_terms(spark, tables_dir)
    zero_hit = distinct_terms(search_log(spark, tables_dir)).join(found, "term", "left_anti")
    return closest_names(zero_hit, serving_cards(spark, tables_dir).select("name"))


def search_ranked(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each distinct logged term the ``k`` most relevant serving cards that share a word with it."""
    cards = serving_cards(spark, tables_dir)
    best = most_relevant(cards, distinct_terms(search_log(spark, tables_dir)), k)
    return best.join(cards.select("card_id", "name"), "card_id").select("term", "rank", "card_id", "name", "score")


SEARCH_RANKED_SQL = r"""
WITH cards AS (
  SELECT card_id, name, regexp_extract_all(lower(translate(concat_ws(' ', name, text, artist), 'Σİ', 'σi')), '[\p{L}\p{M}\p{N}]+') AS words
  FROM serving_cards),
sizes AS (SELECT count(*) AS total, avg(len(words)) AS average FROM cards),
postings AS (SELECT card_id, word, len(words) AS length, count(*) AS f
             FROM (SELECT card_id, words, unnest(words) AS word FROM cards) GROUP BY ALL),
weights AS (
  SELECT card_id, word, ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / average)) AS weight
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM postings) CROSS JOIN sizes),
asked AS (SELECT DISTINCT term, unnest(regexp_extract_all(lower(translate(term, 'Σİ', 'σi')), '[\p{L}\p{M}\p{N}]+')) AS word FROM search_log),
scores AS (SELECT term, card_id, round(sum(weight), 6) AS score FROM asked JOIN weights USING (word) GROUP BY ALL)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY score DESC, card_id) AS INT) AS rank, card_id, name, score
FROM scores JOIN cards USING (card_id) QUALIFY rank <= 10
"""


def search_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Write and return the completion table: per typed prefix the ``k`` most requested terms that find a serving card."""
    requests = unique_requests(search_log(spark, tables_dir).where(~_is_blank()))
    asked = storage.materialize(requests.groupBy(folded(F.col("term")).alias("term")).agg(F.count(F.lit(1)).alias("requests")), "asked-terms")
    useful = asked.join(TermIndex(serving_cards(spark, tables_dir)).found(asked), "term", "left_semi")
    typed = useful.select("*", F.explode(F.sequence(F.lit(1), F.length("term"))).alias("_n")).select(
        F.substr("term", F.lit(1), F.col("_n")).alias("prefix"), "term", "requests")
    best = top_k_per_group(typed, ["prefix"], [F.col("requests").desc(), F.col("term")], k, salt_col="term")
    return storage.materialize(best.select("prefix", "rank", "term", "requests"), "suggestions")


SEARCH_SUGGESTIONS_SQL = r"""
WITH asked AS (
  SELECT lower(translate(term, 'Σİ', 'σi')) AS term, count(DISTINCT request_id) AS requests
  FROM search_log WHERE length(term) > 0 GROUP BY ALL),
useful AS (
  SELECT term, requests FROM (SELECT *, regexp_replace('%' || term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') AS p FROM asked) a
  WHERE EXISTS (SELECT 1 FROM serving_cards s WHERE s.name ILIKE a.p ESCAPE '\' OR s.text ILIKE a.p ESCAPE '\' OR s.artist ILIKE a.p ESCAPE '\')),
typed AS (SELECT substr(term, 1, n) AS prefix, term, requests FROM (SELECT *, unnest(range(1, length(term) + 1)) AS n FROM useful))
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY requests DESC, term) AS INT) AS rank, term, requests
FROM typed QUALIFY rank <= 10
"""
