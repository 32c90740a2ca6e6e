"""Ranked search: rows that share words with a term, the most relevant first (Okapi BM25).

Terms are reduced to their sets of words, so that terms which differ only in
case or word order are answered once. Only words that some term asks for are
kept of the searched rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.functions.patterns import folded
from cardlake.operators.ranking import top_k_per_group
from cardlake.operators.search import SEARCH_COLUMNS

WORD = r"[\p{L}\p{M}\p{N}]+"
SATURATION = 1.2  # how soon further occurrences of a word stop counting
LENGTH_SHARE = 0.75  # how much long rows are marked down


def words(value: Column) -> Column:
    """The lower-cased runs of letters, marks and digits, repeats included; none for null."""
    return F.coalesce(F.regexp_extract_all(folded(value), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def most_relevant(rows: DataFrame, terms: DataFrame, k: int = 10, key: str = "card_id",
                  columns: Sequence[str] = SEARCH_COLUMNS) -> DataFrame:
    """(term, rank, key, score): for each of the distinct ``terms`` the ``k`` best-scored rows that share a word with it.

    ``key`` must identify rows. Scores are rounded to 6 decimals; equal ones are ranked by ``key``. Null terms,
    terms without words and terms whose words no row has are left out.
    """
    asked = storage.materialize(
        terms.select("term", F.array_sort(F.array_distinct(words(F.col("term")))).alias("bag")).where(F.size("bag") > 0), "term-words")
    wanted = asked.select("bag").distinct().select("bag", F.explode("bag").alias("word"))

    split = rows.select(key, F.flatten(F.array(*[words(F.col(c)) for c in columns])).alias("words"))
    total, average = split.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    postings = storage.materialize(
        split.select(key, F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(wanted.select("word").distinct(), "word", "left_semi")
        .groupBy("word", key, "length").agg(F.count(F.lit(1)).alias("times")), "word-postings")

    rarity = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(average or 1.0))
    weights = postings.join(rarity, "word").select(
        "word", key, (F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)).alias("weight"))
    scores = wanted.join(weights, "word").groupBy("bag", key).agg(F.round(F.sum("weight"), 6).alias("score"))
    best = top_k_per_group(scores, ["bag"], [F.col("score").desc(), F.col(key)], k, salt_col=key)
    return asked.join(best, "bag").select("term", "rank", key, "score")
