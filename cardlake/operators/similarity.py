"""Near-duplicate detection by word shingles and exact Jaccard similarity.

A text's shingles are its runs of three consecutive lower-cased words (or
its whole word sequence when shorter). Every set of shingles is ordered from
the rarest to the most frequent. Two sets that share a fraction ``t`` of all
their shingles must share one among the first ``n - ceil(t * n) + 1`` of each,
``n`` being the set's size, so only these leading shingles are joined. They
are rare, and most pairs that meet there are dismissed by the sets' sizes and
the places where they meet. The rest are compared inside the join, on hashes,
so that only true links are shuffled. No pair is missed, and none below the
threshold is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators.lookup import hot_keys, lookup

SHINGLE_WORDS = 3
ROUNDING = 1e-9  # keeps pairs that lie exactly on the threshold


def shingles(text: Column) -> Column:
    """Distinct word 3-shingles of a text (words: runs of non-white-space, lower-cased)."""
    words_text = F.trim(F.regexp_replace(F.lower(text), F.lit(r"(?U)\s+"), F.lit(" ")))
    word_count = F.when(words_text == "", 0).otherwise(F.size(F.split(words_text, " ")))
    runs = F.regexp_extract_all(F.concat(F.lit(" "), words_text),
                                F.lit(r" (?=([^ ]+ [^ ]+ [^ ]+))"), F.lit(1))
    return F.array_distinct(F.when(word_count < SHINGLE_WORDS, F.array(words_text)).otherwise(runs))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _leading_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """(sid, n, hashes, place, hash): the rarest shingles of each set, of which a near copy has one too."""
    hashed = storage.materialize(sets.select("sid", F.explode(F.transform("sh", lambda s: F.xxhash64(s))).alias("hash")), "shingles")
    counts = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("sets"))
    ranked = (lookup(hashed, counts, "hash", hot_keys(hashed, "hash"))
              .groupBy("sid").agg(F.array_sort(F.collect_list(F.struct("sets", "hash"))).alias("ranked")))
    n = F.size("ranked")
    leading = F.slice("ranked", F.lit(1), n - F.ceil(n * threshold - ROUNDING).cast("int") + 1)
    return (ranked.select("sid", n.alias("n"), F.col("ranked.hash").alias("hashes"), F.posexplode(leading).alias("place", "shingle"))
            .where("shingle.sets > 1").select("sid", "n", "hashes", "place", F.col("shingle.hash").alias("hash")))


def _similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(sid_a, sid_b): pairs of different sets (sid, sh) whose hashed shingles have a Jaccard similarity of ``threshold`` or more."""
    leading = storage.materialize(_leading_shingles(sets, threshold), "leading-shingles")
    a, b = (leading.select("hash", *[F.col(c).alias(f"{c}_{side}") for c in ("sid", "n", "hashes", "place")]) for side in "ab")
    # So many shingles must be common to both; after the first common one, only those behind it can be.
    common = (F.col("n_a") + F.col("n_b")) * (threshold / (1 + threshold)) - ROUNDING
    return (a.join(b, "hash").where(F.col("sid_a") < F.col("sid_b"))
            .where(F.least("n_a", "n_b") >= common)
            .where(F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) >= common)
            .where(F.size(F.array_intersect("hashes_a", "hashes_b")) >= common)
            .select("sid_a", "sid_b").distinct())


def near_duplicates(texts: DataFrame, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """Pairs (text_a < text_b) of distinct texts whose shingle sets have Jaccard >= threshold.

    Texts with equal shingle sets (they differ in case or white space only)
    are compared with others once, as one set.
    """
    storage.shared_root(texts.sparkSession)
    by_text = storage.materialize(
        texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
        .select("text", shingles(F.col("text")).alias("sh"))
        .select("text", "sh", F.sha2(F.to_json(F.array_sort("sh")), 256).alias("sid")), "shingle-sets")
    sets = by_text.groupBy("sid").agg(F.first("sh").alias("sh"), F.count(F.lit(1)).alias("texts"))
    pairs = storage.materialize(_similar_sets(sets, threshold), "similar-sets")
    links = (pairs.join(sets.select(F.col("sid").alias("sid_a"), F.col("sh").alias("sh_a")), "sid_a")
             .join(sets.select(F.col("sid").alias("sid_b"), F.col("sh").alias("sh_b")), "sid_b")
             .select("sid_a", "sid_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity"))
             .where(F.col("similarity") >= threshold))
    equal = sets.where(F.col("texts") > 1).select(
        F.col("sid").alias("sid_a"), F.col("sid").alias("sid_b"), F.lit(1.0).alias("similarity"))
    return (links.unionByName(equal)
            .join(by_text.select(F.col("sid").alias("sid_a"), F.col("text").alias("x")), "sid_a")
            .join(by_text.select(F.col("sid").alias("sid_b"), F.col("text").alias("y")), "sid_b")
            .where((F.col("sid_a") != F.col("sid_b")) | (F.col("x") < F.col("y")))
            .select(F.least("x", "y").alias("text_a"), F.greatest("x", "y").alias("text_b"), "similarity"))
