"""Closest strings by edit distance, without comparing every term with every name.

Pigeonhole filter: if two strings are within edit distance k, then cutting
the first into k + 1 pieces leaves at least one piece unchanged inside the
second, because one edit touches at most one piece. For a radius k, the
names containing some piece of a term are found with the n-gram substring
join of :func:`cardlake.operators.search.match_terms` (pieces escaped so that
``%`` and ``_`` are plain characters); candidates are checked with the exact
Levenshtein distance. Every name within k is found, so for a term with any
name within k the smallest distance among the candidates is its true
minimum. Terms without one try again with a radius four times larger
(0, 1, 4, 16, ...): typos are found in the first rounds and far-off terms
need few rounds. When k reaches the term's length a piece would be empty; then
every name of about the term's length is a candidate. No term is farther from its
closest name than its own length or the shortest name's, so no radius exceeds both.

Candidates arise beside the names' values, where their length and distance are
checked; only the closest ones found in a partition are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.functions.patterns import folded
from cardlake.operators.search import BROADCAST_BYTES, ROW_BYTES, TermIndex


def _pieces(text: Column, length: Column, parts: int) -> Column:
    """Cut ``text`` into ``parts`` consecutive pieces of near-equal length (some may be empty)."""
    bounds = F.transform(F.sequence(F.lit(0), F.lit(parts)), lambda i: F.floor(i * length / parts).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                       lambda i: F.substring(text, bounds[i] + 1, bounds[i + 1] - bounds[i]))


def _escape_like(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"([\\%_])"), F.lit(r"\\$1"))


def closest_names(terms: DataFrame, names: DataFrame, term_col: str = "term",
                  name_col: str = "name", start_radius: int = 0) -> DataFrame:
    """(term, name, distance) for every distinct name at the smallest edit distance from each term.

    Distance is the Levenshtein distance between the lower-cased strings,
    counted in code points. ``start_radius`` may skip radii known to find
    nothing (every term at least that far from every name).
    """
    spark = terms.sparkSession
    storage.shared_root(spark)
    catalog = storage.materialize(
        names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
        .select("name", folded(F.col("name")).alias("lname")).withColumn("nlen", F.length("lname")), "fuzzy-names")
    remaining = storage.materialize(
        terms.select(F.col(term_col).alias("term")).where(F.col("term").isNotNull()).distinct()
        .select("term", folded(F.col("term")).alias("lterm")).withColumn("tlen", F.length("lterm")), "fuzzy-terms")
    index = TermIndex(catalog, key="name", columns=("lname",), carry=("lname", "nlen"))
    found = []
    radius = start_radius
    shortest = catalog.agg(F.min("nlen")).first()[0]
    if shortest is None:  # no radius would ever reach a name
        remaining = remaining.limit(0)
    while True:
        parts = radius + 1
        sizes = remaining.agg(F.count(F.lit(1)).alias("left"),
                              F.coalesce(F.sum(F.when(F.col("tlen") < parts, ROW_BYTES + F.octet_length("term") + F.octet_length("lterm"))),
                                         F.lit(0)).alias("short")).first()
        if sizes["left"] == 0:
            break
        pieces = (remaining.where(F.col("tlen") >= parts)
                  .select("term", "lterm", "tlen", F.explode(F.array_distinct(_pieces(F.col("lterm"), F.col("tlen"), parts))).alias("piece"))
                  .select("term", "lterm", "tlen", _escape_like(F.col("piece")).alias("p")))
        hits = index.match(pieces.select("p").distinct(), term_col="p").withColumnRenamed("term", "p")
        by_piece = pieces.join(hits, "p").where(F.abs(F.col("nlen") - F.col("tlen")) <= radius)
        short = remaining.where(F.col("tlen") < parts)
        if sizes["short"] <= BROADCAST_BYTES:
            short = F.broadcast(short)
        reach = F.least(F.lit(radius), F.greatest("tlen", F.lit(shortest)))
        everything = short.join(index.values, F.abs(F.col("nlen") - F.col("tlen")) <= reach)
        candidates = [df.select("term", "name", F.levenshtein("lterm", "lname", radius).alias("distance")) for df in (by_piece, everything)]
        scored = candidates[0].unionByName(candidates[1]).where(F.col("distance") >= 0)
        # Ranking drops all but the closest names before the shuffle; a name found by several pieces is repeated until then.
        closest = scored.withColumn("rank", F.rank().over(Window.partitionBy("term").orderBy("distance"))).where("rank = 1")
        winners = storage.materialize(closest.select("term", "name", "distance").distinct(), "fuzzy-found")
        found.append(winners)
        remaining = storage.materialize(
            remaining.join(winners.select("term").distinct(), "term", "left_anti"), "fuzzy-remaining")
        radius = 1 if radius == 0 else radius * 4
    if not found:
        return spark.createDataFrame([], "term string, name string, distance int")
    out = found[0]
    for df in found[1:]:
        out = out.unionByName(df)
    return out
