"""Case-insensitive wildcard search over several columns, for one term or many.

``search`` filters a table with one literal pattern, which Catalyst turns
into substring tests where it can. ``match_terms`` answers a whole table of
terms in one job without comparing every term with every row: it builds an
n-gram index of the searched values (all distinct 1-, 2- and 3-grams of the
lower-cased values), picks for each term its rarest literal n-gram, joins
terms to index postings on that gram and checks each candidate pair exactly.
Any row that matches a term contains every literal run of the term's pattern,
so the candidates include all true matches; the final check removes the rest.
Terms made only of wildcards have no gram and are matched by a nested-loop
join against the rows, broadcasting the terms only after counting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.functions.patterns import (contains_pattern, contains_pattern_text, folded, is_plain_contains,
                                         literal_runs, matches, ngrams)

SEARCH_COLUMNS = ("name", "text", "artist")
MAX_GRAM = 3
# Largest size of the terms or grams that the batch search broadcasts to every
# executor; above it the join shuffles both sides instead.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 100  # what a broadcast row takes beside its strings, generously


def search(df: DataFrame, term: str, columns: Sequence[str] = SEARCH_COLUMNS,
           output: Sequence[str] = ("card_id", "name", "image_url")) -> DataFrame:
    """Rows whose value in any of ``columns`` contains ``term`` (wildcards allowed)."""
    pattern = contains_pattern_text(term)
    condition = None
    for c in columns:
        hit = F.like(folded(F.col(c)), folded(F.lit(pattern)))
        condition = hit if condition is None else (condition | hit)
    return df.where(condition).select(*output)


def _lowered(c: str) -> str:
    return f"_l_{c}"


def _small(df: DataFrame, size: int) -> DataFrame:
    """``df`` marked for broadcast when its size in bytes allows it."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def distinct_grams(lowered_columns: Sequence[str], longest: int = MAX_GRAM) -> Column:
    """A row's distinct grams of up to ``longest`` lower-cased characters, as an array."""
    grams = [ngrams(F.col(c), n) for c in lowered_columns for n in range(1, longest + 1)]
    return F.array_distinct(F.flatten(F.array(*grams)))


def gram_postings(values: DataFrame, keep: Sequence[str], lowered_columns: Sequence[str], longest: int = MAX_GRAM) -> DataFrame:
    """One row per gram and row, with the columns ``keep``."""
    return values.select(*keep, F.explode(distinct_grams(lowered_columns, longest)).alias("gram"))


def _prepare_terms(terms: DataFrame, term_col: str) -> DataFrame:
    pattern = contains_pattern(F.col(term_col))
    lowered = folded(pattern)
    runs = literal_runs(lowered)
    longest = F.array_max(F.transform(runs, lambda r: F.length(r)))
    n = F.least(longest, F.lit(MAX_GRAM))
    grams = F.array_distinct(F.flatten(F.transform(F.filter(runs, lambda r: F.length(r) >= n),
                                                   lambda r: ngrams(r, n))))
    # Plain means exactly one literal run between the two wrapping wildcards;
    # the empty term ('%%') has no run and goes through LIKE.
    plain = is_plain_contains(lowered) & (F.size(runs) == 1)
    return terms.select(
        F.col(term_col).alias("term"), lowered.alias("pattern"), plain.alias("plain"),
        F.when(plain, F.element_at(runs, 1)).alias("literal"),
        F.when(longest > 0, grams).alias("grams"))


class TermIndex:
    """The searchable values of a table, lower-cased once, for any number of term batches.

    ``key`` must identify rows; ``carry`` columns are returned with matches.
    ``postings`` (gram, key) of the same rows, such as those of
    :class:`cardlake.operators.gram_index.GramIndex`, spare taking the texts apart again.
    """

    def __init__(self, df: DataFrame, key: str = "card_id", columns: Sequence[str] = SEARCH_COLUMNS,
                 carry: Sequence[str] = (), postings: DataFrame | None = None):
        spark = df.sparkSession
        storage.shared_root(spark)
        self.key, self.columns, self.carry = key, tuple(columns), tuple(carry)
        # The lower-cased values feed the index, its statistics and the final
        # check: write them once, spread over the configured shuffle width so
        # the CPU-heavy n-gram extraction runs on every core even for a small input.
        width = int(spark.conf.get("spark.sql.shuffle.partitions"))
        lowered = [folded(F.col(c)).alias(_lowered(c)) for c in self.columns]
        self.values = storage.materialize(
            df.select(key, *self.carry, *lowered).repartition(width, key), "search-values")
        self.stored = postings is not None
        self.postings = gram_postings(self.values, [key], [_lowered(c) for c in self.columns]) if postings is None else postings

    def _prepare(self, terms: DataFrame, term_col: str) -> tuple[DataFrame, DataFrame, bool]:
        """(terms with their rarest gram, terms made only of wildcards, whether the first are broadcast)."""
        # The prepared terms feed size checks and two joins: write them once to
        # the shared folder instead of re-reading the log each time.
        prepared = storage.materialize(
            _prepare_terms(terms.select(term_col).where(F.col(term_col).isNotNull()), term_col), "search-terms")
        term_info = ["term", "pattern", "plain", "literal"]
        indexed = prepared.where(F.col("grams").isNotNull())
        wildcard_only = prepared.where(F.col("grams").isNull()).select(*term_info)

        # One pass over the written terms gives every size the broadcasts need;
        # the total of grams bounds the distinct grams wanted from the index.
        row = ROW_BYTES + F.octet_length("term") + F.octet_length("pattern") + F.coalesce(F.octet_length("literal"), F.lit(0))
        sizes = prepared.agg(*[F.coalesce(F.sum(size), F.lit(0)).alias(name) for name, size in (
            ("terms", row), ("wild", F.when(F.col("grams").isNull(), row)), ("grams", F.size("grams") * ROW_BYTES))]).first()

        term_grams = indexed.select(*term_info, F.explode("grams").alias("gram"))
        wanted = _small(term_grams.select("gram").distinct(), sizes["grams"])
        frequency = (self.postings.select("gram").join(wanted, "gram", "left_semi")
                     .groupBy("gram").agg(F.count(F.lit(1)).alias("df")))
        # The rarest gram of each term bounds its candidates; a gram absent from
        # the index (df 0) means the term cannot match anything.
        rarest = (term_grams.join(frequency, "gram", "left")
                  .select(*term_info, F.struct(F.coalesce("df", F.lit(0)).alias("df"), "gram").alias("g"))
                  .groupBy(*term_info).agg(F.min("g").alias("g"))
                  .where(F.col("g.df") > 0)
                  .select(*term_info, F.col("g.gram").alias("gram")))
        return _small(rarest, sizes["terms"]), _small(wildcard_only, sizes["wild"]), sizes["terms"] <= BROADCAST_BYTES

    def _wildcard_hit(self) -> Column:
        """Whether a row matches a term made only of wildcards ('%', '__', ...)."""
        hits = [F.coalesce(F.like(F.col(_lowered(c)), F.col("pattern")), F.lit(False)) for c in self.columns]
        return reduce(or_, hits)

    def _flags(self) -> dict[str, Column]:
        """Per searched column, whether it matches the term beside it."""
        return {c: matches(F.col(_lowered(c)), F.col("pattern"), F.col("plain"), F.col("literal")) for c in self.columns}

    def _candidates(self, rarest: DataFrame, broadcast: bool, keep: Sequence[str]) -> DataFrame:
        """Terms beside the rows that hold their rarest gram: the terms' columns, ``keep`` and the lower-cased values.

        If the terms are broadcast and no postings are stored, candidates arise
        beside the row's values, and nothing is shuffled. Otherwise the rows' keys
        are joined by gram, and then to their values.
        """
        lowered = [_lowered(c) for c in self.columns]
        found = (rarest.join(gram_postings(self.values, [*keep, *lowered], lowered), "gram") if broadcast and not self.stored
                 else rarest.join(self.postings, "gram").join(self.values, self.key))
        return found.select("term", "pattern", "plain", "literal", *keep, *lowered)

    def match(self, terms: DataFrame, term_col: str = "term") -> DataFrame:
        """One row per (term, row) that matches: term, key, carry columns, ``matched_<column>`` flags.

        ``terms`` holds distinct, non-null terms. If they are few enough to be
        broadcast, nothing is shuffled for their candidates.
        """
        rarest, wildcard_only, broadcast = self._prepare(terms, term_col)
        candidates = self._candidates(rarest, broadcast, [self.key, *self.carry])
        # Wildcard-only terms match nearly every row, so their pairs are the
        # answer itself; the join keeps only the matching ones.
        pairs = candidates.unionByName(self.values.join(wildcard_only, on=self._wildcard_hit(), how="inner"))
        checked = pairs.select("term", self.key, *self.carry, *[hit.alias(f"matched_{c}") for c, hit in self._flags().items()])
        return checked.where(reduce(or_, [F.col(f"matched_{c}") for c in self.columns]))

    def found(self, terms: DataFrame, term_col: str = "term") -> DataFrame:
        """The terms that match any row, each once."""
        rarest, wildcard_only, broadcast = self._prepare(terms, term_col)
        hits = self._candidates(rarest, broadcast, []).where(reduce(or_, self._flags().values()))
        wild = self.values.join(wildcard_only, on=self._wildcard_hit(), how="inner")
        return hits.select("term").unionByName(wild.select("term")).distinct()


def match_terms(df: DataFrame, terms: DataFrame, key: str = "card_id",
                columns: Sequence[str] = SEARCH_COLUMNS, term_col: str = "term",
                carry: Sequence[str] = (), postings: DataFrame | None = None) -> DataFrame:
    """One row per (term, row of ``df``) that matches, with a flag per searched column.

    ``terms`` holds distinct, non-null terms; ``key`` must identify rows of ``df``.
    Output columns: term, key, the ``carry`` columns of the row, and
    ``matched_<column>`` for each searched column.
    """
    return TermIndex(df, key, columns, carry, postings).match(terms, term_col)


def distinct_terms(log: DataFrame, term_col: str = "term") -> DataFrame:
    """Distinct non-null, non-empty terms of a log, compared exactly."""
    return (log.select(F.col(term_col).alias("term"))
            .where(F.col("term").isNotNull() & (F.length("term") > 0)).distinct())
