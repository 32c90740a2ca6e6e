"""Jobs that carry gold from day to day and report what each day changed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators import keys
from cardlake.operators.gram_index import GramIndex
from cardlake.operators.search import SEARCH_COLUMNS, distinct_terms, match_terms
from cardlake.plans import refresh
from cardlake.plans.api_jobs import COLLECT_RAW_SNAPSHOT_SQL
from cardlake.plans.gold import GoldTable
from cardlake.sources.tables import api_pages, card_records, search_log, table_path


def gold_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every snapshot day into gold and return the feed: the keys that each day inserted or updated."""
    records = card_records(spark, tables_dir)
    gold = GoldTable(spark, storage.new_work_dir(spark, "gold"))
    gold.initialize(table_path(tables_dir, "serving_cards"))
    for day in refresh.snapshot_days(records):
        gold.upsert(keys.winners(records.where(F.col("snapshot_day") == F.lit(day))), day)
    return gold.changes()


# Every key's states in day order, each compared with the one before.
GOLD_CHANGE_FEED_SQL = """
WITH winners AS (
  SELECT snapshot_day, id AS card_id, name, text, artist, image_url FROM card_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_day, id ORDER BY fetched_at DESC NULLS LAST, name DESC NULLS LAST,
                             text DESC NULLS LAST, artist DESC NULLS LAST, image_url DESC NULLS LAST) = 1),
states AS (
  SELECT *, row(name, text, artist, image_url) AS vals FROM (
    SELECT CAST(NULL AS DATE) AS snapshot_day, card_id, name, text, artist, image_url FROM serving_cards UNION ALL SELECT * FROM winners)),
compared AS (
  SELECT *, lag(vals) OVER (PARTITION BY card_id ORDER BY snapshot_day NULLS FIRST) AS old,
         row_number() OVER (PARTITION BY card_id ORDER BY snapshot_day NULLS FIRST) AS nth FROM states)
SELECT snapshot_day, card_id, CASE WHEN nth = 1 THEN 'inserted' ELSE 'updated' END AS change, name, text, artist, image_url
FROM compared WHERE snapshot_day IS NOT NULL AND (nth = 1 OR vals IS DISTINCT FROM old)
"""


def search_index_refresh(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Carry a stored substring index along with gold, day by day, and return each version's grams of ``n`` characters.

    The first version, with a null version_day, is gold before the first day.
    """
    records = card_records(spark, tables_dir)
    gold = GoldTable(spark, storage.new_work_dir(spark, "gold"))
    gold.initialize(table_path(tables_dir, "serving_cards"))
    index = GramIndex(spark, storage.new_work_dir(spark, "search-index"), longest=n)
    index.add_version(gold.read())
    days = refresh.snapshot_days(records)
    for before, day in zip([None, *days], days):
        gold.upsert(keys.winners(records.where(F.col("snapshot_day") == F.lit(day))), day)
        index.add_version(gold.changes(after=before))
    version_days = F.array(F.lit(None).cast("date"), *map(F.lit, days))
    return index.all_versions().where(F.char_length("gram") == n).select(
        version_days[F.col("version")].alias("version_day"), "gram", "card_id")


# Every key's states, valid until the next day with the key, and the grams of each.
SEARCH_INDEX_REFRESH_SQL = """
WITH winners AS (
  SELECT snapshot_day, id AS card_id, name, text, artist FROM card_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_day, id ORDER BY fetched_at DESC NULLS LAST, name DESC NULLS LAST,
                             text DESC NULLS LAST, artist DESC NULLS LAST) = 1),
states AS (
  SELECT *, lead(since) OVER (PARTITION BY card_id ORDER BY since) AS until FROM (
    SELECT DATE '0001-01-01' AS since, card_id, name, text, artist FROM serving_cards UNION ALL SELECT * FROM winners)),
vals AS (SELECT since, until, card_id, lower(translate(unnest([name, text, artist]), 'Σİ', 'σi')) AS v FROM states),
grams AS (SELECT DISTINCT since, until, card_id, substr(v, i, 3) AS gram FROM (
  SELECT *, unnest(range(1, length(v) - 1)) AS i FROM vals WHERE length(v) >= 3)),
versions AS (SELECT DISTINCT snapshot_day AS day FROM card_records UNION ALL SELECT DATE '0001-01-01')
SELECT nullif(day, DATE '0001-01-01') AS version_day, gram, card_id
FROM grams JOIN versions ON day >= since AND (until IS NULL OR day < until)
"""


def refresh_from_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole workflow from API responses to gold, each step from what the one before stored."""
    return refresh.refresh_from_pages(spark, api_pages(spark, tables_dir), table_path(tables_dir, "serving_cards"),
                                      storage.new_work_dir(spark, "refresh"))


REFRESH_FROM_API_SQL = f"""
WITH r AS ({COLLECT_RAW_SNAPSHOT_SQL}),
winners AS (
  SELECT id AS card_id, name, text, artist, image_url FROM r WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_day DESC, name DESC NULLS LAST, text DESC NULLS LAST,
                             artist DESC NULLS LAST, image_url DESC NULLS LAST) = 1)
SELECT * FROM winners
UNION ALL SELECT s.* FROM serving_cards s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.card_id = s.card_id)
"""


def search_impact(gold: DataFrame, winners: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, gained, lost): how many cards each term would find more and fewer after the upsert of ``winners`` into ``gold``.

    Only cards that the upsert changes are searched, as they are and as they would be.
    """
    changed = storage.materialize(keys.changes(gold, winners), "gold-changes")

    def side(cards: DataFrame, name: str) -> DataFrame:
        return cards.select("card_id", *[F.col(c).alias(f"{name}_{c}") for c in SEARCH_COLUMNS])

    def found(name: str) -> Column:
        return reduce(or_, [F.col(f"matched_{name}_{c}") for c in SEARCH_COLUMNS]).cast("int")

    # Both states of a card in one row: a match tells at once which of them it concerns.
    states = side(changed, "new").join(side(gold, "old"), "card_id", "left")
    columns = [c for c in states.columns if c != "card_id"]
    net = match_terms(states, terms, columns=columns).select("term", (found("new") - found("old")).alias("net")).where("net <> 0")
    return net.groupBy("term").agg(F.count_if(F.col("net") > 0).alias("gained"), F.count_if(F.col("net") < 0).alias("lost"))


def refresh_search_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which logged terms gain or lose cards through each day's upsert, each day before its gold is published."""
    records = card_records(spark, tables_dir)
    gold = GoldTable(spark, storage.new_work_dir(spark, "gold"))
    gold.initialize(table_path(tables_dir, "serving_cards"))
    terms = storage.materialize(distinct_terms(search_log(spark, tables_dir)), "search-terms")
    found = storage.materialize(match_terms(gold.read(), terms).groupBy("term").agg(F.count(F.lit(1)).alias("found")), "found-cards")
    report = spark.createDataFrame([], "snapshot_day date, term string, gained bigint, lost bigint, found bigint")
    for day in refresh.snapshot_days(records):
        winners = storage.materialize(keys.winners(records.where(F.col("snapshot_day") == F.lit(day))), "winners")
        impact = storage.materialize(search_impact(gold.read(), winners, terms).join(found, "term", "left").select(
            F.lit(day).alias("snapshot_day"), "term", "gained", "lost",
            (F.coalesce("found", F.lit(0)) + F.col("gained") - F.col("lost")).alias("found")), "search-impact")
        report = report.unionByName(impact)
        gold.upsert(winners, day)
        unchanged = found.join(impact, "term", "left_anti")
        found = storage.materialize(unchanged.unionByName(impact.select("term", "found")), "found-cards")
    return report


# Every key's states, valid until the next day with the key, and the terms that find each.
REFRESH_SEARCH_IMPACT_SQL = r"""
WITH winners AS (
  SELECT snapshot_day, id AS card_id, name, text, artist FROM card_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_day, id ORDER BY fetched_at DESC NULLS LAST, name DESC NULLS LAST,
                             text DESC NULLS LAST, artist DESC NULLS LAST) = 1),
states AS (
  SELECT *, lead(since) OVER (PARTITION BY card_id ORDER BY since) AS until FROM (
    SELECT DATE '0001-01-01' AS since, card_id, name, text, artist FROM serving_cards UNION ALL SELECT * FROM winners)),
terms AS (SELECT DISTINCT term, regexp_replace('%' || term || '%', '(\\[%_\\])|\\(.)', '\1\2', 'gs') AS p FROM search_log WHERE length(term) > 0),
hits AS (SELECT term, card_id, since, until FROM terms JOIN states
         ON name ILIKE p ESCAPE '\' OR text ILIKE p ESCAPE '\' OR artist ILIKE p ESCAPE '\'),
net AS (SELECT day, term, card_id, sum(sign) AS net FROM (
          SELECT since AS day, term, card_id, 1 AS sign FROM hits
          UNION ALL SELECT until, term, card_id, -1 FROM hits WHERE until IS NOT NULL) GROUP BY ALL HAVING sum(sign) <> 0),
daily AS (SELECT day, term, count(*) FILTER (net > 0) AS gained, count(*) FILTER (net < 0) AS lost FROM net GROUP BY ALL)
SELECT day AS snapshot_day, term, gained, lost, found
FROM (SELECT *, CAST(sum(gained - lost) OVER (PARTITION BY term ORDER BY day) AS BIGINT) AS found FROM daily)
WHERE day > DATE '0001-01-01'
"""
