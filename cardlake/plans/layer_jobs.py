"""Layer jobs over the given tables: each writes its layer under a new folder in
the shared work area and returns what it wrote, read back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators import keys
from cardlake.plans import refresh
from cardlake.schema import CARD_RECORD_COLUMNS, CARD_RECORD_SCHEMA, SERVING_COLUMNS, SERVING_SCHEMA
from cardlake.sources import raw_json
from cardlake.sources.tables import card_records, table_path

log = logging.getLogger(__name__)


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all card records as bronze Parquet partitioned by set name and read them back."""
    root = storage.new_work_dir(spark, "bronze")
    landed = refresh.land_bronze(spark, card_records(spark, tables_dir), root)
    log.info("landed %d rows in %s", landed, root)
    return refresh.read_bronze(spark, root)


LAND_BRONZE_SQL = "SELECT * REPLACE (nullif(set_name, '') AS set_name) FROM card_records"


def land_bronze_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every snapshot day separately (the first day twice) into day/set partitions."""
    records = card_records(spark, tables_dir)
    root = storage.new_work_dir(spark, "bronze-by-day")
    days = refresh.snapshot_days(records)
    for day in days[:1] + days:
        refresh.land_bronze_day(spark, records, root, day)
    return spark.read.schema(CARD_RECORD_SCHEMA).parquet(root).select(*CARD_RECORD_COLUMNS)


LAND_BRONZE_BY_DAY_SQL = LAND_BRONZE_SQL


def raw_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all card records as a raw JSON snapshot and read it back with the fixed schema."""
    root = storage.new_work_dir(spark, "raw-snapshot")
    raw_json.write_raw_snapshot(spark, card_records(spark, tables_dir), root)
    return raw_json.read_raw_snapshot(spark, root, CARD_RECORD_SCHEMA).select(*CARD_RECORD_COLUMNS)


RAW_JSON_ROUNDTRIP_SQL = "SELECT * REPLACE (CASE WHEN isnan(cmc) THEN NULL ELSE cmc END AS cmc) FROM card_records"


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land bronze, publish the four silver tables from it and report their row counts."""
    root = storage.new_work_dir(spark, "lake")
    refresh.land_bronze(spark, card_records(spark, tables_dir), f"{root}/bronze")
    bronze = refresh.read_bronze(spark, f"{root}/bronze")
    result = refresh.publish_silver(spark, bronze, f"{root}/silver")
    rows = [(name, int(n)) for name, n in result.counts.items()]
    return spark.createDataFrame(rows, "table string, rows bigint")


SILVER_REFRESH_SQL = """
SELECT 'cards' AS "table", count(*) AS rows FROM (
  SELECT DISTINCT id, name, mana_cost, cmc, type, rarity, text, power, toughness, artist, image_url, "set",
         nullif(set_name, '') FROM card_records)
UNION ALL SELECT 'foreign_names', count(*) FROM (
  SELECT DISTINCT id, f.name, f.language, f.text, f.type, f.flavor, f.imageUrl
  FROM (SELECT id, unnest(foreign_names) AS f FROM card_records))
UNION ALL SELECT 'legalities', count(*) FROM (
  SELECT DISTINCT id, l.format, l.legality FROM (SELECT id, unnest(legalities) AS l FROM card_records))
UNION ALL SELECT 'printings', count(*) FROM (
  SELECT DISTINCT id, p FROM (SELECT id, unnest(printings) AS p FROM card_records))
"""


def missing_printings(spark: SparkSession, tables_dir: str, silver_root: str | None = None) -> DataFrame:
    """Set codes that are listed for a card name although no record has that name in that set.

    ``listed_by`` counts the ids through which a name lists the code. Names,
    sets and printings come from the silver tables stored under ``silver_root``;
    without one, the two tables are written for this report alone. Published tables stay as they are.
    """
    if silver_root is None:
        silver_root = storage.new_work_dir(spark, "silver")
        refresh.write_silver(spark, card_records(spark, tables_dir), silver_root, ("cards", "printings"))
    cards = refresh.read_silver(spark, silver_root, "cards").where(F.col("name").isNotNull())
    codes = refresh.read_silver(spark, silver_root, "printings")
    listed = (cards.select("card_id", "name").distinct().join(codes.where(F.col("set_code").isNotNull()), "card_id")
              .groupBy("name", "set_code").agg(F.countDistinct("card_id").alias("listed_by")))
    return listed.join(cards.select("name", F.col("set").alias("set_code")), ["name", "set_code"], "left_anti")


MISSING_PRINTINGS_SQL = """
WITH names AS (SELECT DISTINCT id, name FROM card_records WHERE id IS NOT NULL AND name IS NOT NULL),
codes AS (SELECT DISTINCT id, unnest(printings) AS set_code FROM card_records WHERE id IS NOT NULL)
SELECT name, set_code, count(DISTINCT id) AS listed_by FROM names JOIN codes USING (id)
WHERE set_code IS NOT NULL AND (name, set_code) NOT IN (
  SELECT (name, "set") FROM card_records WHERE name IS NOT NULL AND "set" IS NOT NULL)
GROUP BY name, set_code
"""


def quarantine_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write card records without an id to a quarantine table and return them."""
    path = storage.new_work_dir(spark, "quarantine")
    refresh.write_quarantine(card_records(spark, tables_dir), path)
    return spark.read.schema(CARD_RECORD_SCHEMA).parquet(path).select(*CARD_RECORD_COLUMNS)


QUARANTINE_NULL_KEYS_SQL = "SELECT * FROM card_records WHERE id IS NULL"


def publish_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the winners of all keyed card records into the stored serving table.

    Records without an id go to a quarantine table; gold switches to the new
    version only after it is completely written.
    """
    records = card_records(spark, tables_dir)
    root = storage.new_work_dir(spark, "gold")
    refresh.write_quarantine(records, f"{root}/quarantine")
    refresh.publish_gold(spark, records.where(F.col("id").isNotNull()), f"{root}/gold",
                         initial_path=table_path(tables_dir, "serving_cards"))
    return refresh.read_gold(spark, f"{root}/gold")


_WINNERS_SQL = """
winners AS (
  SELECT id AS card_id, name, text, artist, image_url FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_day DESC NULLS LAST,
             fetched_at DESC NULLS LAST, name DESC NULLS LAST, text DESC NULLS LAST,
             artist DESC NULLS LAST, image_url DESC NULLS LAST) AS rn
    FROM card_records WHERE id IS NOT NULL) WHERE rn = 1
)"""

PUBLISH_GOLD_SQL = "WITH " + _WINNERS_SQL + """
SELECT * FROM winners
UNION ALL
SELECT * FROM serving_cards s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.card_id = s.card_id)
"""


def upsert_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-or-nothing upsert of all card records into the stored serving table.

    A null id aborts the load before anything is written: the stored table
    keeps its version and the job returns no rows.
    """
    root = storage.new_work_dir(spark, "gold")
    try:
        refresh.upsert_all_or_nothing(spark, card_records(spark, tables_dir), f"{root}/gold",
                                      initial_path=table_path(tables_dir, "serving_cards"))
    except keys.NullKeyError as err:
        log.warning("%s", err)
        return spark.createDataFrame([], SERVING_SCHEMA)
    return refresh.read_gold(spark, f"{root}/gold")


# The upsert of PUBLISH_GOLD_SQL, or no rows at all when any record lacks an id.
UPSERT_SERVING_SQL = "WITH " + _WINNERS_SQL + """,
loadable AS (SELECT NOT EXISTS (SELECT 1 FROM card_records WHERE id IS NULL) AS ok)
SELECT w.* FROM winners w, loadable WHERE loadable.ok
UNION ALL
SELECT s.* FROM serving_cards s, loadable
WHERE loadable.ok AND NOT EXISTS (SELECT 1 FROM winners w WHERE w.card_id = s.card_id)
"""


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh of every snapshot day in order and return gold after the last one."""
    root = storage.new_work_dir(spark, "daily")
    return refresh.daily_refresh(spark, card_records(spark, tables_dir),
                                 table_path(tables_dir, "serving_cards"), root)


DAILY_REFRESH_SQL = PUBLISH_GOLD_SQL

