"""The refresh of the storage layers: bronze landing, silver publishing, gold upsert.

Every layer is a :class:`cardlake.storage.VersionedTable`: a new version is
written completely and then switched in, so a failed or stopped job leaves
the previous layer readable and unchanged. Row counts are observed while
the data is written (``DataFrame.observe``) instead of re-reading it.

:func:`daily_refresh` runs the days of a snapshot table in order. Each gold
version entry records the last applied day together with the data, so a
restart resumes at the first unfinished day and never applies a day twice.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators import keys, normalize
from cardlake.plans.gold import GoldTable
from cardlake.schema import CARD_RECORD_COLUMNS, CARD_RECORD_SCHEMA, SERVING_COLUMNS, SERVING_SCHEMA
from cardlake.sources import api, raw_json


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def spread(df: DataFrame, n: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Spread rows before a write: round-robin into ``n`` partitions, or a
    rebalance on ``by`` that adaptive execution sizes and splits when skewed."""
    if n is not None:
        return df.repartition(n, *by) if by else df.repartition(n)
    return df.hint("rebalance", *by)


def land_bronze(spark: SparkSession, records: DataFrame, bronze_root: str,
                partition_cols: tuple[str, ...] = ("set_name",)) -> int:
    """Replace the bronze layer with ``records``, one folder per partition value.

    The rebalance hint groups rows by the partition columns so each value is
    written by few tasks (few files), while adaptive execution splits a value
    that holds a large share of the rows. Returns the number of landed rows.
    """
    landed, obs = _count(normalize.as_landed(records), "bronze")
    storage.VersionedTable(spark, bronze_root).commit(
        spread(landed, by=partition_cols), partition_by=list(partition_cols))
    return obs.get["rows"]


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Bronze rows with their declared types (partition values stay strings)."""
    return storage.VersionedTable(spark, bronze_root).read(CARD_RECORD_SCHEMA).select(*CARD_RECORD_COLUMNS)


def land_bronze_day(spark: SparkSession, records: DataFrame, bronze_root: str, day) -> None:
    """Land one snapshot day into bronze partitioned by day and set name.

    Only the day's partitions are replaced (dynamic partition overwrite), so
    landing a day again leaves bronze as it was and other days stay.
    """
    day_rows = normalize.as_landed(records.where(F.col("snapshot_day") == F.lit(day).cast("date")))
    (day_rows.hint("rebalance", "snapshot_day", "set_name").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_day", "set_name").parquet(bronze_root))


@dataclass
class SilverResult:
    counts: dict[str, int]
    locations: dict[str, str]


def write_silver(spark: SparkSession, bronze: DataFrame, silver_root: str,
                 names: tuple[str, ...] = tuple(normalize.SILVER_TABLES)) -> SilverResult:
    """Write the silver tables (or only those named) as new versions under ``silver_root``; the catalog stays as it is."""

    def write(name: str, build) -> tuple[str, int, str]:
        table, obs = _count(build(bronze), name)
        path = storage.VersionedTable(spark, f"{silver_root}/{name}").commit(table)
        return name, obs.get["rows"], path

    # The four tables are independent jobs over the same input; Spark runs
    # jobs submitted from several threads side by side.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        written = list(pool.map(lambda name: write(name, normalize.SILVER_TABLES[name]), names))
    return SilverResult({name: rows for name, rows, _ in written}, {name: path for name, _, path in written})


def publish_silver(spark: SparkSession, bronze: DataFrame, silver_root: str,
                   database: str = "silver") -> SilverResult:
    """Build the four silver tables from one bronze input and publish them.

    Each table is written as a new version and the catalog table is created
    or re-pointed to it; the database is created if absent.
    """
    # An explicit location keeps the catalog's files with the layer, not in the working directory.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{silver_root}/_database'")
    result = write_silver(spark, bronze, silver_root)
    for name, path in result.locations.items():
        qualified = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return result


def read_silver(spark: SparkSession, silver_root: str, name: str) -> DataFrame:
    """One silver table by its location, without going through the catalog."""
    return storage.VersionedTable(spark, f"{silver_root}/{name}").read()


def write_quarantine(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the records that have no key, all columns unchanged."""
    keys.quarantine(records).write.mode(mode).parquet(path)


def publish_gold(spark: SparkSession, records: DataFrame, gold_root: str, initial_path: str | None = None,
                 state: dict | None = None) -> str:
    """Upsert the records' winners into gold and switch gold to the new version.

    ``initial_path`` seeds an empty gold root with an existing serving table
    without copying it. Records without an id must have been removed.
    """
    gold = storage.VersionedTable(spark, gold_root)
    if initial_path is not None:
        gold.initialize(initial_path)
    current = gold.read(SERVING_SCHEMA).select(*SERVING_COLUMNS)
    updated = keys.upsert(current, keys.winners(records))
    return gold.commit(updated, state=state)


def read_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    return storage.VersionedTable(spark, gold_root).read(SERVING_SCHEMA).select(*SERVING_COLUMNS)


def upsert_all_or_nothing(spark: SparkSession, records: DataFrame, gold_root: str,
                          initial_path: str | None = None) -> str:
    """Keyed upsert that aborts on any null key before writing anything."""
    keys.require_keys(records)
    return publish_gold(spark, records, gold_root, initial_path)


def snapshot_days(records: DataFrame) -> list:
    """The distinct snapshot days in ascending order (a handful of values)."""
    return [r[0] for r in records.select("snapshot_day").distinct().orderBy("snapshot_day").collect()]


def daily_refresh(spark: SparkSession, records: DataFrame, serving_path: str, root: str,
                  max_days: int | None = None) -> DataFrame:
    """Run the refresh for each unfinished snapshot day in order and return gold.

    Per day: land the day's rows in bronze, rebuild silver from bronze,
    quarantine rows without an id (one partition per day, replaced on rerun)
    and upsert the day's winners into gold. The gold commit records the day,
    which makes the day finished. ``max_days`` stops after that many days,
    for a run that is resumed later.
    """
    gold_root = f"{root}/gold"
    gold = storage.VersionedTable(spark, gold_root)
    gold.initialize(serving_path, state={"last_day": None})
    last_day = gold.state().get("last_day")
    days = [d for d in snapshot_days(records) if last_day is None or d.isoformat() > last_day]
    if max_days is not None:
        days = days[:max_days]
    for day in days:
        day_rows = records.where(F.col("snapshot_day") == F.lit(day))
        land_bronze(spark, day_rows, f"{root}/bronze")
        # Bronze is stored by now, so each write below reads only its own columns of it.
        bronze = read_bronze(spark, f"{root}/bronze")
        upserted = keys.upsert(gold.read(SERVING_SCHEMA).select(*SERVING_COLUMNS),
                               keys.winners(bronze.where(F.col("id").isNotNull())))
        quarantine_path = f"{root}/quarantine/snapshot_day={day.isoformat()}"
        # Silver, the day's quarantine and the new gold data depend only on
        # bronze, so they are written side by side; gold becomes current (and
        # the day finished) only after all three succeeded.
        with ThreadPoolExecutor(max_workers=3) as pool:
            silver = pool.submit(publish_silver, spark, bronze, f"{root}/silver")
            held = pool.submit(lambda: keys.quarantine(bronze).drop("snapshot_day").write.mode("overwrite")
                               .parquet(quarantine_path))
            staged = pool.submit(gold.stage, upserted)
            silver.result()
            held.result()
            gold.point_to(staged.result(), state={"last_day": day.isoformat()})
    return read_gold(spark, gold_root)


def records_from_pages(pages: DataFrame) -> DataFrame:
    """Fetched records (the card_records layout) from raw API responses.

    Each record takes the snapshot day, fetch time and page number of the
    response it came from; unusable and superseded responses give none.
    """
    usable = api.counted_pages(api.classify_pages(pages))
    elements = usable.select("snapshot_day", "page_no", "fetched_at", F.explode("elements").alias("element"))
    parsed = api.conform_elements(elements, keep=("snapshot_day", "fetched_at", "page_no"))
    return parsed.withColumnRenamed("page_no", "page").select(*CARD_RECORD_COLUMNS)


def refresh_from_pages(spark: SparkSession, pages: DataFrame, serving_path: str, root: str) -> DataFrame:
    """The whole workflow from API responses to gold; each step reads what the one before stored.

    Unusable responses are quarantined and the rest becomes a raw JSON snapshot per
    day. Then, day by day: bronze from the raw snapshot, silver from bronze, records
    without an id to quarantine, and gold from the stored silver cards. Of a day's rows
    with the same id the one with the greatest values wins. A finished day is not loaded again.
    """
    raw_root = f"{root}/raw"
    api.quarantined_pages(api.classify_pages(pages)).write.parquet(f"{root}/quarantined-pages/{uuid.uuid4().hex}")
    raw_json.write_raw_by_day(spark, records_from_pages(pages), raw_root)
    gold = GoldTable(spark, f"{root}/gold")
    gold.initialize(serving_path)
    for day in raw_json.raw_days(spark, raw_root):
        if gold.last_day() is not None and day <= gold.last_day():
            continue
        land_bronze(spark, raw_json.read_raw_day(spark, raw_root, day, CARD_RECORD_SCHEMA), f"{root}/bronze")
        bronze = read_bronze(spark, f"{root}/bronze")
        publish_silver(spark, bronze, f"{root}/silver")
        write_quarantine(bronze, f"{root}/quarantine/day={day.isoformat()}", "overwrite")
        cards = read_silver(spark, f"{root}/silver", "cards")
        gold.upsert(keys.winners(cards, key="card_id", order=()), day)
    return gold.read()
