"""Jobs on stored silver tables: following the days by their changes, and testing their normal form.

The tables are kept as a log of changes, so that a day writes only the rows that it adds or removes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake import storage
from cardlake.buckets import read_buckets, write_buckets
from cardlake.operators.dependencies import dependencies
from cardlake.operators.normalize import SILVER_TABLES, silver_cards
from cardlake.plans.refresh import snapshot_days
from cardlake.schema import SILVER_CARD_COLUMNS
from cardlake.sources.tables import card_records

COUNTS = ("added", "removed", "rows")


class ChangingTable:
    """A table of distinct rows under ``root`` that follows daily snapshots.

    Each day's entry in the table's log names a folder with the rows that the day
    added (``_sign`` 1) and removed (-1). Stored rows are never written again; a row is
    in the table if its signs add up to 1.

    The folders are kept in buckets of whole rows, as many as the session has shuffle
    partitions: a day shuffles its snapshot once, and stored rows stay where they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.log = spark, storage.VersionedTable(spark, root)

    def _schema(self) -> StructType:
        """Columns of the stored folders; those written before there were buckets tell it themselves."""
        stored = self.log.state().get("schema")
        return StructType.fromJson(stored) if stored else self.spark.read.parquet(self.log.current_path()).schema

    def _changes(self) -> list[DataFrame]:
        """The rows that each applied day added or removed, in their buckets."""
        history = self.log.history()
        schema = self._schema() if history else StructType()
        by = [c for c in schema.names if c != "_sign"]
        return [read_buckets(self.spark, day["path"], schema, by, day["state"]["buckets"]) if "buckets" in day["state"]
                else self.spark.read.schema(schema).parquet(day["path"]) for day in history]

    def read(self) -> DataFrame:
        """The table's current rows."""
        paths = [entry["path"] for entry in self.log.history()]
        if not paths:
            raise FileNotFoundError(f"no day was applied to {self.log.root}")
        changes = self.spark.read.schema(self._schema()).parquet(*paths)
        columns = [c for c in changes.columns if c != "_sign"]
        return changes.groupBy(*columns).agg(F.sum("_sign").alias("_sign")).where("_sign = 1").select(*columns)

    def changed(self, snapshot: DataFrame) -> DataFrame:
        """The rows that make the table equal to ``snapshot``: those to add (``_sign`` 1) and to remove (-1)."""
        # A row's new presence and its stored signs meet in one aggregation, whatever the table's columns. The added column
        # also makes Spark unite rows bucket by bucket: a union of bare Parquet scans loses the buckets, but not their promise.
        rows = [snapshot.select("*", F.lit(1).alias("_new"), F.lit(0).alias("_sign")),
                *[day.withColumn("_new", F.lit(0)) for day in self._changes()]]
        return (reduce(DataFrame.unionByName, rows).groupBy(*snapshot.columns)
                .agg((F.max("_new") - F.sum("_sign")).cast("int").alias("_sign")).where("_sign <> 0"))

    def follow(self, snapshot: DataFrame, day: dt.date) -> None:
        """Make the table equal to the distinct rows of ``snapshot``; nothing happens if this day or a later one was applied."""
        state = self.log.state()
        if state and day.isoformat() <= state["day"]:
            return
        changed, path = self.changed(snapshot), f"{self.log.root}/data-{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        written = Observation()  # counts the rows as they are written, so that they need not be read again
        write_buckets(changed.observe(written, *[F.count_if(F.col("_sign") == sign).alias(name) for name, sign in (("added", 1), ("removed", -1))]),
                      path, snapshot.columns, buckets)
        added, removed = written.get["added"], written.get["removed"]
        self.log.point_to(path, {"day": day.isoformat(), "added": added, "removed": removed, "rows": state.get("rows", 0) + added - removed,
                                 "buckets": buckets, "schema": changed.schema.jsonValue()})

    def report(self) -> list[tuple]:
        """(day, added, removed, rows) of every applied day."""
        states = [entry["state"] for entry in self.log.history()]
        return [(dt.date.fromisoformat(s["day"]), *[s[c] for c in COUNTS]) for s in states]


def silver_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry the four silver tables from day to day by their changes; report the rows added, removed and held."""
    records = card_records(spark, tables_dir)
    root = storage.new_work_dir(spark, "silver-changes")
    tables = {name: ChangingTable(spark, f"{root}/{name}") for name in SILVER_TABLES}
    for day in snapshot_days(records):
        for name, table in tables.items():
            table.follow(SILVER_TABLES[name](records.where(F.col("snapshot_day") == F.lit(day))), day)
    report = [(day, name, *counts) for name, table in tables.items() for day, *counts in table.report()]
    return spark.createDataFrame(report, "snapshot_day date, table string, added bigint, removed bigint, rows bigint")


def _table_changes_sql(name: str, rows: str) -> str:
    """A row is added on a day if it was not there on the day before, and removed on the day after its last in a row."""
    return f"""
SELECT day AS snapshot_day, '{name}' AS "table", count(*) FILTER (c.n = d.n AND born) AS added,
       count(*) FILTER (c.n = d.n - 1 AND dies) AS removed, count(*) FILTER (c.n = d.n) AS rows
FROM days d LEFT JOIN (
  SELECT n, lag(n) OVER w IS DISTINCT FROM n - 1 AS born, lead(n) OVER w IS DISTINCT FROM n + 1 AS dies
  FROM (SELECT DISTINCT n, r FROM ({rows})) WINDOW w AS (PARTITION BY r ORDER BY n)) c ON c.n IN (d.n, d.n - 1)
GROUP BY day"""


SILVER_INCREMENTAL_REFRESH_SQL = """
WITH days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT snapshot_day AS day FROM card_records)),
records AS (SELECT * FROM card_records JOIN days ON day = snapshot_day)
""" + " UNION ALL ".join(_table_changes_sql(name, rows) for name, rows in {
    "cards": """SELECT n, row(id, name, mana_cost, cmc, type, rarity, text, power, toughness, artist, image_url, "set",
                             nullif(set_name, '')) AS r FROM records""",
    "foreign_names": """SELECT n, row(id, e.name, e.language, e.text, e.type, e.flavor, e.imageUrl) AS r
                        FROM (SELECT n, id, unnest(foreign_names) AS e FROM records)""",
    "legalities": "SELECT n, row(id, e.format, e.legality) AS r FROM (SELECT n, id, unnest(legalities) AS e FROM records)",
    "printings": "SELECT n, row(id, e) AS r FROM (SELECT n, id, unnest(printings) AS e FROM records)",
}.items())


def silver_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the silver cards determine which others, and with how many exceptions."""
    return dependencies(silver_cards(card_records(spark, tables_dir)))


SILVER_DEPENDENCIES_SQL = """
WITH cards AS (SELECT DISTINCT id AS card_id, name, mana_cost, cmc, type, rarity, text, power, toughness, artist, image_url, "set",
                      nullif(set_name, '') AS set_name FROM card_records)
""" + " UNION ALL ".join(f"""
SELECT '{a}' AS determinant, '{b}' AS dependent, count(*) AS distinct_values, count(*) FILTER (partners > 1) AS conflicting_values,
       CAST(coalesce(sum(total - most), 0) AS BIGINT) AS exceptions
FROM (SELECT count(*) AS partners, sum(n) AS total, max(n) AS most
      FROM (SELECT "{a}" AS a, "{b}" AS b, count(*) AS n FROM cards GROUP BY ALL) GROUP BY a)"""
                         for a, b in permutations(SILVER_CARD_COLUMNS, 2))
