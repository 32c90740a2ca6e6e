"""Change tracking across snapshot days: diffs, legality changes and served-value history.

Days are compared pairwise with the day before. The day sequence is derived
with a window over the distinct days (a handful of rows); everything per card
is a join or an aggregation keyed by card id, so a card with many records
never forms a large group once its records are aggregated per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import storage
from cardlake.operators import keys
from cardlake.schema import RECORD_COLUMNS, RECORD_FIELDS, SERVING_COLUMNS
from cardlake.sources.tables import card_records, serving_cards

_VALUES = list(keys.SERVING_VALUES)


def _previous_days(records: DataFrame) -> DataFrame:
    """(day, prev_day) for every snapshot day after the first."""
    days = records.select(F.col("snapshot_day").alias("day")).distinct()
    ordered = Window.orderBy("day")
    return days.select("day", F.lag("day").over(ordered).alias("prev_day")).where(F.col("prev_day").isNotNull())


def _record_digest() -> Column:
    """A digest of a record's fields but its id; equal only for equal records (-0.0 equals 0.0, NaN equals NaN)."""
    fields = [(F.col(name) + F.lit(0.0)).alias(name) if isinstance(kind, T.DoubleType) else F.col(name)
              for name, kind in RECORD_FIELDS if name != "id"]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day after the first: ids added, removed or changed against the day before.

    Each distinct record counts once for its own day and once for the day that
    follows, so one aggregation over digests shows which of the two have it.
    """
    records = card_records(spark, tables_dir).where(F.col("id").isNotNull())
    pairs = _previous_days(records)
    sides = (pairs.select("day", F.col("day").alias("snapshot_day"), F.lit(True).alias("now"))
             .unionByName(pairs.select(F.col("prev_day").alias("day"), F.col("day").alias("snapshot_day"),
                                       F.lit(False).alias("now"))))
    digests = records.select(F.col("snapshot_day").alias("day"), "id", _record_digest().alias("digest")).distinct()
    seen = (digests.join(sides, "day").groupBy("snapshot_day", "id", "digest")
            .agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before")))
    cards = seen.groupBy("snapshot_day", "id").agg(
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
        F.bool_and(F.col("now") & F.col("before")).alias("same"))
    change = F.when(~F.col("before"), "added").when(~F.col("now"), "removed").when(~F.col("same"), "changed")
    return cards.select("snapshot_day", "id", change.alias("change")).where(F.col("change").isNotNull())


def legality_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and format: legality sets that differ between consecutive snapshot days."""
    records = card_records(spark, tables_dir).where(F.col("id").isNotNull())
    pairs = _previous_days(records)
    present = records.select(F.col("snapshot_day").alias("day"), "id").distinct()
    on_both = (present.join(pairs, "day")
               .join(present.select(F.col("day").alias("prev_day"), "id"), ["prev_day", "id"], "left_semi")
               .select("day", "prev_day", "id"))
    elements = (records.select(F.col("snapshot_day").alias("day"), "id", F.explode("legalities").alias("l"))
                .select("day", "id", F.col("l.format").alias("format"), F.col("l.legality").alias("legality"))
                .where(F.col("format").isNotNull()).distinct())
    sets = elements.groupBy("day", "id", "format").agg(F.array_sort(F.collect_list("legality")).alias("ls"))
    new = on_both.join(sets, ["day", "id"]).select("day", "id", "format", F.col("ls").alias("new_ls"))
    old = (on_both.join(sets.withColumnRenamed("day", "prev_day"), ["prev_day", "id"])
           .select("day", "id", "format", F.col("ls").alias("old_ls")))
    empty = F.array().cast("array<string>")
    both = new.join(old, ["day", "id", "format"], "full_outer").select(
        "day", "id", "format", F.coalesce("old_ls", empty).alias("old_legalities"),
        F.coalesce("new_ls", empty).alias("new_legalities"))
    return both.where(F.col("old_legalities") != F.col("new_legalities")).select(
        F.col("day").alias("snapshot_day"), "id", "format", "old_legalities", "new_legalities")


def _day_winners(records: DataFrame) -> DataFrame:
    """Per (id, day): the latest fetched record, ties broken by the served values."""
    ranked = F.struct(F.col("fetched_at"), *[F.col(c) for c in _VALUES])
    return (records.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("card_id"), F.col("snapshot_day").alias("day"))
            .agg(F.max(ranked).alias("w"))
            .select("card_id", "day", *[F.col(f"w.{c}").alias(c) for c in _VALUES]))


def gold_as_of(records: DataFrame, serving: DataFrame, day: dt.date | None) -> DataFrame:
    """The serving table after the daily refreshes up to and including ``day``."""
    if day is not None:
        records = records.where(F.col("snapshot_day") <= F.lit(day))
    return keys.upsert(serving.select(*SERVING_COLUMNS), keys.winners(records))


def gold_as_of_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Gold as it stood after the refresh of ``day`` (default: the latest snapshot day)."""
    return gold_as_of(card_records(spark, tables_dir), serving_cards(spark, tables_dir), day)


def serving_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the served values per card across snapshot days, with validity dates.

    The history is written to a table in the shared work folder and read back.
    """
    base = serving_cards(spark, tables_dir).select(*SERVING_COLUMNS, F.lit(None).cast("date").alias("day"))
    daily = _day_winners(card_records(spark, tables_dir)).select(*SERVING_COLUMNS, "day")
    # At most one row per card and day, so each card's window is as long as the day count.
    w = Window.partitionBy("card_id").orderBy(F.col("day").asc_nulls_first())
    prev = [F.lag(c).over(w).alias(f"_p_{c}") for c in _VALUES]
    steps = base.unionByName(daily).select("*", *prev, F.row_number().over(w).alias("_n"))
    differs = None
    for c in _VALUES:
        d = ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        differs = d if differs is None else (differs | d)
    versions = steps.where((F.col("_n") == 1) | differs).select(*SERVING_COLUMNS, "day")
    history = versions.select(
        *SERVING_COLUMNS, F.col("day").alias("valid_from"),
        F.lead("day").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"))
    path = storage.new_work_dir(spark, "serving-history")
    history.write.parquet(path)
    return spark.read.parquet(path).select(*SERVING_COLUMNS, "valid_from", "valid_to", "is_current")


_RECORD_STRUCT_SQL = "struct_pack(" + ", ".join(f'"{c}" := "{c}"' for c in RECORD_COLUMNS if c != "id") + ")"

SNAPSHOT_DIFF_SQL = """
WITH r AS (SELECT DISTINCT snapshot_day AS day, id, """ + _RECORD_STRUCT_SQL + """ AS rec
           FROM card_records WHERE id IS NOT NULL),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM (SELECT DISTINCT day FROM r)),
sizes AS (SELECT day, id, count(*) AS n FROM r GROUP BY ALL),
shared AS (SELECT d.day, a.id, count(*) AS shared FROM days d
           JOIN r a ON a.day = d.day JOIN r b ON b.day = d.prev_day AND b.id = a.id
             AND b.rec IS NOT DISTINCT FROM a.rec
           GROUP BY ALL),
now AS (SELECT s.day, s.id, s.n FROM sizes s JOIN days d ON d.day = s.day WHERE d.prev_day IS NOT NULL),
bef AS (SELECT d.day, s.id, s.n FROM sizes s JOIN days d ON d.prev_day = s.day)
SELECT coalesce(now.day, bef.day) AS snapshot_day, coalesce(now.id, bef.id) AS id,
       CASE WHEN bef.n IS NULL THEN 'added' WHEN now.n IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM now FULL OUTER JOIN bef ON now.day = bef.day AND now.id = bef.id
LEFT JOIN shared sh ON sh.day = coalesce(now.day, bef.day) AND sh.id = coalesce(now.id, bef.id)
WHERE bef.n IS NULL OR now.n IS NULL OR now.n <> coalesce(sh.shared, 0) OR bef.n <> coalesce(sh.shared, 0)
"""

LEGALITY_CHANGES_SQL = """
WITH days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day
              FROM (SELECT DISTINCT snapshot_day AS day FROM card_records WHERE id IS NOT NULL)),
present AS (SELECT DISTINCT snapshot_day AS day, id FROM card_records WHERE id IS NOT NULL),
both_days AS (SELECT d.day, d.prev_day, p.id FROM days d JOIN present p ON p.day = d.day
              JOIN present q ON q.day = d.prev_day AND q.id = p.id),
el AS (SELECT DISTINCT snapshot_day AS day, id, l.format AS format, l.legality AS legality
       FROM (SELECT snapshot_day, id, unnest(legalities) AS l FROM card_records WHERE id IS NOT NULL)
       WHERE l.format IS NOT NULL),
sets AS (SELECT day, id, format, list_sort(list(legality) FILTER (WHERE legality IS NOT NULL)) AS ls
         FROM el GROUP BY ALL),
new AS (SELECT b.day, b.id, s.format, s.ls FROM both_days b JOIN sets s ON s.day = b.day AND s.id = b.id),
old AS (SELECT b.day, b.id, s.format, s.ls FROM both_days b JOIN sets s ON s.day = b.prev_day AND s.id = b.id)
SELECT coalesce(new.day, old.day) AS snapshot_day, coalesce(new.id, old.id) AS id,
       coalesce(new.format, old.format) AS format,
       coalesce(old.ls, []::VARCHAR[]) AS old_legalities, coalesce(new.ls, []::VARCHAR[]) AS new_legalities
FROM new FULL OUTER JOIN old ON new.day = old.day AND new.id = old.id AND new.format = old.format
WHERE coalesce(old.ls, []::VARCHAR[]) <> coalesce(new.ls, []::VARCHAR[])
"""

GOLD_AS_OF_DAY_SQL = """
WITH winners AS (
  SELECT id AS card_id, name, text, artist, image_url FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_day DESC NULLS LAST,
             fetched_at DESC NULLS LAST, name DESC NULLS LAST, text DESC NULLS LAST,
             artist DESC NULLS LAST, image_url DESC NULLS LAST) AS rn
    FROM card_records WHERE id IS NOT NULL) WHERE rn = 1)
SELECT * FROM winners
UNION ALL
SELECT * FROM serving_cards s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.card_id = s.card_id)
"""

SERVING_HISTORY_SQL = """
WITH daily AS (
  SELECT id AS card_id, name, text, artist, image_url, snapshot_day AS day FROM (
    SELECT *, row_number() OVER (PARTITION BY id, snapshot_day ORDER BY fetched_at DESC NULLS LAST,
             name DESC NULLS LAST, text DESC NULLS LAST, artist DESC NULLS LAST, image_url DESC NULLS LAST) AS rn
    FROM card_records WHERE id IS NOT NULL) WHERE rn = 1),
steps AS (SELECT card_id, name, text, artist, image_url, NULL::DATE AS day FROM serving_cards
          UNION ALL SELECT * FROM daily),
marked AS (SELECT *, row_number() OVER w AS n,
                  lag(name) OVER w AS pn, lag(text) OVER w AS pt, lag(artist) OVER w AS pa, lag(image_url) OVER w AS pi
           FROM steps WINDOW w AS (PARTITION BY card_id ORDER BY day ASC NULLS FIRST)),
versions AS (SELECT card_id, name, text, artist, image_url, day FROM marked
             WHERE n = 1 OR name IS DISTINCT FROM pn OR text IS DISTINCT FROM pt
                OR artist IS DISTINCT FROM pa OR image_url IS DISTINCT FROM pi)
SELECT card_id, name, text, artist, image_url, day AS valid_from,
       lead(day) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY card_id ORDER BY day ASC NULLS FIRST)
"""
