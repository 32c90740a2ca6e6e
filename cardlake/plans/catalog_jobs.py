"""Silver tables, serving keys and catalog reports computed from card records.

Each job reads the input tables it needs with their declared types and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.time import utc_time_on
from cardlake.operators import keys, normalize
from cardlake.schema import CARD_RECORD_COLUMNS, RECORD_FIELDS, SILVER_CARD_COLUMNS
from cardlake.sources.tables import card_records, serving_cards

def _not_null_id():
    return F.col("id").isNotNull()


# ---------------------------------------------------------------- silver tables

def dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct card records over all 42 columns."""
    return normalize.deduplicate(card_records(spark, tables_dir))


DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM card_records"


def silver_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver parent table: distinct scalar attributes per card record."""
    return normalize.silver_cards(card_records(spark, tables_dir))


SILVER_CARDS_SQL = """
SELECT DISTINCT id AS card_id, name, mana_cost, cmc, type, rarity, text, power, toughness, artist,
       image_url, "set", nullif(set_name, '') AS set_name
FROM card_records
"""


def silver_foreign_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver translations table: distinct translation elements per card."""
    return normalize.silver_foreign_names(card_records(spark, tables_dir))


SILVER_FOREIGN_NAMES_SQL = """
WITH e AS (SELECT id, unnest(foreign_names) AS f FROM card_records)
SELECT DISTINCT id AS card_id, f.name AS foreign_name, f.language AS language, f.text AS foreign_text,
       f.type AS foreign_type, f.flavor AS flavor, f.imageUrl AS foreign_image_url
FROM e
"""


def silver_legalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver legalities table: distinct (format, legality) elements per card."""
    return normalize.silver_legalities(card_records(spark, tables_dir))


SILVER_LEGALITIES_SQL = """
WITH e AS (SELECT id, unnest(legalities) AS l FROM card_records)
SELECT DISTINCT id AS card_id, l.format AS format, l.legality AS legality FROM e
"""


def silver_printings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver printings table: distinct set codes per card."""
    return normalize.silver_printings(card_records(spark, tables_dir))


SILVER_PRINTINGS_SQL = """
SELECT DISTINCT id AS card_id, set_code FROM (SELECT id, unnest(printings) AS set_code FROM card_records)
"""


def silver_rulings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver rulings table: distinct (date, text) rulings per card."""
    return normalize.silver_rulings(card_records(spark, tables_dir))


SILVER_RULINGS_SQL = """
WITH e AS (SELECT id, unnest(rulings) AS r FROM card_records)
SELECT DISTINCT id AS card_id, r.date AS ruling_date, r.text AS ruling_text FROM e
"""


def serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct serving projections of card records, the input of the gold upsert."""
    return normalize.serving_view(card_records(spark, tables_dir))


SERVING_VIEW_SQL = "SELECT DISTINCT id AS card_id, name, text, artist, image_url FROM card_records"


def export_ready_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver cards ready for a relational export: NaN cmc becomes null, then distinct."""
    landed = normalize.as_landed(card_records(spark, tables_dir))
    cols = [F.col("id").alias("card_id") if c == "card_id" else F.col(c) for c in SILVER_CARD_COLUMNS]
    return normalize.deduplicate(normalize.nan_to_null(landed.select(*cols)))


EXPORT_READY_CARDS_SQL = """
SELECT DISTINCT id AS card_id, name, mana_cost, CASE WHEN isnan(cmc) THEN NULL ELSE cmc END AS cmc,
       type, rarity, text, power, toughness, artist, image_url, "set", nullif(set_name, '') AS set_name
FROM card_records
"""


# ---------------------------------------------------------------- keys and gold

def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving keys that cannot load as they are: null ids and ids with conflicting rows."""
    return keys.key_violations(normalize.serving_view(card_records(spark, tables_dir)))


KEY_VIOLATIONS_SQL = """
SELECT card_id, count(*) AS rows
FROM (SELECT DISTINCT id AS card_id, name, text, artist, image_url FROM card_records)
GROUP BY card_id HAVING card_id IS NULL OR count(*) > 1
"""


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One serving row per card id: the latest fetched record wins, ties broken by value."""
    return keys.winners(card_records(spark, tables_dir), keep_order=True)


_WINNERS_SQL = """
winners AS (
  SELECT id AS card_id, name, text, artist, image_url, snapshot_day, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_day DESC NULLS LAST,
             fetched_at DESC NULLS LAST, name DESC NULLS LAST, text DESC NULLS LAST,
             artist DESC NULLS LAST, image_url DESC NULLS LAST) AS rn
    FROM card_records WHERE id IS NOT NULL) WHERE rn = 1
)"""

LATEST_PER_KEY_SQL = "WITH " + _WINNERS_SQL + " SELECT * FROM winners"

def upsert_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the serving upsert would do: inserted, updated, unchanged, untouched, quarantined."""
    return keys.upsert_metrics(serving_cards(spark, tables_dir), card_records(spark, tables_dir))


UPSERT_METRICS_SQL = "WITH " + _WINNERS_SQL + """
SELECT count(*) FILTER (WHERE w.card_id IS NOT NULL AND s.card_id IS NULL) AS inserted,
       count(*) FILTER (WHERE w.card_id IS NOT NULL AND s.card_id IS NOT NULL AND (
           w.name IS DISTINCT FROM s.name OR w.text IS DISTINCT FROM s.text OR
           w.artist IS DISTINCT FROM s.artist OR w.image_url IS DISTINCT FROM s.image_url)) AS updated,
       count(*) FILTER (WHERE w.card_id IS NOT NULL AND s.card_id IS NOT NULL AND NOT (
           w.name IS DISTINCT FROM s.name OR w.text IS DISTINCT FROM s.text OR
           w.artist IS DISTINCT FROM s.artist OR w.image_url IS DISTINCT FROM s.image_url)) AS unchanged,
       count(*) FILTER (WHERE w.card_id IS NULL) AS untouched,
       (SELECT count(*) FROM card_records WHERE id IS NULL) AS quarantined
FROM serving_cards s FULL OUTER JOIN winners w ON s.card_id = w.card_id
"""


def gold_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving keys no card record mentions any more (kept, since nothing is deleted)."""
    ids = card_records(spark, tables_dir).select(F.col("id").alias("card_id"))
    return serving_cards(spark, tables_dir).join(ids, "card_id", "left_anti").select("card_id", "name")


GOLD_ORPHANS_SQL = """
SELECT card_id, name FROM serving_cards s
WHERE NOT EXISTS (SELECT 1 FROM card_records r WHERE r.id = s.card_id)
"""


def trace_card_across_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: record rows, silver rows, presence in gold before, and whether publishing changes it."""
    records = normalize.as_landed(card_records(spark, tables_dir)).where(_not_null_id())
    silver_cols = [F.col("id").alias("card_id") if c == "card_id" else F.col(c) for c in SILVER_CARD_COLUMNS]
    ranked = F.struct(*[F.col(c) for c in keys.RECENCY + keys.SERVING_VALUES])
    # Distinct silver rows with their record count and best ranking record,
    # then one row per card: two aggregations, both combined map-side.
    per_row = (records.select(*silver_cols, "snapshot_day", "fetched_at")
               .groupBy(*SILVER_CARD_COLUMNS)
               .agg(F.count(F.lit(1)).alias("n"), F.max(ranked).alias("w")))
    per_card = per_row.groupBy("card_id").agg(
        F.sum("n").cast("bigint").alias("record_rows"),
        F.count(F.lit(1)).alias("silver_rows"),
        F.max("w").alias("w"))
    stored = serving_cards(spark, tables_dir).select(
        "card_id", *[F.col(c).alias(f"_old_{c}") for c in keys.SERVING_VALUES], F.lit(True).alias("_stored"))
    joined = per_card.join(stored, "card_id", "full_outer")
    differs = None
    for c in keys.SERVING_VALUES:
        d = ~F.col(f"w.{c}").eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else (differs | d)
    has_records = F.col("w").isNotNull()
    in_gold = F.col("_stored").isNotNull()
    return joined.select(
        "card_id",
        F.coalesce("record_rows", F.lit(0)).cast("bigint").alias("record_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        in_gold.alias("in_gold_before"),
        (has_records & (~in_gold | differs)).alias("gold_changed"))


TRACE_CARD_ACROSS_LAYERS_SQL = "WITH " + _WINNERS_SQL + """,
rec AS (SELECT id AS card_id, count(*) AS record_rows FROM card_records WHERE id IS NOT NULL GROUP BY id),
silv AS (SELECT card_id, count(*) AS silver_rows FROM (
    SELECT DISTINCT id AS card_id, name, mana_cost, cmc, type, rarity, text, power, toughness, artist,
           image_url, "set", nullif(set_name, '') AS set_name FROM card_records WHERE id IS NOT NULL)
    GROUP BY card_id),
keys AS (SELECT card_id FROM serving_cards UNION SELECT card_id FROM rec)
SELECT k.card_id, coalesce(rec.record_rows, 0) AS record_rows, coalesce(silv.silver_rows, 0) AS silver_rows,
       s.card_id IS NOT NULL AS in_gold_before,
       w.card_id IS NOT NULL AND (s.card_id IS NULL OR w.name IS DISTINCT FROM s.name
           OR w.text IS DISTINCT FROM s.text OR w.artist IS DISTINCT FROM s.artist
           OR w.image_url IS DISTINCT FROM s.image_url) AS gold_changed
FROM keys k LEFT JOIN rec ON rec.card_id = k.card_id LEFT JOIN silv ON silv.card_id = k.card_id
LEFT JOIN serving_cards s ON s.card_id = k.card_id LEFT JOIN winners w ON w.card_id = k.card_id
"""


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per storage layer of a refresh over all card records."""
    records = card_records(spark, tables_dir)
    # Bronze and quarantine counts come from one pass over the records.
    landed = records.agg(F.count(F.lit(1)).alias("bronze"),
                         F.count(F.when(F.col("id").isNull(), 1)).alias("quarantine"))
    counts = [landed.select(F.lit("bronze").alias("layer"), F.col("bronze").alias("rows")),
              landed.select(F.lit("quarantine").alias("layer"), F.col("quarantine").alias("rows"))]
    tables = {
        "silver_cards": normalize.silver_cards(records),
        "silver_foreign_names": normalize.silver_foreign_names(records),
        "silver_legalities": normalize.silver_legalities(records),
        "silver_printings": normalize.silver_printings(records),
        "gold": serving_cards(spark, tables_dir).select("card_id")
        .unionByName(records.where(_not_null_id()).select(F.col("id").alias("card_id"))).distinct(),
    }
    counts += [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
               for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LAYER_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS rows FROM card_records
UNION ALL SELECT 'quarantine', count(*) FROM card_records WHERE id IS NULL
UNION ALL SELECT 'silver_cards', count(*) FROM (""" + SILVER_CARDS_SQL + """)
UNION ALL SELECT 'silver_foreign_names', count(*) FROM (""" + SILVER_FOREIGN_NAMES_SQL + """)
UNION ALL SELECT 'silver_legalities', count(*) FROM (""" + SILVER_LEGALITIES_SQL + """)
UNION ALL SELECT 'silver_printings', count(*) FROM (""" + SILVER_PRINTINGS_SQL + """)
UNION ALL SELECT 'gold', count(*) FROM (SELECT card_id FROM serving_cards
                                        UNION SELECT id FROM card_records WHERE id IS NOT NULL)
"""


def quarantine_null_keys_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card records without an id, all columns, repeats kept."""
    return keys.quarantine(card_records(spark, tables_dir))


QUARANTINE_NULL_KEYS_SQL = "SELECT * FROM card_records WHERE id IS NULL"


# ---------------------------------------------------------------- catalog reports

def bronze_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct cards per bronze set-name partition (empty name counted as null)."""
    landed = normalize.as_landed(card_records(spark, tables_dir))
    return landed.groupBy("set_name").agg(F.count(F.lit(1)).alias("rows"),
                                          F.countDistinct("id").alias("cards"))


BRONZE_PARTITION_COUNTS_SQL = """
SELECT nullif(set_name, '') AS set_name, count(*) AS rows, count(DISTINCT id) AS cards
FROM card_records GROUP BY 1
"""


def card_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per card: sorted distinct languages, legal formats and printing set codes."""
    records = card_records(spark, tables_dir).where(_not_null_id())

    def tagged(kind: str, values):
        return F.transform(F.filter(values, lambda v: v.isNotNull()),
                           lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    langs = F.transform(F.coalesce("foreign_names", F.array()), lambda f: f.getField("language"))
    legal = F.transform(F.filter(F.coalesce("legalities", F.array()),
                                 lambda l: l.getField("legality") == "Legal"),
                        lambda l: l.getField("format"))
    sets = F.coalesce("printings", F.array().cast("array<string>"))
    items = (records.select("id", F.explode(F.concat(tagged("L", langs), tagged("F", legal),
                                                     tagged("S", sets))).alias("t"))
             .select("id", "t.kind", "t.value").distinct())

    def gathered(kind: str, name: str):
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.col("value")))).alias(name)

    docs = items.groupBy("id").agg(gathered("L", "languages"), gathered("F", "legal_formats"),
                                   gathered("S", "set_codes"))
    empty = F.array().cast("array<string>")
    ids = records.select("id").distinct()
    return ids.join(docs, "id", "left").select(
        F.col("id").alias("card_id"),
        *[F.coalesce(c, empty).alias(c) for c in ("languages", "legal_formats", "set_codes")])


CARD_DOCUMENTS_SQL = """
WITH r AS (SELECT * FROM card_records WHERE id IS NOT NULL),
ids AS (SELECT DISTINCT id FROM r),
l AS (SELECT id, list_sort(list(DISTINCT v)) AS a FROM (SELECT id, unnest(foreign_names).language AS v FROM r)
      WHERE v IS NOT NULL GROUP BY id),
f AS (SELECT id, list_sort(list(DISTINCT v)) AS a FROM (
        SELECT id, e.format AS v, e.legality AS g FROM (SELECT id, unnest(legalities) AS e FROM r))
      WHERE v IS NOT NULL AND g = 'Legal' GROUP BY id),
s AS (SELECT id, list_sort(list(DISTINCT v)) AS a FROM (SELECT id, unnest(printings) AS v FROM r)
      WHERE v IS NOT NULL GROUP BY id)
SELECT ids.id AS card_id, coalesce(l.a, []::VARCHAR[]) AS languages,
       coalesce(f.a, []::VARCHAR[]) AS legal_formats, coalesce(s.a, []::VARCHAR[]) AS set_codes
FROM ids LEFT JOIN l USING (id) LEFT JOIN f USING (id) LEFT JOIN s USING (id)
"""


def format_legality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cards per (format, legality) over all legalities elements."""
    legal = normalize.silver_legalities(card_records(spark, tables_dir).where(_not_null_id()))
    return legal.groupBy("format", "legality").agg(F.countDistinct("card_id").alias("cards"))


FORMAT_LEGALITY_COUNTS_SQL = """
SELECT l.format AS format, l.legality AS legality, count(DISTINCT id) AS cards
FROM (SELECT id, unnest(legalities) AS l FROM card_records WHERE id IS NOT NULL) GROUP BY 1, 2
"""


def translation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: cards with a translation and their share of all cards."""
    records = card_records(spark, tables_dir).where(_not_null_id())
    total = records.select(F.countDistinct("id"))
    pairs = (records.select("id", F.explode("foreign_names.language").alias("language"))
             .where(F.col("language").isNotNull()))
    counts = pairs.groupBy("language").agg(F.countDistinct("id").alias("cards"))
    return counts.select("language", "cards", (F.col("cards") / total.scalar()).alias("share"))


TRANSLATION_COVERAGE_SQL = """
WITH n AS (SELECT count(DISTINCT id) AS n FROM card_records WHERE id IS NOT NULL)
SELECT language, count(DISTINCT id) AS cards, count(DISTINCT id) / (SELECT n FROM n) AS share
FROM (SELECT id, unnest(foreign_names).language AS language FROM card_records WHERE id IS NOT NULL)
WHERE language IS NOT NULL GROUP BY language
"""


def reprint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card name: distinct set codes and distinct printing ids."""
    records = card_records(spark, tables_dir).where(F.col("name").isNotNull())
    return records.groupBy("name").agg(F.countDistinct("set").alias("sets"),
                                       F.countDistinct("id").alias("printings"))


REPRINT_COUNTS_SQL = """
SELECT name, count(DISTINCT "set") AS sets, count(DISTINCT id) AS printings
FROM card_records WHERE name IS NOT NULL GROUP BY name
"""


def artist_card_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist credit: distinct printings and distinct card names."""
    records = card_records(spark, tables_dir).where(F.col("artist").isNotNull())
    return records.groupBy("artist").agg(F.countDistinct("id").alias("cards"),
                                         F.countDistinct("name").alias("names"))


ARTIST_CARD_COUNTS_SQL = """
SELECT artist, count(DISTINCT id) AS cards, count(DISTINCT name) AS names
FROM card_records WHERE artist IS NOT NULL GROUP BY artist
"""


def rarity_mix_per_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct printings per (set code, rarity)."""
    records = card_records(spark, tables_dir).where(_not_null_id())
    return records.groupBy("set", "rarity").agg(F.countDistinct("id").alias("cards"))


RARITY_MIX_PER_SET_SQL = """
SELECT "set", rarity, count(DISTINCT id) AS cards FROM card_records WHERE id IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- data quality

def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot day and record field: rows, nulls and empty values (empty string or array)."""
    records = card_records(spark, tables_dir)
    fields = [f for f in records.schema.fields if f.name in CARD_RECORD_COLUMNS[:39]]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        c = F.col(f.name)
        empty = (F.length(c) == 0) if f.dataType.typeName() == "string" else (
            (F.size(c) == 0) if f.dataType.typeName() == "array" else F.lit(False))
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{f.name}"))
        aggs.append(F.count(F.when(empty, 1)).alias(f"e_{f.name}"))
    wide = records.groupBy("snapshot_day").agg(*aggs)
    # One aggregate row per day, unpivoted: no per-record fan-out before the shuffle.
    cells = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"n_{f.name}").alias("nulls"),
                               F.col(f"e_{f.name}").alias("empties")) for f in fields])
    return wide.select("snapshot_day", "rows", F.explode(cells).alias("c")).select(
        "snapshot_day", "c.column", "rows", "c.nulls", "c.empties")


def _null_profile_sql(name: str, type_name: str) -> str:
    empty = {"string": f'length("{name}") = 0', "array": f'len("{name}") = 0'}.get(type_name, "false")
    return (f"SELECT snapshot_day, '{name}' AS \"column\", count(*) AS rows, "
            f'count(*) FILTER (WHERE "{name}" IS NULL) AS nulls, count(*) FILTER (WHERE {empty}) AS empties '
            f"FROM card_records GROUP BY snapshot_day")


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _null_profile_sql(name, data_type.typeName()) for name, data_type in RECORD_FIELDS)


def fetch_lag_by_day(spark: SparkSession, tables_dir: str, late_after_seconds: int = 7200) -> DataFrame:
    """Per snapshot day: rows, rows fetched more than ``late_after`` after 18:56 UTC, and the largest lag."""
    records = card_records(spark, tables_dir)
    start = utc_time_on(F.col("snapshot_day"), 18, 56)
    lag_micros = F.unix_micros("fetched_at") - F.unix_micros(start)
    with_lag = records.select("snapshot_day", lag_micros.alias("lag"))
    return with_lag.groupBy("snapshot_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > late_after_seconds * 1_000_000, 1)).alias("late_rows"),
        F.floor(F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"))


FETCH_LAG_BY_DAY_SQL = """
WITH l AS (SELECT snapshot_day,
    epoch_us(fetched_at) - epoch_us(timezone('UTC', snapshot_day::TIMESTAMP + INTERVAL '18 hours 56 minutes')) AS lag
    FROM card_records)
SELECT snapshot_day, count(*) AS rows, count(*) FILTER (WHERE lag > 7200000000) AS late_rows,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY snapshot_day
"""


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot day: rows, distinct rows, rows without an id and ids with conflicting rows."""
    records = card_records(spark, tables_dir)
    distinct_rows = records.groupBy(*CARD_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_day = distinct_rows.groupBy("snapshot_day").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_id_rows"))
    conflicting = (distinct_rows.where(_not_null_id()).groupBy("snapshot_day", "id").count()
                   .where(F.col("count") > 1).groupBy("snapshot_day")
                   .agg(F.count(F.lit(1)).alias("conflicting_ids")))
    return per_day.join(conflicting, "snapshot_day", "left").select(
        "snapshot_day", "rows", "distinct_rows", "null_id_rows",
        F.coalesce("conflicting_ids", F.lit(0)).cast("bigint").alias("conflicting_ids"))


DUPLICATE_ROWS_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM card_records GROUP BY ALL),
c AS (SELECT snapshot_day, count(*) AS conflicting_ids FROM (
        SELECT snapshot_day, id FROM d WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT d.snapshot_day, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS null_id_rows,
       coalesce(any_value(c.conflicting_ids), 0) AS conflicting_ids
FROM d LEFT JOIN c ON c.snapshot_day = d.snapshot_day GROUP BY d.snapshot_day
"""

