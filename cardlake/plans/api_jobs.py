"""Jobs over raw card API responses: validation, landing and schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import storage
from cardlake.schema import PARSED_RECORD_SCHEMA, RECORD_COLUMNS, RECORD_FIELDS
from cardlake.sources import api
from cardlake.sources.array_files import read_array_files, write_array_files
from cardlake.sources.fetch_runs import page_answers, run_ends
from cardlake.sources.json_types import infer_types, shorten_numbers
from cardlake.sources.raw_json import read_raw, write_raw_by_day
from cardlake.sources.tables import api_pages, read_table


def validate_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response classified as ok, http_error, malformed or not_array, with retry flags.

    Responses whose verdict is not ok are also written to a quarantine table
    under the shared work folder.
    """
    classified = api.flag_retried(api.classify_pages(api_pages(spark, tables_dir)))
    out = storage.new_work_dir(spark, "api-quarantine")
    api.quarantined_pages(classified).write.parquet(out)
    return classified.select("page_id", "verdict", "records", "retried")


def collect_raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse API responses into conformed records and write one raw JSON snapshot per day.

    Unusable responses go to a quarantine with their reason. Each day's
    snapshot is switched in only after the whole write has succeeded; the
    returned rows are the snapshot read back with the fixed schema.
    """
    # Both writes below need the parsed responses: they are stored once, without their bodies.
    classified = storage.materialize(api.classify_pages(api_pages(spark, tables_dir)).drop("body"), "parsed-pages")
    root = storage.new_work_dir(spark, "raw")
    api.quarantined_pages(classified).write.parquet(f"{root}/_quarantine")
    write_raw_by_day(spark, api.conform_elements(api.page_elements(api.counted_pages(classified))), root)
    return read_raw(spark, root, PARSED_RECORD_SCHEMA).select(*PARSED_RECORD_SCHEMA.fieldNames())


def split_raw_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each day's records as one JSON array file, and read the files back record by record, their texts unchanged."""
    path = storage.new_work_dir(spark, "raw-arrays")
    counted = api.counted_pages(api.classify_pages(api_pages(spark, tables_dir)))
    write_array_files(counted, path, "snapshot_day", ["page_no"])
    return read_array_files(spark, path, "snapshot_day")


def _ok_objects(pages: DataFrame) -> DataFrame:
    """Elements that are JSON objects in valid bodies of status-200 responses, retries included."""
    elements = api.page_elements(api.classify_pages(pages))
    return elements.withColumn("_m", api.object_fields(F.col("element"))).where(F.col("_m").isNotNull())


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields outside the 39 record fields: elements holding each and pages they occur on."""
    known = F.array(*[F.lit(c) for c in RECORD_COLUMNS])
    keys = _ok_objects(api_pages(spark, tables_dir)).select("page_id", F.explode(F.map_keys("_m")).alias("field"))
    return (keys.where(~F.array_contains(known, F.col("field")))
            .groupBy("field").agg(F.count(F.lit(1)).alias("records"),
                                  F.countDistinct("page_id").alias("pages")))


def mistyped_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record field: elements whose top-level value has the wrong JSON kind."""
    objects = _ok_objects(api_pages(spark, tables_dir))
    flags = [F.when(api.mistyped(F.col("_m").getItem(n), t), 1).otherwise(0).alias(n) for n, t in RECORD_FIELDS]
    totals = objects.select(*flags).agg(*[F.sum(n).alias(n) for n, _ in RECORD_FIELDS])
    cells = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("bigint").alias("records"))
                      for n, _ in RECORD_FIELDS])
    return totals.select(F.explode(cells).alias("c")).select("c.field", "c.records").where(F.col("records") > 0)


def infer_raw_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type of every top-level field of the raw records, inferred from all its values.

    Integers mixed with fractions are doubles, nulls change nothing, and any
    other mixture of kinds is a string. Names are case-sensitive.
    """
    pages = api_pages(spark, tables_dir)
    return infer_types(_ok_objects(pages.withColumn("body", shorten_numbers(F.col("body")))), "_m")


def api_page_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, page numbers from 1 to the day's highest requested page with no usable response."""
    classified = api.classify_pages(api_pages(spark, tables_dir))
    highest = classified.groupBy("snapshot_day").agg(F.max("page_no").alias("m"))
    expected = highest.where(F.col("m") >= 1).select(
        "snapshot_day", F.explode(F.sequence(F.lit(1), F.col("m"))).alias("page_no"))
    usable = classified.where(F.col("verdict") == "ok").select("snapshot_day", "page_no")
    return expected.join(usable, ["snapshot_day", "page_no"], "left_anti").select(
        "snapshot_day", F.col("page_no").cast("int"))


def catalog_api_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of each completely fetched catalog: its first good reply and how many requests it took.

    Runs that stopped before the catalog's end give no rows. They are written to a
    report under the shared work folder, with the page that never answered.
    """
    replies = read_table(spark, tables_dir, "api_replies")
    answers = page_answers(replies)
    runs = storage.materialize(run_ends(answers), "fetch-runs")
    runs.where("NOT complete").select("run_id", "stopped_at").write.parquet(storage.new_work_dir(spark, "incomplete-fetches"))
    pages = (answers.where("page_no >= 1").join(runs.where("complete").select("run_id", "end_page"), "run_id")
             .where("page_no < end_page").drop("end_page"))
    return replies.select("reply_id", "body").join(pages, "reply_id").select("run_id", "page_no", "reply_id", "requests", "records", "body")


CATALOG_API_FETCH_SQL = """
WITH r AS (
  SELECT *, CASE WHEN http_status = 200 AND coalesce(json_valid(body), false) THEN json_type(body) = 'ARRAY' ELSE false END AS good,
         row_number() OVER (PARTITION BY run_id, page_no ORDER BY replied_at, reply_id) AS requests
  FROM api_replies),
a AS (
  SELECT run_id, page_no, reply_id, CAST(requests AS INTEGER) AS requests, CAST(json_array_length(body) AS INTEGER) AS records, body
  FROM r WHERE good AND page_no >= 1
  QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY requests) = 1),
ends AS (SELECT run_id, min(page_no) AS end_page FROM a WHERE records = 0 GROUP BY run_id),
complete AS (
  SELECT run_id, any_value(end_page) AS end_page FROM a JOIN ends USING (run_id) WHERE page_no <= end_page
  GROUP BY run_id HAVING count(*) = any_value(end_page))
SELECT run_id, page_no, reply_id, requests, records, body FROM a JOIN complete USING (run_id) WHERE page_no < end_page
"""

VALIDATE_API_PAGES_SQL = """
WITH v AS (
  SELECT page_id, snapshot_day, page_no, fetched_at,
         CASE WHEN http_status <> 200 OR body IS NULL THEN 'http_error'
              WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
              WHEN json_type(body) <> 'ARRAY' THEN 'not_array' ELSE 'ok' END AS verdict, body
  FROM api_pages)
SELECT page_id, verdict,
       CASE WHEN verdict = 'ok' THEN CAST(json_array_length(body) AS INTEGER) END AS records,
       row_number() OVER (PARTITION BY snapshot_day, page_no ORDER BY fetched_at DESC, page_id DESC) > 1 AS retried
FROM v
"""

_OK_OBJECTS_SQL = """
WITH ok AS (
  SELECT page_id, body FROM api_pages
  WHERE http_status = 200 AND body IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'),
el AS (SELECT page_id, unnest(json_extract(body, '$[*]')) AS e FROM ok),
obj AS (SELECT page_id, e FROM el WHERE json_type(e) = 'OBJECT')
"""

UNKNOWN_FIELD_REPORT_SQL = _OK_OBJECTS_SQL + """
, k AS (SELECT page_id, unnest(json_keys(e)) AS field FROM obj)
SELECT field, count(*) AS records, count(DISTINCT page_id) AS pages FROM k
WHERE field NOT IN (""" + ", ".join(f"'{c}'" for c in RECORD_COLUMNS) + """)
GROUP BY field
"""


def _kind_check_sql(name: str, data_type) -> str:
    t = f"json_type(e, '$.\"{name}\"')"
    if data_type.typeName() == "array":
        ok = f"{t} = 'ARRAY'"
    elif data_type.typeName() == "string":
        ok = f"{t} = 'VARCHAR'"
    elif data_type.typeName() == "boolean":
        ok = f"{t} = 'BOOLEAN'"
    else:
        ok = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    return (f"SELECT '{name}' AS field, count(*) FILTER (WHERE {t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({ok}))"
            f" AS records FROM obj")


MISTYPED_VALUE_REPORT_SQL = _OK_OBJECTS_SQL + "SELECT * FROM (" + " UNION ALL ".join(
    _kind_check_sql(n, t) for n, t in RECORD_FIELDS) + ") WHERE records > 0"

API_PAGE_GAPS_SQL = """
WITH m AS (SELECT snapshot_day, max(page_no) AS m FROM api_pages GROUP BY 1),
e AS (SELECT snapshot_day, CAST(unnest(range(1, m + 1)) AS INTEGER) AS page_no FROM m WHERE m >= 1),
ok AS (SELECT snapshot_day, page_no FROM api_pages WHERE http_status = 200 AND body IS NOT NULL
       AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY')
SELECT snapshot_day, page_no FROM e WHERE NOT EXISTS (
  SELECT 1 FROM ok WHERE ok.snapshot_day = e.snapshot_day AND ok.page_no = e.page_no)
"""


def _duck_type(t) -> str:
    if isinstance(t, T.ArrayType):
        return _duck_type(t.elementType) + "[]"
    if isinstance(t, T.StructType):
        return "STRUCT(" + ", ".join(f'"{f.name}" {_duck_type(f.dataType)}' for f in t.fields) + ")"
    return {"string": "VARCHAR", "double": "DOUBLE", "boolean": "BOOLEAN", "bigint": "BIGINT"}[t.simpleString()]


def _conformed_field_sql(name: str, t) -> str:
    kind = f"json_type(e, '$.\"{name}\"')"
    value = f"json_extract(e, '$.\"{name}\"')"
    if isinstance(t, T.StringType):
        return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(e, '$.\"{name}\"') END AS \"{name}\""
    if isinstance(t, T.DoubleType):
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
                f"THEN CAST({value} AS DOUBLE) END AS \"{name}\"")
    if isinstance(t, T.BooleanType):
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST({value} AS BOOLEAN) END AS \"{name}\""
    return f"CASE WHEN {kind} = 'ARRAY' THEN TRY_CAST({value} AS {_duck_type(t)}) END AS \"{name}\""


# Latest usable response per day and page, one row per array element, each field kept only when its JSON
# kind fits the record field.
COLLECT_RAW_SNAPSHOT_SQL = """
WITH ok AS (
  SELECT * FROM api_pages WHERE http_status = 200 AND body IS NOT NULL
    AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'),
counted AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY snapshot_day, page_no
                                              ORDER BY fetched_at DESC, page_id DESC) = 1),
el AS (SELECT snapshot_day, page_no, unnest(json_extract(body, '$[*]')) AS e FROM counted)
SELECT """ + ",\n       ".join(_conformed_field_sql(n, t) for n, t in RECORD_FIELDS) + """,
       snapshot_day, page_no
FROM el
"""
