"""Card API responses: validation, page selection and parsing into 39-field records.

Bodies are parsed once into Spark's VARIANT type on the executors. A body is
valid JSON only if ``[`` + body + ``,0]`` parses to an array of exactly two
elements and ``[`` + body + ``,0,0]`` to one of three: the JSON parser
tolerates trailing text after a complete value, and the two wrappers expose
any such text, so the check is exact without a Python parser.

Each record field is then read from the element's top-level object with a
JSON-kind check: a value of the wrong kind (a string where a number, a
boolean or an array belongs, a number where a string belongs) becomes null
and the rest of the record is kept. Unknown fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.schema import RECORD_FIELDS

NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")

# Spark's size limit of a VARIANT value.
PARSED_LIMIT = 128 << 20


def _parse_exact(body: Column) -> tuple[Column, Column]:
    """(is valid JSON text, parsed value as VARIANT) for a string column."""
    one = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    two = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0,0]")))
    valid = (F.coalesce(F.size(F.try_variant_get(one, "$", "array<variant>")), F.lit(-1)) == 2) & \
            (F.coalesce(F.size(F.try_variant_get(two, "$", "array<variant>")), F.lit(-1)) == 3)
    return valid, F.try_variant_get(one, "$[0]", "variant")


def classify_pages(pages: DataFrame, parsed_limit: int = PARSED_LIMIT, key: str = "page_id") -> DataFrame:
    """Add ``verdict`` (ok, http_error, malformed, not_array), ``records`` and ``elements``.

    ``elements`` holds the top-level array elements as VARIANT values for ok
    responses; ``records`` is their count. A body of more than ``parsed_limit``
    bytes that does not parse stops the job with an error: it may be valid.
    """
    # An object with a repeated key is valid JSON text; its last value counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid, value = _parse_exact(F.col("body"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    http_error = (F.col("http_status") != 200) | F.col("body").isNull()
    verdict = (F.when(http_error, "http_error")
               .when(~valid & (F.octet_length("body") > parsed_limit), F.raise_error(F.concat(
                   F.lit(f"the body of {key} "), F.col(key).cast("string"), F.lit(" is too large to parse"))).cast("string"))
               .when(~valid, "malformed")
               .when(elements.isNull(), "not_array")
               .otherwise("ok"))
    classified = pages.withColumn("verdict", verdict)
    ok = F.col("verdict") == "ok"
    return classified.withColumn("elements", F.when(ok, elements)).withColumn(
        "records", F.when(ok, F.size("elements")).cast("int"))


def flag_retried(pages: DataFrame) -> DataFrame:
    """``retried``: a later response (by fetched_at, then page_id) exists for the same day and page."""
    w = Window.partitionBy("snapshot_day", "page_no").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("retried", F.row_number().over(w) > 1)


def counted_pages(classified: DataFrame) -> DataFrame:
    """Usable responses that count: per (day, page) the latest usable one."""
    usable = classified.where(F.col("verdict") == "ok")
    ranked = F.struct(F.col("fetched_at"), F.col("page_id"))
    best = usable.groupBy("snapshot_day", "page_no").agg(F.max(ranked).alias("_best"))
    return usable.join(best.select("snapshot_day", "page_no", F.col("_best.page_id").alias("page_id")),
                       ["snapshot_day", "page_no", "page_id"], "left_semi")


def quarantined_pages(classified: DataFrame) -> DataFrame:
    """Unusable responses with their reason."""
    return classified.where(F.col("verdict") != "ok").select(
        "page_id", "snapshot_day", "page_no", "fetched_at", "http_status", F.col("verdict").alias("reason"))


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per top-level array element of ok responses: page columns plus ``element``."""
    return pages.where(F.col("verdict") == "ok").select(
        "page_id", "snapshot_day", "page_no", F.explode("elements").alias("element"))


def object_fields(element: Column) -> Column:
    """The element's top-level fields as map<string, variant>; null when not an object."""
    return F.try_variant_get(element, "$", "map<string,variant>")


def kind(value: Column) -> Column:
    """The JSON kind of a scalar VARIANT: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), VOID, ..."""
    return F.schema_of_variant(value)


def _is_number(k: Column) -> Column:
    cond = None
    for n in NUMBER_KINDS:
        c = k.startswith(n)
        cond = c if cond is None else (cond | c)
    return cond


def conformed_value(value: Column, data_type: T.DataType) -> Column:
    """Read one field as ``data_type`` when its JSON kind fits, else null; elements and nested fields likewise."""
    if isinstance(data_type, T.ArrayType):
        # Reading a value of another kind as an array yields null.
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(elements, lambda element: conformed_value(element, data_type.elementType))
    if isinstance(data_type, T.StructType):
        fields = [conformed_value(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).cast(f.dataType).alias(f.name)
                  for f in data_type.fields]
        return F.when(object_fields(value).isNotNull(), F.struct(*fields))
    k = kind(value)
    if isinstance(data_type, T.StringType):
        return F.when(k == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(data_type, T.BooleanType):
        return F.when(k == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    return F.when(_is_number(k), F.try_variant_get(value, "$", data_type.simpleString()))


def mistyped(value: Column, data_type: T.DataType) -> Column:
    """True when a present, non-null top-level value has the wrong JSON kind."""
    present = value.isNotNull() & ~F.is_variant_null(value)
    if isinstance(data_type, T.ArrayType):
        wrong = F.try_variant_get(value, "$", "array<variant>").isNull()
    elif isinstance(data_type, T.StringType):
        wrong = kind(value) != "STRING"
    elif isinstance(data_type, T.BooleanType):
        wrong = kind(value) != "BOOLEAN"
    else:
        wrong = ~_is_number(kind(value))
    return present & wrong


def conform_elements(elements: DataFrame, keep: tuple[str, ...] = ("snapshot_day", "page_no")) -> DataFrame:
    """The 39 record fields of each element, typed and kind-checked, plus ``keep`` columns."""
    with_map = elements.select(*keep, object_fields(F.col("element")).alias("_m"))
    cols = [conformed_value(F.col("_m").getItem(name), data_type).cast(data_type).alias(name)
            for name, data_type in RECORD_FIELDS]
    return with_map.select(*cols, *keep)


def parse_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of counted responses, quarantined responses) from raw API pages."""
    classified = classify_pages(pages)
    records = conform_elements(page_elements(counted_pages(classified)))
    return records, quarantined_pages(classified)
