"""Infer column types from parsed JSON values, kind by kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import storage

ELEMENT = "[]"
LARGEST_BIGINT = 9223372036854775807

# A string, an integer of over 19 digits, or the integer part of a fraction. Strings are matched to be passed over.
LONG_NUMBERS = r'(?s)("(?:[^"\\]++|\\.)*+")|(-?[1-9][0-9]{18})[0-9]++(?![.eE])|(-?[1-9])[0-9]++(?=\.[0-9])'


def shorten_numbers(json: Column) -> Column:
    """JSON text with its long numbers cut short, each still an integer or a fraction as before.

    Parsed values do not tell integers beyond 38 digits, or long fractions that end in
    zeros, from the other kind.
    """
    return F.when(json.rlike("[0-9]{19}"), F.regexp_replace(json, F.lit(LONG_NUMBERS), F.lit("$1$2$3"))).otherwise(json)


def json_kind(value: Column) -> Column:
    """object, array, text, boolean, integer or fraction; null for a JSON null.

    A parsed number that fits a bigint and is not one was written as a
    fraction, such as 3.0. Numbers with an exponent count as fractions.
    """
    name = F.schema_of_variant(value)
    size = F.abs(F.try_variant_get(value, "$", "decimal(38,0)"))
    return (F.when(name == "VOID", None)
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
            .when(name == "STRING", "text").when(name == "BOOLEAN", "boolean").when(name == "BIGINT", "integer")
            .when(name.startswith("DECIMAL") & name.endswith(",0)") & (size > LARGEST_BIGINT), "integer")
            .otherwise("fraction"))


def _children(value: Column) -> Column:
    """The fields of an object or the elements of an array, each with the step that leads to it."""
    fields = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                         lambda e: F.struct(F.concat(F.lit("."), e["key"]).alias("step"), e["value"].alias("value")))
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"),
                           lambda e: F.struct(F.lit(ELEMENT).alias("step"), e.alias("value")))
    return F.coalesce(fields, elements)


def _type(kinds: Column, element: Column, fields: Column) -> Column:
    def only(*names: str) -> Column:
        return F.size(F.array_except(kinds, F.array(*map(F.lit, names)))) == 0

    members = F.array_join(F.transform(fields, lambda f: F.concat(f["name"], F.lit(":"), f["type"])), ",")
    return (F.when(F.size(kinds) == 0, "string").when(only("boolean"), "boolean")
            .when(only("integer"), "bigint").when(only("integer", "fraction"), "double")
            .when(only("array"), F.concat(F.lit("array<"), F.coalesce(element, F.lit("string")), F.lit(">")))
            .when(only("object"), F.concat(F.lit("struct<"), F.coalesce(members, F.lit("")), F.lit(">")))
            .otherwise("string"))


def infer_types(objects: DataFrame, column: str) -> DataFrame:
    """(field, type) for every field name in ``column``, a map<string, variant>.

    Values are taken apart one level of nesting at a time, each level stored
    once and reduced to the kinds seen per path. Types are then put together from
    the innermost level outwards, so only rows per path are ever joined.
    """
    level = (objects.select(F.explode(column).alias("name", "value"))
             .select(F.array(F.concat(F.lit("."), "name")).alias("path"), "value"))
    levels = []
    while True:
        kind = json_kind(F.col("value"))
        stored = storage.materialize(level.select("path", kind.alias("kind"), F.when(
            kind.isin("object", "array"), F.col("value")).alias("value")), "json-values")
        levels.append(stored.groupBy("path").agg(F.collect_set("kind").alias("kinds")))
        nested = stored.where(F.col("value").isNotNull())
        if nested.isEmpty():
            break
        level = (nested.select("path", F.explode(_children(F.col("value"))).alias("child"))
                 .select(F.concat("path", F.array("child.step")).alias("path"), "child.value"))

    inner = objects.sparkSession.createDataFrame(
        [], "path array<string>, element string, fields array<struct<name: string, type: string>>")
    for kinds in reversed(levels):
        typed = kinds.join(inner, "path", "left").select(
            "path", _type(F.col("kinds"), F.col("element"), F.col("fields")).alias("type"))
        step = F.element_at("path", -1)
        inner = typed.groupBy(F.slice("path", 1, F.size("path") - 1).alias("path")).agg(
            F.max(F.when(step == ELEMENT, F.col("type"))).alias("element"),
            F.array_sort(F.collect_list(F.when(step != ELEMENT, F.struct(
                F.substr(step, F.lit(2)).alias("name"), "type")))).alias("fields"))
    return typed.select(F.substr(F.col("path")[0], F.lit(2)).alias("field"), "type")
