"""Normalization of nested card records into a parent table and child tables.

Deduplication is the only cleaning: rows are compared whole (nulls equal,
NaN equal, arrays ordered, strings exact). Child tables come from exploding
one array column; a null or empty array gives no row and a null element
gives a row of nulls. Each table is its own projection of the same input,
so Catalyst prunes the scan to the columns that table needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.schema import (FOREIGN_NAME_FIELDS, LEGALITY_FIELDS, RULING_FIELDS, SERVING_COLUMNS,
                             SILVER_CARD_COLUMNS)


def null_if_empty(c: str) -> Column:
    """An empty string becomes null, as it does in a partition directory name."""
    return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c)


def as_landed(records: DataFrame, partition_col: str = "set_name") -> DataFrame:
    """Records as bronze stores them: an empty partition value reads back as null."""
    return records.withColumn(partition_col, null_if_empty(partition_col))


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in its order and types: missing ones null, others dropped.

    Top-level columns are cast to the schema's types. A cast cannot add a
    field missing inside a nested struct, so raw JSON should get its schema
    when it is read (see ``sources.api`` and ``sources.raw_json``).
    """
    present = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in present
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def deduplicate(df: DataFrame) -> DataFrame:
    """Distinct whole rows, nested columns included (hash aggregate with map-side combine).

    Grouping by the columns in their order, unlike ``distinct``, partitions the rows as tables in buckets of whole rows are.
    """
    return df.groupBy(*[f"`{c}`" for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")


def _key(key: str, key_alias: str) -> Column:
    return F.col(key).alias(key_alias)


def parent_table(records: DataFrame, columns: Sequence[str] = SILVER_CARD_COLUMNS,
                 key: str = "id", key_alias: str = "card_id") -> DataFrame:
    """Distinct rows of the record key (renamed) and scalar attributes."""
    cols = [_key(key, key_alias) if c == key_alias else F.col(c) for c in columns]
    return deduplicate(records.select(*cols))


def child_table(records: DataFrame, array_col: str, fields: Sequence[tuple[str, str]] | str,
                key: str = "id", key_alias: str = "card_id") -> DataFrame:
    """Distinct rows of (key, element fields) for every element of ``array_col``.

    ``fields`` is a list of (element field, output name) for arrays of
    structs, or a single output name for arrays of scalars.
    """
    exploded = records.select(_key(key, key_alias), F.explode(array_col).alias("_e"))
    if isinstance(fields, str):
        projected = exploded.select(key_alias, F.col("_e").alias(fields))
    else:
        projected = exploded.select(key_alias, *[F.col("_e").getField(f).alias(out) for f, out in fields])
    return deduplicate(projected)


def silver_cards(records: DataFrame) -> DataFrame:
    return parent_table(as_landed(records))


def silver_foreign_names(records: DataFrame) -> DataFrame:
    return child_table(records, "foreign_names", FOREIGN_NAME_FIELDS)


def silver_legalities(records: DataFrame) -> DataFrame:
    return child_table(records, "legalities", LEGALITY_FIELDS)


def silver_printings(records: DataFrame) -> DataFrame:
    return child_table(records, "printings", "set_code")


def silver_rulings(records: DataFrame) -> DataFrame:
    return child_table(records, "rulings", RULING_FIELDS)


SILVER_TABLES = {
    "cards": silver_cards,
    "foreign_names": silver_foreign_names,
    "legalities": silver_legalities,
    "printings": silver_printings,
}


def serving_view(records: DataFrame) -> DataFrame:
    """Distinct rows of the five serving columns: the input of the serving upsert."""
    return parent_table(records, SERVING_COLUMNS)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes null, as a relational export stores it."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
