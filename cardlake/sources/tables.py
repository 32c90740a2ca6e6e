"""Scans of the catalog's input tables with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables are read with their declared schema.

    A declared schema skips footer-based inference and keeps types stable
    across files (for example a set name of ``1997`` stays a string).
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def card_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_records")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def serving_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "serving_cards")


def search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log")
