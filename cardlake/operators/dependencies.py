"""Functional dependencies between the columns of a table, with their exceptions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _digest(rows: DataFrame, c: str) -> Column:
    """16 bytes that stand for a value, however long; null stays null."""
    number = isinstance(rows.schema[c].dataType, (DoubleType, FloatType))
    return F.unhex(F.md5((F.col(c) + F.lit(0.0) if number else F.col(c)).cast("string").cast("binary")))  # 0.0 turns -0.0 into 0.0


def dependencies(rows: DataFrame) -> DataFrame:
    """How far each column of ``rows`` determines each other one.

    Per ordered pair (determinant, dependent): distinct_values of the determinant,
    conflicting_values that occur with several dependent values, and exceptions, the fewest
    rows to leave out so that none does. Null is a value like any other; columns are scalars.

    The value pairs of two columns are counted once for both directions. Every later step works on
    sums that combine before the shuffle, so a value that most rows hold does not burden one task.
    """
    values = rows.select(*[_digest(rows, c).alias(f"_{i}") for i, c in enumerate(rows.columns)])
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"_{i}").alias("a"), F.col(f"_{j}").alias("b"))
                      for i, j in combinations(range(len(rows.columns)), 2)])
    counted = values.select(F.inline(pairs)).groupBy("i", "j", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    directed = counted.select("n", F.inline(F.array(
        F.struct(F.col("i").alias("from"), F.col("j").alias("to"), F.col("a").alias("value")),
        F.struct(F.col("j").alias("from"), F.col("i").alias("to"), F.col("b").alias("value")))))
    per_value = directed.groupBy("from", "to", "value").agg(
        F.count(F.lit(1)).alias("partners"), (F.sum("n") - F.max("n")).alias("exceptions"))
    names = F.array(*map(F.lit, rows.columns))
    return per_value.groupBy("from", "to").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.count_if(F.col("partners") > 1).alias("conflicting_values"),
        F.sum("exceptions").alias("exceptions")).select(
        names[F.col("from")].alias("determinant"), names[F.col("to")].alias("dependent"), "distinct_values", "conflicting_values", "exceptions")
