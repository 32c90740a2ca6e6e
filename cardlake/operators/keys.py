"""Keyed operators: winners per key, key checks, quarantine and upserts.

Winners are chosen with a grouped ``max`` over a struct of the ranking
columns followed by the values, not with a window: the aggregate combines
map-side, so a key holding a third of all rows costs no more than any other.
Struct comparison is field by field with null below every value, which is
the tie-break order the serving table uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERVING_VALUES = ("name", "text", "artist", "image_url")
RECENCY = ("snapshot_day", "fetched_at")


class NullKeyError(ValueError):
    """Raised when a load that must be all-or-nothing meets a null key."""


def winners(records: DataFrame, key: str = "id", key_alias: str = "card_id",
            order: Sequence[str] = RECENCY, values: Sequence[str] = SERVING_VALUES,
            keep_order: bool = False) -> DataFrame:
    """One row per non-null key: the greatest record by ``order`` then ``values``."""
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    best = (records.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(key_alias)).agg(F.max(ranked).alias("_w")))
    out = [F.col(key_alias)] + [F.col(f"_w.{c}").alias(c) for c in values]
    if keep_order:
        out += [F.col(f"_w.{c}").alias(c) for c in order]
    return best.select(*out)


def quarantine(records: DataFrame, key: str = "id") -> DataFrame:
    """Records that cannot be loaded because their key is null (an empty key is kept)."""
    return records.where(F.col(key).isNull())


def has_null_key(records: DataFrame, key: str = "id") -> bool:
    return len(records.where(F.col(key).isNull()).select(key).take(1)) > 0


def require_keys(records: DataFrame, key: str = "id") -> None:
    """Fail an all-or-nothing load before anything is written."""
    if has_null_key(records, key):
        raise NullKeyError(f"null {key} in the source; the load is aborted and the target is unchanged")


def key_violations(rows: DataFrame, key: str = "card_id") -> DataFrame:
    """Keys that are null or carry more than one distinct row, with the distinct row count."""
    distinct = rows.dropDuplicates()
    counts = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def upsert(target: DataFrame, source: DataFrame, key: str = "card_id",
           values: Sequence[str] = SERVING_VALUES) -> DataFrame:
    """Keyed upsert: source keys replace all values (nulls included), other keys stay.

    ``source`` holds one row per key (see :func:`winners`). One full outer
    join on the key; nothing is deleted.
    """
    incoming = source.select(key, *[F.col(c).alias(f"_in_{c}") for c in values],
                             F.lit(True).alias("_in"))
    joined = target.select(key, *values).join(incoming, key, "full_outer")
    return joined.select(key, *[F.when(F.col("_in"), F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c)
                                for c in values])


def changes(target: DataFrame, source: DataFrame, key: str = "card_id",
            values: Sequence[str] = SERVING_VALUES) -> DataFrame:
    """The rows of ``source`` (one per key) that an upsert inserts or updates; ``change`` says which.

    Values are compared exactly and null equals null. A row that ``target`` holds already is left out.
    """
    stored = target.select(key, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_stored"))
    differs = reduce(or_, [_differs(c, f"_old_{c}") for c in values])
    return (source.select(key, *values).join(stored, key, "left").where(F.col("_stored").isNull() | differs)
            .select(key, F.when(F.col("_stored"), "updated").otherwise("inserted").alias("change"), *values))


def upsert_metrics(target: DataFrame, records: DataFrame, key: str = "id",
                   target_key: str = "card_id", values: Sequence[str] = SERVING_VALUES) -> DataFrame:
    """One row counting keys inserted, updated, unchanged, untouched, and quarantined records."""
    best = winners(records, key, target_key, values=values)
    incoming = best.select(target_key, *[F.col(c).alias(f"_in_{c}") for c in values],
                           F.lit(True).alias("_in"))
    stored = target.select(target_key, *values, F.lit(True).alias("_stored"))
    joined = stored.join(incoming, target_key, "full_outer")
    changed = None
    for c in values:
        d = _differs(c, f"_in_{c}")
        changed = d if changed is None else (changed | d)
    has_in, has_stored = F.col("_in").isNotNull(), F.col("_stored").isNotNull()

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    outcomes = joined.select(
        flag(has_in & ~has_stored).alias("inserted"),
        flag(has_in & has_stored & changed).alias("updated"),
        flag(has_in & has_stored & ~changed).alias("unchanged"),
        flag(~has_in & has_stored).alias("untouched"),
        F.lit(0).alias("quarantined"))
    held = quarantine(records, key).select(
        *[F.lit(0).alias(c) for c in ("inserted", "updated", "unchanged", "untouched")],
        F.lit(1).alias("quarantined"))
    return outcomes.unionByName(held).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("inserted", "updated", "unchanged", "untouched", "quarantined")])
