"""Versioned tables: whole versions only, a failed write changes nothing, no two writers win."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlake import storage


def test_versions_switch_only_after_a_complete_write(spark, scratch):
    table = storage.VersionedTable(spark, f"{scratch}/versioned")
    first = table.commit(spark.range(3), state={"day": "a"})
    assert table.read().count() == 3 and table.state() == {"day": "a"}
    failing = spark.range(5).select((F.col("id") / F.when(F.col("id") < 4, 1)).cast("int").alias("id")) \
        .select(F.assert_true(F.col("id").isNotNull()).alias("ok"), "id")
    with pytest.raises(Exception):
        table.commit(failing, state={"day": "b"})
    assert table.current_path() == first and table.state() == {"day": "a"}
    table.commit(spark.range(7), state={"day": "c"})
    assert table.read().count() == 7 and table.state() == {"day": "c"}


def test_a_version_is_claimed_once(spark, scratch):
    root = f"{scratch}/claimed"
    a = storage.VersionedTable(spark, root)
    a.commit(spark.range(1))
    entry = f"{root}/{storage.VersionedTable.LOG}/00000002.json"
    assert storage.write_text(spark, entry, '{"path": "x", "version": 2, "state": {}}')
    assert not storage.write_text(spark, entry, '{"path": "y", "version": 2, "state": {}}')
    assert storage.read_text(spark, entry).find('"x"') > 0


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    back = storage.materialize(df, "materialize-test")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
