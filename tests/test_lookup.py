"""Joins with a hot key: no task gets its rows, and nothing is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators.graph import connected_components
from cardlake.operators.lookup import hot_keys, lookup


def test_rows_of_a_hot_key_stay_spread(spark):
    rows = storage.materialize(spark.range(0, 20_000, numPartitions=8).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("key")), "rows")
    table = storage.materialize(spark.range(15_000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("double")), "table")
    hot = hot_keys(rows, "key")
    assert [r.key for r in hot.collect()] == [7]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = lookup(rows, table, "key", hot)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(sizes) < 4000 and sum(sizes) == 17_500
    assert found.where("double <> 2 * key").isEmpty()


def test_stored_tables_are_not_broadcast_by_the_size_of_their_files(spark):
    rows = storage.materialize(spark.range(3000).select("id", (F.col("id") % 900).alias("key")), "rows")
    table = storage.materialize(spark.range(900).select(F.col("id").alias("key")), "table")
    pairs = storage.materialize(spark.range(0, 3000, 2).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")), "pairs")
    groups = connected_components(rows.select(F.col("id").alias("node")), pairs)
    for found in (lookup(rows, table, "key", None), groups):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 3000


def test_half_of_all_nodes_in_one_group(spark):
    """A hub with 4,000 links, a chain of 300 nodes tied to it, and 2,000 pairs."""
    star = [(i, 9000) for i in range(5, 4005)]
    chain = [(i, i + 1) for i in range(20_000, 20_300)] + [(20_300, 17)]
    pairs = [(30_000 + 2 * i, 30_001 + 2 * i) for i in range(2000)]
    nodes = spark.range(40_000).toDF("node")
    found = {r.node: r.component for r in connected_components(nodes, spark.createDataFrame(star + chain + pairs, "src bigint, dst bigint")).collect()}
    expected = {i: i for i in range(40_000)} | {b: a for a, b in pairs} | {i: 5 for edge in star + chain for i in edge}
    assert found == expected
