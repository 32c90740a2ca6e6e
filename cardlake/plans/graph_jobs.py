"""Groups of printings linked through their variations lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.graph import connected_components
from cardlake.operators.similarity import near_duplicates
from cardlake.sources.tables import card_records


def printing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each printing id with its group (smallest id of its connected component) and group size."""
    records = card_records(spark, tables_dir).where(F.col("id").isNotNull())
    nodes = records.select(F.col("id").alias("node")).distinct()
    edges = records.select(F.col("id").alias("src"), F.explode("variations").alias("dst")).where(
        F.col("dst").isNotNull())
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct rules texts that are near copies (word-shingle Jaccard of at least 0.8)."""
    texts = card_records(spark, tables_dir).where(F.col("text").isNotNull()).select("text")
    return near_duplicates(texts, 0.8)


# Every node reaches itself and, through undirected variation links, its whole component.
PRINTING_GROUPS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id FROM card_records WHERE id IS NOT NULL),
links AS (SELECT DISTINCT r.id AS a, r.v AS b
          FROM (SELECT id, unnest(variations) AS v FROM card_records WHERE id IS NOT NULL) r
          JOIN nodes n ON n.id = r.v WHERE r.id <> r.v),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT w.b, r.other FROM reach r JOIN both_ways w ON w.a = r.node)
SELECT node AS id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY node
"""
