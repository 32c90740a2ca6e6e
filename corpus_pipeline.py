"""Turn raw documents into packed training sequences, one stored stage after another.

Each stage reads what the stage before it kept. Toxic documents go first, then those
of low quality, then all but one of each group of near-copies; secrets are blotted
out, and what remains is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake import storage
from cardlake.llm import queries
from cardlake.sources.tables import read_table

STAGES = [
    ("toxicity", queries.clean_toxic),
    ("quality", queries.clean_low_quality),
    ("near_copies", queries.clean_near_copies),
    ("secrets", queries.clean_secrets),
    ("packing", queries.pack_clean),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is stored as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
