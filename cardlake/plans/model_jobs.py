"""Model jobs: a rarity classifier and related-card suggestions from text embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.operators import keys, learn
from cardlake.sources.tables import card_records


def rarity_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a rarity classifier on name, type line, cost and rules text; score every record.

    About a tenth of the cards (by id hash) are held out of training;
    ``holdout`` marks them, so accuracy on unseen cards can be measured.
    """
    model, prepared = learn.train_rarity_model(card_records(spark, tables_dir))
    scored = learn.score_rarity(model, prepared)
    return scored.select("id", "snapshot_day", "name", "rarity", "predicted_rarity",
                         F.col("confidence").cast("double"), "holdout")


def similar_cards_by_text(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each card with rules text, the cards with the most similar texts by Word2Vec embedding.

    A card's text is the one of its winning (latest) record. Texts are
    embedded and matched once each, however many cards share them, so a
    text printed on thousands of cards never pairs those cards with each
    other; each neighbouring text is represented by its smallest card id.
    Rank 1 is the closest; similarity is the cosine similarity of the embeddings.
    """
    latest = keys.winners(card_records(spark, tables_dir), values=("text",))
    cards = latest.where(F.col("text").isNotNull() & (F.length(F.trim("text")) > 0)).select(
        "card_id", "text", F.xxhash64("text").alias("text_id"))
    storage.shared_root(spark)
    # Training reads the texts several times, and the search its vectors: write both once.
    texts = storage.materialize(
        cards.groupBy("text_id", "text").agg(F.min("card_id").alias("representative")), "distinct-texts")
    vectors = storage.materialize(learn.embed_texts(texts).select("text_id", "unit", "vector"), "text-vectors")
    near = learn.nearest_neighbours(vectors, "text_id", k=k)
    named = near.join(texts.select(F.col("text_id").alias("neighbour"), "representative"), "neighbour")
    return cards.join(named, "text_id").select(
        "card_id", "rank", F.col("representative").alias("neighbour_id"), "similarity")
