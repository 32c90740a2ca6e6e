"""The corpus jobs: each reads its whole table and returns one row per document, vector or piece.

Every job is ``job(spark, tables_dir) -> DataFrame``. Texts, spans, ids and files
come from the operators; the jobs reduce them to counts, checksums and digests that
are small enough to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.llm import (close_vectors, license_scan, packing, piece_bpe, quality, secret_scan, simhash, token_files,
                          top_products, toxicity, warc)
from cardlake.sources.tables import read_table

SEQUENCE = 4096  # tokens in a training sequence
BASE_KINDS = ("assign", "access", "hex")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The part of ``folds`` into which a doc_id falls."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_products.top_products(vectors.where("vec_id % 50 = 0"), vectors)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line or paragraph of a document that states a known licence."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def _classified(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(5) == 0
    return _classified(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, ~held_out)), held_out)


def group_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more; ``kept`` marks one vector of each."""
    return close_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.9).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 3-word shingles differ in 3 bits or fewer."""
    groups = simhash.near_copies(read_table(spark, tables_dir, "documents"), words=3, distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of at most 4096 tokens."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), SEQUENCE)
    pieces = storage.materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as token files and describe each document as read back from them."""
    path = storage.new_work_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(3) == 1
    return _classified(quality.score_quality(docs, quality.fit_quality(docs, labels, ~held_out)), held_out)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as SentencePiece ids and back: number of ids, and digests of the ids and of the decoded text."""
    encoded = piece_bpe.encode_pieces(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and describe each page's record as read back, its payload checked."""
    path = storage.new_work_dir(spark, "web-archive")
    warc.write_pages(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_warc(spark, path, ("record_type", "record_id", "refers_to", "payload_digest", "payload_bytes"))

    def page_id(record_id: str) -> Column:
        return F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1).try_cast("bigint")

    return records.select(page_id("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
                          "record_type", page_id("refers_to").alias("refers_to"))


def clean_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), fold(5) != 0)
    return toxicity.drop_toxic(docs, model)


def clean_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of good quality."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"), fold(3) != 1)
    return quality.keep_good(docs, model)


def clean_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_copy(docs, words=3, distance=3)


def clean_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets blotted out."""
    return secret_scan.redact_secrets(docs)


def pack_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: the documents' token ids (little-endian, 32 bits each), in the order in which they are packed."""
    return packing.pack_in_order(packing.cut_documents(docs, vocabulary("word_bpe_49k.json"), SEQUENCE))
