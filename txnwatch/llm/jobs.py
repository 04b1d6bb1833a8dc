"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per item it decides on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm import (
    balanced_packing, fingerprints, near_dedup, neighbour_quality, packing, quality_rules, recurrent_lm, secret_scan, source_mix,
    warc, whitening)
from txnwatch.plans.tables import load

# Sources take these weights in turn, in code point order.
SOURCE_WEIGHTS = (3, 1, 2)
# The vocabulary's padding id, which ends every document.
END_ID = 2
SEQUENCE_TOKENS = 1024
# The same for windows of nearly equal length, which take the lower-case vocabulary.
WINDOW_END_ID = 1
WINDOW_TOKENS = 2048


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return near_dedup.near_duplicates(load(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files and report each record as read back."""
    pages = load(spark, folder, "pages").select("page_id", "url", "html")
    return warc.read_archives(warc.write_archives(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model that has not seen a seventh of them."""
    return recurrent_lm.score(load(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    return secret_scan.scan(load(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep what is usual for its language and source."""
    return quality_rules.judge(load(spark, folder, "documents"))


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a version of it whose last quarter comes from the next document."""
    return fingerprints.compare_with_edits(load(spark, folder, "documents"))


def vote_on_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality from labelled ones, keeping a fifth of the labels for testing."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = neighbour_quality.score(docs, neighbour_quality.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of each document bring its source to its share of the mix."""
    return source_mix.mix(load(spark, folder, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document and place its pieces in training sequences."""
    pieces = packing.token_pieces(
        load(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), END_ID, SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight main directions of all of them, with variance 1."""
    vectors = load(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitening.whiten(whitening.fixed_point(vectors, scale=1024, offset=100_000), 8).withColumnRenamed("id", "vec_id")


def pack_evenly(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document and divide the tokens among windows of nearly equal length."""
    return balanced_packing.pack(
        load(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), WINDOW_END_ID, WINDOW_TOKENS)
