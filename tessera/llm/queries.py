"""Jobs over the tables of a folder: each reads ``<table>.parquet`` files and returns a row for each document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (chunks, conversation_tree, decontaminate, lengths, nearest, quality, secrets, simhash,
                         token_files, toxicity, vector_codes, warc)
from tessera.llm.encoding import tokenizer_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labels of other documents."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scores = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels))
    return scores.select("doc_id", toxicity.held_out(scores["doc_id"]).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents quote the benchmark, and how much of it."""
    return decontaminate.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to binary files and read back."""
    return token_files.token_file_report(read(spark, folder, "documents"), tokenizer_path())


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages in dictionary-compressed web archives, read back record by record."""
    return warc.archive_report(read(spark, folder, "pages"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded with BPE and decoded again."""
    return chunks.encoding_report(read(spark, folder, "documents"), tokenizer_path())


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens each context limit keeps."""
    return lengths.length_histogram(read(spark, folder, "documents"), tokenizer_path())


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return simhash.near_duplicate_report(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secrets.secret_report(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality.quality_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as four bytes, and how far that is from the vector."""
    return vector_codes.compression_report(read(spark, folder, "embeddings"))


def conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of beginnings that conversations share."""
    return conversation_tree.beginning_tree(read(spark, folder, "conversations"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_vectors(read(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)
