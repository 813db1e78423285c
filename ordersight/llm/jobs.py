"""Jobs over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` of one folder.

Each job takes the session and the folder, applies one operator to the whole table, and returns
its result. Jobs that need token ids read ``byte_bpe_50k.json`` from the folder that the
environment variable TOKENIZER_DIR names, unless they are given another file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import (decontamination, exact_duplicates, language_model, line_quality, near_duplicates, packing,
                            secret_scan, token_counts, toxicity, training_order, web_archive, whitening)
from ordersight.session import run_folder
from ordersight.sources.tables import read_table
from ordersight.streaming.alerts import stream_table


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _remainder(divisor: int) -> Column:
    """A stable share of the documents, from the checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; a tenth of the documents is held out of training."""
    return language_model.score_documents(read_table(spark, folder, "documents"), _remainder(10) == 0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, small edits included."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token sequences in shuffled training order, read back from their shards."""
    path, tokenizer = run_folder(spark, "training_order"), tokenizer or default_tokenizer()
    training_order.write_training_order(read_table(spark, folder, "documents"), tokenizer, path)
    return training_order.read_training_order(spark, path, tokenizer)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate secrets with probability and verdict; the strings themselves are masked."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"), "source")
    return found.select("doc_id", "number", F.concat(F.left("secret", F.lit(4)), F.lit("...")).alias("preview"),
                        F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"),
                        "probability", "is_secret")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its group of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of training."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), _remainder(4) == 2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report each page as read back from them."""
    pages, path = read_table(spark, folder, "pages"), run_folder(spark, "web_archives")
    web_archive.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return web_archive.read_archives(spark, path).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast(kind).alias("refers_to"), "complete")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's token pieces in sequences of at most 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return line_quality.quality_report(read_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Every document with the one of equal text that stays.

    With ``state``, a folder of an earlier run, only files that are new since then are taken in.
    """
    state = state or run_folder(spark, "exact_duplicates")
    exact_duplicates.remember(stream_table(spark, folder, "documents", files_per_batch=10_000), state)
    return exact_duplicates.duplicates(read_table(spark, folder, "documents"), state).withColumnRenamed("text_digest", "text_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first four principal components, with unit variance on each."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
