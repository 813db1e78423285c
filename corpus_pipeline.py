"""Prepare a text corpus for training, from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables. ``run`` writes every stage's result as Parquet in the shared folder and hands the next
stage that table, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordersight.llm import decontamination, jobs, line_quality, near_duplicates, packing, secret_scan
from ordersight.session import run_folder
from ordersight.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, and documents that are too short, repetitive or mostly bad lines."""
    return line_quality.clean_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts."""
    return secret_scan.redact_secrets(docs, "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's token pieces in sequences of at most 2,048 tokens."""
    return packing.pack(docs, jobs.default_tokenizer())


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs, root = read_table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
