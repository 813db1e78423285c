"""The corpus stages together, on tables with clashing column names, and rare or short cases; texts are made up."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from ordersight.llm import decontamination, toxicity
from ordersight.session import shared_root

CLASHES = ["text_key", "_key", "_matches", "_quality", "_fingerprint", "_row", "_numbers", "_secrets", "number", "secret", "kept 0"]


def sentence(i, j):
    return f"Report {i} of plant {j} says that line {i * j % 97} ran {i + j} hours and met its plan for the {j}th time."


def test_stages_keep_clashing_columns_and_do_their_work(spark):
    text = {i: "\n".join(sentence(i * 31 + j, j * 7 + 1) for j in range(8)) for i in range(12)}
    text[3] = text[2]  # a copy
    text[4] += "\nWhat is the boiling point of water at sea level in degrees Celsius, please?"
    text[5] += '\nThe service reads password = "Tr0ub4dor&3-x9Q" at its start, as it was told to do.'
    text |= {20: "", 21: None}
    folder = os.path.join(shared_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.createDataFrame([(i, t, "made-up", len(t or ""), *CLASHES) for i, t in text.items()],
                                 ["doc_id", "text", "source", "n_chars", *CLASHES])
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, "What is the boiling point of water at sea level in degrees Celsius, please?"), (2, "ran")], "item_id long, text string") \
        .filter("item_id = 1").write.parquet(os.path.join(folder, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "source", "n_chars", *CLASHES], name
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert kept.keys() == set(text) - {3, 4, 20, 21}
    assert "Tr0ub4dor" not in kept[5]["text"] and all(r["text_key"] == "text_key" for r in kept.values())
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == kept.keys()


def test_short_items_match_whole_words_only(spark):
    docs = spark.createDataFrame([(1, "banana nation"), (2, "an ion, charged"), (3, "ion"), (4, "电ion子")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "ion")], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_contamination(docs, items).collect()} == {2, 3, 4}


def test_a_benchmark_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    items = spark.createDataFrame([(i, f"question number {i} of the long test") for i in range(9)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"before, question number {i} of the long test, after", "x") for i in range(12)],
                                 "doc_id long, text string, _matches string")
    assert len(decontamination.item_blocks(items)) > 3
    exact = decontamination.find_contamination(docs, items, 0.0)
    assert {(r.doc_id, r.item_id) for r in exact.collect()} == {(i, i) for i in range(9)}
    left = decontamination.drop_contaminated(docs, items, 0.0)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {9, 10, 11}


def test_rare_toxic_texts_are_learnt_from_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED_TEXTS", 800)
    rows = [(i, f"you utter zorblax number {i}" if i % 150 == 0 else f"a calm note on topic {i} and {i % 13}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 150 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels, fit_texts=200)
    found = docs.select("doc_id", "text").toPandas()
    score = model.score(pa.array(found["text"]))
    toxic = found["doc_id"] % 150 == 0
    assert (score[toxic] >= 0.3).all() and (score[~toxic] < 0.3).mean() > 0.99
