"""Exact duplicates of documents that arrive in several goes; all rows are made up."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordersight.llm import exact_duplicates as X
from ordersight.session import shared_root

FIRST = [(1, "a"), (2, "b"), (3, "a"), (4, None), (4, None), (6, "x" * 100_000), (7, "x" * 99_999 + "y")]
LATER = [(9, "b"), (5, ""), (None, "z"), (None, "a"), (8, "x" * 100_000)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(((doc_id, max((i for i in groups[text or ""] if i is not None), default=None), len(groups[text or ""]))
                   for doc_id, text in rows), key=str)


@pytest.mark.parametrize("digest", [X.sha256, lambda text: F.left(F.sha2(text, 256), F.lit(0))], ids=["sha256", "all alike"])
def test_later_documents_join_earlier_groups(spark, digest):
    root = os.path.join(shared_root(spark), f"arrivals-{uuid.uuid4().hex}")
    table, state = os.path.join(root, "docs.parquet"), os.path.join(root, "state")
    schema = "doc_id long, text string, digest string, _metadata string"
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    for rows, seen in ((FIRST, FIRST), (LATER, FIRST + LATER)):
        spark.createDataFrame([(*r, "own", "own") for r in rows], schema).coalesce(2).write.mode("append").parquet(table)
        X.remember(spark.readStream.schema(schema).parquet(table), state, digest)
        found = X.duplicates(spark.read.parquet(table), state).collect()
        assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=str) == expected(seen)
        assert sum(r["kept"] for r in found) == len({text or "" for _, text in seen})
        assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before


def test_an_empty_table_has_no_groups(spark):
    root = os.path.join(shared_root(spark), f"arrivals-{uuid.uuid4().hex}")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(os.path.join(root, "docs"))
    X.remember(spark.readStream.schema("doc_id long, text string").parquet(os.path.join(root, "docs")), os.path.join(root, "state"))
    assert X.duplicates(spark.read.parquet(os.path.join(root, "docs")), os.path.join(root, "state")).count() == 0
