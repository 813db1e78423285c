"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.saved import saved


def _contract(links: DataFrame) -> DataFrame:
    """The same components with fewer links: within each partition, every node on its smallest."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [np.stack([x.column("a").to_numpy(), x.column("b").to_numpy()]) for x in batches]
        if not ends:
            return
        nodes, (a, b) = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        low, before = np.arange(len(nodes)), None
        while before is None or (low != before).any():
            before = low.copy()
            np.minimum.at(low, a, before[b])
            np.minimum.at(low, b, before[a])
            low = low[low]
        hung = low != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(nodes[low[hung]])], ["a", "b"])

    return links.mapInArrow(contract, "a long, b long")


def _nearest(links: DataFrame) -> DataFrame:
    """Each link with the smallest neighbour of its first end; combined before the shuffle."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _is_done(links: DataFrame) -> bool:
    """Whether every node hangs on one other that hangs on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .filter("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it (``root``), for links ``a``, ``b``.

    Nodes without a link to a smaller node don't appear. Every round first contracts the
    links of each partition, then hangs the neighbours of a node on the smallest of them, so
    long chains shrink quickly; every round is written to the
    shared folder, and a lost executor costs at most one round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
    links = saved(_contract(saved(links, "links")), "links")
    while not _is_done(links):
        links = _contract(links)
        large = _nearest(links.union(links.select("b", "a"))).filter("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        small = _nearest(large)
        links = saved(small.select("a", F.col("low").alias("b"))
                      .union(small.filter("b != low").select("b", "low")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
