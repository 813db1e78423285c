"""Packing documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length (at most ``capacity`` numbers) reaches the driver.
It decides there which lengths share a sequence and how many sequences look alike: the gap
beside a long piece is filled exactly by one, two or three available lengths where possible,
and by the best fitting length otherwise. Spark then numbers the pieces of each length and
looks every number up in that plan, so no task ever needs more than its own rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.saved import saved
from ordersight.llm.text import slices
from ordersight.llm.token_ids import encoder

CAPACITY = 2048
END_ID = 0


def exact_fill(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to ``gap``, the largest first; else none."""

    def pair(gap: int, left: np.ndarray) -> list[int]:
        if gap < 2:
            return []
        there = left[1:gap] > 0
        both = there & there[::-1]
        if gap % 2 == 0 and left[gap // 2] < 2:
            both[gap // 2 - 1] = False
        at = np.flatnonzero(both)
        return [int(at[-1]) + 1, gap - int(at[-1]) - 1] if len(at) else []

    if left[gap]:
        return [gap]
    if found := pair(gap, left):
        return found
    for a in np.flatnonzero(left[:max(gap - 1, 0)])[::-1].tolist():
        if 3 * a < gap:
            break
        left[a] -= 1
        found = pair(gap - a, left)
        left[a] += 1
        if found:
            return [a, *found]
    return []


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """How many sequences hold which lengths; ``counts[n]`` pieces have length n.

    Uses every piece exactly once. Each step repeats one combination as often as the counts
    allow, so the number of steps follows the number of lengths, not of pieces.
    """
    capacity, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            held, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                if fill := exact_fill(left, gap):
                    gap = 0
                else:
                    fitting = np.flatnonzero(left[1:gap + 1])
                    if not len(fitting):
                        break
                    fill = [int(fitting[-1]) + 1]
                    gap -= fill[0]
                held += fill
                for n in fill:
                    left[n] -= 1
            uses = Counter(held)
            more = min(int(left[n]) // k for n, k in uses.items())
            for n, k in uses.items():
                left[n] -= more * k
            plan.append((1 + more, held))
    return plan


def _places(plan: list[tuple[int, list[int]]], capacity: int) -> dict[str, np.ndarray]:
    """For each run of equally long pieces, the sequence and the offset that it goes to."""
    used, rows, sequence = [0] * (capacity + 1), [], 0
    for times, held in plan:
        offset = 0
        for n in held:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document, numbered within their length and task (``part``, ``rank``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task = encoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = known.encode(part.column("text"))
                which, rows = [], []
                for i in range(part.num_rows):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype("<u4")
                    start, piece = 0, 0
                    while start < len(own):
                        length = (len(own) - start - 1) % capacity + 1 if piece == 0 else capacity
                        crc = zlib.crc32(own[start:start + length].tobytes())
                        which.append(i)
                        rows.append((piece, start, length, crc, task, seen[length]))
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                table = np.array(rows, dtype=np.int64).reshape(-1, 6)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(which, pa.int64())), *(pa.array(x) for x in table.T)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, part long, rank long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Give every token piece of every document its sequence and its offset there.

    Reads ``doc_id`` and ``text``; other columns are ignored. Each document ends with
    ``end_id``, so a null or empty text is a piece of one token. Documents longer than
    ``capacity`` are cut into pieces of that length, of which the first may be shorter. Repeated
    rows are packed one by one, and a null ``doc_id`` is kept. An empty table gives no rows.
    The pieces are written to the shared folder once, as their numbers must not change.
    """
    pieces = saved(cut_pieces(docs, tokenizer, capacity, end_id), "token_pieces")
    tallies = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts), capacity)
    keys = places["length"] << 48 | places["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            columns = {c: batch.column(c) for c in out.names[:5]}
            columns["sequence_id"] = pa.array(places["sequence"][at] + rank - places["rank"][at])
            columns["offset"] = pa.array(places["offset"][at])
            yield pa.RecordBatch.from_pydict(columns)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = tallies.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(earlier, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    out = pieces.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.select(*names, "rank").mapInArrow(place, out)
