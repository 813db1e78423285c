"""Benchmark decontamination: find test items in documents, small edits included.

An item may differ from a passage by a budget of edits. Cut into one piece more than the
budget, an item leaves at least one piece untouched in any such passage. One automaton finds
all pieces of all items in a single pass over a text; around each hit, Myers' bit-parallel
algorithm computes the smallest edit distance between the item and any passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ordersight.llm.columns import apart_from
from ordersight.llm.saved import saved

#: Edits allowed, as a share of the item's characters.
EDIT_SHARE = 0.05
#: Items are searched in blocks of about so many bytes, which bounds what a task holds.
BLOCK_BYTES = 4 << 20


def normal(text: str | None) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item cut into ``edits + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between the item and any part of the text, and where that ends."""
    marks: dict[str, int] = {}
    for i, letter in enumerate(item):
        marks[letter] = marks.get(letter, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, where = distance, 0
    for at, letter in enumerate(text, 1):
        same = marks.get(letter, 0)
        vertical = same | down
        level = ((same & up) + up ^ up) | same
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if distance < best:
            best, where = distance, at
    return best, where


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a match doesn't begin or end inside a word; scripts without spaces have no such edges."""
    return not any(0 < at < len(text) and all(x.isalnum() and x < "\u2e80" for x in text[at - 1:at + 1]) for at in (start, end))


class ItemSearch:
    """Finds the items of a block in normalised texts."""

    def __init__(self, items: list[str], edit_share: float = EDIT_SHARE):
        self.items = items
        self.edits = [math.floor(len(x) * edit_share) for x in items]
        uses: dict[str, list[tuple[int, int]]] = {}
        for i, item in enumerate(items):
            for place, piece in pieces(item, self.edits[i]):
                uses.setdefault(piece, []).append((i, place))
        self.automaton = ahocorasick.Automaton()
        for piece, places in uses.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Item, edit distance and end in the normalised text of each item's best match."""
        found: dict[int, tuple[int, int]] = {}
        searched: dict[int, int] = {}
        for last, (length, places) in self.automaton.iter(text) if self.items else ():
            for i, place in places:
                start, item, edits = last + 1 - length - place, self.items[i], self.edits[i]
                if i in found and not found[i][0]:
                    continue
                if start >= 0 and text.startswith(item, start) and (edits or stands_alone(text, start, start + len(item))):
                    found[i] = 0, start + len(item)
                    continue
                if not edits:
                    continue
                # The window searched last holds every match that this hit could belong to.
                if i in searched and searched[i] <= start <= searched[i] + 2 * edits:
                    continue
                searched[i], low = start, max(start - edits, 0)
                distance, end = closest(item, text[low:max(start + len(item) + 4 * edits, 0)])
                if distance <= edits and (i not in found or distance < found[i][0]):
                    found[i] = distance, low + end
        return [(i, *best) for i, best in sorted(found.items())]


def item_blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The distinct items, ``item_id`` and ``text``, in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    return [items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) for block in range(blocks)]


def with_matches(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Documents with ``_matches``: an array of (item_id, distance, end) of the items of one block found."""
    kind = ArrayType(StructType([StructField("item_id", items.schema["item_id"].dataType),
                                 StructField("distance", LongType()), StructField("end", LongType())]))
    own = items.toArrow()
    rows = [(i, text) for i, x in enumerate(own["text"].to_pylist()) if (text := normal(x))]
    known = docs.sparkSession.sparkContext.broadcast((own["item_id"].combine_chunks(), rows))

    @F.arrow_udf(kind)
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, rows = known.value
        searched = ItemSearch([text for _, text in rows], edit_share)
        for texts in batches:
            found = [searched.find(normal(text.as_py())) for text in texts]
            flat = [x for own in found for x in own]
            bounds = list(accumulate((len(own) for own in found), initial=0))
            structs = pa.StructArray.from_arrays(
                [ids.take(pa.array([rows[i][0] for i, _, _ in flat], pa.int64())),
                 pa.array([x[1] for x in flat], pa.int64()), pa.array([x[2] for x in flat], pa.int64())],
                ["item_id", "distance", "end"])
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)

    return docs.withColumn("_matches", matches(F.col("text").cast("string")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row for each document and benchmark item that it holds: the best match's distance and end.

    Reads ``doc_id``, ``item_id`` and both ``text``; other columns are ignored. ``end`` counts
    characters of the text with white space as single spaces. Null, empty and blank texts on
    either side match nothing; repeated documents give repeated rows, repeated items don't.
    """
    docs = docs.select("doc_id", "text")
    # Each block has tasks of its own, so a task holds one block whatever the size of the benchmark.
    found = [with_matches(docs, items, edit_share).select("doc_id", F.explode("_matches").alias("m"))
             for items in item_blocks(benchmark)]
    return reduce(DataFrame.unionAll, found).select("doc_id", "m.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay as they are.

    Documents without a text stay, as do repeated rows. Without benchmark items all documents stay.
    """
    def drop(rows: DataFrame) -> DataFrame:
        for number, items in enumerate(item_blocks(benchmark)):
            if number:  # written in between, so that the next block is searched by other tasks
                rows = saved(rows, "decontaminated")
            rows = with_matches(rows, items, edit_share).filter(F.size("_matches") == 0).drop("_matches")
        return rows

    return apart_from(docs, ["text"], drop)
