"""Near duplicates by SimHash fingerprints, found through Golay-code keys.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ in at most two
bits, some segment is equal in both, and the segment after it differs in at most two bits. The
binary Golay code [23, 12] places every 23-bit word within three bits of exactly one of 4,096
codewords. Two words at most two bits apart share a word one bit away from either, so decoding
a word and its one-bit neighbours gives a few codeword indices of which one is shared. An equal
segment and such an index together form the join key; the join then verifies the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ordersight.llm.columns import apart_from
from ordersight.llm.components import connected_components
from ordersight.llm.saved import saved
from ordersight.llm.text import SPACE, slices, words

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

#: Widths of the three segments of a fingerprint, lowest bits first.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
#: Keys with more fingerprints than this are linked through one-bit neighbours, not in pairs.
PAIRED = 64


def fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over the XXH64 hashes of its lower-cased word shingles.

    Shingles count as often as they occur. A text with fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    found = words(texts, lower=True)
    out = np.zeros(len(texts), dtype=np.uint64)
    if not len(found.start):
        return out
    space = SPACE[found.data]
    keep = ~space
    keep[found.end[found.end < len(space)]] = True
    raw = np.where(space, np.uint8(32), found.data)[keep].tobytes()
    start = (np.cumsum(keep) - 1)[found.start]
    end = start + found.end - found.start
    own = np.maximum(found.counts - size + 1, np.minimum(found.counts, 1))
    bounds = np.concatenate([[0], np.cumsum(own)])
    first = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], own)
    last = first + np.repeat(np.minimum(found.counts, size), own) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(raw[a:b], HASH_SEED) for a, b in zip(start[first].tolist(), end[last].tolist())],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    filled = np.flatnonzero(own)
    ones = np.add.reduceat(bits, bounds[filled], axis=0, dtype=np.int32)
    out[filled] = np.packbits(2 * ones > own[filled, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Documents with their fingerprint as a long in ``_fingerprint``."""

    @F.arrow_udf(LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [fingerprints(x.column("text"), size) for x in slices(batch)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return docs.withColumn("_fingerprint", fingerprint(F.col("text").cast("string")))


def _remainder(values: np.ndarray) -> np.ndarray:
    """Syndrome: 23-bit words as polynomials modulo the generator."""
    for bit in range(22, 10, -1):
        values = np.where(values >> bit & 1, values ^ (GOLAY << (bit - 11)), values)
    return values


def _corrections() -> np.ndarray:
    """The up to three wrong bits that each of the 2,048 syndromes stands for."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_remainder(errors)] = errors
    return table


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each fingerprint, and the row that each key belongs to."""
    corrections, parts, shift = _corrections(), [], 0
    for width in SEGMENTS:
        parts.append((values >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64))
        shift += width
    keys, rows = [], []
    for i, equal in enumerate(parts):
        k = (i + 1) % len(parts)
        flips = np.array([0, *(1 << b for b in range(SEGMENTS[k]))])
        near = parts[k][:, None] ^ flips
        index = np.sort((near ^ corrections[_remainder(near)]) >> 11, axis=1)
        new = np.ones(index.shape, dtype=bool)
        new[:, 1:] = index[:, 1:] != index[:, :-1]
        row, column = np.nonzero(new)
        keys.append((i << 34) + (equal[row] << 12) + index[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def similar_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most two bits apart.

    Fingerprints of a key shared by few are compared in pairs. Where many share a key, each is
    linked to the smallest fingerprint around each of its one-bit neighbours; two fingerprints
    two bits apart have such a neighbour in common, so no link is lost and no group is paired.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            keys, rows = golay_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values.view(np.int64)[rows])], ["key", "value"])

    keys = saved(distinct.select("value").mapInArrow(keyed, "key long, value long"), "fingerprint_keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = saved(keys.join(sizes, "key"), "shared_keys")
    few = shared.filter(F.col("n") <= PAIRED)
    pairs = few.select("key", F.col("value").alias("a")).join(few.select("key", F.col("value").alias("b")), "key") \
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    many = shared.filter(F.col("n") > PAIRED).select("value").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)))
    around = many.select("value", F.explode(flips).alias("flip")) \
        .select("value", F.col("value").bitwiseXOR(F.col("flip")).alias("middle"))
    stars = around.select(F.min("value").over(Window.partitionBy("middle")).alias("a"), F.col("value").alias("b"))
    return pairs.select("a", "b").union(stars.filter("a != b"))


def _best_of_classes(marked: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
    """The class of every distinct fingerprint, and the smallest ``value`` of each class."""
    own = saved(marked.groupBy("_fingerprint").agg(F.min(value).alias("best")), "distinct_fingerprints")
    roots = connected_components(similar_fingerprints(own.select(F.col("_fingerprint").alias("value"))))
    classes = own.join(roots, own["_fingerprint"] == roots["node"], "left") \
        .select("_fingerprint", F.coalesce("root", "_fingerprint").alias("_class"), "best")
    return classes.drop("best"), classes.groupBy("_class").agg(F.min("best").alias("best"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's fingerprint, and the smallest ``doc_id`` that links of two bits reach.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have
    fingerprint zero and form one component with all within two bits of it. Repeated rows stay,
    each with the same component. A null ``doc_id`` is never the smallest unless all are null.
    """
    marked = saved(with_fingerprint(docs.select("doc_id", "text"), size).drop("text"), "fingerprints")
    classes, best = _best_of_classes(marked, F.col("doc_id"))
    return marked.join(classes.join(best, "_class"), "_fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("_fingerprint")), 16, "0").alias("fingerprint"), F.col("best").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Documents with one row of each group of near duplicates: that with the smallest ``doc_id``.

    All columns stay as they are. Rows with a null ``doc_id`` stay only if their group has no
    other; of rows that tie, repeated ones included, one stays.
    """
    def one_of_each(rows: DataFrame) -> DataFrame:
        marked = saved(with_fingerprint(rows, size).withColumn("_row", F.monotonically_increasing_id()), "marked_documents")
        order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
        kept = _best_of_classes(marked, order)[1].select(F.col("best._row").alias("_row"))
        return marked.join(kept, "_row", "left_semi").select(*rows.columns)

    return apart_from(docs, ["doc_id", "text"], one_of_each)
