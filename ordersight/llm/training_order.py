"""Token sequences in training order, in shards of records with a fixed length.

A keyed Feistel network permutes the numbers of all sequences, which gives each its global
place (``slot``) without sorting by a random key. Numbers outside the range are permuted again
until they fall inside (cycle walking). Shard k holds the slots from k * ``per_shard`` on, one
record of equal length after another, so training reads in sequence and resumes at any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ordersight.llm.saved import saved
from ordersight.llm.text import mix, slices
from ordersight.llm.token_ids import encoder, load_tokenizer
from ordersight.session import shuffles_removed

SEQUENCE_TOKENS = 2048
PER_SHARD = 4096
SHARD_GROUPS = 4
RECORDS_PER_BATCH = 256
FEISTEL_ROUNDS = 4


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. size-1 sends each number."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key % (1 << 64)))
    out, open_ = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & low
        for k in keys:
            left, right = right, left ^ mix(right + k) & low
        out[open_] = left << half | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def id_bytes(tokenizer) -> int:
    """Bytes that hold any token id."""
    return 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def stride(tokenizer, length: int = SEQUENCE_TOKENS) -> int:
    """Bytes from the start of one record in a shard to that of the next."""
    return 4 + id_bytes(tokenizer) * length + 1


def token_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Each task's documents as one stream of ids, cut into sequences numbered within the task.

    Every document ends with ``end_id``, which also fills a task's last sequence. ``record`` holds
    the number of tokens used in four bytes, then the ids in two each, or four for large
    vocabularies, all as unsigned little-endian integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, place = encoder(tokenizer), TaskContext.get().partitionId(), 0
        kind = f"<u{id_bytes(known.tokenizer)}"
        rest = np.zeros(0, dtype=kind)

        def rows(ids: np.ndarray, used: int) -> pa.RecordBatch:
            n, head = len(ids) // length, np.uint32(used).astype("<u4").tobytes()
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(n, task, dtype=np.int64)), pa.array(np.arange(place, place + n)),
                pa.array([head + x.tobytes() for x in ids.reshape(n, length)], pa.binary())], ["part", "place", "record"])

        for batch in batches:
            for part in slices(batch):
                ids, bounds = known.encode(part.column("text"))
                stream = np.concatenate([rest, np.insert(ids, bounds[1:], end_id).astype(kind)])
                full = len(stream) // length * length
                rest = stream[full:]
                yield rows(stream[:full], length)
                place += full // length
        if len(rest):
            yield rows(np.append(rest, np.full(length - len(rest), end_id, dtype=kind)), len(rest))

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        cut, "part long, place long, record binary")


def write_training_order(docs: DataFrame, tokenizer: str, path: str, key: int = 0, length: int = SEQUENCE_TOKENS,
                         per_shard: int = PER_SHARD, end_id: int = 0) -> None:
    """Write the documents' token sequences to the new folder ``path``, in shuffled order.

    The folder ``shard=k`` holds one plain file. Its record i starts at byte i * ``stride`` and is
    slot k * ``per_shard`` + i, as ``token_sequences`` lays it out, with a line break behind it.
    A larger ``per_shard`` gives a large corpus fewer files.

    Reads ``text``; other columns are ignored. A null or empty text is its end token alone, and
    repeated rows are kept. The sequences are written to the shared folder first, as their
    numbers must not change between counting and writing. Shards are written in ``SHARD_GROUPS``
    groups, one after another, so that only one group's records take temporary disk for their
    shuffle at a time. The file ``_SUCCESS`` appears with the last group.
    """
    sequences = saved(token_sequences(docs, tokenizer, length, end_id), "token_sequences", "zstd")
    sizes = sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").toPandas()  # a number for each task
    parts, starts = sizes["part"].to_numpy(np.int64), np.cumsum(sizes["n"].to_numpy(np.int64)) - sizes["n"].to_numpy(np.int64)
    total = int(sizes["n"].sum())

    @F.arrow_udf(LongType())
    def slot(part: pa.Array, place: pa.Array) -> pa.Array:
        return pa.array(permute(starts[np.searchsorted(parts, part.to_numpy())] + place.to_numpy(), total, key))

    placed = sequences.withColumn("slot", slot("part", "place")).withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = max(1, -(-total // per_shard))
    group = -(-shards // SHARD_GROUPS)
    with shuffles_removed(docs.sparkSession):
        for first in range(0, shards, group):
            placed.filter(F.col("shard").between(first, first + group - 1)) \
                .select("shard", "slot", F.col("record").cast("string")).repartition("shard") \
                .sortWithinPartitions("shard", "slot").drop("slot") \
                .write.mode("append" if first else "error").partitionBy("shard") \
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", first + group >= shards).text(path)


def read_training_order(spark: SparkSession, path: str, tokenizer: str, first_slot: int = 0, length: int = SEQUENCE_TOKENS,
                        per_shard: int = PER_SHARD) -> DataFrame:
    """The sequences from ``first_slot`` on: ``slot``, ``n_tokens`` and the ids' bytes in ``tokens``.

    Shards before ``first_slot`` aren't opened. ``length`` and ``per_shard`` are those of the writer.
    """
    step = stride(load_tokenizer(tokenizer), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = memoryview(content.as_buffer())
                first = max(first_slot - shard * per_shard, 0)
                for at in range(first, len(data) // step, RECORDS_PER_BATCH):
                    records = [data[i * step:(i + 1) * step - 1] for i in range(at, min(at + RECORDS_PER_BATCH, len(data) // step))]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(at, at + len(records)) + shard * per_shard),
                        pa.array([int.from_bytes(x[:4], "little") for x in records], pa.int64()),
                        pa.array([bytes(x[4:]) for x in records], pa.binary())], ["slot", "n_tokens", "tokens"])

    files = spark.read.format("binaryFile").load(path)
    shard = F.col("shard") if "shard" in files.columns else F.lit(0)  # an empty corpus has no shards
    return files.select(shard.cast("long").alias("shard"), "content").filter(F.col("shard") >= first_slot // per_shard) \
        .mapInArrow(cut, "slot long, n_tokens long, tokens binary")
