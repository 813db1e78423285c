"""Element-wise sums over all tasks of one fixed-size array per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK = 1 << 16
SALTS = 16
_ROW = "block int, salt int, data binary"


def _rows(sums: dict[int, np.ndarray], salt: int) -> Iterator[pa.RecordBatch]:
    for block, data in sums.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "salt": pa.array([salt], pa.int32()),
                                          "data": pa.array([data.tobytes()], pa.binary())})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
            values = np.frombuffer(data.as_buffer(), np.float32)
            sums[block] = sums[block] + values if block in sums else values
    yield from _rows(sums, 0)


def sum_over_tasks(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum of the float arrays that ``make`` returns for each task's batches.

    Arrays travel in blocks and are added in two steps, so no task and not the driver ever
    holds more than one array's worth of sums, however many tasks there are.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = make(batches).astype(np.float32)
        yield from _rows({at // BLOCK: values[at:at + BLOCK] for at in range(0, size, BLOCK)
                          if values[at:at + BLOCK].any()}, TaskContext.get().partitionId() % SALTS)

    partial = rows.mapInArrow(blocks, _ROW).repartition("block", "salt").mapInArrow(_add, _ROW)
    total = np.zeros(size, dtype=np.float32)
    for row in partial.repartition("block").mapInArrow(_add, _ROW).collect():
        part = np.frombuffer(row["data"], np.float32)
        total[row["block"] * BLOCK:row["block"] * BLOCK + len(part)] += part
    return total
