"""Vectorised word splitting and hashing over Arrow text columns.

Everything here works on the UTF-8 bytes of a whole slice of documents at once, so a task
spends its time in NumPy rather than in a Python loop over words. Slices are cut between
documents at ``SLICE_BYTES``, which keeps a task's memory flat whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASH_BLOCK = 1 << 18

#: Bytes that separate words: 0x09-0x0D and the space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**size modulo 2**64, kept per process and grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) <= size:
        steps = np.full(max(size, HASH_BLOCK) + 1, base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere.

    Spans must be sorted by start and end. Each hash is a difference of polynomial prefix
    sums, scaled back by the start's inverse power; blocks of spans bound the memory.
    """
    out = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        base = start[first]
        last = max(first + 1, int(np.searchsorted(end, base + HASH_BLOCK, "right")))
        piece = data[base:end[last - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(piece))[:len(piece)],
                  out=sums[1:])
        low, high = start[first:last] - base, end[first:last] - base
        out[first:last] = (sums[high] - sums[low]) * _power_table(_INVERSE, len(piece))[low]
        first = last
    return mix(out + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and where each document starts in them; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between documents into slices of about ``size`` bytes of text.

    Arrow keeps the memory of earlier batches for reuse; a long-lived worker gives it back here.
    """
    pa.default_memory_pool().release_unused()
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, first = np.cumsum(lengths, dtype=np.int64), 0
    while first < batch.num_rows:
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + size, "right")))
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """The words of some documents: byte spans, and each document's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    """Word ``bounds[i]`` is the first of document i; the last entry is the number of words."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Split documents at runs of ASCII white space, lower-casing A-Z on request."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each document's range; empty ranges give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    out = np.zeros(len(bounds) - 1, dtype=kind)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], dtype=kind)
    return out
