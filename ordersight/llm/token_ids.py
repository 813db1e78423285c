"""Token ids of whole texts, encoding each distinct chunk of text once.

The byte-level tokenizer never joins text across the start of a run of white space. Cut at
those places, a corpus is a few distinct chunks (a word with the space before it) repeated
many times, so a worker encodes each distinct chunk once and copies ids for the rest. The
result equals ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from ordersight.llm.text import SPACE, hash_spans, text_bytes

#: A worker starts its table of chunks anew beyond this many, which bounds its memory.
MAX_CHUNKS = 1_500_000


def load_tokenizer(path: str):
    """Load a tokenizer file; it runs on one thread, as Spark already uses every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which positions follow a Unicode space (such as U+00A0), whose run must stay whole."""
    one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    found = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    found |= (three == 0xE1) & (two == 0x9A) & (one == 0x80)
    found |= (three == 0xE2) & (two == 0x80) & ((one <= 0x8A) & (one >= 0x80) | np.isin(one, (0xA8, 0xA9, 0xAF)))
    found |= (three == 0xE2) & (two == 0x81) & (one == 0x9F)
    return found | (three == 0xE3) & (two == 0x80) & (one == 0x80)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a chunk starts: each non-empty document, and each run of white space."""
    space = SPACE[data]
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    at = np.flatnonzero(opens)
    opens[at[_after_wide_space(data, at)]] = False
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(opens)


class ChunkEncoder:
    """Encodes columns of text; keeps the ids of the chunks it has seen."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(1 << 20, dtype=np.int32)
        self.used = 0

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(sizes.sum())
        if self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(total, len(self.pool)), dtype=np.int32)])
        self.pool[self.used:self.used + total] = np.fromiter((i for x in ids for i in x), np.int32, total)
        places = self.used + np.cumsum(sizes) - sizes
        self.used += total
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, places)
        self.sizes = np.insert(self.sizes, at, sizes)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each chunk its entry in the table, and the range of chunks of each document."""
        data, offsets = text_bytes(texts)
        start = chunk_starts(data, offsets)
        end = np.append(start[1:], len(data))
        distinct, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > MAX_CHUNKS:
            self._reset()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(start[first[new]].tolist(), end[first[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.keys, distinct)
        return at[which], np.searchsorted(start, offsets), start

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        entry, bounds, _ = self._look_up(texts)
        total = np.concatenate([[0], np.cumsum(self.sizes[entry])])
        return np.diff(total[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after another, and where each text starts in them."""
        entry, bounds, _ = self._look_up(texts)
        sizes = self.sizes[entry]
        total = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(self.places[entry] - total[:-1], sizes) + np.arange(total[-1])
        return self.pool[where], total[bounds]


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
