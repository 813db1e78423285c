"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

Texts up to ``chunk`` characters are counted through the distinct-chunk encoder. A longer text
is encoded in overlapping chunks with offsets, so memory does not grow with the document. Two
neighbouring chunks are spliced at a place where a run of white space starts: no token crosses
it in either encoding, and the tokens after it are the same in both.

Text without white space is spliced at the first of two places that both encodings have as
token boundaries. This is safe as well: merges between the two places only depend on the text
there until one merge crosses a place. The first to do so in the whole text would join the same
two tokens in the chunk that holds both sides, where no merge crosses. The places keep clear of
the later chunk's start by the longest special string, which that chunk then holds whole.

If the overlap holds no such places, it is widened, if need be until the chunks are one. Chunks
then double, so that the work stays near linear.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.text import slices
from ordersight.llm.token_ids import encoder

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
#: Tokens after a splice that both encodings must share.
AGREE = 4

_STABLE = re.compile(r"(?<=\S)[ \t\n\r\v\f]")


def _encode(tokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = tokenizer.encode(text[begin:end], add_special_tokens=False)
    spans = np.array(found.offsets, dtype=np.int64).reshape(-1, 2) + begin
    return np.array(found.ids, dtype=np.int64), spans[:, 0], spans[:, 1]


def _splice(text: str, low: int, high: int, left, right, special: int) -> tuple[int, int, int] | None:
    """A stable boundary in text[low:high]: its place, and the token after it on either side."""
    for found in _STABLE.finditer(text, low, high):
        at, sides = found.start(), []
        for ids, start, end in (left, right):
            i = int(np.searchsorted(start, at))
            if i and end[i - 1] > at or i + AGREE > len(ids):
                break
            sides.append(i)
        if len(sides) == 2 and (left[0][sides[0]:sides[0] + AGREE] == right[0][sides[1]:sides[1] + AGREE]).all():
            return at, *sides
    return _common_boundary(text, low + special, high, left, right)


def _boundaries(text: str, low: int, high: int, side) -> np.ndarray:
    """Places in text[low:high] where a token ends and the next starts, but for those inside numbers.

    Tokenizers may cut numbers into groups, which depend on where the number starts.
    """
    _, start, end = side
    at = start[1:][(end[:-1] <= start[1:]) & (start[1:] >= low) & (start[1:] < high)]
    return np.array([i for i in at.tolist() if not (text[i - 1].isnumeric() and text[i].isnumeric())], dtype=np.int64)


def _common_boundary(text: str, low: int, high: int, left, right) -> tuple[int, int, int] | None:
    """The first of two boundaries between letters that both sides have, as ``_splice`` gives it."""
    common = np.intersect1d(_boundaries(text, low, high, left), _boundaries(text, low, high, right))
    for at, after in zip(common.tolist(), common[1:].tolist()):
        i, j = (int(np.searchsorted(side[1], at)) for side in (left, right))
        m, n = (int(np.searchsorted(side[1], after)) for side in (left, right))
        if m - i == n - j and (left[0][i:m] == right[0][j:n]).all():
            return at, i, j
    return None


def count_long_text(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, encoding at most a few chunks at a time."""
    special = max((len(x.content) for x in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, begin, end = 0, 0, min(chunk, len(text))
    left, first = _encode(tokenizer, text, begin, end), 0
    while end < len(text):
        width = overlap
        while True:
            start = max(begin, end - width)
            stop = min(end + (chunk if start > begin else max(chunk, end - begin)), len(text))
            right = _encode(tokenizer, text, start, stop)
            if start == begin:
                # The new chunk holds the old one whole, so it replaces it; the last splice is where it was.
                if begin:
                    first = int(np.searchsorted(right[1], left[1][first])) if first < len(left[1]) else first
                break
            if spliced := _splice(text, start + 1, end, left, right, special):
                _, i, j = spliced
                if i >= first:
                    total, first = total + i - first, j
                    break
            width *= 2
        left, begin, end = right, start, stop
    return total + len(left[0]) - first


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of every document's whole text, and whether it exceeds ``limit`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no bytes
    and no tokens; repeated rows are counted one by one, and a null ``doc_id`` is kept. Special
    strings inside a text are treated as the tokenizer does by default.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                texts = pc.fill_null(part.column("text"), "")
                long = pc.greater(pc.utf8_length(texts), chunk)
                tokens = known.count(pc.if_else(long, "", texts))
                for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
                    tokens[i] = count_long_text(known.tokenizer, texts[int(i)].as_py(), chunk)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.cast(pc.binary_length(texts), pa.int64()), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
