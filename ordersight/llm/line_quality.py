"""Line-first cleaning: drop bad lines, then reject documents that lose too much of their text.

A line is dropped if one of these holds:

* punctuation: two or more of its words, and more than a tenth, carry a symbol of ``#*$%&|<>``
  or, in a line of five words or more, more than a third an exclamation mark;
* navigation: it is a menu, that is, its words are mostly separated by bars or bullets;
* boilerplate: it repeats an earlier line of the document, is short and asks for scripts or
  cookies, or is one word again and again.

Lines without words stay, as they cost nothing and keep paragraphs apart; a dropped last line
leaves the line break before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.columns import apart_from
from ordersight.llm.text import SPACE, hash_spans, mix, per_document, slices, text_bytes, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected if dropped lines hold more than this share of its words.
MAX_LOST = 0.5

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Phrases of technical notices that browsers show in place of text.
NOTICES = (b"enable javascript", b"javascript is disabled", b"uses cookies", b"accept cookies", b"cookie policy")
#: Longer lines are articles that mention such a phrase.
NOTICE_WORDS = 30

_RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, cleaned string")


def _repeats(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Which keys occur more than once; without ``first_too``, which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] = same
    if first_too:
        found[order[:-1]] |= same
    return found


def _line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the lines of all non-empty documents, line breaks left out."""
    breaks = np.flatnonzero(data == 10)
    filled = np.diff(offsets) > 0
    start = np.sort(np.concatenate([offsets[:-1][filled], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:][filled], breaks]))
    return start, end


def assess(texts: pa.Array) -> pa.StructArray:
    """Counts, verdict and cleaned text of each document."""
    found = words(texts)
    data, counts = found.data, found.counts
    _, offsets = text_bytes(texts)
    inside = ~SPACE[data]
    letters = inside & (data & 0xC0 != 0x80)
    hashes, document = found.hashes(), found.document.astype(np.uint64)

    windows = np.flatnonzero(np.arange(len(hashes)) + 2 < np.repeat(found.bounds[1:], counts))
    trigram = mix(hashes[windows] + document[windows] * np.uint64(0x9E3779B97F4A7C15))
    for k in (1, 2):
        trigram = mix(trigram * np.uint64(3) + hashes[windows + k])
    repeated = np.zeros(len(hashes), dtype=bool)
    again = windows[_repeats(trigram, True)]
    for k in range(3):
        repeated[again + k] = True

    start, end = _line_spans(data, offsets)
    # An empty last line starts where the next document does; without words, its owner doesn't matter.
    owner = np.minimum(np.searchsorted(offsets, start, "right") - 1, len(texts) - 1)
    line = np.searchsorted(start, found.start, "right") - 1
    n_line = np.bincount(line, minlength=len(start))
    keys = mix(hash_spans(data, start, end) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    duplicate = _repeats(keys, False) & (n_line > 0)

    def words_with(marks: np.ndarray) -> np.ndarray:
        """Number of words in each line that hold a marked byte."""
        total = np.concatenate([[0], np.cumsum(marks)])
        return np.bincount(line, total[found.end] > total[found.start], len(start))

    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    bullets = found.end - found.start == 1
    bullets &= np.isin(data[np.minimum(found.start, max(len(data) - 1, 0))], np.frombuffer(b"|>/-*", np.uint8)) if len(data) else False
    symbols = words_with(SYMBOLS[data])
    drop = (symbols >= 2) & (10 * symbols > n_line) | (n_line >= 5) & (3 * words_with(data == 33) > n_line)
    drop |= (n_line >= 5) & (3 * np.bincount(line, bullets, len(start)) >= n_line)
    drop |= duplicate | (n_line >= 5) & (2 * np.bincount(line, same, len(start)) > n_line)
    lowered = data.tobytes().lower()
    for notice in NOTICES:
        at = lowered.find(notice)
        while at >= 0:
            where = np.searchsorted(start, at, "right") - 1
            drop[where] |= n_line[where] <= NOTICE_WORDS
            at = lowered.find(notice, at + 1)
    drop &= n_line > 0

    lost = np.bincount(owner, n_line * drop, len(texts)) if len(start) else np.zeros(len(texts))
    n_repeat = per_document(repeated.astype(np.int64), found.bounds)
    failed = (counts < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * counts)
    stays = np.ones(len(data) + 1, dtype=np.int64)
    for a, b in zip(start[drop].tolist(), end[drop].tolist()):
        stays[a:b + 1] = 0
    # The byte after a dropped line is its break, unless the document ends there.
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    stays[edges[~np.isin(edges, start[drop])]] = 1
    stays = stays[:len(data)].astype(bool)
    kept_bytes = np.concatenate([[0], np.cumsum(stays)])[offsets]
    cleaned = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(kept_bytes.astype(np.int64)), pa.py_buffer(data[stays].tobytes()))
    columns = {
        "n_words": counts, "word_chars": per_document(letters.astype(np.int64), offsets),
        "n_symbols": per_document(SYMBOLS[data].astype(np.int64), offsets),
        "n_dup_lines": np.bincount(owner, duplicate, len(texts)).astype(np.int64) if len(start) else np.zeros(len(texts), np.int64),
        "n_repeat_words": n_repeat, "base_failed": failed, "kept": ~failed & (lost <= MAX_LOST * counts)}
    arrays = [pa.array(x) for x in columns.values()] + [cleaned.cast(pa.string())]
    return pa.StructArray.from_arrays(arrays, [*columns, "cleaned"])


def with_quality(docs: DataFrame) -> DataFrame:
    """Documents with the struct ``_quality``: counts, ``base_failed``, ``kept`` and ``cleaned`` text."""

    @F.arrow_udf(_RESULT)
    def quality(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [assess(x.column("text")) for x in slices(batch)] or [assess(texts)]
        return pa.concat_arrays(parts)

    # Nondeterministic functions aren't copied into filters, where a second worker would repeat them.
    return docs.withColumn("_quality", quality.asNondeterministic()(F.col("text").cast("string")))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document's whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no words
    and fails. Repeated rows are assessed one by one, and a null ``doc_id`` is kept.
    """
    return with_quality(docs.select("doc_id", "text")).select("doc_id", "_quality.*").drop("cleaned")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents worth keeping, with bad lines gone from ``text`` and ``n_chars`` to match.

    Null and empty texts go. Repeated rows are judged alike; other columns are kept, whatever their names.
    """
    def clean(rows: DataFrame) -> DataFrame:
        kept = with_quality(rows).filter("_quality.kept").withColumn("text", F.col("_quality.cleaned"))
        if "n_chars" in rows.columns:
            kept = kept.withColumn("n_chars", F.length("text").cast(rows.schema["n_chars"].dataType))
        return kept.select(*rows.columns)

    return apart_from(docs, ["text", "n_chars"], clean)
