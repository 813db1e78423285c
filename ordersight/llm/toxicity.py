"""Toxicity by a linear classifier over character n-grams, scaled by naive Bayes ratios.

Features are the distinct n-grams of three to six lower-cased characters of a text, hashed into
a fixed table. Over the labelled texts, Spark counts how many toxic and how many other texts
hold each feature; the log ratio of the two smoothed rates scales it. The features that tell
the classes apart best go into a logistic regression. Both steps learn from a bounded number of
labels, which is small enough to send to every task, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ordersight.llm.sums import sum_over_tasks
from ordersight.llm.text import mix, slices

SIZES = (3, 4, 5, 6)
TABLE = 1 << 19
SELECTED = 4096
#: Features are counted over about this many labelled texts at most, chosen by their hash. Toxic
#: and other texts are chosen apart: up to half of the number is for the rarer kind.
COUNTED_TEXTS = 100_000
#: The regression is fitted to about this many of them.
FIT_TEXTS = 20_000
SLICE = 1 << 19


def grams(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as pairs of text and feature; only the wanted, if given."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    letters = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(letters))
    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    value, pairs = np.zeros(len(letters), dtype=np.uint64), []
    for k in range(max(SIZES)):
        size = len(letters) - k
        if size <= 0:
            break
        value = value[:size] * np.uint64(0x9E3779B97F4A7C15) + letters[k:] + np.uint64(1)
        if k + 1 in SIZES:
            place = (mix(value) % np.uint64(TABLE)).astype(np.int64)
            use = left[:size] > k
            if wanted is not None:
                use &= wanted[place]
            pairs.append(document[:size][use] * TABLE + place[use])
    found = np.sort(np.concatenate(pairs or [np.zeros(0, np.int64)]))
    found = found[np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]]
    return found // TABLE, found % TABLE


class ToxicityModel:
    """Weights of the selected features and an intercept."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept, self.wanted = weights, intercept, weights != 0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        document, feature = grams(texts, self.wanted)
        total = self.intercept + np.bincount(document, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(texts: list[np.ndarray], toxic: np.ndarray, part: np.ndarray, scale: np.ndarray, penalty: float = 1e-4,
         steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on features ``scale``, by gradient descent with momentum; ``part`` weighs the texts."""
    document = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    feature = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
    value = scale[feature]
    share = np.clip(toxic @ part, 1e-3, 1 - 1e-3)
    weights, intercept = np.zeros(len(scale)), float(np.log(share / (1 - share)))
    pace, slow = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, steps + 1):
        total = intercept + np.bincount(document, weights[feature] * value, len(texts))
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) * part
        slope = np.append(np.bincount(feature, error[document] * value, len(scale)) + penalty * weights, error.sum())
        pace, slow = 0.9 * pace + 0.1 * slope, 0.99 * slow + 0.01 * slope**2
        change = 0.05 * (pace / (1 - 0.9**step)) / (np.sqrt(slow / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - change[:-1], intercept - change[-1]
    return weights * scale, intercept


def _shares(clean: float, toxic: float, bound: int) -> tuple[float, float]:
    """Parts of the clean and the toxic texts to learn from, so that a rare kind is kept whole."""
    few, many = sorted((clean, toxic))
    kept = min(few, bound / 2)
    shares = {few: kept / max(few, 1), many: min(1.0, (bound - kept) / max(many, 1))}
    return shares[clean], shares[toxic]


def _chosen(rows: DataFrame, shares: tuple[float, float], *seed: Column) -> DataFrame:
    part = F.when(F.col("toxic") == 1, round(1_000_000 * shares[1])).otherwise(round(1_000_000 * shares[0]))
    return rows.filter(F.pmod(F.xxhash64("doc_id", *seed), F.lit(1_000_000)) < part)


def train(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Null labels are ignored. If a document has several labels, one toxic label is enough.
    Without labels of both kinds, every text gets the share of toxic ones (a half without any).
    """
    marks = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    sizes = marks.agg(F.count_if(F.col("toxic") != 1), F.count_if(F.col("toxic") == 1)).first()
    counted = _shares(*sizes, COUNTED_TEXTS)
    chosen_marks = _chosen(marks, counted)
    known = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen_marks), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((2, TABLE + 1))
        for batch in batches:
            for part in slices(batch, size=SLICE):
                toxic = part.column("toxic").to_numpy()
                document, feature = grams(part.column("text"))
                for side in (0, 1):
                    sums[side, :TABLE] += np.bincount(feature[toxic[document] == side], minlength=TABLE)
                    sums[side, TABLE] += (toxic == side).sum()
        return sums.ravel()

    clean, toxic = sum_over_tasks(known.select("text", "toxic"), count, 2 * (TABLE + 1)).reshape(2, TABLE + 1).astype(float)
    n_clean, n_toxic = clean[-1], toxic[-1]
    if not n_clean or not n_toxic:
        share = (n_toxic + 0.5) / (n_clean + n_toxic + 1)
        return ToxicityModel(np.zeros(TABLE), float(np.log(share / (1 - share))))
    rates = (toxic[:-1] + 1) / (n_toxic + 2), (clean[:-1] + 1) / (n_clean + 2)
    ratio = np.log(rates[0] / rates[1])
    both = (toxic[:-1] + clean[:-1] + 1) / (n_toxic + n_clean + 2)
    apart = np.abs(rates[0] - rates[1]) / np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_clean))
    chosen = np.sort(np.argsort(-apart, kind="stable")[:SELECTED])
    wanted = np.zeros(TABLE, dtype=bool)
    wanted[chosen] = True

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SLICE):
                document, feature = grams(part.column("text"), wanted)
                ends = np.searchsorted(document, np.arange(part.num_rows + 1)).astype(np.int32)
                own = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.searchsorted(chosen, feature).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([own, part.column("toxic")], ["features", "toxic"])

    fit = _shares(n_clean, n_toxic, fit_texts)
    sample = _chosen(known, fit, F.lit(1)).select("text", "toxic")
    fitted = sample.mapInArrow(select, "features array<int>, toxic int").toPandas()
    weights = np.zeros(TABLE)
    if not len(fitted):
        return ToxicityModel(weights, float(np.log(n_toxic / n_clean * counted[0] / counted[1])))
    marked = fitted["toxic"].to_numpy(float)
    # Each text stands for all those of its kind that were left out.
    stands_for = np.where(marked == 1, 1 / (fit[1] * counted[1]), 1 / (fit[0] * counted[0]))
    weights[chosen], intercept = _fit(list(fitted["features"]), marked, stands_for / stands_for.sum(), ratio[chosen])
    return ToxicityModel(weights, intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score every whole text with a model learnt from the documents that aren't ``held_out``.

    Reads ``doc_id`` and ``text``; other columns are ignored, and ``doc_id`` only finds labels.
    Null and empty texts have no features and get the model's base rate. Repeated rows are
    scored one by one; a document for which ``held_out`` is null is learnt from.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = docs.sparkSession.sparkContext.broadcast(train(docs.filter(~F.col("held_out")), labels))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.value.score(x.column("text")) for x in slices(batch, size=SLICE)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    scored = docs.select("doc_id", "held_out", score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
