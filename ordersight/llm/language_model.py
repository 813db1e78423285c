"""Hashed maximum-entropy language model with a class-factored softmax.

The probability of a token is that of its class given the words before it, times its share of
the class. Classes are the document end, the most frequent words (one each), and all other
words by their last letters, so the class of any word follows from the word itself. The class
softmax sums the weights of hashed features: the word before, the word before that (a skip),
and the pair of the two words' classes. Within a class, the maximum-entropy solution for the
words' own indicator features is their smoothed relative frequency.

Word counts cover the whole training corpus. Frequent words' counts, at most ``HEAD``, go to
every task; the rest stay in Spark and meet the documents' rare words in a join. Weights are
trained in rounds: each task improves the current weights on its documents, and the changes
are averaged per feature, weighted by how often a task has seen it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.saved import saved
from ordersight.llm.sums import sum_over_tasks
from ordersight.llm.text import hash_spans, mix, per_document, slices, text_bytes, words

HEAD = 1 << 18
SMOOTHING = 0.1
ROUNDS = 2

ENDINGS = 32
FREQUENT = 32
CLASSES = FREQUENT + ENDINGS
FEATURES = 1 << 14
BATCH = 4096
STEP = 0.25

#: The token that ends every document.
END = np.uint64(0x5BD1E995_00000000)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, its end included, as 64-bit keys; and where each text starts.

    A key's lowest five bits are the class of the word's last three bytes.
    """
    found = words(texts, lower=True)
    last = [np.where(found.end - k >= found.start, found.data[found.end - k], 0).astype(np.uint64) for k in (1, 2, 3)] \
        if len(found.start) else [np.zeros(0, np.uint64)] * 3
    ending = mix(last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16)) % np.uint64(ENDINGS)
    bounds = found.bounds + np.arange(len(found.bounds))
    keys = np.full(bounds[-1], END, dtype=np.uint64)
    inner = np.ones(len(keys), dtype=bool)
    inner[bounds[1:] - 1] = False
    keys[inner] = found.hashes() // np.uint64(ENDINGS) * np.uint64(ENDINGS) + ending
    return keys, bounds


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token (``word``) occurs in ``text``, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(np.concatenate([tokens(x.column("text"))[0] for x in slices(batch)] or [np.zeros(0, np.uint64)]))
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), pa.array(np.diff(np.append(first, len(keys))))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordShares:
    """Counts of the frequent words, the classes, and each class's share of the corpus."""

    def __init__(self, counted: DataFrame):
        level = F.floor(16 * F.log2("n"))
        ending = F.pmod("word", F.lit(ENDINGS))
        summary = counted.groupBy(level.alias("level"), ending.alias("ending")) \
            .agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
        self.total, self.distinct = int(summary["n"].sum()), int(summary["words"].sum())
        above = summary.groupby("level")["words"].sum().sort_index(ascending=False).cumsum()
        levels = above.index[above <= HEAD]
        frequent = counted.filter(level >= (int(levels.min()) if len(levels) else 1 << 20)).toPandas()
        keys = frequent["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], frequent["n"].to_numpy(np.int64)[order]
        self.starts = np.searchsorted(self.keys, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.classes = (FREQUENT + self.keys % np.uint64(ENDINGS)).astype(np.int64)
        mass = np.bincount(summary["ending"].astype(int), summary["n"] + SMOOTHING * summary["words"], ENDINGS)
        self.mass = np.concatenate([np.zeros(FREQUENT), mass + SMOOTHING])
        single = [i for i in np.lexsort((self.keys, -self.counts)) if self.keys[i] != END][:FREQUENT - 1]
        for name, i in enumerate([*np.flatnonzero(self.keys == END), *single] if len(self.keys) else []):
            self.mass[self.classes[i]] -= self.counts[i] + SMOOTHING
            self.mass[name] = self.counts[i] + SMOOTHING
            self.classes[i] = name
        self.mass = np.maximum(self.mass, SMOOTHING)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and its count; -1 if it isn't among the frequent words."""
        classes = (FREQUENT + keys % np.uint64(ENDINGS)).astype(np.int64)
        counts = np.full(len(keys), -1, dtype=np.int64)
        if len(self.keys):
            # Keys are spread evenly, so their first bits lead to within a few entries of the place.
            at = self.starts.take((keys >> np.uint64(46)).view(np.int64))
            behind = np.flatnonzero(self.keys.take(at, mode="clip") < keys)
            while len(behind):
                at[behind] += 1
                behind = behind[at[behind] < len(self.keys)]
                behind = behind[self.keys.take(at[behind]) < keys[behind]]
            at = np.minimum(at, len(self.keys) - 1)
            known = self.keys[at] == keys
            counts[known], classes[known] = self.counts[at[known]], self.classes[at[known]]
        return classes, counts


def features(keys: np.ndarray, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token: the word before, a skip, and the class pair."""
    place = np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))
    one, two = np.roll(keys, 1), np.roll(keys, 2)
    pair = np.roll(classes, 1) * CLASSES + np.roll(classes, 2)
    one[place < 1], two[place < 2], pair[place < 2] = END, END, CLASSES * CLASSES
    hashed = (mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(pair.astype(np.uint64) + np.uint64(3)))
    return np.stack([x % np.uint64(FEATURES) for x in hashed]).astype(np.int64)


def _exponentials(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's summed weights, less their maximum, and the exponentials of these."""
    total = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        total += weights.take(row, axis=0)
    total -= total.max(axis=1, keepdims=True)
    return total, np.exp(total)


def log10_class(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """log10 probability of each token's own class."""
    out = np.empty(len(classes))
    for at in range(0, len(classes), BATCH):
        own = classes[at:at + BATCH]
        total, powers = _exponentials(weights, rows[:, at:at + BATCH])
        out[at:at + BATCH] = total[np.arange(len(own)), own] - np.log(powers.sum(axis=1))
    return out / np.log(10)


def _group_sums(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of rows; large runs are summed on their own, small ones all at once."""
    sums = values.take(first, axis=0)
    for i in np.flatnonzero(sizes > 8).tolist():
        sums[i] = values[first[i]:first[i] + sizes[i]].sum(axis=0)
    for k in range(1, 8):
        more = np.flatnonzero((sizes > k) & (sizes <= 8))
        sums[more] += values.take(first[more] + k, axis=0)
    return sums


def improve(weights: np.ndarray, seen: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One pass of gradient steps over some tokens; each feature's step shrinks as it learns."""
    for at in range(0, len(classes), BATCH):
        own, target = rows[:, at:at + BATCH], classes[at:at + BATCH]
        _, slope = _exponentials(weights, own)
        slope *= -1 / slope.sum(axis=1, keepdims=True)
        slope[np.arange(len(target)), target] += 1
        for row in own:
            order = np.argsort(row.astype(np.uint16), kind="stable")
            ranked = row[order]
            first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
            name, sizes = ranked[first], np.diff(np.append(first, len(ranked)))
            change = _group_sums(slope.take(order, axis=0), first, sizes)
            squares[name] += np.einsum("ij,ij->i", change, change) / CLASSES
            change *= (STEP / np.sqrt(squares[name] + 1e-6))[:, None]
            weights[name] += change
            seen[name] += sizes


def train(docs: DataFrame, shares: WordShares, rounds: int = ROUNDS) -> np.ndarray:
    """Class weights of the hashed features, learnt from every document once."""
    weights = np.zeros((FEATURES, CLASSES), dtype=np.float32)
    context = docs.sparkSession.sparkContext
    known = context.broadcast(shares)
    for turn in range(rounds):
        start = context.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            own = start.value.copy()
            seen, squares = (np.zeros(FEATURES, dtype=np.float32) for _ in range(2))
            for batch in batches:
                for part in slices(batch):
                    keys, bounds = tokens(part.column("text"))
                    classes, _ = known.value.find(keys)
                    improve(own, seen, squares, features(keys, classes, bounds), classes)
            return np.concatenate([((own - start.value) * seen[:, None]).ravel(), seen])

        share = docs.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        sums = sum_over_tasks(share, learn, FEATURES * (CLASSES + 1))
        change, seen = sums[:-FEATURES].reshape(FEATURES, CLASSES), sums[-FEATURES:]
        weights = weights + change / np.maximum(seen, 1)[:, None]
    return weights


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text with a model learnt from the documents that aren't ``held_out``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns each document's number of
    tokens and of tokens seen in training, the size of the training corpus, and two log10
    probabilities: of the word frequencies alone (``base_score``) and of the model (``score``).
    A null or empty text is its end token alone. Repeated rows are scored one by one; a document
    for which ``held_out`` is null is learnt from. With no training rows every token is unseen.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learnt = docs.filter(~F.col("held_out"))
    counted = saved(count_words(learnt), "word_counts")
    shares = WordShares(counted)
    context = docs.sparkSession.sparkContext
    weights, known = context.broadcast(train(learnt, shares)), context.broadcast(shares)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keys, bounds = tokens(part.column("text"))
                classes, counts = known.value.find(keys)
                rows = features(keys, classes, bounds)
                chosen = log10_class(weights.value, rows, classes) - np.log10(known.value.mass)[classes]
                common = counts >= 0
                shared = np.where(common, np.log10(np.maximum(counts, 0) + SMOOTHING), 0)
                data, offsets = text_bytes(part.column("text"))
                texts = hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)
                where = np.repeat(np.arange(part.num_rows), np.diff(bounds))[~common]
                rare = keys[~common].view(np.int64)
                n, m = part.num_rows, len(rare)
                ids = part.column("doc_id")
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([ids, ids.take(pa.array(where))]),
                    pa.concat_arrays([part.column("held_out"), part.column("held_out").take(pa.array(where))]),
                    pa.array(np.concatenate([texts, texts[where]])),
                    pa.array(np.concatenate([texts, rare])),
                    pa.array(np.concatenate([np.zeros(n, np.int32), np.ones(m, np.int32)])),
                    *(pa.array(np.concatenate([x, np.zeros(m, x.dtype)])) for x in (
                        np.diff(bounds), per_document(common.astype(np.int64), bounds),
                        per_document(shared, bounds), per_document(chosen, bounds)))], names)

    names = ["doc_id", "held_out", "text_key", "word", "rare", "n_tokens", "n_known", "shared", "chosen"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(score, f"doc_id {kind}, held_out boolean, text_key long, word long, rare int, "
                                  "n_tokens long, n_known long, shared double, chosen double")
    # A document's own row has rare = 0, so a count joined to it by chance adds nothing.
    found = rows.join(counted, "word", "left")
    copies = F.sum(1 - F.col("rare"))
    whole = shares.total + SMOOTHING * (shares.distinct + 1)
    summed = found.groupBy("doc_id", "held_out", "text_key").agg(
        copies.alias("copies"), (F.sum("n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("rare")).otherwise(0)) / copies).cast("long").alias("n_known"),
        (F.sum(F.col("shared") + F.col("rare") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)) / copies).alias("shared"),
        (F.sum("chosen") / copies).alias("chosen"))
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(shares.total).cast("long").alias("train_tokens"),
        (F.col("shared") - F.col("n_tokens") * F.log10(F.lit(float(whole)))).alias("base_score"),
        (F.col("shared") + F.col("chosen")).alias("score"))
