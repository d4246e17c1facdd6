"""Score toxicity with a sparse logistic regression, learned by FTRL-proximal.

Features are hashed words, word pairs and skip-grams (pairs with one or two words in
between). FTRL-proximal gives every weight its own learning rate and keeps weights at
exactly zero until the evidence exceeds the L1 penalty, so few of the hashed features
have a weight and the model is small enough to ship to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propledger.llm.arrow_text import (ALNUM, LOWER, add_text_columns, distinct, mix, utf8,
                                       word_hashes, word_spans)

#: Features are hashed to this many bits.
BITS = 22

#: Labelled documents the model is learned from, and how many one task learns from.
LEARN_FROM, PER_TASK = 24_000, 12_000

#: Passes over the labelled documents.
EPOCHS = 2

#: Step size, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 4.0, 1.0, 4.0, 0.1

#: Words between the two of a pair.
SKIPS = (0, 1, 2)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the text each belongs to, in order of text."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    start, end, first = word_spans(data, offsets, ALNUM)
    words = word_hashes(data, start, end)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    found, owner = [words], [text]
    for skip in SKIPS:
        apart = skip + 1
        within = np.flatnonzero(text[apart:] == text[:-apart]) if len(text) > apart else text[:0]
        pair = words[within] * np.uint64(2 * skip + 3) + words[within + apart]
        found.append(mix(pair + np.uint64(skip)))
        owner.append(text[within])
    return np.concatenate(found) >> np.uint64(64 - BITS), np.concatenate(owner)


def train(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS
          ) -> tuple[np.ndarray, np.ndarray]:
    """The features with a weight, and their weights. Feature 0 is always present."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(x):
        pull = np.sign(z[x]) * L1 - z[x]
        return np.where(np.abs(z[x]) <= L1, 0.0, pull / ((BETA + np.sqrt(n[x])) / ALPHA + L2))

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            x = examples[i]
            w = weights(x)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            root = np.sqrt(n[x])
            z[x] += g - (np.sqrt(n[x] + g * g) - root) / ALPHA * w
            n[x] += g * g
    used = np.flatnonzero(np.abs(z) > L1)
    return used, weights(used)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   learn_from: int = LEARN_FROM) -> dict[int, float]:
    """Weights by feature, from about ``learn_from`` labelled documents.

    Those are chosen by a hash of their id, and dealt to tasks that learn side by side;
    the mean of their weights is the model. Rows with a NULL id or label are left out.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
    count = labels.count()
    place = F.pmod(F.xxhash64("__id"), F.lit(1 << 30))
    chosen = labels.where(place < (1 << 30) * min(1.0, learn_from / max(count, 1)))
    tasks = -(-min(count, learn_from) // PER_TASK) or 1
    # ``chosen`` has about ``learn_from`` rows at most, whatever the number of labels.
    examples = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select(
        F.pmod(F.xxhash64("__id", F.lit(1)), F.lit(tasks)).cast("int").alias("__task"),
        "__id", "__label", F.col(text_col).alias("__text"))

    def setup():
        def distinct_features(texts: pa.Array) -> list:
            x, owner = features(texts)
            order = np.argsort(owner, kind="stable")
            x, ends = x[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(texts) + 1))
            each = [distinct(np.append(x[a:b], 0)) for a, b in zip(ends[:-1], ends[1:])]
            return [pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, each)]).astype(np.int32),
                np.concatenate(each).astype(np.int32) if each else np.zeros(0, np.int32))]
        return distinct_features

    examples = add_text_columns(examples, "__features array<int>", setup, "__text",
                                ["__task", "__id", "__label"])

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by("__id").combine_chunks()  # the same order in every run
        xs = table["__features"].combine_chunks()
        values, ends = xs.values.to_numpy(), xs.offsets.to_numpy()
        used, weights = train([values[a:b] for a, b in zip(ends[:-1], ends[1:])],
                              table["__label"].to_numpy())
        return pa.table({"feature": used, "weight": weights})

    rows = (examples.groupBy("__task").applyInArrow(learn, "feature long, weight double")
                    .groupBy("feature").agg((F.sum("weight") / tasks).alias("weight")).collect())
    return {r["feature"]: r["weight"] for r in rows}  # at most 2 ** BITS, in practice few


def score_toxicity(docs: DataFrame, model: dict[int, float], text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to ``docs`` (or ``keep``).

    Every distinct feature of the whole text counts once. NULL and empty texts have none
    and get the score of the model's constant term. A column ``score`` is replaced.
    """
    used = np.array(sorted(model), np.int64)
    values = np.array([model[f] for f in used.tolist()], np.float32)

    def setup():
        weights = np.zeros(1 << BITS, np.float32)
        weights[used] = values
        constant = float(weights[0])

        def score(texts: pa.Array) -> list:
            x, owner = features(texts)
            x = x.astype(np.int64)
            telling = np.flatnonzero((weights[x] != 0) & (x != 0))
            once = distinct(owner[telling] << BITS | x[telling])
            total = constant + np.bincount(once >> BITS, weights[once & ((1 << BITS) - 1)],
                                           len(texts))
            return [1 / (1 + np.exp(-np.clip(total, -30, 30)))]
        return score

    return add_text_columns(docs, "score double", setup, text_col, keep)
