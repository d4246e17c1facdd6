"""Judge document quality from the text and from the site it comes from.

A logistic model on simple measures of the text gives each document its own evidence.
The evidence is averaged per host and per path of a host, and shrunk: a host towards the
mean of all documents, a path towards its host. How strongly is estimated from the data
(empirical Bayes): the less hosts differ, and the fewer documents one has, the less its
own mean counts. The document's evidence and its path's posterior give the final
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propledger.llm.arrow_text import (NOT_SPACE, add_text_columns, distinct, utf8, word_hashes,
                                       word_spans)
from propledger.operators.joins import left_join_dimension, materialize

#: Labelled documents the text model is learned from.
LEARN_FROM = 20_000

#: Documents below this probability are rejected.
LEAST_QUALITY = 0.5

_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_LETTER = np.zeros(256, np.int64)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1
_STOP = np.zeros(256, np.int64)
_STOP[[*b".,;:?'\"()-"]] = 1
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[i for i in range(33, 127) if not chr(i).isalnum() and not _STOP[i]]] = 1

MEASURES = ("upper case", "digits", "punctuation", "symbols", "word length", "words per line",
            "distinct words", "distinct lines", "length")


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text with :data:`MEASURES`, each of the order of 1."""
    data, offsets = utf8(texts)

    def total(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets]).astype(float)

    size = np.maximum(np.diff(offsets), 1)
    start, end, first = word_spans(data, offsets, NOT_SPACE)
    words = np.maximum(np.diff(first), 1)
    line = np.ones(256, bool)
    line[10] = False
    line_start, line_end, first_line = word_spans(data, offsets, line)
    lines = np.maximum(np.diff(first_line), 1)

    def different(start, end, first):
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
        key = word_hashes(data, start, end) >> np.uint64(24) | owner << np.uint64(40)
        return np.bincount((distinct(key) >> np.uint64(40)).astype(np.int64),
                           minlength=len(first) - 1)

    return np.column_stack([
        total(_UPPER) / np.maximum(total(_LETTER), 1), total(_DIGIT) / size * 5,
        total(_STOP) / words, total(_SYMBOL) / words, size / words / 10,
        np.log1p(words / lines) / 4, different(start, end, first) / words,
        different(line_start, line_end, first_line) / lines, np.log1p(words) / 8])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the constant first) of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        w += step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _expand(x: np.ndarray) -> np.ndarray:
    """The measures and their squares: junk can lie on either side of what is usual."""
    return np.column_stack([x, x * x])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  learn_from: int = LEARN_FROM) -> np.ndarray | None:
    """Weights of the text model, from about ``learn_from`` labelled documents.

    None if the labels don't hold both classes. Rows with a NULL id or label are left out.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("__label"))
    share = min(1.0, learn_from / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("__id"), F.lit(1 << 30)) < share * (1 << 30))
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))

    def setup():
        return lambda texts: [pa.array(list(measures(texts)), pa.list_(pa.float64()))]

    # About ``learn_from`` rows of a few numbers each.
    rows = (add_text_columns(found, "measures array<double>", setup, text_col, ["__id", "__label"])
            .orderBy("__id").toPandas())
    if rows["__label"].nunique() < 2:
        return None
    return fit_logistic(_expand(np.stack(rows["measures"])), rows["__label"].to_numpy())


def text_evidence(docs: DataFrame, model: np.ndarray | None, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``text_quality``, the text model's probability; 0.5 for all without a model."""
    def setup():
        def judge(texts: pa.Array) -> list:
            if model is None:
                return [np.full(len(texts), 0.5)]
            x = model[0] + _expand(measures(texts)) @ model[1:]
            return [1 / (1 + np.exp(-np.clip(x, -15, 15)))]
        return judge

    return add_text_columns(docs, "text_quality double", setup, text_col, keep)


@dataclass
class SitePosteriors:
    """Sums per host and path, the mean of all, and the prior weight on either level."""

    sites: DataFrame
    mean: float
    host_prior: float
    path_prior: float


def _prior_weight(groups: DataFrame, n: str, good: str, centre: Column) -> float:
    """Documents that the prior counts for, by the method of moments.

    What the groups' means vary beyond chance is real variation; the prior counts for as
    many documents as make chance alone vary that much.
    """
    mean = F.col(good) / F.col(n)
    row = groups.agg(
        F.sum(F.col(n) * (mean - centre) ** 2).alias("spread"), F.count(F.lit(1)).alias("k"),
        F.sum(n).alias("n"), F.sum(F.col(n) * centre * (1 - centre)).alias("chance"),
        F.sum(F.col(n) * F.col(n)).alias("squares")).first()
    if not row["n"] or row["k"] < 2:
        return 1e6
    chance = row["chance"] / row["n"]
    real = (row["spread"] - row["k"] * chance) / max(row["n"] - row["squares"] / row["n"], 1e-9)
    return float(min(max(chance / real - 1, 1.0), 1e6)) if real > 0 else 1e6


def site_posteriors(evidence: DataFrame, host: Column, path: Column) -> SitePosteriors:
    """Aggregate ``text_quality`` by host and path; each task sends one row per path."""
    paths = materialize(evidence.groupBy(host.alias("__host"), path.alias("__path")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("text_quality").alias("__good")), "site-paths")
    hosts = paths.groupBy("__host").agg(F.sum("__n").alias("__host_n"),
                                        F.sum("__good").alias("__host_good"))
    n, good = hosts.agg(F.sum("__host_n"), F.sum("__host_good")).first()
    mean = min(max((good or 0.0) / (n or 1), 1e-3), 1 - 1e-3)
    host_prior = _prior_weight(hosts, "__host_n", "__host_good", F.lit(mean))
    sites = materialize(
        paths.join(hosts.withColumnRenamed("__host", "__h"), F.col("__host").eqNullSafe(F.col("__h")))
             .withColumn("__site", F.xxhash64("__host", "__path")).drop("__h"), "sites")
    host_mean = (F.col("__host_good") + host_prior * mean) / (F.col("__host_n") + host_prior)
    path_prior = _prior_weight(sites, "__n", "__good", host_mean)
    return SitePosteriors(sites.drop("__host", "__path"), mean, host_prior, path_prior)


def _logit(p: Column) -> Column:
    return F.ln(p / (1 - p))


def combine(evidence: DataFrame, posteriors: SitePosteriors, host: Column, path: Column) -> DataFrame:
    """Add ``site_quality`` (the path's posterior without the document itself) and ``quality``."""
    p, m = F.col("text_quality"), posteriors
    at_host = ((F.col("__host_good") - p + m.host_prior * m.mean)
               / (F.col("__host_n") - 1 + m.host_prior))
    at_path = (F.col("__good") - p + m.path_prior * at_host) / (F.col("__n") - 1 + m.path_prior)
    bounded = F.least(F.greatest(at_path, F.lit(1e-3)), F.lit(1 - 1e-3))
    columns = [c for c in evidence.columns if c.lower() not in ("site_quality", "quality")]
    return (left_join_dimension(
                evidence.select(*columns, F.xxhash64(host, path).alias("__key")), m.sites,
                "__key", "__site")
            .withColumn("site_quality", bounded)
            .withColumn("quality", 1 / (1 + F.exp(-(
                _logit(p) + _logit(F.col("site_quality")) - _logit(F.lit(m.mean))))))
            .select(*columns, "site_quality", "quality"))


def judge_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                  id_col: str = "doc_id", text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its ``keep`` columns) with ``text_quality``, ``site_quality``, ``quality``.

    ``host`` and ``path`` are expressions over the kept columns; NULL is a site of its own.
    NULL text counts as empty and is judged by the same model. Columns with the names of
    the results are replaced, repeated rows get equal results, an empty table stays empty.
    """
    model = learn_quality(docs, labels, id_col, text_col)
    evidence = materialize(text_evidence(docs, model, text_col, keep), "text-quality")
    return combine(evidence, site_posteriors(evidence, host, path), host, path)
