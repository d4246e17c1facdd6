"""Identify languages by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters) in order. The
distance of a document from a language is how far its n-grams are out of place: the sum
of the differences between each n-gram's rank in the document and in the profile, with
the length of the profile for those it lacks. The nearest language wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propledger.llm.arrow_text import add_text_columns

#: N-grams in a profile.
PROFILE_SIZE = 300

#: Labelled documents per language that its profile is learned from.
LEARN_FROM = 4000

UNKNOWN = "und"

_WORDS = re.compile(r"[^\W\d_]+")


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams within words (as numbers) and their counts."""
    words = " ".join(_WORDS.findall(text.lower()))
    if not words.replace(" ", "").isalpha():  # "½" and "①" belong to words, but are no letters
        words = " ".join("".join(c if c.isalpha() else " " for c in words).split())
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4").astype(np.int64)
    two = c[:-1] << 21 | c[1:]
    three = (two[:-1] << 21 | c[2:])[c[1:-1] != 32]  # a blank only at either end
    return np.unique(np.concatenate([c[c != 32], two, three]), return_counts=True)


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", learn_from: int = LEARN_FROM,
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, from about ``learn_from`` documents of each.

    Those are chosen by a hash of their id. Rows with NULL in text or language are left
    out, and so are languages without any letter. The result has at most ``size`` numbers
    a language.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = labelled.groupBy(lang_col).count().collect()  # one row per language
    if not counts:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts for x in (
        lang, min(1.0, learn_from / n))]), F.col(lang_col))
    chosen = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, dict[int, int]] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = total.setdefault(lang, {})
                for gram, n in zip(*(x.tolist() for x in _ngrams(text))):
                    own[gram] = own.get(gram, 0) + n
        for lang, own in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.int64()),
                 pa.array(own.values(), pa.int64())], ["lang", "gram", "n"])

    grams = (chosen.select(lang_col, text_col)
                   .mapInArrow(count, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
                 .orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def out_of_place(text: str, profiles: list[tuple[np.ndarray, np.ndarray]],
                 size: int = PROFILE_SIZE) -> np.ndarray | None:
    """Distance from each profile, from 0 (the same order) to 1; None without letters.

    A profile is given as its sorted n-grams and their ranks.
    """
    grams, counts = _ngrams(text)
    if not len(grams):
        return None
    top = grams[np.lexsort((grams, -counts))[:size]]
    own, out = np.arange(len(top)), np.empty(len(profiles))
    for i, (known, ranks) in enumerate(profiles):
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        apart = np.where(known[at] == top, np.minimum(np.abs(ranks[at] - own), size), size)
        out[i] = apart.sum() / (size * len(top))
    return out


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (or its ``keep`` columns).

    ``score`` is 1 less the distance from the language's profile. Texts that are NULL or
    have no letter are ``und`` with score 0, and so is everything without profiles. Of
    equally near languages the first by name is taken. Columns of these names are replaced.
    """
    names = sorted(profiles)

    def setup():
        tables = []
        for name in names:
            grams = np.array(profiles[name], np.int64)
            order = np.argsort(grams)
            tables.append((grams[order], order))

        def identify(texts: pa.Array) -> list:
            langs, scores = [], []
            for text in texts.to_pylist():
                distance = out_of_place(text, tables) if tables else None
                best = None if distance is None else int(distance.argmin())
                langs.append(UNKNOWN if best is None else names[best])
                scores.append(0.0 if best is None else 1 - float(distance[best]))
            return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
        return identify

    return add_text_columns(docs, "lang_pred string, score double", setup, text_col, keep)
