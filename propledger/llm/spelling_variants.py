"""Group spelling variants: words that differ from a more frequent one by a single letter.

The letters of a word, repeats included, are a binary vector: the second "t" is a place of its
own. Words that are one edit apart have vectors at a distance of two at most. Candidates are
found by partitioning and enumerating:

1. The letters are dealt to a few parts. Two differences touch two parts at most, so at
   least one choice of the other parts is the same in both words.
2. Every word gets a signature per choice: its letters in these parts. Words meet if they
   have a signature in common and also begin or end alike: one edit leaves half of a word as
   it is. So words of the same letters don't all meet each other.
3. Words that meet are compared letter by letter.

Both sides of every join grow with the number of words, and Spark takes exploded keys to be as
small as the stored words. So the joins ask for a shuffle: nothing goes through Spark's driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propledger.llm.arrow_text import LOWER, limit_batches
from propledger.operators.joins import materialize

#: Words have at least so many letters and occur so often.
LEAST_LETTERS, LEAST_COUNT = 5, 3

#: The usual form of a variant is at least so many times as frequent.
FORM_TIMES = 2

#: Parts that the letters are dealt to. All but two of them make a signature.
PARTS = 4

#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

#: Letters a word may have; common ones first, so that dealing them in turn gives even parts.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))

_LOWER = LOWER.tobytes()


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often each word occurs in all ``docs``, with A-Z in lower case.

    A word is a longest sequence of the letters A-Z, a-z and U+00C0 to U+00FF. Words that are
    too short or too rare are left out. NULL has no words; repeated rows count again.
    """
    limit_batches(docs.sparkSession)
    words = re.compile(f"[a-z\u00C0-\u00FF]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            found, times = list(seen), list(seen.values())
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array(times, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(words.findall(text.as_py().translate(_LOWER).decode()))
                if len(seen) >= COUNTED_WORDS:
                    yield flush()
        yield flush()

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    return (docs.select(text).mapInArrow(count, "word string, n long")
                .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _meeting_keys(word: Column) -> Column:
    """One key per choice of parts and per half of the word that may be the same."""
    size = F.length(word)
    signatures = []
    for left_out in combinations(range(PARTS), 2):
        ignored = "".join(LETTERS[i::PARTS] for i in left_out)
        letters = F.array_sort(F.split(F.translate(word, ignored, ""), ""))
        signatures.append(F.concat(F.lit("%d%d" % left_out), F.array_join(letters, "")))
    # Of two words, the shorter one's half counts; it may have one letter less than this one.
    halves = F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)).cast("array<int>"))
    ends = F.flatten(F.transform(halves, lambda n: F.array(
        F.concat(F.lit("<"), F.substring(word, F.lit(1), n)),
        F.concat(F.lit(">"), F.substring(word, size - n + 1, n)))))
    return F.flatten(F.transform(F.array(*signatures), lambda s: F.transform(
        ends, lambda e: F.xxhash64(s, e))))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: words one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` and ``n``. Each pair is listed both ways.
    """
    keyed = words.select("word", "n", F.explode(_meeting_keys(F.col("word"))).alias("key"))
    other = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "key")
    pairs = (keyed.join(other.hint("merge"), "key").where(F.col("word") < F.col("other"))
                  .where(F.levenshtein("word", "other", 1) == 1)
                  .select("word", "n", "other", "other_n").distinct())
    pairs = materialize(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def group_variants(words: DataFrame) -> DataFrame:
    """``word, n, form, form_n, n_near, root`` for each row of ``words`` (``word, n``).

    ``n_near`` counts the near words. ``form`` is the most frequent of them, the smallest of
    equals, if it is frequent enough; else NULL. ``root`` is where the forms lead to in the
    end, the word itself if it has none. An empty table gives no rows.
    """
    words = materialize(words, "words")
    # The smallest of (-n, word) is the most frequent word, or the first of equals.
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    usual = -F.col("best.n") >= FORM_TIMES * F.col("n")
    found = materialize(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.when(usual, F.col("best.other")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")), "word-forms")
    return found.join(_last_forms(found).hint("merge"), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))


def _last_forms(found: DataFrame) -> DataFrame:
    """``word, root`` of the words with a form. Each round doubles the steps taken.

    A form is at least twice as frequent, so ways are short and never lead back.
    """
    ways = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("__next"))
        longer = materialize(ways.join(ahead.hint("merge"), "root", "left"), "word-roots")
        ways = longer.select("word", F.coalesce("__next", "root").alias("root"))
        if longer.where(F.col("__next").isNotNull()).isEmpty():
            return ways
