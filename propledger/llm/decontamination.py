"""Find benchmark passages in documents with a Wu-Manber multi-pattern search.

The patterns are windows of consecutive benchmark words. The search runs over words
instead of characters: it looks at the last two words (the block) of a possible
occurrence. A shift table tells how far the next occurrence must be at least, so most
positions are skipped; a shift of 0 leads to the bucket of the patterns that end in
this block, and the words are then compared directly. Many stretches of text are
searched side by side with numpy.

The benchmark is read in blocks of bounded size. Each is broadcast in turn and searched in
all documents before the next one is read, so a benchmark of any size works. The patterns of a
block are places in its text; nothing is stored per window but a few numbers.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propledger.llm.arrow_text import (ALNUM, LOWER, add_text_columns, mix, utf8,
                                       word_hashes, word_spans)
from propledger.operators.joins import broadcast_if_small, materialize

#: Consecutive benchmark words that count as a leak.
WINDOW = 10

#: Characters of benchmark text that one broadcast holds.
BLOCK_CHARS = 4 << 20

#: Words per stretch that is searched on its own.
STRETCH = 512

_FOUND = "n_words long, hits array<int>, items array<string>"


class _Text:
    """Words of the benchmark rows ``(item, text)`` of one block, A-Z in lower case."""

    def __init__(self, rows: list):
        self.items = [item for item, _ in rows]
        data, offsets = utf8(pa.array([text for _, text in rows], pa.string()))
        self.data = LOWER[data]
        self.start, self.end, self.first = word_spans(self.data, offsets, ALNUM)
        self.words = word_hashes(self.data, self.start, self.end)

    def patterns(self, window: int) -> list[_Patterns]:
        """Search tables over all windows, by length: an item of fewer words is one window."""
        sizes = np.diff(self.first)
        lengths, out = np.minimum(sizes, window), []
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            count = sizes[rows] - length + 1
            row = np.repeat(rows, count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            out.append(_Patterns(self, length, self.first[row] + place, row))
        return out


class _Patterns:
    """Shift table and suffix buckets of all distinct windows of one length."""

    def __init__(self, text: _Text, length: int, at: np.ndarray, row: np.ndarray):
        self.text, self.length, self.words = text, length, text.words
        one, two = np.zeros(len(at), np.uint64), np.ones(len(at), np.uint64)
        for i in range(length):  # 128 bits tell windows apart
            one = mix(one * np.uint64(3) + self.words[at + i])
            two = mix(two * np.uint64(5) ^ self.words[at + i])
        order = np.lexsort((two, one))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
        self.at, self.row = at[order][new], row[order]  # a window's rows stand together
        self.rows_from = np.append(np.flatnonzero(new), len(at))
        self.block = min(2, length)
        bits = max(12, int(length * len(self.at)).bit_length() + 3)
        self.drop = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, length - self.block + 1, np.uint8)
        for last in range(self.block - 1, length):  # later blocks give smaller shifts
            self.shift[(self.keys(last) >> self.drop).astype(np.int64)] = length - 1 - last
        suffix = self.keys(length - 1)
        self.order = np.argsort(suffix, kind="stable")
        self.suffixes, self.begin, self.count = np.unique(
            suffix[self.order], return_index=True, return_counts=True)

    def items(self, pattern: int) -> set[str]:
        """Ids of the items that hold a window."""
        rows = self.row[self.rows_from[pattern]:self.rows_from[pattern + 1]].tolist()
        return {self.text.items[r] for r in rows} - {None}

    def is_at(self, pattern: int, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bool:
        """Whether the words of ``data`` at ``start`` to ``end`` are those of the window."""
        own = range(self.at[pattern], self.at[pattern] + self.length)
        return all(data[a:b].tobytes() == self.text.data[self.text.start[i]:self.text.end[i]].tobytes()
                   for i, a, b in zip(own, start, end))

    def keys(self, last: int) -> np.ndarray:
        """Hash of the block of words that ends at place ``last`` of each window."""
        words = self.words[self.at + last]
        return mix(words if self.block == 1
                   else self.words[self.at + last - 1] * np.uint64(3) + words)

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence within one of the texts."""
        m = self.length
        begins = [np.arange(a + m - 1, b, STRETCH) for a, b in zip(first[:-1], first[1:])
                  if b - a >= m]
        if not begins:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.concatenate(begins)  # last word of the next possible occurrence
        text_end = first[np.searchsorted(first, at, "right")]
        end = np.minimum(at + STRETCH, text_end)
        found = []
        while len(at):
            key = mix(words[at] if self.block == 1
                      else words[at - 1] * np.uint64(3) + words[at])
            shift = self.shift[(key >> self.drop).astype(np.int64)]
            stop = shift == 0
            if stop.any():
                found.append(self._confirm(words, at[stop], key[stop]))
            at = at + np.maximum(shift, 1)
            going = at < end
            at, end = at[going], end[going]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found))

    def _confirm(self, words, at, key):
        bucket = np.searchsorted(self.suffixes, key)
        bucket[bucket == len(self.suffixes)] = 0
        there = self.suffixes[bucket] == key
        at, bucket = at[there], bucket[there]
        count = self.count[bucket]
        at = np.repeat(at, count)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        pattern = self.order[np.repeat(self.begin[bucket], count) + nth]
        begin = at - self.length + 1
        for i in range(self.length):
            same = words[begin + i] == self.words[self.at[pattern] + i]
            begin, pattern = begin[same], pattern[same]
        return begin, pattern


def _search(docs: DataFrame, rows: list, text_col: str, keep: list[str], window: int) -> DataFrame:
    def setup():
        tables = _Text(rows).patterns(window)

        def find(texts: pa.Array) -> list:
            data, offsets = utf8(texts)
            data = LOWER[data]
            start, end, first = word_spans(data, offsets, ALNUM)
            words = word_hashes(data, start, end)
            edge = np.zeros(len(words) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for table in tables:
                begin, pattern = table.search(words, first)
                text = np.searchsorted(first, begin, "right") - 1
                for b, p, t in zip(begin.tolist(), pattern.tolist(), text.tolist()):
                    till = b + table.length
                    if table.is_at(p, data, start[b:till], end[b:till]):  # not the hashes alone
                        edge[b] += 1
                        edge[till] -= 1
                        items.setdefault(t, set()).update(table.items(p))
            hit = np.cumsum(edge[:-1]) > 0
            size = np.diff(first)
            touched = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit)])[first]))
            hits: list = [()] * len(size)
            for t in touched:
                hits[t] = np.flatnonzero(hit[first[t]:first[t + 1]])
            return [size.astype(np.int64), pa.array(hits, pa.list_(pa.int32())),
                    pa.array([sorted(items.get(t, ())) for t in range(len(size))],
                             pa.list_(pa.string()))]
        return find

    return add_text_columns(docs, _FOUND, setup, text_col, keep)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", keep: list[str] | None = None,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` (or its ``keep`` columns) with what they share with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window) and ``items``
    (ids, as sorted strings, of the items with an occurring window), replacing columns
    of these names. Words are runs of letters, digits and non-ASCII characters, A-Z in
    lower case. An item of fewer words than ``window`` is one window.

    NULL and empty texts have no words and no windows. Items with a NULL id mark words
    but are not listed; items that share an id are listed once. Repeated rows of
    ``docs`` each get their own result row. Either table may be empty.
    """
    keep = list(docs.columns if keep is None else keep)
    keep = [c for c in keep if c.lower() not in ("n_words", "n_hit", "items", "hits")]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    if blocks == 1:
        found = _search(docs, [tuple(r) for r in items.collect()], text_col, keep, window)
        return found.withColumn("n_hit", F.size("hits").cast("long")).drop("hits")

    # Long items are not cut; a block holds about ``block_chars`` whatever their number.
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    key = F.sha2(F.col(f"`{text_col}`").cast("string"), 256)
    found = [materialize(
        _search(docs.select(key.alias("__of"), F.col(f"`{text_col}`").alias("__text")),
                [tuple(r) for r in items.where(block == b).collect()], "__text", ["__of"], window)
        .where(F.size("hits") > 0).drop("n_words").distinct(), "benchmark-hits") for b in range(blocks)]

    def merged(name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(name)))

    by_text = materialize(reduce(DataFrame.unionByName, found).groupBy("__of").agg(
        F.size(merged("hits")).cast("long").alias("__hits"), F.array_sort(merged("items")).alias("__items")),
        "benchmark-texts")
    counted = _search(docs.withColumn("__key", key), [], text_col, [*keep, "__key"], window)
    return counted.join(broadcast_if_small(by_text), F.col("__key") == F.col("__of"), "left").select(
        *[F.col(f"`{c}`") for c in keep], "n_words",
        F.coalesce("__items", "items").alias("items"),
        F.coalesce("__hits", F.lit(0)).cast("long").alias("n_hit"))
