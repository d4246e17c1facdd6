"""Find repeated word patterns in texts: all maximal runs, and the texts without the repeats.

A run is a stretch of words that repeats with some period and cannot be extended. Every run
contains, at its period, the longest Lyndon word that starts at one of its places, under the
order of the words or under the reverse order. So there are at most two candidates a place:

1. Only words in a sequence that occurs twice in the text can be part of a run that is long
   enough. The other words, nearly all of ordinary prose, cut the text into short pieces.
2. :func:`lyndon_lengths` sorts the suffixes of a piece into groups with the same longest
   Lyndon prefix. This is the first phase of a suffix sorter that works by grouping; the
   second phase, which would order the suffixes of each group, isn't needed.
3. Each Lyndon word is extended to both sides as far as the text repeats at its length. Names
   of equal blocks of 1, 2, 4, ... words give these extensions for all places at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propledger.llm.arrow_text import (NOT_SPACE, add_text_columns, mix, sequence_hashes, utf8,
                                       word_hashes, word_spans)

#: Fewest words of a run.
LEAST_WORDS = 12

_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
_FIELDS = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
           "collapsed_text string")


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of ``letters`` (0, 1, ...).

    Groups of places are taken from the greatest to the smallest. The word of a place that is
    taken belongs to the next place on its left that still waits, whose own word grows by it.
    Places of one group whose words grew alike form a new group, right above their old one.
    """
    group = letters.tolist()
    members: list[list[int]] = [[] for _ in range(max(group, default=-1) + 1)]
    for place, letter in enumerate(group):
        members[letter].append(place)
    size = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    left = list(range(len(group) + 1))  # left[i + 1] - 1 is i itself while place i waits
    out = np.zeros(len(group), np.int64)
    top = len(members) - 1
    while top >= 0:
        taken = [i for i in members[top] if group[i] == top]
        for i in taken:
            out[i] = size[top]
            left[i + 1] = i
        grown: Counter = Counter()
        for i in taken:
            while left[i] != i:  # shorten the way for later visits
                left[i] = i = left[left[i]]
            grown[i - 1] += 1
        del grown[-1]  # nothing waits to the left
        moved = defaultdict(list)
        for place, times in grown.items():
            moved[times, group[place]].append(place)
        for times, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[times, old])
            for place in members[new]:
                group[place] = new
            size.append(size[old] + times * size[top])
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
        top = below[top]
    return out


def _block_names(letters: np.ndarray) -> list[np.ndarray]:
    """For each power of two, numbers that are equal where blocks of so many letters are."""
    names, length = [letters], 1
    while 2 * length <= len(letters):
        last = names[-1]
        pairs = last[:-length] * (int(last.max()) + 1) + last[length:]
        names.append(np.unique(pairs, return_inverse=True)[1])
        length *= 2
    return names


def _agree(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How far the letters from ``a`` on equal those from ``b`` (> a) on; ``step`` -1: up to."""
    far = np.zeros(len(a), np.int64)
    for level, block in reversed([*enumerate(names)]):
        shift = 0 if step > 0 else (1 << level) - 1
        x, y = a + step * far - shift, b + step * far - shift
        fits = np.flatnonzero((x >= 0) & (y < len(block)))
        far[fits[block[x[fits]] == block[y[fits]]]] += 1 << level
    return far


def find_runs(letters: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of ``least`` letters or more, in order."""
    place = np.arange(len(letters))
    names = _block_names(letters)
    found = []
    for order in (letters, letters.max(initial=0) - letters):
        period = lyndon_lengths(order)
        inside = place + period < len(letters)
        start, period = place[inside], period[inside]
        before = _agree(names, start - 1, start + period - 1, -1)
        length = before + period + _agree(names, start, start + period, 1)
        long = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start - before, period, length], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _repeating(words: np.ndarray, text: np.ndarray, least: int) -> list[np.ndarray]:
    """The pieces of texts that may hold runs, as places in ``words`` (hashes).

    In a run, every word is part of a sequence of half its length that occurs twice. Words
    for which this doesn't hold are left out, then those for which it no longer holds.
    """
    length, place, piece = (least + 1) // 2, np.arange(len(words)), text
    while len(place) >= length:
        whole = piece[:len(place) - length + 1] == piece[length - 1:]
        keys = mix(sequence_hashes(words[place], length) + mix(piece[:len(whole)].astype(np.uint64)))
        starts = np.flatnonzero(whole)
        starts = starts[np.argsort(keys[starts], kind="stable")]
        same = keys[starts[1:]] == keys[starts[:-1]]
        twice = starts[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        change = np.zeros(len(place) + 1, np.int64)
        np.add.at(change, twice, 1)
        np.add.at(change, twice + length, -1)
        stays = np.cumsum(change[:-1]) > 0
        if stays.all():
            break
        place, piece = place[stays], piece[stays]
        new = (np.diff(place, prepend=-2) > 1) | (np.diff(piece, prepend=-1) != 0)
        piece = np.cumsum(new)
    else:
        return []
    cuts = np.flatnonzero(np.diff(piece)) + 1
    return [p for p in np.split(place, cuts) if len(p) >= least]


def collapse_runs(docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None,
                  least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (or its ``keep`` columns) with ``n_words``, ``runs`` and ``collapsed_text``.

    Words are split at ASCII white space and compared as they are. ``runs`` holds start,
    length and smallest period, in words, of every stretch of at least ``least`` words that
    repeats twice or more and that no neighbouring word continues, by start, then period.
    ``collapsed_text`` has the words joined by one space, without those that repeat a run's
    first period. NULL and blank texts have no words and no runs. Repeated rows give equal
    results, an empty table no rows. Existing columns named like a new one are replaced.
    """
    def setup():
        def find(texts: pa.Array) -> list:
            data, offsets = utf8(texts)
            start, end, first = word_spans(data, offsets, NOT_SPACE)
            sizes = np.diff(first)
            text = np.repeat(np.arange(len(sizes)), sizes)
            runs: list[list] = [[] for _ in sizes]
            dropped = np.zeros(len(start), dtype=bool)
            for piece in _repeating(word_hashes(data, start, end), text, least):
                numbers: dict[bytes, int] = {}
                letters = np.array([numbers.setdefault(data[start[i]:end[i]].tobytes(), len(numbers))
                                    for i in piece])
                of = text[piece[0]]
                for a, length, period in find_runs(letters, least).tolist():
                    a += int(piece[0])
                    dropped[a + period:a + length] = True
                    runs[of].append({"start": a - int(first[of]), "length": length, "period": period})
            collapsed = []
            for row, words in enumerate(texts.cast(pa.binary()).to_pylist()):
                words = words.split()
                if runs[row]:
                    gone = dropped[first[row]:first[row + 1]].tolist()
                    words = [w for w, out in zip(words, gone) if not out]
                collapsed.append(b" ".join(words))
            return [sizes.astype(np.int64), pa.array(runs, _RUNS),
                    pa.array(collapsed, pa.binary()).cast(pa.string())]
        return find

    return add_text_columns(docs, _FIELDS, setup, text_col, keep)
