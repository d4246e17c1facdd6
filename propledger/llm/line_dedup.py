"""Drop lines that many documents share, with an index that can also forget documents.

The index has two parts, both cut into shards by the digest of the line:

* a table with the exact number of documents that hold each line;
* a cuckoo filter per shard with the lines that enough documents hold. It takes some three
  bytes a line, so that all filters fit into every task where the lines would not.

Adding documents raises the counts and removing them lowers them again. Lines that cross the
limit enter or leave the filter, which a cuckoo filter allows. A filter may also match lines
that it does not hold. The table knows them all, so each shard lists its false matches beside
the filter, and looking up the lines of indexed documents is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propledger.llm.arrow_text import LOWER, limit_batches, mix, text_slices
from propledger.llm.hot_groups import join_groups
from propledger.operators.joins import materialize

#: A line goes when at least so many documents hold it.
LEAST_DOCS = 10

#: Lines per shard, on average.
SHARD_LINES = 500_000

#: Filters are sent to every task up to this size; beyond it, lines are looked up by a join.
FILTER_BYTES = 64 << 20

#: Lines that a task counts before it passes them on.
COUNTED_LINES = 200_000

_SPACE = b" \t\n\r\x0b\x0c"
_LOWER = LOWER.tobytes()
_KEY = 16  # bytes of a line's digest
_BLANK = bytes(_KEY)
_FILTER = "shard int, slots binary, wrong binary"
_ADDED = "n_lines long, n_dropped long, kept_text string"


@dataclass(frozen=True)
class LineIndex:
    """``counts``: ``key, docs``, one row per line; ``filters``: one row per shard."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int


def line_keys(text: bytes) -> list[bytes]:
    """A 128-bit digest of each line, trimmed and with A-Z in lower case; zeros if blank."""
    lines = [line.strip(_SPACE).translate(_LOWER) for line in text.split(b"\n")]
    return [blake2b(line, digest_size=_KEY).digest() if line else _BLANK for line in lines]


def empty_index(spark: SparkSession, least: int = LEAST_DOCS) -> LineIndex:
    """An index without documents, for lines that at least ``least`` documents share."""
    return LineIndex(spark.createDataFrame([], "key binary, docs long"),
                     spark.createDataFrame([], _FILTER), 0, least)


def add_documents(index: LineIndex, docs: DataFrame, text_col: str = "text") -> LineIndex:
    """``index`` with the rows of ``docs`` counted in."""
    return _change(index, docs, text_col, 1)


def remove_documents(index: LineIndex, docs: DataFrame, text_col: str = "text") -> LineIndex:
    """``index`` as if the rows of ``docs``, added earlier, had never been there."""
    return _change(index, docs, text_col, -1)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, text_col: str = "text",
                        keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or its ``keep`` columns) with ``n_lines``, ``n_dropped`` and ``kept_text``.

    ``docs`` must be part of ``index``. Lines end at a line feed; they are compared without
    ASCII white space at their ends and with A-Z in lower case. A line held by enough
    documents goes wherever it stands, the others stay as they are, blank ones included.
    NULL counts as '', which is one blank line. Repeated rows count as so many documents.
    An empty table gives no rows. An existing column named like a new one is replaced.
    """
    limit_batches(docs.sparkSession)
    added = StructType.fromDDL(_ADDED)
    names = {f.name for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    size = index.filters.agg(F.sum(F.octet_length("slots") + F.octet_length("wrong"))).first()[0]
    small = (size or 0) <= FILTER_BYTES
    filters = _Filters(index.filters.collect() if small else [], index.shards)
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], _text(text_col).alias("__text"))
    rows = _with_repeated(rows, index, small).select(*kept, "__repeated", "__text")
    schema = StructType([*rows.schema.fields[:-2], *added.fields])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in text_slices(batch)):
            *columns, repeated, texts = piece.columns
            texts = texts.to_pylist()
            keys = [line_keys(text) for text in texts]
            if small:
                gone = iter(filters.match(_words([k for text in keys for k in text])).tolist())
            else:
                gone = iter([key in own for text, found in zip(keys, repeated.to_pylist())
                             for own in [set(found or ())] for key in text])
            lines = [text.split(b"\n") for text in texts]
            left = [[line for line in text if not next(gone)] for text in lines]
            yield pa.RecordBatch.from_arrays([
                *columns, pa.array([len(a) for a in lines], pa.int64()),
                pa.array([len(a) - len(b) for a, b in zip(lines, left)], pa.int64()),
                pa.array([b"\n".join(text) for text in left], pa.binary()).cast(pa.string())],
                names=schema.names)

    return rows.mapInArrow(drop, schema)


def _text(text_col: str):
    return F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")


def _count_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """``key, docs``: in how many rows of ``docs`` each line that is not blank occurs."""
    limit_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            keys, docs = list(seen), list(seen.values())
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(docs, pa.int64())], ["key", "docs"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(set(line_keys(text.as_py())) - {_BLANK})
                if len(seen) >= COUNTED_LINES:
                    yield flush()
        yield flush()

    return (docs.select(_text(text_col)).mapInArrow(count, "key binary, docs long")
                .groupBy("key").agg(F.sum("docs").alias("docs")))


def _change(index: LineIndex, docs: DataFrame, text_col: str, sign: int) -> LineIndex:
    before = index.counts.select("key", F.col("docs").alias("was"), "docs")
    change = _count_lines(docs, text_col).select(
        "key", F.lit(0).cast("long").alias("was"), (sign * F.col("docs")).alias("docs"))
    counts = materialize(before.unionByName(change).groupBy("key").agg(
        F.sum("was").alias("was"), F.sum("docs").alias("docs")), "line-counts")
    shards, filters, least = index.shards, index.filters, index.least
    wanted = counts.count() // SHARD_LINES + 1
    if wanted > 2 * shards:  # the shards have outgrown their size: deal all lines anew
        shards, filters = wanted, filters.limit(0)
    # The first four bytes of a digest choose its shard.
    shard = F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % shards
    filters = materialize(
        counts.withColumn("shard", shard.cast("int")).groupBy("shard")
              .cogroup(filters.groupBy("shard"))
              .applyInArrow(lambda lines, stored: _update(lines, stored, least), _FILTER),
        "line-filters")
    return LineIndex(counts.where(F.col("docs") > 0).select("key", "docs"), filters, shards, least)


def _update(lines: pa.Table, stored: pa.Table, least: int) -> pa.Table:
    """The filter of one shard after its counts went from ``was`` to ``docs``."""
    if not lines.num_rows:
        return stored
    keys = _words(lines["key"].to_pylist())
    held, before = (lines[c].to_numpy() >= least for c in ("docs", "was"))
    slots = None
    if stored.num_rows:
        slots = np.frombuffer(stored["slots"][0].as_py(), np.uint16).reshape(-1, _SLOTS).copy()
        _remove(slots, keys[before & ~held])
        if held.sum() > _FULL * slots.size or not _insert(slots, keys[held & ~before]):
            slots = None
    buckets = 1
    while slots is None:
        while held.sum() > _FULL * _SLOTS * buckets:
            buckets *= 2
        slots = np.zeros((buckets, _SLOTS), np.uint16)
        if not _insert(slots, keys[held]):
            slots, buckets = None, 2 * buckets
    others = keys[~held]
    wrong = others[_holds(slots, others, 0, len(slots))]
    return pa.table([pa.array([lines["shard"][0].as_py()], pa.int32()),
                     *[pa.array([x.tobytes()], pa.binary()) for x in (slots, wrong)]],
                    names=["shard", "slots", "wrong"])


def _with_repeated(rows: DataFrame, index: LineIndex, small: bool) -> DataFrame:
    """``rows`` with the repeated lines of each text, found by a join unless ``small``.

    Texts are known by their digest; a text that many rows share is looked up once.
    """
    if small:
        return rows.withColumn("__repeated", F.lit(None).cast("array<binary>"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in text_slices(batch)):
            found = [(digest, key) for digest, text in zip(*(c.to_pylist() for c in piece.columns))
                     for key in set(line_keys(text)) - {_BLANK}]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary()) for c in (zip(*found) if found else ((), ()))],
                ["__of", "key"])

    digest = F.sha2("__text", 256).cast("binary")
    lines = rows.select(digest, "__text").mapInArrow(keys, "__of binary, key binary")
    total = index.counts.agg(F.sum("docs")).first()[0] or 0
    repeated = join_groups(lines, index.counts.where(F.col("docs") >= index.least), "key", "docs",
                           total).groupBy("__of").agg(F.collect_set("key").alias("__repeated"))
    return rows.join(repeated, digest == F.col("__of"), "left")


# ---- cuckoo filters: buckets of a few fingerprints, of which each line has two ------------

_SLOTS = 4
_FULL = 0.7  # largest share of slots in use
_ROUNDS = 500


def _words(keys: Sequence[bytes]) -> np.ndarray:
    """Digests as rows of two 64-bit words."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _marks(keys: np.ndarray) -> np.ndarray:
    """Fingerprints; 0 is an empty slot."""
    return np.maximum(keys[:, 0] >> np.uint64(48), np.uint64(1))


def _other(place: np.ndarray, marks: np.ndarray, buckets) -> np.ndarray:
    """The second bucket of a fingerprint that has ``place`` as its first, and the reverse."""
    return place ^ (mix(marks) & np.asarray(buckets - 1, np.uint64))


def _holds(slots: np.ndarray, keys: np.ndarray, first, buckets) -> np.ndarray:
    """Whether each key matches the filter of ``buckets`` buckets from ``first`` on."""
    marks = _marks(keys)
    place = keys[:, 1] & np.asarray(buckets - 1, np.uint64)
    both = [slots[(first + p.astype(np.int64))] == marks[:, None].astype(np.uint16)
            for p in (place, _other(place, marks, buckets))]
    return (both[0] | both[1]).any(axis=1)


def _insert(slots: np.ndarray, keys: np.ndarray) -> bool:
    """Add ``keys``, all at once; False if some found no place."""
    marks, place = _marks(keys), keys[:, 1] & np.uint64(len(slots) - 1)
    for turn in range(_ROUNDS):
        if not len(marks):
            return True
        order = np.argsort(place, kind="stable")
        marks, place = marks[order], place[order]
        new = np.concatenate([[True], place[1:] != place[:-1]])
        start = np.flatnonzero(new)
        rank = np.arange(len(place)) - start[np.cumsum(new) - 1]
        at = place.astype(np.int64)
        free = slots[at] == 0
        own = free & (np.cumsum(free, axis=1) == rank[:, None] + 1)  # the rank-th free slot
        fits = own.any(axis=1)
        slots[at[fits], own[fits].argmax(axis=1)] = marks[fits]
        # In a full bucket the first newcomer pushes one out; all others try their second one.
        push = np.flatnonzero(~fits & (rank == 0))
        out = slots[at[push], turn % _SLOTS].astype(np.uint64)
        slots[at[push], turn % _SLOTS] = marks[push]
        marks[push] = out
        marks, place = marks[~fits], place[~fits]
        place = _other(place, marks, len(slots))
    return False


def _remove(slots: np.ndarray, keys: np.ndarray) -> None:
    """Take out ``keys``, all of which are in the filter."""
    marks, place = _marks(keys), keys[:, 1] & np.uint64(len(slots) - 1)
    while len(marks):
        for _ in range(2):
            found = slots[place.astype(np.int64)] == marks[:, None].astype(np.uint16)
            spot = place.astype(np.int64) * _SLOTS + found.argmax(axis=1)
            hit = np.flatnonzero(found.any(axis=1))
            hit = hit[np.unique(spot[hit], return_index=True)[1]]  # one key empties one slot
            slots.reshape(-1)[spot[hit]] = 0
            left = np.ones(len(marks), dtype=bool)
            left[hit] = False
            marks, place = marks[left], place[left]
            place = _other(place, marks, len(slots))


class _Filters:
    """The filters of all shards in one array."""

    def __init__(self, rows: list, shards: int):
        tables = {r["shard"]: np.frombuffer(r["slots"], np.uint16).reshape(-1, _SLOTS) for r in rows}
        none = np.zeros((1, _SLOTS), np.uint16)
        parts = [tables.get(i, none) for i in range(max(shards, 1))]
        self.sizes = np.array([len(p) for p in parts])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.slots = np.concatenate(parts)
        wrong = b"".join(r["wrong"] for r in rows)
        self.wrong = {wrong[i:i + _KEY] for i in range(0, len(wrong), _KEY)}

    def match(self, keys: np.ndarray) -> np.ndarray:
        """Whether each line is held by enough documents."""
        shard = keys[:, :1].copy().view(">u4")[:, 0].astype(np.int64) % len(self.sizes)
        found = _holds(self.slots, keys, self.first[shard], self.sizes[shard])
        found &= keys.any(axis=1)
        for i in np.flatnonzero(found) if self.wrong else ():
            found[i] = keys[i].tobytes() not in self.wrong
        return found
