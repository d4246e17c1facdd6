"""Exact dedup against an index of texts seen before, a minimal perfect hash.

The index holds the distinct SHA-256 digests of the texts kept so far. It is cut
into buckets of bounded size; each bucket is one row with a minimal perfect hash:
``n`` digests map to the slots 0..n-1 without gaps. A slot holds the full digest and
the locator (id) of the row that stays, so a lookup compares all 32 bytes and a text
that was never seen cannot pass for a repeat. Texts that are not in the index are
grouped among themselves.

Each text is first reduced to its digest, and equal digests are counted before any
shuffle by bucket. A text repeated by a third of all rows is one row in its bucket.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propledger.llm.arrow_text import LOWER, add_text_columns, mix, utf8
from propledger.llm.hot_groups import join_groups
from propledger.operators.joins import materialize

#: Digests per bucket of the index, on average: about 2.5 MB a row.
BUCKET_DIGESTS = 50_000

_INDEX = "bucket int, sizes binary, bits binary, digests binary, winners binary, counts binary"
_GROUP = "digest binary, keep_id long, group_size long"
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0xD6E8FEB86659FD93)]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)``: SHA-256 of each text with A-Z in lower case; NULL counts as ''."""
    def setup():
        def digest(texts):
            data, offsets = utf8(texts)
            data = LOWER[data]
            return [pa.array([hashlib.sha256(data[a:b]).digest()
                              for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())]
        return digest

    return add_text_columns(docs, "digest binary", setup, text_col, [id_col])


def digest_groups(digests: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per distinct digest: the largest id and the number of rows."""
    return digests.groupBy("digest").agg(F.max(id_col).cast("long").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The index over ``groups`` (distinct digests), one row per bucket."""
    def build(table: pa.Table) -> pa.Table:
        keys = _words(table["digest"])
        sizes, bits, left = [], [], np.arange(len(keys))
        while len(left):  # digests that share a place go on to the next level
            size = 2 * len(left) + 1
            place = _place(keys[left], len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            taken = np.zeros(size, dtype=bool)
            taken[place[alone[place]]] = True
            bits.append(taken)
            left = left[~alone[place]]
        flat = np.concatenate(bits)
        slots = _slots(keys, np.array(sizes), flat)
        order = np.empty(len(keys), np.int64)
        order[slots] = np.arange(len(keys))
        ids = table["keep_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        row = [table["bucket"][0].as_py(), np.array(sizes, np.int64).tobytes(),
               np.packbits(flat).tobytes(), keys[order].tobytes(), ids[order].tobytes(),
               table["group_size"].to_numpy()[order].tobytes()]
        names = [x.split()[0] for x in _INDEX.split(", ")]
        return pa.table([pa.array([row[0]], pa.int32()),
                         *[pa.array([x], pa.binary()) for x in row[1:]]], names=names)

    return (groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket")
                  .applyInArrow(build, _INDEX))


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Merge new ``groups`` with the index: one row per distinct digest of either.

    A digest found in the index keeps the larger of the two ids and both counts;
    digests that are only on one side stay as they are.
    """
    def merge(new: pa.Table, stored: pa.Table) -> pa.Table:
        keys = _words(new["digest"])
        ids = new["keep_id"].combine_chunks().fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        counts = new["group_size"].to_numpy()
        if stored.num_rows:
            held = [np.frombuffer(stored[c][0].as_py(), k) for c, k in (
                ("sizes", np.int64), ("bits", np.uint8), ("digests", np.uint64),
                ("winners", np.int64), ("counts", np.int64))]
            sizes, bits, digests, winners, seen = held
            digests, winners, seen = digests.reshape(-1, 4), winners.copy(), seen.copy()
            slots = _slots(keys, sizes, np.unpackbits(bits)[:sizes.sum()].astype(bool))
            member = (slots >= 0) & (digests[slots] == keys).all(axis=1)
            at = slots[member]  # distinct digests have distinct slots
            winners[at] = np.maximum(winners[at], ids[member])
            seen[at] += counts[member]
            keys = np.concatenate([digests, keys[~member]])
            ids = np.concatenate([winners, ids[~member]])
            counts = np.concatenate([seen, counts[~member]])
        raw = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(32), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))])
        return pa.table([raw.cast(pa.binary()), pa.array(ids, mask=ids == _NO_ID),
                         pa.array(counts)], names=["digest", "keep_id", "group_size"])

    return (groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket")
                  .cogroup(index.groupBy("bucket")).applyInArrow(merge, _GROUP))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    The upper half of the id range serves as the texts seen before: the largest id
    of a group stays, so a lower row that the index knows is always a repeat.

    Returns ``id, digest, keep_id, group_size, kept``. NULL text equals ''. A row
    without an id gives way to any row with one; where all lack it, all are kept.
    Rows that repeat an id are kept or dropped alike. An empty table gives no rows.
    """
    digests = materialize(text_digests(docs, id_col, text_col), "digests")
    rows, low, high = digests.agg(F.count(F.lit(1)), F.min(id_col), F.max(id_col)).first()
    middle = None if low is None else (low + high) // 2
    seen = F.coalesce(F.col(id_col) > F.lit(middle), F.lit(False))
    buckets = rows // (2 * BUCKET_DIGESTS) + 1
    index = build_index(digest_groups(digests.where(seen), id_col), buckets)
    groups = materialize(
        look_up(digest_groups(digests.where(~seen), id_col), index, buckets), "digest-groups")
    both = join_groups(digests, groups, "digest", "group_size", rows)
    return both.select(id_col, "digest", "keep_id", "group_size",
                       F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"))


_NO_ID = np.iinfo(np.int64).min


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = np.full(len(keys), level, np.uint64)
    for i, odd in enumerate(_ODD):
        x = mix(x * odd + keys[:, i])
    return (x % np.uint64(size)).astype(np.int64)


def _slots(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Slot of each key: set bits before its own, on the first level where it has one."""
    before = np.cumsum(bits) - 1
    slots, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        place = start + _place(keys[left], level, int(size))
        hit = bits[place]
        slots[left[hit]] = before[place[hit]]
        left, start = left[~hit], start + int(size)
    return slots
