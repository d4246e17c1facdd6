"""Per-document work on text in Arrow batches, vectorized over raw UTF-8 bytes.

:func:`add_text_columns` runs a function over slices of a text column and appends
its results. The other helpers split the bytes of many documents into words and
hash words and word sequences with numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once; one longer document still goes through whole.
SLICE_BYTES = 1 << 19

#: Bytes in one Arrow batch on its way to Python; one longer row still goes through whole.
BATCH_BYTES = 4 << 20

#: Bytes of the longest word that is hashed without its own pass.
LONG_WORD = 64

_TEXT = "__text"

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that are not ASCII white space (0x20, 0x09-0x0D).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case letters, and every byte of a non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def limit_batches(spark: SparkSession) -> None:
    """Cut Arrow batches by bytes: 10,000 long texts at once would need a lot of memory.

    This sets ``spark.sql.execution.arrow.maxBytesPerBatch`` for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def add_text_columns(docs: DataFrame, fields: str, setup: Callable[[], Callable],
                     text_col: str = "text", keep: Sequence[str] | None = None,
                     slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` (or its ``keep`` columns) with columns computed from the text.

    ``setup()`` runs once per task and returns ``f(texts) -> list of arrays``, one
    array per field of the DDL string ``fields``. NULL text arrives as ''. An
    existing column named like a new one (in any case) is replaced. Arrow's free memory
    goes back to the system after each batch, as Spark keeps its Python processes.
    """
    limit_batches(docs.sparkSession)
    added = StructType.fromDDL(fields)
    names = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept],
                         F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias(_TEXT))
    schema = StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            for piece in text_slices(batch, slice_bytes):
                new = [x if isinstance(x, pa.Array) else pa.array(x)
                       for x in compute(piece.column(piece.num_columns - 1))]
                yield pa.RecordBatch.from_arrays(piece.columns[:-1] + new, names=schema.names)
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Row slices of ``batch`` whose last column has at most ``most`` bytes, or one row."""
    _, offsets = utf8(batch.column(batch.num_columns - 1))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (and the last ends)."""
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if large else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each maximal run of ``member`` bytes within a text.

    Also returns, for each text and the end, the index of its first word.
    """
    inside = member[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[offsets] = False  # a word never crosses from one text into the next
    start = np.flatnonzero(inside & ~before[:-1])
    after[offsets] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return start, end, np.searchsorted(start, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values (``np.unique`` hashes, which is slow for many values)."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


_powers: list[np.ndarray] = []


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word, from one running polynomial sum.

    Modulo a power of two, such sums agree for some pairs of long, regular words; words of
    more than :data:`LONG_WORD` bytes therefore get a cryptographic hash.
    """
    n = len(data)
    if not _powers or len(_powers[0]) < n + 1:
        size = max(n + 1, SLICE_BYTES + 1)
        _powers[:] = [np.cumprod(np.concatenate(
            [np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)])) for b in (_BASE, _INVERSE)]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][:n], out=total[1:])
    out = mix((total[end] - total[start]) * _powers[1][start])
    for i in np.flatnonzero(end - start > LONG_WORD):
        out[i] = int.from_bytes(blake2b(data[start[i]:end[i]], digest_size=8).digest(), "little")
    return out


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words (runs may cross texts)."""
    count = max(0, len(words) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = mix(out * _BASE + words[i:i + count])
    return out


def shingles(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``length``-word shingles, in text order, and their offsets.

    A text with fewer words, but not none, has its whole sequence as one shingle.
    """
    sizes = np.diff(first)
    counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(offsets[-1], np.uint64)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = first[text] + np.arange(len(out)) - offsets[text]  # first word of each shingle
    for n in range(1, length + 1):
        rows = np.flatnonzero(sizes[text] == n) if n < length else np.flatnonzero(
            sizes[text] >= length)
        if len(rows):
            out[rows] = sequence_hashes(words, n)[at[rows]]
    return out, offsets
