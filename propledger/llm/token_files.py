"""Token ids in compact files: canonical Huffman codes, decoded in independent blocks.

Writing: texts become token ids, ids are counted over the whole corpus, and the counts
give a Huffman code whose lengths are limited so that one table lookup decodes a
token. The code is canonical: its lengths alone define it. The files are Parquet; each
row is a block of whole documents, in ascending order of document id, with the bits of
their ids and a checkpoint (a bit offset) every few hundred ids. A block needs nothing
but the code lengths, and all its checkpoints are decoded side by side with numpy.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.llm.arrow_text import (LOWER, NOT_SPACE, add_text_columns, limit_batches, utf8,
                                       word_hashes, word_spans)
from propledger.operators.joins import materialize

#: Ids in a block, unless a single document has more.
BLOCK_IDS = 1 << 18

#: Ids between two checkpoints.
CHECKPOINT_IDS = 256

#: Words whose ids a Python process remembers, about 30 bytes each.
CACHED_WORDS = 1_000_000

#: Words given to the tokenizer at once; it returns about a kilobyte for each.
TOKENIZE_WORDS = 2_000

_BLOCK = ("part int, block int, first_id long, ids long, doc_ids binary, doc_lengths binary, "
          "checkpoints binary, bits binary")


# ---- tokenizing -----------------------------------------------------------------------

def bytes_per_id(tokenizer_file: str) -> int:
    """2 if every id of the tokenizer fits into 16 bits, else 4."""
    from tokenizers import Tokenizer

    return 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab().values()) < 1 << 16 else 4


class _WordEncoder:
    """Ids of words, with a memory for the words that were met first."""

    def __init__(self, definition: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.kind = Tokenizer.from_str(definition), np.dtype(f"<u{width}")
        self.hashes = np.zeros(0, np.uint64)  # sorted, with the place of each word's ids
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)

    def tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in a row, and how many each word has."""
        ids, size = [np.zeros(0, self.kind)], [np.zeros(0, np.int32)]
        for i in range(0, len(words), TOKENIZE_WORDS):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                words[i:i + TOKENIZE_WORDS], add_special_tokens=False)]
            size.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), self.kind))
        return np.concatenate(ids), np.concatenate(size)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        hashes, first, which = np.unique(word_hashes(data, start, end), return_index=True,
                                         return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        new = first[~known]
        # Frequent words come early and so stay in memory; the others are forgotten again.
        ids, size = self.tokenize([data[a:b].tobytes().decode()
                                   for a, b in zip(start[new], end[new])])
        all_ids = np.concatenate([self.ids, ids])
        begin, sizes = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        begin[known], sizes[known] = self.begin[at[known]], self.size[at[known]]
        begin[~known], sizes[~known] = len(self.ids) + np.cumsum(size) - size, size
        if len(self.hashes) < CACHED_WORDS:
            place = at[~known]
            self.hashes = np.insert(self.hashes, place, hashes[~known])
            self.begin = np.insert(self.begin, place, begin[~known])
            self.size = np.insert(self.size, place, size)
            self.ids = all_ids
        size = sizes[which]
        before = np.cumsum(size) - size
        source = np.repeat(begin[which] - before, size)
        source += np.arange(len(source))
        return all_ids[source], size


#: One encoder per Python process; Spark reuses a process for many tasks.
@functools.lru_cache(maxsize=1)
def _encoder(definition: str, width: int) -> _WordEncoder:
    return _WordEncoder(definition, width)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every piece to tokenize, and each text's first piece.

    Besides white space, a piece ends between an ASCII letter and a mark that never joins
    it in one token.
    """
    start, end, _ = word_spans(data, offsets, _WORD)
    kind, cut = _KIND[data], np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = (kind[1:] ^ kind[:-1]) == 3  # a letter beside a mark
    cut[offsets] = False
    starts, ends = cut.copy(), cut
    starts[start] = True
    ends[end] = True
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends), np.searchsorted(start, offsets)


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, tokens)``: each text's ids and then ``end_id``, in binary.

    An id takes two bytes if the vocabulary allows it, else four (``bytes_per_id``). The
    tokenizer must ignore case, drop white space, and split words from punctuation before
    it merges, as word-level BPE does. Then each distinct word is tokenized once and its
    ids are reused.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    width = bytes_per_id(tokenizer_file)

    def setup():
        encoder = _encoder(definition, width)

        def encode(texts: pa.Array) -> list:
            data, offsets = utf8(texts)
            if b"<|" not in data.tobytes():  # special tokens are spelled in one case
                data = LOWER[data]
            start, end, first = _pieces(data, offsets)
            ids, size = encoder(data, start, end)
            so_far = np.concatenate([[0], np.cumsum(size)])
            ids = np.insert(ids, so_far[first[1:]], end_id)
            count = np.diff(so_far[first]) + 1
            ends = np.concatenate([[0], np.cumsum(count)])
            return [count, pa.Array.from_buffers(
                pa.binary(), len(count),
                [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(ids)])]
        return encode

    return add_text_columns(docs, "n_tokens long, tokens binary", setup, text_col, [id_col])


#: All but blank, tab, line feed and carriage return.
_WORD = NOT_SPACE.copy()
_WORD[[0x0B, 0x0C]] = True

#: 1 for ASCII letters, 2 for marks that are tokens apart from a letter beside them.
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[[*b",.;:!?()%$&*#-"]] = 2


# ---- the code -------------------------------------------------------------------------

def count_ids(tokens: DataFrame, width: int) -> DataFrame:
    """``(id, n)`` over all documents; each task sends every id at most once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            ids = _ids(batch.column(0), width)
            seen = np.bincount(ids, minlength=len(total)).astype(np.int64)
            seen[:len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return (tokens.select("tokens").mapInArrow(count, "id long, n long")
                  .groupBy("id").agg(F.sum("n").alias("n")))


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Bits per symbol of the best prefix code with at most ``most`` bits (package-merge)."""
    n = len(counts)
    if n == 1:
        return np.ones(1, np.int64)
    if n > 1 << most:
        raise ValueError(f"{n} symbols do not fit into codes of {most} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    merged, single = weights, [np.ones(n, dtype=bool)]
    for _ in range(most - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        single.append(rank < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for alone in reversed(single):  # each chosen symbol costs one more bit
        symbols = int(alone[:take].sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code words that ``lengths`` define: shorter first, then by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    longest = int(lengths.max())
    room = np.int64(1) << (longest - lengths[order])
    codes = np.empty(len(lengths), np.int64)
    codes[order] = (np.cumsum(room) - room) >> (longest - lengths[order])
    return codes


class Code:
    """Encode and decode with the canonical code of ``symbols`` with these ``lengths``."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.longest = int(lengths.max()) if len(lengths) else 1
        top = int(symbols.max()) + 1 if len(symbols) else 1
        self.length_of, self.code_of = np.zeros(top, np.int64), np.zeros(top, np.uint64)
        self.length_of[symbols] = lengths
        self.code_of[symbols] = canonical_codes(lengths) if len(lengths) else 0
        # Every bit pattern of the longest length starts with one code word.
        order = np.lexsort((np.arange(len(lengths)), lengths))
        room = np.int64(1) << (self.longest - lengths[order])
        self.table = np.zeros(1 << self.longest, np.int64)
        self.table[:room.sum()] = np.repeat(symbols[order] << 6 | lengths[order], room)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits as big-endian 32-bit words, and the bit offset of every checkpoint."""
        length = self.length_of[ids]
        end = np.cumsum(length)
        at = end - length
        word, used = at >> 5, at & 31
        bits = self.code_of[ids] << (64 - used - length).astype(np.uint64)
        size = (int(end[-1]) >> 5) + 2 if len(ids) else 0
        # Codes do not overlap, so sums of at most 32 bits put them together exactly.
        out = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), size)
        out = out + np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return out.astype(np.uint32).astype(">u4"), at[::CHECKPOINT_IDS]

    def decode(self, bits: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids, decoded from all checkpoints at once."""
        if not count:
            return np.zeros(0, np.uint32)
        words = np.concatenate([bits.astype(np.uint64), np.zeros(2, np.uint64)])
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, last = checkpoints.astype(np.int64), len(pairs) - 1
        out = np.empty((min(count, CHECKPOINT_IDS), len(at)), np.uint32)
        for i in range(len(out)):
            seen = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
            entry = self.table[(seen >> np.uint64(64 - self.longest)).astype(np.int64)]
            out[i] = entry >> 6
            at += entry & 63
        return out.T.ravel()[:count]


# ---- files ----------------------------------------------------------------------------

def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts to ``folder``: ``blocks``, ``parts`` and ``code``.

    ``blocks`` is described above; ``part`` and ``block`` number them in document order.
    ``parts`` has the ids before each part, ``code`` the bits per id. NULL text counts as
    empty and has only the end id. A row without a document id comes first, as do ties in
    any order. An empty table gives no blocks.
    """
    spark = docs.sparkSession
    tokens = materialize(token_ids(docs, tokenizer_file, end_id, id_col, text_col), "token-ids")
    # At most one row per entry of the vocabulary.
    width = bytes_per_id(tokenizer_file)
    rows = count_ids(tokens, width).orderBy("id").collect()
    symbols = np.array([r["id"] for r in rows], np.int64)
    most = max(16, int(len(rows)).bit_length() + 2)
    lengths = code_lengths(np.array([r["n"] for r in rows]), most) if rows else symbols
    spark.createDataFrame([(int(s), int(n)) for s, n in zip(symbols, lengths)],
                          "id long, bits int").coalesce(1).write.parquet(f"{folder}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, held, size, block, first = Code(symbols, lengths), [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal held, size, block, first
            ids = np.concatenate([x[2] for x in held])
            bits, checkpoints = code.encode(ids)
            raw = [np.array([x[1] for x in held], np.int64), np.array([len(x[2]) for x in held]),
                   checkpoints, bits]
            row = [held[0][0], block, first, len(ids), *[x.tobytes() for x in raw]]
            held, size, block, first = [], 0, block + 1, first + len(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, _BLOCK_TYPES)], _BLOCK_NAMES)

        for batch in batches:
            part, doc, tokens = (batch.column(i) for i in range(3))
            ids, ends = _ids(tokens, width), utf8(tokens)[1] // width
            for i, (p, d) in enumerate(zip(part.to_pylist(), doc.to_pylist())):
                one = ids[ends[i]:ends[i + 1]]
                if held and size + len(one) > BLOCK_IDS:
                    yield flush()
                held.append((p, _NO_ID if d is None else d, one))
                size += len(one)
        if held:
            yield flush()

    ordered = (tokens.select(F.col(id_col).cast("long").alias("doc"), "tokens")
                     .repartitionByRange("doc").sortWithinPartitions("doc")
                     .select(F.spark_partition_id().alias("part"), "doc", "tokens"))
    ordered.mapInArrow(pack, _BLOCK).write.parquet(f"{folder}/blocks")
    # One number per part gives the ids before it.
    parts, before, out = spark.read.parquet(f"{folder}/blocks"), 0, []
    for part, ids in parts.groupBy("part").agg(F.sum("ids")).orderBy("part").collect():
        out.append((part, before))
        before += ids
    spark.createDataFrame(out, "part int, before long").coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens, crc32`` of every document in ``folder``.

    ``start`` counts the ids of all documents before it; ``tokens`` are the ids as
    little-endian 32-bit integers, and ``crc32`` is their checksum.
    """
    limit_batches(spark)
    rows = spark.read.parquet(f"{folder}/code").orderBy("id").collect()
    symbols = np.array([r["id"] for r in rows], np.int64)
    lengths = np.array([r["bits"] for r in rows], np.int64)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(symbols, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                docs, sizes, checkpoints = (np.frombuffer(row[c], np.int64) for c in (
                    "doc_ids", "doc_lengths", "checkpoints"))
                ids = code.decode(np.frombuffer(row["bits"], ">u4"), checkpoints, row["ids"])
                ends = np.cumsum(sizes)
                raw = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == _NO_ID),
                     pa.array(row["before"] + row["first_id"] + ends - sizes), pa.array(sizes),
                     pa.array(raw, pa.binary()), pa.array([zlib.crc32(x) for x in raw], pa.int64())],
                    ["doc_id", "start", "n_tokens", "tokens", "crc32"])

    # One row per part: as many as the writer had tasks.
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))
    return spark.read.parquet(f"{folder}/blocks").join(parts, "part").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, tokens binary, crc32 long")


_NO_ID = np.iinfo(np.int64).min
_BLOCK_NAMES = [x.split()[0] for x in _BLOCK.split(", ")]
_BLOCK_TYPES = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]
                for x in _BLOCK.split(", ")]


def _ids(column: pa.Array, width: int) -> np.ndarray:
    """The ids of all rows of a binary column in a row."""
    data, _ = utf8(column)
    return np.frombuffer(data.tobytes(), f"<u{width}")
