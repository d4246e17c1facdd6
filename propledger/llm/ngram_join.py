"""Link documents whose word n-gram sets overlap, by vertical partitioning.

The n-grams have one global order, rare ones first. Two sets with a Jaccard similarity of
``t`` must share an n-gram among the first ``(1 - t)`` of either, so only documents that
do are compared:

1. Documents with equal sets become one class, and only its representative goes on.
2. Large sets are cut by hash range into pieces of some 64 n-grams. Similar sets are as
   similar in one of their pieces at least, and share an early n-gram of that piece. The
   piece's outline says how many of its n-grams lie in each of 64 cells. The differences of
   two outlines add up to no more than the n-grams in which the pieces differ, so pieces with
   too different outlines aren't similar. Documents that may have a similar piece form
   families.
3. The sets of a family are compared in blocks of bounded size. The global order is cut
   into fragments; each fragment gives the partial overlaps of all pairs at once, as a
   matrix product, and the sum over the fragments is the overlap of a pair.

Only one row per document leaves a block: the documents it is linked to are counted, and
one of them stands for its part of the component. Nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propledger.llm.arrow_text import (LOWER, NOT_SPACE, add_text_columns, limit_batches, mix,
                                       shingles, text_slices, utf8, word_hashes, word_spans)
from propledger.llm.hot_groups import join_groups
from propledger.operators.graph import connected_components
from propledger.operators.joins import broadcast_if_small, materialize

#: Two documents link at this similarity, in per cent, or more.
SIMILAR = 85

#: Words per n-gram.
LENGTH = 4

#: Counters that estimate how frequent n-grams are. The estimate only sets the order.
COUNTERS = 1 << 21
_CHUNKS = 64

#: N-grams in a piece of a set, on average at least, and cells of its outline.
PIECE, CELLS = 64, 64

#: Documents with one early n-gram in common that are looked at together.
BUCKET_DOCS = 512

#: Documents and n-grams that one side of a comparison holds at most (but one document).
BLOCK_DOCS, BLOCK_NGRAMS = 1024, 2_000_000

#: N-grams in one fragment of a comparison.
FRAGMENT = 2048


def _sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams (hashes), sorted, and where each text's begin."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    start, end, first = word_spans(data, offsets, NOT_SPACE)
    grams, ends = shingles(word_hashes(data, start, end), first, length)
    for a, b in zip(ends[:-1], ends[1:]):
        grams[a:b].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    new[ends[:-1][ends[:-1] < len(grams)]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[ends]


def ngram_frequency(docs: DataFrame, text_col: str, length: int) -> np.ndarray:
    """For each counter, the power of two of the n-grams that hash to it, over all ``docs``."""
    limit_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")))
    shift = np.uint64(64 - (COUNTERS.bit_length() - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for piece in text_slices(batch):
                grams, _ = _sets(piece.column(0), length)
                np.add.at(total, (grams >> shift).astype(np.int64), 1)
        chunks = np.minimum(total, 0xFFFFFFFF).astype(np.uint32).reshape(_CHUNKS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_CHUNKS), pa.int32()),
             pa.array([c.tobytes() for c in chunks], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(counts, np.uint32).astype(np.float64)
                total[chunk] = total.get(chunk, 0) + counts
        for chunk, counts in total.items():
            powers = np.log2(counts + 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int32()), pa.array([powers.tobytes()], pa.binary())],
                ["chunk", "counts"])

    kind = "chunk int, counts binary"
    rows = (texts.mapInArrow(count, kind).repartition(_CHUNKS, "chunk")
                 .mapInArrow(add, kind).orderBy("chunk").collect())
    if not rows:
        return np.zeros(COUNTERS, np.uint8)
    return np.frombuffer(b"".join(r["counts"] for r in rows), np.uint8)


def _pieces(grams: np.ndarray, ends: np.ndarray, rank: np.ndarray, similar: int) -> pa.Array:
    """For each set, its pieces with their outlines and early n-grams.

    Two sets meet in pieces for the size of the smaller one. So a set is cut for its own size
    and, if that makes another number of pieces, for the least size of a similar one.
    """
    sizes = np.diff(ends)
    most, least = (np.log2(np.maximum(n // PIECE, 1)).astype(np.int64)
                   for n in (sizes, -(-sizes * similar // 100)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sets, rows = [np.zeros(0, np.int64)], [pa.array([], _PIECE)]
    for back in range((most - least).max(initial=-1) + 1):
        chosen = (most - back >= least)[owner]
        own, g = owner[chosen], grams[chosen]
        if not len(g):
            continue
        bits = (most - back)[own].astype(np.uint64)
        part = np.uint64(1) << bits | g >> np.uint64(1) >> np.uint64(63) - bits
        start = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(part, prepend=0) != 0))
        n = np.diff(np.append(start, len(g)))
        piece = np.repeat(np.arange(len(n)), n)
        cell = (g << bits >> _CELL_BITS).astype(np.int64)
        # Cutting counts off at 255 can only bring outlines closer.
        outline = np.minimum(np.bincount(piece * CELLS + cell, minlength=len(n) * CELLS), 255)
        order = np.lexsort((rank[chosen], piece))
        early = n + (-n * similar // 100) + 1  # a similar piece shares more than the others
        first = order[np.arange(len(g)) - start[piece] < early[piece]]
        sets.append(own[start])
        rows.append(pa.StructArray.from_arrays([
            pa.array(part[start].astype(np.int64)), pa.array(n.astype(np.int32)),
            pa.FixedSizeBinaryArray.from_buffers(pa.binary(CELLS), len(n), [
                None, pa.py_buffer(outline.astype(np.uint8))]).cast(pa.binary()),
            pa.ListArray.from_arrays(np.append(0, np.cumsum(early)).astype(np.int32),
                                     pa.array(g[first].view(np.int64)))], fields=list(_PIECE)))
    of = np.concatenate(sets)
    order = np.argsort(of, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(of[order], np.arange(len(sizes) + 1)).astype(np.int32),
        pa.concat_arrays(rows).take(pa.array(order)))


def _outlined(docs: DataFrame, frequency: np.ndarray, id_col: str, text_col: str, length: int,
              similar: int) -> DataFrame:
    """``id, n_shingles, set_key`` and the pieces by which a document can be found."""
    shift = np.uint64(64 - (COUNTERS.bit_length() - 1))

    def setup():
        def find(texts: pa.Array) -> list:
            grams, ends = _sets(texts, length)
            rank = frequency[(grams >> shift).astype(np.int64)].astype(np.uint64)
            rank = rank << np.uint64(58) | mix(grams) >> np.uint64(6)
            # Sums over a set: equal for equal sets, and else different in some bit.
            keys = [np.array([own.sum(), (own * own | np.uint64(1)).sum(), len(own)],
                             np.uint64).tobytes() if len(own) else None
                    for own in (grams[a:b] for a, b in zip(ends[:-1], ends[1:]))]
            return [np.diff(ends).astype(np.int64), pa.array(keys, pa.binary()),
                    _pieces(grams, ends, rank, similar)]
        return find

    fields = ("n_shingles long, set_key binary, "
              "pieces array<struct<part: long, n: int, outline: binary, early: array<long>>>")
    return add_text_columns(docs, fields, setup, text_col, [id_col])


_PIECE = pa.struct([("part", pa.int64()), ("n", pa.int32()), ("outline", pa.binary()),
                    ("early", pa.list_(pa.int64()))])
_CELL_BITS = np.uint64(64 - (CELLS.bit_length() - 1))


def _near(sizes: np.ndarray, outlines: np.ndarray, a, b, similar: int) -> np.ndarray:
    """Whether sets ``a`` and ``b`` can be similar enough, by their sizes and outlines."""
    total = sizes[a] + sizes[b]
    apart = np.abs(outlines[a].astype(np.int16) - outlines[b]).sum(axis=-1, dtype=np.int64)
    return ((100 * np.minimum(sizes[a], sizes[b]) >= similar * np.maximum(sizes[a], sizes[b]))
            & ((100 + similar) * apart <= (100 - similar) * total))


def _family_edges(table: pa.Table, similar: int) -> pa.Table:
    """Links ``src, dst`` that connect what may be similar within each bucket of ``table``."""
    table = table.sort_by([("bucket", "ascending"), ("id", "ascending")])
    bucket, ids, sizes = (table[c].to_numpy() for c in ("bucket", "id", "n"))
    outlines = np.frombuffer(b"".join(table["outline"].to_pylist()), np.uint8).reshape(-1, CELLS)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    count = np.diff(np.append(first, len(ids)))
    pairs = first[count == 2]
    pairs = pairs[_near(sizes, outlines, pairs, pairs + 1, similar)]
    edges, family = {*zip(ids[pairs].tolist(), ids[pairs + 1].tolist())}, {}

    def root(i: int) -> int:
        while (up := family.get(i, i)) != i:
            family[i] = i = family.get(up, up)
        return i

    for a, b in edges:
        family[root(b)] = root(a)
    for a, n in zip(first[count > 2].tolist(), count[count > 2].tolist()):
        if len({root(i) for i in ids[a:a + n].tolist()}) == 1:
            continue  # copies share many n-grams
        left = np.arange(a, a + n)
        while len(left) > 1:
            start, left = left[0], left[1:]
            open_ends = [start]
            while open_ends and len(left):
                near = _near(sizes, outlines, open_ends.pop(), left, similar)
                open_ends += left[near].tolist()
                for i in ids[left[near]].tolist():
                    if root(i) != root(int(ids[start])):
                        edges.add((int(ids[start]), i))
                        family[root(i)] = root(int(ids[start]))
                left = left[~near]
    src, dst = zip(*edges) if edges else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _compare(left: list, right: list | None, similar: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (places in ``left`` and ``right``, or within ``left``) that are similar enough."""
    both = left + (right or [])
    sizes = np.array([len(s) for s in both])
    grams = np.concatenate(both)
    owner = np.repeat(np.arange(len(both), dtype=np.int32), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    del order, grams  # a block has millions of n-grams
    place = np.cumsum(new, dtype=np.int32) - 1
    shared = (np.bincount(place) > 1)[place]  # an n-gram of one document overlaps with none
    owner, place = owner[shared], np.cumsum(new[shared], dtype=np.int32) - 1
    n = len(left)
    overlap = np.zeros((n, len(both) - n if right else n), np.float32)
    cuts = np.searchsorted(place, np.arange(0, (place[-1] + 1 if len(place) else 0) + FRAGMENT,
                                            FRAGMENT))
    for a, b in zip(cuts[:-1], cuts[1:]):  # partial overlaps of one fragment after another
        if a < b:
            has = np.zeros((len(both), place[b - 1] - place[a] + 1), np.float32)
            has[owner[a:b], place[a:b] - place[a]] = 1
            overlap += has[:n] @ (has[n:] if right else has).T
    own, other = sizes[:n, None], (sizes[n:] if right else sizes)[None, :]
    linked = 100 * overlap.astype(np.int64) >= similar * (own + other - overlap.astype(np.int64))
    if not right:
        linked &= ~np.eye(n, dtype=bool)
    return np.nonzero(linked)


def _links(table: pa.Table, similar: int) -> pa.Table:
    """Links within each family of a group, or between its two blocks, one row per document."""
    family, side = table["family"].to_numpy(), table["side"].to_numpy()
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    grams = table["grams"].combine_chunks()
    data, ends = utf8(grams)
    data = data.view(np.uint64)
    sets = [data[a:b] for a, b in zip(ends[:-1] // 8, ends[1:] // 8)]
    within = table["within"].to_numpy()
    order = np.lexsort((ids, side, family))
    out = []
    for rows in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
        left, right = rows[side[rows] == 0], rows[side[rows] == 1]
        if not within[rows[0]] and not (len(left) and len(right)):
            continue  # the other block has no documents
        a, b = _compare([sets[i] for i in left], [sets[i] for i in right] or None, similar)
        a, b = left[a], (right if len(right) else left)[b]
        if len(right):
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        label = ids.copy()  # smallest id reachable within the group
        while len(a):
            least = label.copy()
            np.minimum.at(least, a, label[b])
            if (least == label).all():
                break
            label = least
        linked = np.unique(a)
        out.append((ids[linked], label[linked], links[linked]))
    columns = [np.concatenate(x) if out else np.zeros(0, np.int64)
               for x in (zip(*out) if out else [()] * 3)]
    return pa.table(dict(zip(("id", "linked_to", "n_links"), columns)))


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       length: int = LENGTH, similar: int = SIMILAR) -> DataFrame:
    """``id, n_shingles, component_id, n_links`` for every row of ``docs``.

    A document's set holds its distinct runs of ``length`` words (split at ASCII white
    space, A-Z in lower case); with fewer words, the whole sequence. Two documents link if
    their sets' intersection is at least ``similar`` per cent of the union.
    ``component_id`` is the smallest id that can be reached over links, ``n_links`` the
    number of linked rows. NULL and empty texts have no n-grams and no links. A row without
    an id takes part only as a copy of a row with one. An empty table gives no rows.
    """
    frequency = ngram_frequency(docs, text_col, length)
    found = materialize(_outlined(docs, frequency, id_col, text_col, length, similar), "ngram-sets")
    classes = materialize(found.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min(id_col).cast("long").alias("__rep"), F.count(F.lit(1)).alias("__copies"),
        F.first("n_shingles").alias("__n")), "ngram-classes")

    reps = broadcast_if_small(classes.where(F.col("__rep").isNotNull()).select("__rep"))
    found_reps = found.join(reps, F.col(id_col) == F.col("__rep"))
    families = materialize(connected_components(_may_link(found_reps, similar)), "ngram-families")
    links = materialize(_family_links(docs, families, classes, id_col, text_col, length, similar),
                        "ngram-links")
    components = connected_components(
        links.where(F.col("id") != F.col("linked_to"))
             .select(F.col("linked_to").alias("src"), F.col("id").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("__linked"))
    named = materialize(
        classes.join(components, F.col("__rep") == F.col("vertex"), "left")
               .join(counts, F.col("__rep") == F.col("id"), "left")
               .select("set_key", "__copies", F.coalesce("component", "__rep").alias("component_id"),
                       (F.coalesce("__linked", F.lit(0)) + F.col("__copies") - 1).alias("n_links")),
        "ngram-components")
    rows = found.select(id_col, "n_shingles", "set_key")
    total = rows.count()
    columns = [id_col, "n_shingles", "component_id", "n_links"]
    alone = rows.where(F.col("set_key").isNull()).select(
        id_col, "n_shingles", F.col(id_col).cast("long").alias("component_id"),
        F.lit(0).cast("long").alias("n_links"))
    return (join_groups(rows.where(F.col("set_key").isNotNull()), named, "set_key", "__copies", total)
            .select(*columns).unionByName(alone))


def _may_link(reps: DataFrame, similar: int) -> DataFrame:
    """Links that connect all representatives that may be similar."""
    pieces = reps.select("__rep", F.inline("pieces"))
    grams = (pieces.select("__rep", "part", F.explode("early").alias("gram"))
                   .withColumn("gram", F.xxhash64("part", "gram")))
    shared = materialize(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("docs"))
                              .where(F.col("docs") > 1), "ngram-shared")
    rows = shared.agg(F.sum("docs")).first()[0] or 0
    # A frequent n-gram's documents are dealt to blocks, and every two blocks meet.
    blocks = F.ceil(F.col("docs") / BUCKET_DOCS).cast("int")
    block = F.pmod(F.xxhash64("__rep"), F.col("blocks")).cast("int")
    placed = (grams.join(shared.select("gram", blocks.alias("blocks")), "gram")
                   .withColumn("block", block)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .where((F.col("blocks") == 1) | (F.col("block") != F.col("other")))
                   .select("__rep", "part", F.xxhash64("gram", F.least("block", "other"),
                                                       F.greatest("block", "other")).alias("bucket")))
    return (placed.join(pieces.drop("early"), ["__rep", "part"])
                  .select("bucket", F.col("__rep").alias("id"), "n", "outline",
                          F.pmod("bucket", F.lit(rows // 50_000 + 8)).alias("task"))
                  .groupBy("task").applyInArrow(lambda table: _family_edges(table, similar),
                                                "src long, dst long"))


def _family_links(docs: DataFrame, families: DataFrame, classes: DataFrame, id_col: str,
                  text_col: str, length: int, similar: int) -> DataFrame:
    """``id, linked_to, n_links`` of the representatives that have links."""
    members = families.join(classes, F.col("vertex") == F.col("__rep"))
    sizes = materialize(members.groupBy("component").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("__n").alias("grams")), "ngram-family-sizes")
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("grams") / BLOCK_NGRAMS))
    sizes = sizes.select("component", blocks.cast("int").alias("blocks"), "grams")
    total = sizes.agg(F.sum("grams")).first()[0] or 0
    groups = total // BLOCK_NGRAMS * 4 + 8  # small families share a group
    placed = (members.join(broadcast_if_small(sizes.drop("grams")), "component")
                     .select(F.col("vertex").alias("__member"), F.col("component").alias("family"),
                             F.col("__copies").alias("copies"), "blocks",
                             F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int").alias("block")))
    placed = materialize(placed, "ngram-members")

    def setup():
        def sets(texts: pa.Array) -> list:
            grams, ends = _sets(texts, length)
            return [pa.array([grams[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])],
                             pa.binary())]
        return sets

    joined = docs.select(F.col(id_col).alias("__doc"), F.col(text_col).alias("__text")).join(
        broadcast_if_small(placed), F.col("__doc") == F.col("__member"))
    whole = add_text_columns(joined, "grams binary", setup, "__text",
                             ["__member", "family", "copies", "blocks", "block"])
    # Each pair of blocks meets in one group: block b is the left side of the pairs (b, c)
    # and the right side of (a, b). A family of one block has only the pair (0, 0).
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    spread = whole.withColumn("other", F.explode(others)).select(
        F.col("__member").cast("long").alias("id"), "family", "copies", "grams",
        (F.col("other") < F.col("block")).cast("int").alias("side"),
        (F.col("other") == F.col("block")).alias("within"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(groups)))
         .otherwise(F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")))
         .alias("group"))
    return spread.groupBy("group").applyInArrow(
        lambda table: _links(table, similar), "id long, linked_to long, n_links long")
