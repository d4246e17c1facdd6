"""Exact dedup and the n-gram join against pairwise comparison."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from propledger.llm import exact_dedup, ngram_join, queries
from tests.llm.rows import document_rows, documents

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def test_exact_dedup_keeps_the_largest_id(spark):
    groups = defaultdict(list)
    for row in document_rows():
        groups[(row[1] or "").translate(LOWER)].append(row[0])
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(documents(spark)).collect()}
    assert len(found) == len(document_rows())
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), i == max(ids))
            assert bytes(row["digest"]) == hashlib.sha256(text.encode()).digest()


def test_exact_dedup_of_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a", *[None] * 5), (3, "A", *[None] * 5), (3, "A", *[None] * 5),
            (None, "b", *[None] * 5)]
    found = exact_dedup.deduplicate(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
    assert exact_dedup.deduplicate(documents(spark, [])).count() == 0


def test_index_tells_members_from_strangers(spark):
    known = spark.range(3000).selectExpr("unhex(sha2(string(id), 256)) digest", "id keep_id",
                                         "1L group_size")
    new = spark.range(2000, 5000).selectExpr("unhex(sha2(string(id), 256)) digest", "id - 1 keep_id",
                                             "2L group_size")
    index = exact_dedup.build_index(known, 4)
    assert index.count() == 4
    merged = exact_dedup.look_up(new, index, 4).collect()
    by_digest = {bytes(r["digest"]): (r["keep_id"], r["group_size"]) for r in merged}
    assert len(merged) == len(by_digest) == 5000
    for i in range(5000):
        expected = (i, 1) if i < 2000 else (i, 3) if i < 3000 else (i - 1, 2)
        assert by_digest[hashlib.sha256(str(i).encode()).digest()] == expected


def _expected_links(rows, length, similar):
    sets = {}
    for row in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").translate(LOWER))
        sets[row[0]] = ({tuple(w[i:i + length]) for i in range(len(w) - length + 1)}
                        if len(w) >= length else {tuple(w)} if w else set())
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a != b and both and 100 * both >= similar * len(sets[a] | sets[b]):
                links[a].add(b)
    component = {}
    for a in sorted(sets):
        left = [a]
        while left:
            x = left.pop()
            if x not in component:
                component[x] = a
                left.extend(links[x])
    return {a: (len(sets[a]), component[a], len(links[a])) for a in sets}


@pytest.mark.parametrize("block_docs", [3, 1024])
@pytest.mark.parametrize("length,similar", [(4, 85), (5, 80), (2, 60)])
def test_similar_components_match_all_pairs(spark, monkeypatch, block_docs, length, similar):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(ngram_join, "BUCKET_DOCS", block_docs)
    found = ngram_join.similar_components(documents(spark), length=length, similar=similar).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found
            } == _expected_links(document_rows(), length, similar)


def test_corpus_keeps_one_of_documents_that_are_four_fifths_alike(spark):
    def words(name, n):
        return [f"{name}{i}" for i in range(n)]

    longer, changed, other = words("a", 1000), words("b", 1000), words("c", 1000)
    texts = {1: longer, 2: longer + words("more", 210),  # 0.826 alike
             3: changed, 4: [f"new{i}" if i % 45 == 22 else w for i, w in enumerate(changed)],  # 0.801
             5: other, 6: other + words("more", 260)}  # 0.793, too far apart
    rows = [(i, " ".join(w), *[None] * 5) for i, w in texts.items()]
    kept = queries.drop_similar(spark, documents(spark, rows), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 5, 6]


def test_similar_components_of_an_empty_table(spark):
    assert ngram_join.similar_components(documents(spark, [])).count() == 0


def test_overlaps_add_up_over_fragments(monkeypatch):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(30)]
    whole = ngram_join._compare(sets, None, 40)
    monkeypatch.setattr(ngram_join, "FRAGMENT", 7)
    parts = ngram_join._compare(sets, None, 40)
    assert [x.tolist() for x in whole] == [x.tolist() for x in parts]
    expected = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j
                and 100 * len(np.intersect1d(a, b)) >= 40 * len(np.union1d(a, b))]
    assert list(zip(*(x.tolist() for x in whole))) == expected
