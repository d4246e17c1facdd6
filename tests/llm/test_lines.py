"""Dropping shared lines, against counting them in plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from propledger.llm import line_dedup
from tests.llm.rows import WORDS, document_rows, documents

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SPACE = " \t\n\r\x0b\x0c"
LEAST = 3


def line_rows(seed=1):
    """Documents that share lines, written in different ways, and the usual odd ones."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choice(WORDS) for _ in range(3)) for _ in range(12)] + ["", "  ", "É"]
    rows = document_rows()
    for i in range(60):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([x, x.upper(), x]) + rng.choice(["", "\r", "  "])
                 for x in rng.choices(shared, k=rng.choice([1, 2, 5, 40]))]
        rows.append((2000 + i, "\n".join([*lines, f"own line {i}"]), *[None] * 5))
    return [*rows, rows[-1], (None, rows[-2][1], *[None] * 5)]


def key(line):
    return line.strip(SPACE).translate(LOWER)


def expected(rows, counted):
    docs = Counter(k for r in counted for k in {key(x) for x in (r[1] or "").split("\n")} - {""})
    out = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if docs[key(x)] < LEAST]
        out.append((r[0] or -1, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def found(docs, index):
    rows = line_dedup.drop_repeated_lines(docs, index, keep=["doc_id"]).collect()
    return sorted((r["doc_id"] or -1, r["n_lines"], r["n_dropped"], r["kept_text"]) for r in rows)


@pytest.mark.parametrize("filter_bytes", [line_dedup.FILTER_BYTES, 0])
def test_shared_lines_go_and_come_back(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", filter_bytes)  # 0: look up by a join
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    rows = line_rows()
    first, second = rows[::2], rows[1::2]
    index = line_dedup.add_documents(line_dedup.empty_index(spark, LEAST), documents(spark, first))
    assert found(documents(spark, first), index) == expected(first, first)
    both = line_dedup.add_documents(index, documents(spark, second))
    assert both.shards > 1
    assert found(documents(spark, rows), both) == expected(rows, rows)
    again = line_dedup.remove_documents(both, documents(spark, second))
    assert sorted(map(tuple, again.counts.collect())) == sorted(map(tuple, index.counts.collect()))
    assert found(documents(spark, first), again) == expected(first, first)


def test_no_documents_and_columns_of_the_same_name(spark):
    index = line_dedup.add_documents(line_dedup.empty_index(spark), documents(spark, []))
    assert line_dedup.drop_repeated_lines(documents(spark, []), index).count() == 0
    docs = documents(spark).selectExpr("doc_id", "text", "source as N_Lines", "lang as key")
    index = line_dedup.add_documents(line_dedup.empty_index(spark), docs)
    out = line_dedup.drop_repeated_lines(docs, index)
    assert out.columns == ["doc_id", "text", "key", "n_lines", "n_dropped", "kept_text"]
    assert out.count() == docs.count()


def test_filter_takes_in_and_gives_back():
    rng = np.random.default_rng(5)
    keys = rng.integers(1, 1 << 63, (50_000, 2)).astype(np.uint64)
    slots = np.zeros((1 << 14, 4), np.uint16)
    assert line_dedup._insert(slots, keys[:40_000])
    assert line_dedup._holds(slots, keys[:40_000], 0, len(slots)).all()
    assert line_dedup._holds(slots, keys[40_000:], 0, len(slots)).mean() < 0.001
    line_dedup._remove(slots, keys[:20_000])
    assert line_dedup._holds(slots, keys[20_000:40_000], 0, len(slots)).all()
    assert (slots > 0).sum() == 20_000
    assert not line_dedup._insert(np.zeros((1, 4), np.uint16), keys[:5])
