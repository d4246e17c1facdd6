"""Source mixing and token files: sums, reruns and exact round trips."""

import heapq
import os
import re
from collections import Counter

import numpy as np
import pytest

from propledger.llm import mixing, token_files
from tests.llm.rows import document_rows, documents

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def _targets(sizes, most=3):
    names = sorted(n for n in sizes if n is not None) + [None] * (None in sizes)
    weight = {n: 1 + i % 3 for i, n in enumerate(names)}
    left, free, out = sum(sizes.values()), set(names), {}
    while free:
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n for n in free if share[n] > most * sizes[n]}
        out |= {n: most * sizes[n] for n in over} if over else share
        left -= sum(most * sizes[n] for n in over)
        free = free - over if over else set()
    return out


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(0, 200)), None, s, None, 0, "")
            for i, s in enumerate(rng.choice(["a"] * 6 + ["b", "c", "é", "Z"], 3000).tolist())]
    rows += [(5000 + i, "w " * 50, None, None, None, 0, "") for i in range(100)]
    rows += [(6000, None, None, "none", None, 0, "")]
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(SPACE.findall(r[1] or ""))
    found = mixing.mixing_table(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    source, taken = {r[0]: r[3] for r in rows}, Counter()
    for r in found:
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        assert r["target"] == pytest.approx(_targets(sizes)[source[r["doc_id"]]])
    for name, target in _targets(sizes).items():
        assert abs(taken[name] - target) <= 100  # half the longest document
    again = mixing.mixing_table(documents(spark, rows).repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_mixed_corpus_repeats_rows_and_keeps_columns(spark):
    docs = documents(spark)
    copies = {r["doc_id"]: r["copies"] for r in mixing.mixing_table(docs).collect()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(
        {i: n for i, n in copies.items() if n})
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def _huffman_bits(counts):
    heap = [int(c) for c in counts]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(5)
    for n in (2, 3, 10, 500):
        counts = rng.integers(1, 1000, n)
        lengths = token_files.code_lengths(counts, 30)
        assert (counts * lengths).sum() == _huffman_bits(counts)
        assert (0.5 ** lengths).sum() == 1
    steep = np.array([1 << i for i in range(40)])
    lengths = token_files.code_lengths(steep, 8)
    assert lengths.max() == 8 and (0.5 ** lengths).sum() <= 1
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9), 3)


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 5000])
def test_code_round_trip(count):
    rng = np.random.default_rng(count)
    symbols = np.unique(rng.integers(0, 49_000, 300))
    ids = symbols[(rng.random(count) ** 4 * len(symbols)).astype(int)].astype(np.uint32)
    lengths = token_files.code_lengths(1 + np.bincount(np.searchsorted(symbols, ids),
                                                       minlength=len(symbols)), 12)
    code = token_files.Code(symbols, lengths)
    bits, checkpoints = code.encode(ids)
    assert code.decode(bits, checkpoints, count).tolist() == ids.tolist()


def test_token_files_hold_the_tokenizer_s_ids(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = str(tmp_path / "files")
    token_files.write_token_files(documents(spark), folder, path, 2)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, folder).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in sorted(document_rows()):
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        own = found.pop(row[0])
        assert np.frombuffer(own["tokens"], "<u4").tolist() == ids
        assert (own["start"], own["n_tokens"]) == (start, len(ids))
        start += len(ids)
    assert not found


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = str(tmp_path / "files")
    token_files.write_token_files(documents(spark, []), folder, path, 2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_word_encoder_holds_few_results_of_the_tokenizer_at_once(monkeypatch):
    class Tokenizer:
        most = 0

        def encode_batch_fast(self, words, add_special_tokens):
            self.most = max(self.most, len(words))
            return [type("Encoding", (), {"ids": list(word.encode())}) for word in words]

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = token_files._WordEncoder(f.read(), 2)
    encoder.tokenizer = Tokenizer()
    monkeypatch.setattr(token_files, "TOKENIZE_WORDS", 10)
    for first in (0, 50, 20):  # new words, some known ones, known ones only
        words = [str(i * 7919).encode() for i in range(first, first + 100)][:80] * 2
        end = np.cumsum([len(w) for w in words])
        start = end - [len(w) for w in words]
        ids, size = encoder(np.frombuffer(b"".join(words), np.uint8), start, end)
        assert bytes(ids.astype(np.uint8)) == b"".join(words)
        assert size.tolist() == [len(w) for w in words]
    assert encoder.tokenizer.most == 10
