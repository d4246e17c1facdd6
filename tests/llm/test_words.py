"""Periodic runs and spelling variants against plain comparisons of all places and words."""

import random
import re
from collections import Counter

import numpy as np

from propledger.llm import periodic_runs, queries, spelling_variants
from propledger.operators.joins import materialize
from tests.llm.rows import WORDS, document_rows, documents

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def expected_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)  # smaller periods come first
            at += 1
    return sorted((a, n, p) for (a, n), p in found.items())


def test_lyndon_words_and_runs_of_short_sequences():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.3:
            words = (words[:rng.randrange(1, 8)] * 30)[:len(words)]
        letters = np.unique(words, return_inverse=True)[1]
        longest = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i
                   for i in range(len(words))]
        assert periodic_runs.lyndon_lengths(letters).tolist() == longest
        for least in (2, 7):
            got = [tuple(r) for r in periodic_runs.find_runs(letters, least).tolist()]
            assert sorted(got) == expected_runs(words, least)
            assert got == sorted(got, key=lambda r: (r[0], r[2]))


def run_rows():
    rng = random.Random(4)
    rows = document_rows()
    for i in range(60):
        words = rng.choices(WORDS, k=rng.randrange(1, 60))
        part = rng.choices(WORDS, k=rng.randrange(1, 12))
        again = (part * 9)[:rng.randrange(1, 9 * len(part))]
        rows.append((3000 + i, "\t".join(words[:20] + again + words[20:] + again), *[None] * 5))
    rows.append((4000, "no " * 20_000, *[None] * 5))
    return [*rows, rows[-2]]


def test_runs_of_documents(spark):
    docs = documents(spark, run_rows()).withColumnRenamed("source", "Runs")
    got = periodic_runs.collapse_runs(docs)
    assert "Runs" not in got.columns
    texts = {r[0]: r[1] for r in run_rows()}
    rows = got.collect()
    assert len(rows) == len(run_rows())
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = ([(0, 20_000, 1)] if row["doc_id"] == 4000 else
                expected_runs(words, 12) if len(words) < 1000 else [])
        assert sorted(map(tuple, row["runs"])) == runs
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert row["n_words"] == len(words)
        assert row["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(documents(spark, [])).count() == 0


def test_longest_run_of_a_document(spark):
    text = "x " + "a b " * 8 + "y " + "c " * 16 + "z"
    docs = documents(spark, [(1, text, *[None] * 5), (2, None, *[None] * 5)])
    one, none = queries.repeated_patterns(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 1, 16, 2, 8000)
    assert none[1:6] == (0, None, None, None, None)


def expected_variants(texts):
    words = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", t or ""))
    counts = Counter()
    for word, n in words.items():
        counts[word.translate(LOWER)] += n
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        a, b = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[i + (len(a) == len(b)):] == b[i + 1:]

    form, rows = {}, {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=None)
        form[word] = best[1] if best and -best[0] >= 2 * n else None
        rows[word] = len(others)
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, rows[word], counts.get(form[word])))
    return sorted(out)


def test_spelling_variants(spark):
    rng = random.Random(6)
    letters = "abcdetéÉ"
    texts = ["Seven seven SEVEN sevn", "été Étéétés", None, "", "x" * 50_000, "ab1cdefg,cdefg-CDEFG",
             "aaaaa " * 3 + "aaaaz " * 6 + "aaazz " * 12 + "aazzz " * 24 + "azzzz " * 48]
    words = ["".join(rng.choices(letters, k=rng.choice([4, 5, 6, 7]))) for _ in range(40)]
    for word in list(words):  # made-up misspellings
        for _ in range(4):
            at, other = rng.randrange(len(word)), rng.choice(letters)
            words.append(word[:at] + rng.choice(["", other, other + word[at]]) + word[at + 1:])
    texts += [" ".join(rng.choices(words, [rng.choice([1, 3, 9, 30, 90]) for _ in words], k=300))
              for _ in range(20)]
    docs = documents(spark, [(i, t, *[None] * 5) for i, t in enumerate(texts + texts[-1:])])
    got = sorted(map(tuple, queries.word_variants(docs).collect()))
    assert got == expected_variants(texts + texts[-1:])
    assert any(r[1] and r[1] != r[2] for r in got)  # some forms lead on
    assert queries.word_variants(documents(spark, [])).count() == 0
    assert spelling_variants.count_words(docs, least_count=1, least_letters=1).count() > len(got)


def test_words_never_meet_in_the_driver(spark, monkeypatch):
    rows = [("letter", 9), ("leter", 3), ("lettre", 4), ("better", 30)]
    words = materialize(spark.createDataFrame(rows, "word string, n long"))
    monkeypatch.setattr(spelling_variants, "materialize", lambda df, purpose: df)
    found = spelling_variants.group_variants(words)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {r.word: r.root for r in found.collect()} == {
        "letter": "better", "leter": "better", "lettre": "lettre", "better": "better"}
