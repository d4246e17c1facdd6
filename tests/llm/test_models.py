"""Language, toxicity and quality models: accuracy on rows they did not learn from."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from propledger.llm import language, quality, toxicity
from tests.llm.rows import WORDS, documents, sentence

LANGUAGES = {"aa": "the and ing tion er that with for", "bb": "der die und ung lich keit ein sch",
             "cc": "que los ción ado mente para una"}


def _labelled(seed, n):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lang = rng.choice(list(LANGUAGES))
        parts = LANGUAGES[lang].split()
        text = " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.choice(
            [5, 20, 80])))
        out.append((i, text, lang, "s", None, 0, ""))
    return out


def test_language_of_unseen_texts(spark):
    profiles = language.learn_profiles(documents(spark, _labelled(1, 300)))
    assert sorted(profiles) == sorted(LANGUAGES)
    odd = [(1000, None), (1001, ""), (1002, "123 !?"), (1003, "日本語"), (1004, "½ ² ①")]
    unseen = _labelled(2, 200) + [(i, t, None, None, None, 0, "") for i, t in odd]
    found = {r["doc_id"]: r for r in
             language.identify_language(documents(spark, unseen), profiles).collect()}
    right = sum(found[r[0]]["lang_pred"] == r[2] for r in unseen[:200])
    assert right >= 195
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1004)] == ["und"] * 4
    assert found[1003]["lang_pred"] in LANGUAGES
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_language_without_profiles(spark):
    assert language.learn_profiles(documents(spark, [])) == {}
    assert {r["lang_pred"] for r in language.identify_language(
        documents(spark, _labelled(1, 5)), {}).collect()} == {"und"}


def test_out_of_place_distance():
    grams, counts = language._ngrams("abc")
    order = grams[np.lexsort((grams, -counts))]
    at = np.argsort(order)
    assert language.out_of_place("abc", [(order[at], at)], 20).tolist() == [0.0]
    backwards = order[::-1]
    at = np.argsort(backwards)
    n = len(order)
    expected = sum(abs(i - (n - 1 - i)) for i in range(n)) / (20 * n)
    assert language.out_of_place("abc", [(backwards[at], at)], 20)[0] == pytest.approx(expected)


# The insults stand in for toxic text; all rows are made up for these tests.
def _toxic_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = sentence(rng, rng.choice([20, 100])).split(" "), rng.random() < 0.2
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grobian", "knave", "dunce"]))
        rows.append((i, " ".join(words), None, None, None, 0, "", int(toxic)))
    return rows


def test_toxicity_of_unseen_texts(spark):
    rows = _toxic_rows(1, 800)
    labels = spark.createDataFrame([(r[0], r[7]) for r in rows] + [(None, 1), (5000, None)],
                                   "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents(spark, [r[:7] for r in rows]), labels)
    assert 0 < len(model) < 5000  # few of the features have a weight
    unseen = _toxic_rows(2, 300) + [(900, None, *[None] * 5, 0), (901, "", *[None] * 5, 0)]
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        documents(spark, [r[:7] for r in unseen]), model).collect()}
    right = sum((found[r[0]] >= 0.3) == bool(r[7]) for r in unseen)
    assert right >= 0.98 * len(unseen)
    none = toxicity.learn_toxicity(documents(spark), labels.limit(0))
    assert toxicity.score_toxicity(documents(spark), none).where("score between 0 and 1").count() > 0


def _quality_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        host = rng.choice(["good"] * 3 + ["bad"])
        good = rng.random() < (0.95 if host == "good" else 0.3)
        text = sentence(rng, rng.choice([30, 90]))
        if not good:
            text = "".join(w.upper() + "!! " for w in text.split()) if i % 2 else text.replace(" ", " | ")
        rows.append((i, text, "en", host, None, 0, "", int(good)))
    return rows


def test_quality_of_unseen_texts(spark):
    rows = _quality_rows(1, 600) + [(i + 600, *r[1:]) for i, r in enumerate(_quality_rows(2, 400))]
    rows += [(2000, None, *[None] * 5, 1), (2001, "", *[None] * 5, 1)]
    labels = spark.createDataFrame([(r[0], r[7]) for r in rows[:600]], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality.judge_quality(
        documents(spark, [r[:7] for r in rows]), labels, F.col("source"), F.col("lang")).collect()}
    assert len(found) == len(rows)
    right = sum((found[r[0]]["quality"] >= 0.5) == bool(r[7]) for r in rows[600:1000])
    assert right >= 0.98 * 400
    assert all(found[r[0]]["site_quality"] > 0.8 for r in rows[:600] if r[3] == "good")
    assert all(found[r[0]]["site_quality"] < 0.5 for r in rows[:600] if r[3] == "bad")


def test_sparse_sites_shrink_towards_the_mean(spark):
    rows = [(f"h{i % 20}", float(i % 20 < 10)) for i in range(2000)] + [("new", 0.0)]
    evidence = spark.createDataFrame(rows, "host string, text_quality double").withColumn(
        "text_quality", F.col("text_quality") * 0.98 + 0.01)
    host = F.col("host")
    found = quality.combine(evidence, quality.site_posteriors(evidence, host, host), host, host)
    site = {r["host"]: r["site_quality"] for r in found.collect()}
    assert site["h1"] > 0.9 and site["h15"] < 0.1 and 0.3 < site["new"] < 0.7


def test_quality_without_labels_keeps_all_alike(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality.judge_quality(documents(spark), labels, F.col("source"), F.col("lang"))
    assert {round(r["quality"], 6) for r in found.collect()} == {0.5}
    assert len(WORDS) > 0
