"""Small documents that the tests make up, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score string"

WORDS = ("river stone market window letter garden yellow carpet Über señal naïve forest engine "
         "bottle silver kitchen travel winter pencil doctor").split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


def document_rows(seed=0):
    """Texts of many lengths, exact and near copies, NULLs, blanks and a very long text."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.choice([1, 2, 3, 4, 5, 30, 60])) for _ in range(40)]
    base = sentence(rng, 120)
    for i in range(12):  # near copies, each with a few other words
        words = base.split(" ")
        for _ in range(i // 2):
            words[rng.randrange(len(words))] = "changed" + str(rng.randrange(99))
        texts.append(" ".join(words))
    texts += [texts[5].upper(), texts[5], texts[5] + " ", None, None, "", " \n\t ", "!?", " ",
              "x", sentence(rng, 30_000), "\x1c odd \x00 bytes \U0001F600 日本語 テキスト"]
    ids = rng.sample(range(1000), len(texts))
    sources = ["a", "a", "a", "b", "c", None, "Z", ""]
    return [(i, t, rng.choice(["en", "xx", None]), rng.choice(sources), None, -1, "own")
            for i, t in zip(ids, texts)]


def documents(spark, rows=None):
    return spark.createDataFrame(document_rows() if rows is None else rows, SCHEMA).repartition(3)
