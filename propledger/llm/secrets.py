"""Find credentials in text: known forms, and strings that look random.

Three patterns find secrets by form. The rest are candidate strings: long runs of key
characters with a digit or with letters of both cases. An allow list names parts that are
no secrets; they are cut out, and what remains of a candidate is tested. A window slides over
each candidate, and the Shannon entropy of the characters in it is kept up from running
counts: a step adds one character and removes one, and changes only their two terms of the
sum. A candidate is reported if its highest entropy reaches the limit of its character class.

Everything is built from DataFrame functions; each text is worked on in its own row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind: pattern, group that must be long enough, and its least length.
KNOWN_FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),  # the runs of 16 and more among all runs
}

#: Characters in the sliding window; shorter candidates are not looked at.
WINDOW = 20

_CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Character class: pattern of the whole candidate, its alphabet, and the least entropy
#: in bits per character. The first class that fits counts.
CLASSES = {
    "hexadecimal": (r"^[0-9a-fA-F]+$", "0123456789abcdef", 3.0),
    "letters and digits": (r"^[0-9a-zA-Z]+$",
                           "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.7),
    "base64": (r"", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.8),
}

#: Parts of candidates that are no secrets: placeholders, common folders, alphabets and
#: digits written out.
ALLOWED_PARTS = (r"(?i:example|placeholder|changeme|x{4,}|0?1234567890?|abcdefgh(?:ijklmnopqrstuvwxyz)?"
                 r"|/(?:(?:www|usr|home|etc|bin)/)+)")

_WORD = r"(?:[A-Z]?[a-z]+|[A-Z]+)"

#: What is no secret as a whole: numbers, and words in usual case that are joined by signs.
ALLOWED = rf"^[0-9-]+$|^[-_/]*{_WORD}(?:[-_/]+{_WORD})+[0-9]{{0,4}}[-_/]*$"

#: An allowed part, or else (as group 1) all up to the next one.
_REMAINS = rf"{ALLOWED_PARTS}|((?:(?!{ALLOWED_PARTS}).)+)"

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


#: Array elements that are folded before their results are put away.
_CHUNK = 256


def _fold_spans(items: Column, start: Column, step: Callable[[Column, Column], tuple]) -> Column:
    """Spans collected while going through ``items`` with a running state.

    ``step(state, item)`` gives the next state, a span, and whether the span counts. Adding to
    an array copies it. So spans are collected in chunks, and time grows with their number.
    """
    none = F.array().cast(_SPANS)

    def one(so_far: Column, item: Column) -> Column:
        state, span, counts = step(so_far["state"], item)
        return F.struct(state.alias("state"), F.when(
            counts, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    def fold(whole: Column) -> Column:
        def chunk(parts: Column, i: Column) -> Column:
            state = F.element_at(parts, -1)["state"]
            return F.concat(parts, F.array(F.aggregate(
                F.slice(whole, i * _CHUNK + 1, F.lit(_CHUNK)),
                F.struct(state.alias("state"), none.alias("spans")), one)))

        first = F.array(F.struct(start.alias("state"), none.alias("spans")))
        chunks = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / _CHUNK).cast("int"))
        return F.flatten(F.transform(F.aggregate(chunks, first, chunk), lambda part: part["spans"]))

    # As the variable of a function, ``items`` is computed once, not once per chunk.
    return F.get(F.transform(F.array(items), fold), F.lit(0))


def _matches(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Matches of ``pattern`` with their positions in characters, in text order."""
    regex = F.lit(pattern)
    gaps = F.split(text, pattern, -1)  # the text before each match, and after the last
    matches = F.arrays_zip(
        F.transform(gaps, lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), lambda x: F.length(x)).alias("all"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("part"))

    def step(at: Column, match: Column) -> tuple:
        start = at + match["gap"]
        end = start + match["all"]  # NULL after the last match
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), match["part"].alias("found"))
        return F.coalesce(end, start), span, F.length(match["part"]) >= least

    return F.when(text.rlike(pattern), _fold_spans(matches, F.lit(0), step)).otherwise(
        F.array().cast(_SPANS))


def _apart_from_known(spans: Column) -> Column:
    """The random strings among ``spans`` that no known form overlaps.

    In order of their starts, a random string overlaps an earlier known form that ends after
    its start, or else the very next span. The state keeps the string that waits for that one.
    """
    random = F.lit(len(KNOWN_FORMS))
    nothing = F.lit(None).cast(_SPANS[len("array<"):-1])
    last = F.struct(F.lit(2 ** 31 - 1).alias("start"), random.alias("rank"), F.lit(0).alias("end"),
                    F.lit("").alias("kind"), F.lit("").alias("found"))

    def step(state: Column, span: Column) -> tuple:
        waits, known = state["waits"], span["rank"] < random
        free = ~known & (span["start"] >= state["known_to"])
        following = F.struct(
            F.when(known, F.greatest(state["known_to"], span["end"])).otherwise(state["known_to"])
             .alias("known_to"), F.when(free, span).otherwise(nothing).alias("waits"))
        return following, waits, waits.isNotNull() & (span["start"] >= waits["end"])

    start = F.struct(F.lit(0).alias("known_to"), nothing.alias("waits"))
    return _fold_spans(F.concat(F.array_sort(spans), F.array(last)), start, step)


def window_entropy(text: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of ``text``.

    With ``c`` the count of each character, the entropy is
    ``log2(window) - sum(c * log2(c)) / window``. Characters outside ``alphabet`` count as
    one. A text shorter than the window has entropy 0.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    places = F.transform(F.split(text, ""), lambda x: F.instr(F.lit(alphabet), x))
    none = F.array_repeat(F.lit(-1), window)
    steps = F.arrays_zip(F.concat(places, none).alias("new"), F.concat(none, places).alias("old"))

    def step(state: Column, x: Column) -> Column:
        def count(at: Column) -> Column:
            return F.element_at(state["counts"], at + 1)

        def term(c: Column) -> Column:
            return F.element_at(terms, c + 1)

        # The old character leaves first; if it equals the new one, nothing changes.
        change = (F.when(x["old"] >= 0, term(count(x["old"]) - 1) - term(count(x["old"])))
                  .otherwise(F.lit(0.0))
                  + term(count(x["new"]) + 1) - term(count(x["new"])))
        total = state["sum"] + F.when(x["old"] == x["new"], F.lit(0.0)).otherwise(change)
        moved = F.transform(state["counts"], lambda c, i: c + (i == x["new"]).cast("int")
                            - (i == x["old"]).cast("int"))
        seen = state["seen"] + 1
        best = F.when(seen >= window, F.greatest(
            state["best"], F.lit(math.log2(window)) - total / window)).otherwise(state["best"])
        return (F.when(x["new"] < 0, state)  # the windows that would run past the end
                 .otherwise(F.struct(moved.alias("counts"), total.alias("sum"),
                                     best.alias("best"), seen.alias("seen"))))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"), F.lit(0).alias("seen"))
    return F.aggregate(steps, start, step, lambda state: state["best"])


def _looks_random(found: Column) -> Column:
    """Whether a candidate reaches the entropy limit of its character class."""
    test = F.lit(False)
    for pattern, alphabet, least in reversed(CLASSES.values()):
        text = found if "A" in alphabet else F.lower(found)
        test = F.when(found.rlike(pattern), window_entropy(text, alphabet) >= least).otherwise(test)
    mixed = found.rlike("[0-9]") | found.rlike("[a-z]") & found.rlike("[A-Z]")
    return mixed & ~found.rlike(ALLOWED) & test


def _remains(candidate: Column) -> Column:
    """What is left of a candidate without its allowed parts, where it is long enough."""
    pieces = _matches(candidate["found"], "random", _REMAINS, 1, WINDOW, len(KNOWN_FORMS))
    return F.transform(pieces, lambda x: F.struct(
        (candidate["start"] + x["start"]).alias("start"), x["rank"].alias("rank"),
        (candidate["start"] + x["end"]).alias("end"), x["kind"].alias("kind"),
        x["found"].alias("found")))


def find_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """Add ``name``: the spans of all secrets, as an array of ``start, end, kind``.

    Positions count characters from 0, ``end`` is exclusive, and spans are in order of
    ``start``. Kinds are those of :data:`KNOWN_FORMS` and ``random``; a random string is
    only reported where no known form overlaps it. NULL and empty texts have no spans. A
    column called ``name`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[_matches(text, kind, pattern, group, least, rank)
                       for rank, (kind, (pattern, group, least)) in enumerate(KNOWN_FORMS.items())])
    candidates = F.flatten(F.transform(
        _matches(text, "random", _CANDIDATE, 0, WINDOW, len(KNOWN_FORMS)), _remains))

    random = F.filter(_apart_from_known(F.concat("__known", "__candidates")),
                      lambda x: _looks_random(x["found"]))
    spans = F.concat("__known", random)
    return (docs.withColumn("__known", known).withColumn("__candidates", candidates)
                .withColumn(name, F.transform(F.array_sort(spans), lambda x: F.struct(
                    x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
                .drop("__known", "__candidates"))
