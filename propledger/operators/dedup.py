"""Keep one row per group.

``keep_one`` is ``row_number() = 1`` over a window. Catalyst turns that filter
into a ``WindowGroupLimit`` that already keeps one row per key inside every map
task, before the shuffle, so a key that holds a large share of the rows (all
the NULL ids of a feed, an exact copy appended many times) is cut down to one
row per task before it is shipped. The ordering must be total for the result to
be deterministic; callers list every output column after the real sort key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN, _BIN = "__keep_one_rn", "__keep_one_bin"

#: Bins that keys are dealt to, and the rows from which a bin must hold a very frequent key.
BINS, FULL_BIN = 1 << 16, 100_000


def asc_first(*cols: str) -> list[Column]:
    """Ascending, NULL first: "smallest, null first"."""
    return [F.col(c).asc_nulls_first() for c in cols]


def desc_last(*cols: str) -> list[Column]:
    """Descending, NULL last: "greatest, null last"."""
    return [F.col(c).desc_nulls_last() for c in cols]


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row of each ``keys`` group under ``order``; NULL keys form one group."""
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn(_RN, F.row_number().over(window))
              .where(F.col(_RN) == 1)
              .drop(_RN))


def keep_one_of_many(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """:func:`keep_one` for a table of very many rows, most of which stay.

    Cutting rows before the shuffle means sorting them there, whole files at a time. That only
    pays for keys with very many rows. So rows are first counted per bin of keys; those of
    overfull bins are cut before the shuffle, and all others sorted in small parts after it.
    ``df`` is read twice, the first time only its keys.
    """
    keyed = df.withColumn(_BIN, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(BINS)))
    full = F.broadcast(keyed.groupBy(_BIN).agg(F.count(F.lit(1)).alias("__n"))
                            .where(F.col("__n") > FULL_BIN).select(_BIN))
    usual = keyed.join(full, _BIN, "left_anti").drop(_BIN).repartition(*[F.col(k) for k in keys])
    often = keyed.join(full, _BIN, "left_semi").drop(_BIN)
    return keep_one(usual, keys, order).unionByName(keep_one(often, keys, order))


def keep_earliest(df: DataFrame, keys: Sequence[str], stamp: str,
                  tiebreak: Sequence[str]) -> DataFrame:
    """Smallest ``stamp`` (NULL first), ties to the smallest ``tiebreak`` columns."""
    return keep_one_of_many(df, keys, asc_first(stamp, *tiebreak))


def keep_latest(df: DataFrame, keys: Sequence[str], stamp: str,
                tiebreak: Sequence[str]) -> DataFrame:
    """Greatest ``stamp`` (NULL last), ties to the smallest ``tiebreak`` columns."""
    return keep_one(df, keys, desc_last(stamp) + asc_first(*tiebreak))
