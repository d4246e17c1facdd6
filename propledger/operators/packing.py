"""Carry descriptive columns through a shuffle as one number.

Columns such as place, kind and client hold few distinct combinations, however many rows
there are. Each combination gets a number; rows are shuffled and sorted with the number
alone, and get their values back afterwards. Numbers follow the order of the columns'
values (NULL first), so sorting by the number is sorting by the columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propledger.operators.dedup import asc_first
from propledger.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, materialize

#: The column that stands for the packed ones.
PACKED = "__packed"
_HASH = "__packed_hash"


def _hash(columns: Sequence[str]) -> Column:
    """A hash of the values and of which are NULL; alone, the hash passes over NULL."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


@dataclass
class Packing:
    """The numbered combinations of ``columns``, small enough to be broadcast."""

    columns: list[str]
    values: DataFrame

    def pack(self, df: DataFrame) -> DataFrame:
        """``df``, whose combinations must all be known, with one number for the columns."""
        numbers = F.broadcast(self.values.select(_HASH, PACKED))
        return (df.withColumn(_HASH, _hash(self.columns)).drop(*self.columns)
                  .join(numbers, _HASH).drop(_HASH))

    def unpack(self, df: DataFrame) -> DataFrame:
        """``df`` with the columns in place of their number."""
        return df.join(F.broadcast(self.values.drop(_HASH)), PACKED).drop(PACKED)


def learn_packing(df: DataFrame, columns: Sequence[str],
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> Packing | None:
    """Number the combinations of ``columns`` in ``df``; None if they are too many to broadcast."""
    hashed = df.select(*columns, _hash(columns).alias(_HASH))
    if hashed.agg(F.approx_count_distinct(_HASH)).first()[0] > max_rows:
        return None
    values = materialize(hashed.distinct().orderBy(*asc_first(*columns)).withColumn(
        PACKED, F.monotonically_increasing_id()), "packing")
    # Two combinations with one hash could not be told apart.
    if (not fits_broadcast(values, max_rows)
            or values.groupBy(_HASH).count().where(F.col("count") > 1).count()):
        return None
    return Packing(list(columns), values)
