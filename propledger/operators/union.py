"""Unions by column name.

``union_aligned`` is the by-name union of relations of different shapes: names
are matched without regard to case, columns a relation lacks become typed
NULLs, and every row is kept. Unlike a bare ``unionByName`` it refuses to widen
types silently (a text id in one feed and a numeric id in another is an error).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnionTypeError(TypeError):
    """Two inputs of a union carry the same column with different types."""


def aligned_columns(dfs: Sequence[DataFrame]) -> list[tuple[str, object]]:
    """Union of the inputs' columns in order of first appearance, with types."""
    seen: dict[str, tuple[str, object]] = {}
    for df in dfs:
        for field in df.schema.fields:
            key = field.name.lower()
            if key not in seen:
                seen[key] = (field.name, field.dataType)
            elif seen[key][1] != field.dataType:
                raise UnionTypeError(
                    f"column {field.name!r} is {field.dataType.simpleString()} in one "
                    f"input and {seen[key][1].simpleString()} in another")
    return list(seen.values())


def union_aligned(dfs: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """By-name union of ``dfs``; missing columns are NULL, all rows kept."""
    spec = aligned_columns(dfs)
    if columns is not None:
        by_key = {name.lower(): (name, dtype) for name, dtype in spec}
        spec = [(c, by_key[c.lower()][1]) for c in columns]

    def align(df: DataFrame) -> DataFrame:
        present = {f.name.lower(): f.name for f in df.schema.fields}
        return df.select([
            (F.col(present[name.lower()]) if name.lower() in present
             else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in spec])

    return reduce(lambda a, b: a.unionByName(b), [align(df) for df in dfs])


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """``UNION DISTINCT``; one distinct on the union, partial-aggregated per task."""
    return union_aligned(dfs).distinct()
