"""Conform a raw relation to a fixed output shape.

A *spec* is an ordered list of ``(output name, Column)``; conforming is a
single projection, so it fuses into the scan's code-generated stage and lets
Parquet read only the raw columns the spec mentions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

Spec = Sequence[tuple[str, Column]]


def conform(df: DataFrame, spec: Spec) -> DataFrame:
    return df.select(*[expr.alias(name) for name, expr in spec])


def names(spec: Spec) -> list[str]:
    return [name for name, _ in spec]
