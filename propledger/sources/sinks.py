"""Table writes in the loader's three modes, and layer publication."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Loader mode -> Spark save mode.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class TableExistsError(RuntimeError):
    """A ``fail``-mode write found the target already present."""


def write_table(df: DataFrame, path: str, mode: str = "replace",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``: ``replace``, ``append`` or ``fail``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}")
    writer = df.write.mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    except Exception as exc:
        if mode == "fail" and "already exists" in str(exc).lower():
            raise TableExistsError(str(exc)) from exc
        raise
