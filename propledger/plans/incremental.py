"""Incremental maintenance of the transaction fact.

The stored fact keeps, per (feed, transaction id), the row that wins the
keep-earliest rule, together with its load stamp. New raw rows are merged by
the same rule, so the stored fact always equals a full rebuild over every row
loaded so far, whatever the arrival order; merging the same rows twice changes
nothing.

A merge only appends: new transactions, and the rare rows that win over a stored
one, with a note that they do, so that readers pass over the rows they replace. Nothing
stored is ever rewritten or removed, so a merge that was broken off loses nothing, and
repeating it adds just what is missing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.operators.dedup import keep_earliest
from propledger.operators.joins import fits_broadcast, materialize
from propledger.plans import models as m

KEY = [*m.FEED_KEY, "transaction_id"]
STATE_COLUMNS = ["hdb_or_private", "rental_or_resale", "transaction_id", "transaction_date",
                 "property_town", "property_district_number", "property_general_location",
                 "property_type", "client", "transaction_type", "agent_registration_number",
                 m.STAMP_OUT]

#: Whether a stored row won over one that was stored before it.
REPLACES = "replaces_stored"


def _winners(rows: DataFrame) -> DataFrame:
    return keep_earliest(rows, KEY, m.STAMP_OUT, m.TIEBREAK)


def _precedence() -> Column:
    """Structs compare field by field, NULL first, as the keep-earliest rule does."""
    return F.struct(m.STAMP_OUT, *m.TIEBREAK)


def merge_into_fact(spark: SparkSession, new_feeds: dict[str, DataFrame], state_dir: str) -> None:
    """Upsert newly loaded raw rows into the stored fact, which may not exist yet."""
    merge_conformed(spark, m.conformed_union(new_feeds), state_dir)


def merge_conformed(spark: SparkSession, rows: DataFrame, state_dir: str) -> None:
    """:func:`merge_into_fact` for rows of all feeds that already have the fact's columns.

    The stored fact is scanned but not shuffled while the new keys fit a broadcast.
    """
    incoming = _winners(rows).select(*STATE_COLUMNS)
    stored = _current_rows(spark, state_dir)
    if stored is None:
        incoming.withColumn(REPLACES, F.lit(False)).write.mode("append").parquet(state_dir)
        return
    incoming = materialize(incoming, "fact-incoming")
    keys = incoming.select(F.xxhash64(*KEY).alias("__hash"))
    if fits_broadcast(keys):
        stored = stored.join(F.broadcast(keys), F.xxhash64(*KEY) == F.col("__hash"), "left_semi")
    known = stored.select(*[F.col(k).alias(f"__{k}") for k in KEY], _precedence().alias("__known"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in KEY])
    (incoming.join(known, same_key, "left")
             .where(F.col("__known").isNull() | (_precedence() < F.col("__known")))
             .select(*STATE_COLUMNS, F.col("__known").isNotNull().alias(REPLACES))
             .write.mode("append").parquet(state_dir))


def _current_rows(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The stored rows that no later merge has replaced; None before the first merge.

    Only transactions with a row that replaced another are compared again. Rows stored without
    a note about that count as such.
    """
    kinds = {"transaction_date": "date", "property_district_number": "long", REPLACES: "boolean"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in [*STATE_COLUMNS, REPLACES])
    try:
        stored = spark.read.schema(schema).parquet(state_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    rows = stored.select(*STATE_COLUMNS)
    replaced = stored.where(F.coalesce(REPLACES, F.lit(True))).select(F.xxhash64(*KEY).alias("__hash"))
    if not fits_broadcast(replaced):
        return _winners(rows)
    replaced, same = F.broadcast(replaced), F.xxhash64(*KEY) == F.col("__hash")
    return rows.join(replaced, same, "left_anti").unionByName(
        _winners(rows.join(replaced, same, "left_semi")))


def fact_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact as merged so far; empty before the first merge."""
    stored = _current_rows(spark, state_dir)
    if stored is None:
        kinds = {"transaction_date": "date", "property_district_number": "long"}
        return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in m.FACT_COLUMNS))
    return stored.select(*m.FACT_COLUMNS)


def split_at(feeds: dict[str, DataFrame], boundary: str):
    """Rows loaded before ``boundary`` (or with no stamp), and the rest."""
    stamp = F.col("_accessed_at_utc")
    first = {f: df.where(stamp.isNull() | (stamp < F.lit(boundary))) for f, df in feeds.items()}
    later = {f: df.where(stamp >= F.lit(boundary)) for f, df in feeds.items()}
    return first, later
