"""The agent directory as it was at any time: one row per version of an agent's record.

Each directory load shows every listed agent once more. A version opens when a record differs
from how it was last seen, and lasts until the next one opens.

The stored history takes in one load after the other. It only ever gains the versions that a
load opens; when a version ended is worked out on reading. A load counts once it is in the log
``<history>/loads``. One that was broken off before that is written anew under the same
number, and one that is already in the log changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propledger.operators.dedup import asc_first, keep_one
from propledger.operators.joins import broadcast_if_small, left_join_dimension, materialize
from propledger.plans.models import STAMP_OUT
from propledger.sources.raw import read_or_empty

AGENT = "agent_registration_number"

#: What a version consists of. A change in any of these opens a new one.
VALUES = ["agent_id", "agent_name", "agent_alias", "agent_registration_validity_from",
          "agent_registration_validity_to", "agent_awards", "agent_disciplinary_actions",
          "agency_name", "agency_license_number"]

COLUMNS = [AGENT, "version", *VALUES, "valid_from", "valid_to"]


_DATES = ("agent_registration_validity_from", "agent_registration_validity_to")
_STORED = ", ".join([
    f"{AGENT} string", "version long", *[f"{c} {'date' if c in _DATES else 'string'}" for c in VALUES],
    "valid_from timestamp_ntz", "load long"])
_LOG = "number long, stamp timestamp_ntz"


class LoadOrderError(ValueError):
    """A load is older than one that the history has taken in."""


def _opened(sightings: DataFrame) -> DataFrame:
    """The sightings that open a version, numbered on from those with a ``version``.

    ``sightings`` has ``AGENT``, ``VALUES``, ``valid_from`` and ``version``, which is NULL
    unless the row is an agent's last known version.
    """
    in_time = Window.partitionBy(AGENT).orderBy(*asc_first("valid_from"))
    values = F.struct(*VALUES)
    changed = ~values.eqNullSafe(F.lag(values).over(in_time))
    known = F.max("version").over(Window.partitionBy(AGENT))
    rows = sightings.withColumn("__changed", changed).withColumn("__known", known)
    return (rows.where(F.col("__changed") & F.col("version").isNull())
                .withColumn("version", F.coalesce("__known", F.lit(0).cast("long"))
                            + F.row_number().over(in_time))
                .select(AGENT, "version", *VALUES, "valid_from"))


def _sightings(staged_agents: DataFrame) -> DataFrame:
    """One row per agent and load stamp; of different ones, that with the smallest values."""
    rows = staged_agents.select(AGENT, *VALUES, F.col(STAMP_OUT).alias("valid_from"))
    return keep_one(rows, [AGENT, "valid_from"], asc_first(*VALUES)).withColumn(
        "version", F.lit(None).cast("long"))


def _with_end(opened: DataFrame) -> DataFrame:
    following = Window.partitionBy(AGENT).orderBy("version")
    return opened.withColumn("valid_to", F.lead("valid_from").over(following)).select(*COLUMNS)


def agent_versions(staged_agents: DataFrame) -> DataFrame:
    """All versions found in a whole directory table, without a stored history."""
    return _with_end(_opened(_sightings(staged_agents)))


def add_load(spark: SparkSession, staged_agents: DataFrame, history: str) -> None:
    """Take a further directory load (or several) into the stored ``history``.

    Loads must come in time order; stamps that the history knows are passed over.
    """
    known = materialize(read_or_empty(spark, f"{history}/loads", _LOG), "known-loads")
    seen = known.select(F.col("stamp").alias("__seen"))
    stamps = materialize(
        staged_agents.select(F.col(STAMP_OUT).alias("stamp")).distinct()
                     .join(seen, F.col("stamp").eqNullSafe(F.col("__seen")), "left_anti"), "new-loads")
    count, first = stamps.agg(F.count(F.lit(1)), F.min("stamp")).first()
    if not count:
        return
    number, last = known.agg(F.coalesce(F.max("number"), F.lit(0)), F.max("stamp")).first()
    if first is not None and last is not None and first < last:
        raise LoadOrderError(f"a load of {first} comes after one of {last}")
    new = staged_agents.join(broadcast_if_small(stamps), F.col(STAMP_OUT).eqNullSafe(F.col("stamp")),
                             "left_semi")
    new = materialize(_sightings(new), "sightings")
    stored = _read_opened(spark, history)
    current = keep_one(stored.join(new.select(AGENT).distinct(), AGENT, "left_semi"), [AGENT],
                       [F.col("version").desc()])
    opened = _opened(new.unionByName(current))
    opened.write.mode("overwrite").parquet(f"{history}/versions/load={number + 1}")
    stamps.select(F.lit(number + 1).cast("long").alias("number"), "stamp").coalesce(1).write.mode(
        "append").parquet(f"{history}/loads")


def _read_opened(spark: SparkSession, history: str) -> DataFrame:
    """Versions of all loads in the log; a load that was broken off is left out."""
    last = read_or_empty(spark, f"{history}/loads", _LOG).agg(F.max("number")).first()[0] or 0
    stored = read_or_empty(spark, f"{history}/versions", _STORED)
    return stored.where(F.col("load") <= last).drop("load")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions in the stored history, with the period in which each was current."""
    return _with_end(_read_opened(spark, history))


def agency_at_deal(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Each transaction with the version of its agent that was current on the deal date.

    A deal from before the first version takes that one and is marked ``assumed``. The
    versions are packed into one row per agent, so no transaction is lost or repeated and the
    join is by agent alone.
    """
    fields = ["version", "agent_name", "agency_license_number", "agency_name"]
    packed = materialize(versions.groupBy(F.col(AGENT).alias("__agent")).agg(F.array_sort(
        F.collect_list(F.struct(*fields[:1], "valid_from", *fields[1:]))).alias("__versions")),
        "packed-versions")
    joined = left_join_dimension(fact, packed, AGENT, "__agent")

    def begun(version: Column) -> Column:
        return F.coalesce(version["valid_from"].cast("date") <= F.col("transaction_date"),
                          F.lit(True))

    dated = joined.withColumn("__begun", F.when(F.col("transaction_date").isNotNull(),
                                                F.filter("__versions", begun)))
    begun_yet = F.size("__begun")  # NULL for a NULL array under ANSI casts
    chosen = dated.withColumn("__chosen", F.when(begun_yet > 0, F.get("__begun", begun_yet - 1))
                              .when(begun_yet == 0, F.get("__versions", F.lit(0))))
    return chosen.select(
        "transaction_id", "hdb_or_private", "rental_or_resale", "transaction_date", AGENT,
        *[F.col("__chosen").getField(f).alias(f) for f in fields],
        F.when(F.col("__chosen").isNotNull(), F.size("__begun") == 0).alias("assumed"))
