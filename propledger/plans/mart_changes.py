"""Change feed of the mart: the rows that each load day adds to it or takes away.

The mart of a day is the one built from all raw rows loaded until then. Nothing is built day by
day for this. What the directory and the place tables add to a transaction is worked out first,
per agent and per place: which values there are, from which day on, and in how many copies.
These tables are small beside the fact. Each transaction then meets the steps of its agent and
its place, and every pair of steps tells by itself what it changes. So the wide rows of the
mart are never grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propledger.operators.joins import broadcast_if_small, left_join_dimension, materialize
from propledger.plans import models as m
from propledger.plans.inputs import RawInputs

#: Text that sorts before every load day (rows without one), and text that sorts after.
FIRST, NEVER = "", "~"

_FROM, _TO = "__from", "__to"


def _day(stamp: str) -> Column:
    return F.coalesce(F.substring(F.col(stamp).cast("string"), 1, 10), F.lit(FIRST)).alias(_FROM)


def _left_join_in_time(left: DataFrame, right: DataFrame, left_key: Column,
                       right_key: str) -> DataFrame:
    """Left join of rows that exist from one day to before another.

    A match exists while both of its rows do. A row of ``left`` stands alone until the first
    row of ``right`` with its key arrives; from then on there always is one.
    """
    right = materialize(right, "mart-part")
    first = materialize(right.groupBy(F.col(right_key).alias("__key")).agg(
        F.min(_FROM).alias("__first")), "first-days")
    left = left.withColumn("__left", left_key)
    columns = [c for c in left.columns if c not in (_FROM, _TO, "__left")]
    added = [c for c in right.columns if c not in (_FROM, _TO, right_key)]
    renamed = right.withColumnsRenamed({_FROM: "__r_from", _TO: "__r_to"})
    both = left.join(broadcast_if_small(renamed), F.col("__left") == F.col(right_key)).select(
        *columns, *added, F.greatest(_FROM, "__r_from").alias(_FROM), F.least(_TO, "__r_to").alias(_TO))
    alone = left.join(broadcast_if_small(first), F.col("__left") == F.col("__key"), "left").select(
        *columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in added], _FROM,
        F.least(_TO, F.coalesce("__first", F.lit(NEVER))).alias(_TO))
    return both.unionByName(alone).where(F.col(_FROM) < F.col(_TO))


def _steps(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """How many copies of each row exist over time, one row per period between two changes.

    ``<prefix>_n`` counts the copies of the period and ``<prefix>_before`` those of the period
    before. After the last copy has gone there is a period without any.
    """
    values = [c for c in rows.columns if c not in (_FROM, _TO)]
    changes = rows.select(*values, F.explode(F.array(
        F.struct(F.col(_FROM).alias("day"), F.lit(1).alias("copies")),
        F.struct(F.col(_TO).alias("day"), F.lit(-1).alias("copies")))).alias("__event"))
    changes = changes.where(F.col("__event.day") != NEVER).groupBy(
        *values, F.col("__event.day").alias(f"{prefix}{_FROM}")).agg(
        F.sum("__event.copies").alias("__change")).where(F.col("__change") != 0)
    days = Window.partitionBy(*values).orderBy(f"{prefix}{_FROM}")
    return changes.select(
        *keys, *[c for c in values if c not in keys], f"{prefix}{_FROM}",
        F.lead(f"{prefix}{_FROM}", 1, NEVER).over(days).alias(f"{prefix}{_TO}"),
        F.sum("__change").over(days).alias(f"{prefix}_n"),
        (F.sum("__change").over(days) - F.col("__change")).alias(f"{prefix}_before"))


def mart_changes(raw: RawInputs, after: str | None = None) -> DataFrame:
    """``load_day, change`` and the mart's columns: one row per copy added or removed.

    ``after`` gives only the changes of later load days, as for a copy that was current then.
    Applied in the order of days to an empty table, all changes give the mart. Later loads
    leave the changes of earlier days as they are.
    """
    always, never = F.lit(FIRST).alias(_FROM), F.lit(NEVER).alias(_TO)
    staged = materialize(m.staged_union(raw.feeds).select(*m.FACT_COLUMNS, _day(m.STAMP_OUT)),
                         "dated-fact")
    contacts = m.stg_contacts(raw.mobile_numbers).select(
        F.col("agent_id").alias("__contact"), "agent_mobile_number",
        _day("mobile_number_last_updated_at"), never)
    agents = m.stg_agents(raw.agents).select("*", _day(m.STAMP_OUT), never)
    agents = _left_join_in_time(agents, contacts, F.col("agent_id"), "__contact").select(
        F.col("agent_registration_number").alias("__agent"),
        *[c for c in m.DIM_AGENT_COLUMNS if c != "agent_registration_number"], _FROM, _TO)
    numbers = agents.select(F.col("__agent").alias("__number")).distinct().select("*", always, never)
    agents = materialize(_steps(
        _left_join_in_time(numbers, agents, F.col("__number"), "__agent"), ["__number"], "__a"),
        "agent-steps")

    def places(kind: str, lookup: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        """Observed places with the day they were first seen, and their region."""
        seen = staged.where((F.col("hdb_or_private") == kind) & F.col(keys[0]).isNotNull()).groupBy(
            *keys).agg(F.min(_FROM).alias(_FROM))
        known = broadcast_if_small(lookup.select(keys[0], "region", "central_region_category"))
        return seen.join(known, keys[0], "left").select(
            F.col(keys[0]).alias(f"__{prefix}"), F.col("region").alias(f"__{prefix}_region"),
            F.col("central_region_category").alias(f"__{prefix}_cat"), _FROM, never)

    district = F.coalesce("property_district_number", F.lit(m.DISTRICT_SENTINEL)).alias("__district")
    town = F.coalesce("property_town", F.lit(m.TOWN_SENTINEL)).alias("__town")
    regions = materialize(staged.select(district, town).distinct(), "places").select("*", always, never)
    regions = _left_join_in_time(
        regions, places("private", raw.districts,
                        ["property_district_number", "property_general_location"], "d"),
        F.col("__district"), "__d")
    regions = _left_join_in_time(regions, places("hdb", raw.towns, ["property_town"], "t"),
                                 F.col("__town"), "__t").select(
        "__district", "__town", F.coalesce("__d_region", "__t_region").alias("property_region"),
        F.coalesce("__d_cat", "__t_cat").alias("property_central_region_category"), _FROM, _TO)
    regions = materialize(_steps(regions, ["__district", "__town"], "__p"), "place-steps")

    rows = left_join_dimension(staged, agents, "agent_registration_number", "__number")
    # An agent that the directory never lists is one copy without values at all times.
    rows = rows.withColumns({name: F.coalesce(name, F.lit(value)) for name, value in {
        "__a__from": FIRST, "__a__to": NEVER, "__a_n": 1, "__a_before": 0}.items()})
    rows = rows.withColumns({"__district": district, "__town": town}).join(
        broadcast_if_small(regions), ["__district", "__town"])
    start = F.greatest(_FROM, "__a__from", "__p__from")
    rows = rows.withColumn("__day", start).where(F.col("__day") < F.least("__a__to", "__p__to"))
    if after is not None:
        rows = rows.where(F.col("__day") > after)
    # Before its own first day a transaction had no rows; later, only what starts today is new.
    before = F.when(F.col("__day") > F.col(_FROM), F.when(
        F.col("__a__from") == F.col("__day"), F.col("__a_before")).otherwise(F.col("__a_n")) * F.when(
        F.col("__p__from") == F.col("__day"), F.col("__p_before")).otherwise(F.col("__p_n"))).otherwise(0)
    net = rows.withColumn("__n", (F.col("__a_n") * F.col("__p_n") - before).cast("int")).where(
        F.col("__n") != 0)
    return net.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.abs("__n")))).select(
        F.nullif("__day", F.lit(FIRST)).alias("load_day"),
        F.when(F.col("__n") > 0, "added").otherwise("removed").alias("change"), *m.MART_COLUMNS)
