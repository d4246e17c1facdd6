"""Who is active, where and for how long: cube, cohorts, profiles and a forecast of deals.

All of these first reduce the fact to one row per agent and group of interest, with partial
aggregation before the shuffle, and only then attach what the directory knows.
"""

from __future__ import annotations

from itertools import combinations, product
from math import exp, log
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propledger.operators.joins import materialize
from propledger.plans.agent_history import AGENT
from propledger.plans.reports import place_region

CUBE = ["year", "region", "hdb_or_private", "rental_or_resale"]

#: Groups of agents that one task of the cube takes; each one is part of 16 subtotals.
GROUPS_PER_TASK = 200_000


def activity_cube(fact: DataFrame, districts: DataFrame, towns: DataFrame) -> DataFrame:
    """Transactions and active agents for every combination of the ``CUBE`` dimensions.

    ``grouped_by`` names the dimensions of a row, so that an unknown region differs from all
    regions. Agents are counted exactly: a subtotal counts an agent of two groups once. The
    fact is read once; its subtotals start from one row per agent and finest group.
    """
    counted = fact.groupBy(F.year("transaction_date").alias("year"), "property_district_number",
                           "property_town", *CUBE[2:], AGENT).agg(F.count(F.lit(1)).alias("n"))
    placed = place_region(districts, towns)(counted)
    groups = materialize(placed.groupBy(*CUBE, AGENT).agg(F.sum("n").alias("n")), "agent-groups")
    subsets = [F.struct(F.lit(",".join(s)).alias("grouped_by"), *[
        (F.col(c) if c in s else F.lit(None).cast(groups.schema[c].dataType)).alias(c) for c in CUBE])
        for size in range(len(CUBE) + 1) for s in combinations(CUBE, size)]
    # All groups of an agent are in one task, so its subtotals need no further shuffle.
    tasks = groups.count() // GROUPS_PER_TASK + 1
    subtotals = groups.repartition(tasks, AGENT).select(
        AGENT, "n", F.explode(F.array(*subsets)).alias("s")).select(AGENT, "n", "s.*").groupBy(
        AGENT, "grouped_by", *CUBE).agg(F.sum("n").alias("n"))
    return subtotals.groupBy("grouped_by", *CUBE).agg(
        F.sum("n").alias("transactions"), F.count(AGENT).alias("active_agents"))


def agent_cohorts(latest_agents: DataFrame, fact: DataFrame) -> DataFrame:
    """For each registration start year, how many agents still do deals in each later year.

    Every year from the first to the last deal of the fact has a row, also without any deal.
    """
    agents = latest_agents.select(F.col(AGENT).alias("__agent"), F.year(
        "agent_registration_validity_from").alias("cohort")).where(F.col("cohort").isNotNull())
    deals = materialize(fact.where(F.col("transaction_date").isNotNull()).groupBy(
        AGENT, F.year("transaction_date").alias("year")).agg(F.count(F.lit(1)).alias("n")),
        "agent-years")
    first, last = deals.agg(F.min("year"), F.max("year")).first()
    start = F.greatest("cohort", F.lit(first))
    calendar = (agents.groupBy("cohort").agg(F.count(F.lit(1)).alias("agents"))
                      .where(start <= F.lit(last))
                      .withColumn("year", F.explode(F.sequence(start, F.lit(last)))))
    active = (deals.join(agents, F.col(AGENT) == F.col("__agent"))
                   .groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("active_agents"),
                                                  F.sum("n").alias("transactions")))
    none = F.lit(0).cast("long")
    filled = calendar.join(active, ["cohort", "year"], "left").select(
        "cohort", "year", "agents", F.coalesce("active_agents", none).alias("active_agents"),
        F.coalesce("transactions", none).alias("transactions"))
    return filled.withColumn("active_share", F.col("active_agents") / F.col("agents"))


def agent_profiles(latest_agents: DataFrame, latest_contacts: DataFrame, fact: DataFrame,
                   districts: DataFrame, towns: DataFrame) -> DataFrame:
    """Agency, contact number, deals, main region and rank in the agency of each agent.

    The main region is the most frequent one, the first by name of equals. The rank is one
    more than the number of agents of the agency with more deals. It is read from the number
    of agents per agency and deal count, so no task has to sort a large agency.
    """
    counted = fact.groupBy(AGENT, "property_district_number", "property_town").agg(
        F.count(F.lit(1)).alias("n"), F.max("transaction_date").alias("last"))
    regions = place_region(districts, towns)(counted).groupBy(AGENT, "region").agg(
        F.sum("n").alias("n"), F.max("last").alias("last"))
    main = F.min(F.when(F.col("region").isNotNull(), F.struct(-F.col("n"), "region")))
    deals = regions.groupBy(F.col(AGENT).alias("__agent")).agg(
        F.sum("n").alias("__deals"), F.max("last").alias("last_transaction_date"),
        main.getField("region").alias("main_region"))
    contacts = latest_contacts.select(F.col(AGENT).alias("__contact"), "agent_mobile_number")
    profiles = materialize(
        latest_agents.join(deals, F.col(AGENT) == F.col("__agent"), "left")
                     .join(contacts, F.col(AGENT) == F.col("__contact"), "left")
                     .withColumn("transactions", F.coalesce("__deals", F.lit(0).cast("long"))),
        "profiles")
    licence = "agency_license_number"
    more = Window.partitionBy(licence).orderBy(F.desc("transactions")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = (profiles.where(F.col(licence).isNotNull()).groupBy(licence, "transactions")
                     .agg(F.count(F.lit(1)).alias("__n"))
                     .select(licence, "transactions",
                             (1 + F.coalesce(F.sum("__n").over(more), F.lit(0))).cast("long")
                             .alias("agency_rank")))
    return profiles.join(ranks, [licence, "transactions"], "left").select(
        AGENT, "agent_name", licence, "agency_name", "agent_mobile_number", "transactions",
        "last_transaction_date", "main_region", "agency_rank")


# ------------------------------------------------------------------------ forecast

#: Days that the forecast looks ahead, and the length of the periods it learns from.
PERIOD_DAYS = 365

#: Longest history that is looked at, in periods.
MOST_PERIODS = 10

#: What the forecast chooses from: how much each earlier period counts against the next one,
#: and how many deals of average activity every agent is credited with.
FADES, CREDITS = (0.2, 0.4, 0.6, 0.8, 1.0), (0.3, 1.0, 3.0, 10.0, 30.0)


def _next_level(levels: list[float]) -> float:
    """Deals per agent in the coming period, from those of the last, the one before, ...

    The market goes on growing or shrinking as it did, with each period's change counting
    twice as much as that of the period before.
    """
    changes = [log(x / y) if x and y else 0.0 for x, y in zip(levels, levels[1:])]
    weights = [0.5 ** k for k in range(len(changes))]
    return levels[0] * exp(sum(map(mul, weights, changes)) / sum(weights, 1e-9))


def agent_activity_forecast(fact: DataFrame, latest_agents: DataFrame) -> DataFrame:
    """Deals that each agent can be expected to do in the year after the last deal on record.

    An agent's deals are taken to come at a steady multiple of the average agent's (a Poisson
    model whose rates follow a gamma distribution). The estimate lies between the agent's own
    record, in which recent years count more, and the average; the shorter the record, the
    nearer to the average. How fast records fade and how much the average counts are chosen so
    that earlier years foretell the last one best. The average itself follows the market.

    Covers the agents of the directory and all others with a deal. ``last_year`` has the deals
    of the last year, ``expected`` those of the next, ``active_chance`` the probability of at
    least one. Without any dated deal there is no forecast and no row.
    """
    dated = fact.where(F.col("transaction_date").isNotNull())
    first, last = dated.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    if last is None:
        return dated.select(AGENT, F.lit(0).cast("long").alias("last_year"),
                            F.lit(0.0).alias("expected"), F.lit(0.0).alias("active_chance"))
    periods = min((last - first).days // PERIOD_DAYS + 1, MOST_PERIODS)

    def ago(date: str) -> Column:
        return F.floor(F.datediff(F.lit(last), date) / PERIOD_DAYS)

    counts = dated.groupBy(AGENT).agg(
        F.array(*[F.count_if(ago("transaction_date") == k) for k in range(periods)]).alias("deals"),
        F.max(ago("transaction_date")).alias("__first"))
    listed = latest_agents.select(AGENT, ago("agent_registration_validity_from").alias("__start"))
    # An agent counts from its registration on, or from its first deal if that was earlier.
    since = F.greatest(F.coalesce("__start", F.lit(0)), F.coalesce("__first", F.lit(0)), F.lit(0))
    history = materialize(counts.join(listed, AGENT, "full").select(
        AGENT, F.coalesce("deals", F.array_repeat(F.lit(0).cast("long"), periods)).alias("deals"),
        F.least(since + 1, F.lit(periods)).alias("periods")), "deal-history")
    total = history.agg(*[F.sum(F.get("deals", F.lit(k))) for k in range(periods)],
                        *[F.count_if(F.col("periods") > k) for k in range(periods)]).first()
    levels = [total[k] / max(total[periods + k], 1) for k in range(periods)]

    def posterior(fade: float, credit: float, skip: int) -> tuple[Column, Column]:
        """Shape and rate of an agent's multiple, without its last ``skip`` periods."""
        shape = rate = F.lit(credit)
        for k in range(skip, periods):
            weight = fade ** (k - skip)
            shape += weight * F.get("deals", F.lit(k))
            rate += F.when(F.col("periods") > k, weight * levels[k]).otherwise(0.0)
        return shape, rate

    choices = list(product(FADES, CREDITS))
    likelihoods = []
    for choice in choices:
        shape, rate = posterior(*choice, 1)
        foretold = shape / rate * levels[0]
        likelihoods.append(F.sum(F.get("deals", F.lit(0)) * F.log(foretold) - foretold))
    measured = history.agg(*likelihoods).first()
    fade, credit = choices[max(range(len(choices)), key=lambda i: measured[i])]
    shape, rate = posterior(fade, credit, 0)
    rate = rate / _next_level(levels)
    return history.select(AGENT, F.get("deals", F.lit(0)).alias("last_year"),
                          (shape / rate).alias("expected"),
                          (1 - F.pow(rate / (rate + 1), shape)).alias("active_chance"))
