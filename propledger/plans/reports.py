"""Reports over the star schema: counts, rankings, coverage and data quality.

Transactions carry no amount, so every report counts rows. The reports that
attach agent attributes first reduce the fact to one row per agent (or per
agent and month, town, ...) with a partial aggregate, and only then join: the
very active agents never meet their directory rows one transaction at a time,
and the joined side is small enough to be broadcast after a count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propledger.functions.columns import (month_start, registration_form_ok, valid_date_prefix,
                                          valid_long_text)
from propledger.operators.dedup import keep_latest
from propledger.operators.graph import connected_components, star_edges
from propledger.operators.joins import broadcast_if_small, materialize
from propledger.schemas import FEEDS

REG = "agent_registration_number"


def _count(name: str = "transactions") -> Column:
    return F.count(F.lit(1)).alias(name)


# ----------------------------------------------------------- agent attribution

def agent_agency_latest(staged_agents: DataFrame) -> DataFrame:
    """Agency licence of each agent's most recent directory record.

    Greatest ``last_updated_at_utc`` wins (NULL last); ties go to the smallest
    licence, NULL first. One row per registration number.
    """
    picked = keep_latest(staged_agents.select(REG, "last_updated_at_utc",
                                              "agency_license_number"),
                         [REG], "last_updated_at_utc", ["agency_license_number"])
    return picked.select(REG, "agency_license_number")


def agent_agency_latest_raw(agents: DataFrame) -> DataFrame:
    """As :func:`agent_agency_latest`, ordering the raw stamp as text."""
    picked = keep_latest(agents.select("registrationNumber", "_accessed_at_utc",
                                       "licenseNumber"),
                         ["registrationNumber"], "_accessed_at_utc", ["licenseNumber"])
    return picked.select(F.col("registrationNumber").alias(REG),
                         F.col("licenseNumber").alias("agency_license_number"))


def place_region(districts: DataFrame, towns: DataFrame):
    """Region of a (district, town) pair: the district's, else the town's."""
    d = broadcast_if_small(districts.select(F.col("property_district_number").alias("__dn"),
                                            F.col("region").alias("__dr")))
    t = broadcast_if_small(towns.select(F.col("property_town").alias("__tn"),
                                        F.col("region").alias("__tr")))

    def attach(df: DataFrame) -> DataFrame:
        j = (df.join(d, df["property_district_number"] == d["__dn"], "left")
               .join(t, df["property_town"] == t["__tn"], "left"))
        return j.withColumn("region", F.coalesce("__dr", "__tr")).drop(
            "__dn", "__dr", "__tn", "__tr")
    return attach


# ------------------------------------------------------------------- counting

def agent_transaction_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy(REG, "hdb_or_private", "rental_or_resale").agg(_count())


def agency_transaction_counts(fact: DataFrame, staged_agents: DataFrame) -> DataFrame:
    per_agent = fact.groupBy(REG).agg(_count("n"))
    agency = broadcast_if_small(materialize(agent_agency_latest(staged_agents)))
    return (per_agent.join(agency, REG, "left")
            .groupBy("agency_license_number")
            .agg(F.sum("n").alias("transactions"),
                 F.count_distinct(REG).alias("active_agents")))


def region_month_counts(fact: DataFrame, districts: DataFrame, towns: DataFrame) -> DataFrame:
    pre = (fact.groupBy(month_start("transaction_date").alias("month"),
                        "property_district_number", "property_town",
                        "hdb_or_private", "rental_or_resale").agg(_count("n")))
    return (place_region(districts, towns)(pre)
            .groupBy("month", "region", "hdb_or_private", "rental_or_resale")
            .agg(F.sum("n").alias("transactions")))


def town_month_counts(fact: DataFrame) -> DataFrame:
    return (fact.where((F.col("hdb_or_private") == "hdb") & F.col("property_town").isNotNull())
                .groupBy("property_town", month_start("transaction_date").alias("month"),
                         "rental_or_resale").agg(_count()))


def district_month_counts(fact: DataFrame) -> DataFrame:
    return (fact.where((F.col("hdb_or_private") == "private")
                       & F.col("property_district_number").isNotNull())
                .groupBy("property_district_number",
                         month_start("transaction_date").alias("month"),
                         "rental_or_resale").agg(_count()))


def top_agents_per_town(fact: DataFrame, top: int = 10) -> DataFrame:
    """Agents per town ranked by transactions; ties at the boundary are kept."""
    counts = (fact.where((F.col("hdb_or_private") == "hdb") & F.col("property_town").isNotNull())
                  .groupBy("property_town", REG).agg(_count()))
    w = Window.partitionBy("property_town").orderBy(F.col("transactions").desc())
    return (counts.withColumn("rank", F.rank().over(w))
                  .where(F.col("rank") <= top))


def agency_market_share(fact: DataFrame, staged_agents: DataFrame, districts: DataFrame,
                        towns: DataFrame) -> DataFrame:
    pre = (fact.groupBy(F.year("transaction_date").alias("year"), "property_district_number",
                        "property_town", REG).agg(_count("n")))
    agency = broadcast_if_small(materialize(agent_agency_latest(staged_agents)))
    grouped = (place_region(districts, towns)(pre).join(agency, REG, "left")
               .groupBy("year", "region", "agency_license_number")
               .agg(F.sum("n").alias("transactions")))
    w = Window.partitionBy("year", "region")
    return grouped.withColumn(
        "share", F.col("transactions") / F.sum("transactions").over(w))


def agent_activity_span(fact: DataFrame) -> DataFrame:
    return fact.groupBy(REG).agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"), _count(),
        F.count_distinct(month_start("transaction_date")).alias("active_months"))


def client_mix_by_agent(fact: DataFrame) -> DataFrame:
    counts = fact.groupBy(REG, "client").agg(_count())
    return counts.withColumn(
        "share", F.col("transactions") / F.sum("transactions").over(Window.partitionBy(REG)))


def transaction_type_mix(fact: DataFrame) -> DataFrame:
    return fact.groupBy("hdb_or_private", "rental_or_resale", "transaction_type",
                        "property_type").agg(_count())


def agent_monthly_rank(fact: DataFrame) -> DataFrame:
    """Rank of every active agent per month: 1 + agents with strictly more deals.

    Ranks come from a histogram of per-agent counts per month: how many agents
    had each count. A running sum over the (few) distinct counts gives the
    number of agents above each count, joined back on (month, count). No task
    ever sorts all agents of a month.
    """
    counts = (fact.where(F.col("transaction_date").isNotNull())
                  .groupBy(month_start("transaction_date").alias("month"), REG).agg(_count()))
    histogram = counts.groupBy("month", "transactions").agg(F.count(F.lit(1)).alias("__agents"))
    above = Window.partitionBy("month").orderBy(F.col("transactions").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "month", "transactions",
        (F.coalesce(F.sum("__agents").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks, ["month", "transactions"]).select(
        "month", REG, "transactions", "rank")


def agent_rolling_activity(fact: DataFrame, months: int = 12) -> DataFrame:
    """Month's transactions and those of the trailing ``months`` calendar months."""
    counts = (fact.where(F.col("transaction_date").isNotNull())
                  .groupBy(REG, month_start("transaction_date").alias("month")).agg(_count()))
    index = F.year("month") * 12 + F.month("month")
    w = (Window.partitionBy(REG).orderBy(index).rangeBetween(-(months - 1), 0))
    return counts.withColumn("trailing_12", F.sum("transactions").over(w))


# ------------------------------------------------------------- agents & places

def agents_without_transactions(agents: DataFrame, fact: DataFrame) -> DataFrame:
    active = fact.select(REG).distinct()
    latest = agent_agency_latest_raw(agents)
    return latest.join(active, REG, "left_anti")


def orphan_transactions(fact: DataFrame, agents: DataFrame) -> DataFrame:
    known = broadcast_if_small(materialize(
        agents.select(F.col("registrationNumber").alias(REG)).distinct()))
    return (fact.join(known, REG, "left_anti")
                .select("hdb_or_private", "rental_or_resale", "transaction_id", REG,
                        "transaction_date"))


def out_of_validity_transactions(fact: DataFrame, staged_agents: DataFrame) -> DataFrame:
    periods = broadcast_if_small(materialize(
        staged_agents.groupBy(REG).agg(
            F.min("agent_registration_validity_from").alias("valid_from"),
            F.max("agent_registration_validity_to").alias("valid_to"))))
    d = F.col("transaction_date")
    outside = d.isNotNull() & ((d < F.col("valid_from")) | (d > F.col("valid_to")))
    return (fact.join(periods, REG, "inner")
                .where(F.coalesce(outside, F.lit(False)))
                .select("hdb_or_private", "rental_or_resale", "transaction_id", REG,
                        "transaction_date", "valid_from", "valid_to"))


def unmapped_places(fact: DataFrame, districts: DataFrame, towns: DataFrame) -> DataFrame:
    town_counts = (fact.where(F.col("property_town").isNotNull())
                       .groupBy("property_town").agg(_count()))
    district_counts = (fact.where(F.col("property_district_number").isNotNull())
                           .groupBy("property_district_number").agg(_count()))
    t = broadcast_if_small(towns.select("property_town"))
    d = broadcast_if_small(districts.select("property_district_number"))
    town_rows = town_counts.join(t, "property_town", "left_anti").select(
        F.lit("town").alias("kind"), F.col("property_town").alias("place"), "transactions")
    district_rows = district_counts.join(d, "property_district_number", "left_anti").select(
        F.lit("district").alias("kind"),
        F.col("property_district_number").cast("string").alias("place"), "transactions")
    return town_rows.unionByName(district_rows)


def district_location_fanout(fact: DataFrame, districts_dim: DataFrame) -> DataFrame:
    locations = (districts_dim.groupBy("property_district_number")
                 .agg(F.count(F.lit(1)).alias("locations"))
                 .where(F.col("locations") > 1))
    counts = (fact.where(F.col("property_district_number").isNotNull())
                  .groupBy("property_district_number").agg(_count()))
    return (locations.join(counts, "property_district_number", "left")
            .select("property_district_number", "locations",
                    F.coalesce("transactions", F.lit(0)).alias("transactions"))
            .withColumn("extra_rows", F.col("transactions") * (F.col("locations") - 1)))


def agency_name_variants(agents: DataFrame) -> DataFrame:
    names = (agents.where(F.col("licenseNumber").isNotNull() & F.col("currentEa").isNotNull())
                   .select("licenseNumber", "currentEa").distinct())
    return (names.groupBy(F.col("licenseNumber").alias("agency_license_number"))
                 .agg(F.count(F.lit(1)).alias("name_count"),
                      F.sort_array(F.collect_list("currentEa")).alias("names"))
                 .where(F.col("name_count") >= 2))


def agent_record_history(staged_agents: DataFrame) -> DataFrame:
    return (staged_agents.groupBy(REG, "agency_license_number", "agency_name")
            .agg(F.min("last_updated_at_utc").alias("first_seen"),
                 F.max("last_updated_at_utc").alias("last_seen"),
                 F.count(F.lit(1)).alias("records")))


def contact_coverage(agents: DataFrame, mobile_numbers: DataFrame) -> DataFrame:
    latest = agent_agency_latest_raw(agents)
    contacted = (mobile_numbers.select(F.col("registration_number").alias(REG)).distinct()
                 .withColumn("__has", F.lit(1)))
    return (latest.join(contacted, REG, "left")
            .groupBy("agency_license_number")
            .agg(F.count(F.lit(1)).alias("agents"),
                 F.count("__has").alias("with_contact"))
            .withColumn("coverage", F.col("with_contact") / F.col("agents")))


def shared_contact_numbers(mobile_numbers: DataFrame) -> DataFrame:
    pairs = (mobile_numbers.where(F.col("registration_number").isNotNull())
             .select("mobile_number", "registration_number").distinct())
    return (pairs.groupBy("mobile_number")
                 .agg(F.count(F.lit(1)).alias("agent_count"),
                      F.sort_array(F.collect_list("registration_number")).alias("agents"))
                 .where(F.col("agent_count") >= 2))


def expiring_registrations(staged_agents: DataFrame, reference_date: str,
                           days: int = 90) -> DataFrame:
    ref = F.to_date(F.lit(reference_date))
    ends = staged_agents.groupBy(REG).agg(
        F.max("agent_registration_validity_to").alias("valid_to"))
    due = ends.where((F.col("valid_to") >= ref) & (F.col("valid_to") <= F.date_add(ref, days)))
    return (due.join(agent_agency_latest(staged_agents), REG, "left")
               .select(REG, "agency_license_number", "valid_to",
                       F.datediff("valid_to", ref).cast("int").alias("days_left")))


# --------------------------------------------------------------- approximations

def approx_agents_per_agency(agents: DataFrame, bits: int = 14) -> DataFrame:
    """Distinct agents per licence from mergeable HLL sketches of ``2 ** bits`` registers.

    Small licences are counted exactly as long as their sketch is sparse.
    """
    return (agents.groupBy(F.col("licenseNumber").alias("agency_license_number"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(bits))), F.lit(0))
                 .cast("double").alias("approx_agents")))


def approx_activity_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    counts = agent_transaction_counts(fact)
    q = F.percentile_approx("transactions", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("hdb_or_private", "rental_or_resale")
            .agg(F.count(F.lit(1)).alias("agents"), q.alias("__q"))
            .select("hdb_or_private", "rental_or_resale", "agents",
                    F.col("__q")[0].cast("long").alias("p50"),
                    F.col("__q")[1].cast("long").alias("p90"),
                    F.col("__q")[2].cast("long").alias("p99")))


def approx_top_agents(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Agents with at least ``share`` of all transactions.

    Per-agent counts are exact (a partial aggregate per task, so even an agent
    with a third of the rows costs one row per task); the total is read from
    the stored counts.
    """
    counts = materialize(fact.groupBy(REG).agg(_count("approx_transactions")))
    total = counts.agg(F.sum("approx_transactions")).first()[0] or 0
    return counts.where(F.col("approx_transactions") >= F.lit(share * total))


# ---------------------------------------------------------------- raw quality

def load_corrections(raw_feeds: DataFrame,
                     columns=("transactionDate", "town", "district", "generalLocation",
                              "property", "client", "rentalType")) -> DataFrame:
    """Values a later load changed, per (feed, id, column).

    The earliest row (stamp NULL first, then the raw columns, NULL first) and
    the latest row (greatest non-NULL stamp, ties to the greatest columns, NULL
    last) come from one aggregate: ``min`` and ``max`` of a struct ordered the
    same way, with partial aggregation before the shuffle.
    """
    present = {c.lower() for c in raw_feeds.columns}
    order = [c for c in ("transactionDate", "town", "district", "generalLocation", "property",
                         "client", "rentalType", "registrationNumber") if c.lower() in present]
    row = F.struct(F.col("_accessed_at_utc").alias("s"), *[F.col(c) for c in order])
    stamped = F.when(F.col("_accessed_at_utc").isNotNull(), row)
    ends = (raw_feeds.where(F.col("id").isNotNull())
            .groupBy("feed", "id")
            .agg(F.min(row).alias("first"), F.max(stamped).alias("last"),
                 F.count_distinct("_accessed_at_utc").alias("stamps"))
            .where(F.col("stamps") >= 2))
    diffs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col("first").getField(c).alias("first_value"),
                               F.col("last").getField(c).alias("last_value"))
                      for c in columns if c.lower() in present])
    return (ends.select("feed", "id", F.col("first.s").alias("first_stamp"),
                        F.col("last.s").alias("last_stamp"), F.inline(diffs))
                .where(~F.col("first_value").eqNullSafe(F.col("last_value")))
                .select("feed", "id", "column_name", "first_value", "last_value",
                        "first_stamp", "last_stamp"))


def feed_load_summary(raw_feeds: DataFrame) -> DataFrame:
    stamp = F.col("_accessed_at_utc")
    per_load = (raw_feeds.groupBy("feed", stamp.alias("load_stamp"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("id").alias("distinct_ids")))
    first = (raw_feeds.where(F.col("id").isNotNull())
             .groupBy("feed", "id")
             .agg(F.max(stamp.isNull().cast("int")).alias("__has_null"), F.min(stamp).alias("__m"))
             .select("feed", F.when(F.col("__has_null") == 1, F.lit(None))
                     .otherwise(F.col("__m")).alias("__first"))
             .groupBy("feed", "__first").agg(F.count(F.lit(1)).alias("new_ids")))
    cond = (per_load["feed"] == first["feed"]) & per_load["load_stamp"].eqNullSafe(first["__first"])
    return (per_load.join(first, cond, "left")
            .select(per_load["feed"], "load_stamp", "rows", "distinct_ids",
                    F.coalesce("new_ids", F.lit(0)).alias("new_ids")))


def feed_quality_report(raw_feeds: DataFrame, agents: DataFrame) -> DataFrame:
    """Defect counts per raw feed; ``raw_feeds`` is the by-name union with ``feed``.

    One scan and one linear chain of aggregates: raw rows, flagged as unknown
    agents against the (counted, broadcast) directory keys, are grouped by every
    column (exact copies fold inside each task), then by (feed, id), then by
    feed. Every count is a sum over the level before, so the raw feeds are
    read once and no branch of the plan has to be computed twice.
    """
    known = broadcast_if_small(materialize(
        agents.select(F.col("registrationNumber").alias("__reg")).distinct()
              .withColumn("__known", F.lit(True))))
    flagged = (raw_feeds.join(known, raw_feeds["registrationNumber"] == known["__reg"], "left")
               .withColumn("__unknown", F.col("__known").isNull()).drop("__reg", "__known"))
    copies = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("__n"))
    place_missing = F.when(F.col("feed").startswith("hdb"), F.col("town").isNull()).otherwise(
        F.col("district").isNull())

    def rows_where(cond, weight="__n"):
        return F.sum(F.when(cond, F.col(weight)).otherwise(F.lit(0)))

    per_id = copies.groupBy("feed", "id").agg(
        F.sum("__n").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct"),
        rows_where(F.col("_accessed_at_utc").isNull()).alias("__null_stamps"),
        rows_where(place_missing).alias("__null_places"),
        rows_where(F.col("__unknown")).alias("__unknown_rows"))
    report = per_id.groupBy("feed").agg(
        F.sum("__rows").alias("rows"),
        rows_where(F.col("id").isNull(), "__rows").alias("null_ids"),
        F.sum("__null_stamps").alias("null_stamps"),
        (F.sum("__rows") - F.sum("__distinct")).alias("duplicate_rows"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("__rows") >= 2), 1))
         .alias("repeated_ids"),
        F.sum("__null_places").alias("null_places"),
        F.sum("__unknown_rows").alias("unknown_agents"))
    feeds = raw_feeds.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string")
    return feeds.join(report, "feed", "left").fillna(0)  # a feed without rows has a row of zeros


def registration_number_check(columns: dict[str, DataFrame]) -> DataFrame:
    """Values not of the register's form, per table; NULLs reported as one row."""
    parts = []
    for table, df in columns.items():
        v = df.columns[0]
        bad = df.where(F.col(v).isNull() | ~registration_form_ok(v))
        parts.append(bad.groupBy(F.col(v).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit(table).alias("table_name"), "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def cobroke_transactions(raw_feeds: DataFrame) -> DataFrame:
    pairs = (raw_feeds.where(F.col("id").isNotNull() & F.col("registrationNumber").isNotNull())
             .select("feed", "id", "registrationNumber").distinct())
    return (pairs.groupBy("feed", "id")
                 .agg(F.count(F.lit(1)).alias("agent_count"),
                      F.sort_array(F.collect_list("registrationNumber")).alias("agents"))
                 .where(F.col("agent_count") >= 2))


def cobroke_components(raw_feeds: DataFrame) -> DataFrame:
    """Agents connected through shared transactions, followed transitively."""
    linked = raw_feeds.where(F.col("id").isNotNull() & F.col("registrationNumber").isNotNull())
    edges = star_edges(linked, ["feed", "id"], "registrationNumber")
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias(REG), "component", "component_size")


def type_check(raw_feeds: DataFrame) -> DataFrame:
    """Raw values the staging casts would reject: one row per row and column."""
    checks = F.array(
        F.struct(F.lit("transactionDate").alias("column_name"),
                 F.col("transactionDate").alias("value"),
                 (F.col("transactionDate").isNotNull()
                  & ~valid_date_prefix("transactionDate")).alias("bad")),
        F.struct(F.lit("district").alias("column_name"), F.col("district").alias("value"),
                 (F.col("district").isNotNull() & ~valid_long_text("district")).alias("bad")))
    return (raw_feeds.select("feed", "id", F.inline(checks))
                     .where(F.col("bad")).drop("bad"))


def agency_moves(staged_agents: DataFrame) -> DataFrame:
    """Agents seen under a different agency licence than in their previous load.

    Each load counts with one licence per agent, its smallest if it lists several; NULL
    only if it lists no other. A move is a load whose licence differs from that of the
    agent's load before, NULL counting as a value. Windows are per agent, over that
    agent's few directory loads.
    """
    loads = (staged_agents.where(F.col("last_updated_at_utc").isNotNull())
             .groupBy(REG, "last_updated_at_utc")
             .agg(F.min("agency_license_number").alias("agency_license_number")))
    w = Window.partitionBy(REG).orderBy("last_updated_at_utc")
    prev = F.lag("agency_license_number").over(w)
    seq = F.row_number().over(w)
    return (loads.select(REG, prev.alias("from_license_number"),
                         F.col("agency_license_number").alias("to_license_number"),
                         F.col("last_updated_at_utc").alias("moved_at"), seq.alias("__seq"))
                 .where((F.col("__seq") > 1)
                        & ~F.col("from_license_number").eqNullSafe(F.col("to_license_number")))
                 .drop("__seq"))


def reporting_lag(fact_with_stamp: DataFrame) -> DataFrame:
    """Days from a transaction's date to the load that first reported it.

    Per housing kind, deal kind and month of that first load: transactions,
    mean and greatest lag in days. Rows without a load stamp or a date are left
    out. Input is the staged union, which keeps the earliest load's stamp.
    """
    loaded = F.to_date(F.to_timestamp_ntz(F.trim("last_updated_at_utc"),
                                          F.lit("yyyy-MM-dd HH:mm:ss")))
    lag = F.datediff(loaded, F.col("transaction_date"))
    rows = (fact_with_stamp.where(F.col("last_updated_at_utc").isNotNull()
                                  & F.col("transaction_date").isNotNull())
            .select("hdb_or_private", "rental_or_resale",
                    F.trunc(loaded, "month").alias("load_month"), lag.alias("lag")))
    return (rows.groupBy("hdb_or_private", "rental_or_resale", "load_month")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.avg("lag").alias("mean_lag_days"),
                     F.max("lag").cast("int").alias("max_lag_days")))


def agency_flows(staged_agents: DataFrame) -> DataFrame:
    """Agents moving between agencies per month: one row per (month, from, to)."""
    moves = agency_moves(staged_agents)
    return (moves.groupBy(F.trunc(F.to_date("moved_at"), "month").alias("month"),
                          "from_license_number", "to_license_number")
                 .agg(F.count_distinct(REG).alias("agents")))
