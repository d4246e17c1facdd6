"""The star schema: staging models, dimensions, the fact and the mart.

Every model is a function from DataFrames to a DataFrame; Catalyst's plan is
the only intermediate form. Semantics follow the published models exactly,
including their fan-outs, which stay on by default and have opt-in
corrections:

* transaction dedup keeps the *earliest* load of each id within its feed, ties
  broken on the remaining output columns so the result never depends on how
  the input is split;
* contacts are not deduplicated, so an agent with two numbers appears twice in
  ``dim_agents`` and repeats its transactions in the mart
  (``latest_contact_only`` picks the latest number per registration number);
* the mart joins districts on the number alone, so a district with k observed
  locations repeats its transactions k times (``unique_districts`` joins one
  row per district);
* NULL place keys become ``0`` and ``' '`` on the fact side before the join.

Scale: the fact needs exactly one shuffle (one top-1 window over the union of
the four feeds, keyed by feed and id); the place dimensions come from the fact
instead of deduplicating the feeds a second time; the lookups and dimensions
are broadcast only after their row counts were measured.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propledger.functions.columns import date_prefix, parse_stamp, photo_url, strict_long
from propledger.operators.conform import conform
from propledger.operators.dedup import keep_earliest, keep_latest
from propledger.operators.joins import (DEFAULT_BROADCAST_ROWS, broadcast_if_small,
                                       fits_broadcast, left_join_dimension,
                                       left_join_skipping_nulls, left_join_with_default,
                                       salted_left_join)
from propledger.operators.packing import PACKED, Packing, learn_packing
from propledger.schemas import FEEDS

#: Default prefix of agent photo links; callers pass the register's profile URL.
DEFAULT_PHOTO_PREFIX = "https://register.example/profile/"

DISTRICT_SENTINEL = 0
TOWN_SENTINEL = " "

STAMP_OUT = "last_updated_at_utc"
FEED_KEY = ("hdb_or_private", "rental_or_resale")


# --------------------------------------------------------------------- staging

def stg_agents(agents: DataFrame, photo_prefix: str = DEFAULT_PHOTO_PREFIX) -> DataFrame:
    """Renamed and typed directory rows; no dedup."""
    return agents.select(
        F.col("id").alias("agent_id"),
        F.col("registrationNumber").alias("agent_registration_number"),
        F.col("name").alias("agent_name"),
        F.col("businessName").alias("agent_alias"),
        date_prefix("validityDateStart").alias("agent_registration_validity_from"),
        date_prefix("validityDateEnd").alias("agent_registration_validity_to"),
        F.col("awards").alias("agent_awards"),
        F.col("disciplinaryActions").alias("agent_disciplinary_actions"),
        photo_url(photo_prefix, "id").alias("agent_photo_url"),
        F.col("currentEa").alias("agency_name"),
        F.col("licenseNumber").alias("agency_license_number"),
        parse_stamp("_accessed_at_utc").alias(STAMP_OUT),
    )


def stg_contacts(mobile_numbers: DataFrame) -> DataFrame:
    """Renamed contact rows; every row kept, as the published model does."""
    return mobile_numbers.select(
        F.col("mobile_number").alias("agent_mobile_number"),
        F.col("id").alias("agent_id"),
        F.col("registration_number").alias("agent_registration_number"),
        F.col("_accessed_at_utc").alias("mobile_number_last_updated_at"),
    )


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """Latest contact row per registration number (stamp text, NULL last)."""
    return keep_latest(contacts, ["agent_registration_number"],
                       "mobile_number_last_updated_at",
                       ["agent_mobile_number", "agent_id"])


def agents_latest(staged_agents: DataFrame) -> DataFrame:
    """Current directory: the most recently loaded record per registration number."""
    cols = ["agent_registration_number", "agent_id", "agent_name", "agent_alias",
            "agent_registration_validity_from", "agent_registration_validity_to",
            "agent_awards", "agent_disciplinary_actions", "agent_photo_url",
            "agency_name", "agency_license_number", STAMP_OUT]
    rest = [c for c in cols if c not in ("agent_registration_number", STAMP_OUT)]
    return keep_latest(staged_agents.select(*cols), ["agent_registration_number"],
                       STAMP_OUT, rest)


def _lit(v):
    return F.lit(v).cast("string")


#: What each feed's staged columns are made of (stamp last): a raw column, a
#: constant, a date, or an integer read from text.
FEED_LAYOUT = {
    "hdb_rental": [
        ("hdb_or_private", "const", "hdb"), ("rental_or_resale", "const", "rental"),
        ("transaction_id", "col", "id"), ("transaction_date", "date", "transactionDate"),
        ("property_town", "col", "town"), ("property_type", "const", "HDB"),
        ("client", "col", "client"), ("transaction_type", "col", "rentalType"),
        ("agent_registration_number", "col", "registrationNumber"),
        ("last_updated_at_utc", "col", "_accessed_at_utc")],
    "hdb_resale": [
        ("hdb_or_private", "const", "hdb"), ("rental_or_resale", "const", "resale"),
        ("transaction_id", "col", "id"), ("transaction_date", "date", "transactionDate"),
        ("property_town", "col", "town"), ("property_type", "const", "HDB"),
        ("client", "col", "client"), ("transaction_type", "const", "Resale"),
        ("agent_registration_number", "col", "registrationNumber"),
        ("last_updated_at_utc", "col", "_accessed_at_utc")],
    "private_rental": [
        ("hdb_or_private", "const", "private"), ("rental_or_resale", "const", "rental"),
        ("transaction_id", "col", "id"), ("transaction_date", "date", "transactionDate"),
        ("property_district_number", "long", "district"),
        ("property_general_location", "col", "generalLocation"),
        ("property_type", "col", "property"), ("client", "col", "client"),
        ("transaction_type", "col", "rentalType"),
        ("agent_registration_number", "col", "registrationNumber"),
        ("last_updated_at_utc", "col", "_accessed_at_utc")],
    "private_sale": [
        ("hdb_or_private", "const", "private"), ("rental_or_resale", "const", "sale"),
        ("transaction_id", "col", "id"), ("transaction_date", "date", "transactionDate"),
        ("property_district_number", "long", "district"),
        ("property_general_location", "col", "generalLocation"),
        ("property_type", "col", "property"), ("client", "col", "client"),
        ("transaction_type", "col", "rentalType"),
        ("agent_registration_number", "col", "registrationNumber"),
        ("last_updated_at_utc", "col", "_accessed_at_utc")],
}

_BUILD = {"const": _lit, "col": F.col, "date": date_prefix, "long": strict_long}


def feed_spec(feed: str) -> list:
    """Conform spec of one feed: ``(output name, Column)`` pairs."""
    return [(name, _BUILD[kind](arg)) for name, kind, arg in FEED_LAYOUT[feed]]


def feed_columns(feed: str) -> list[str]:
    return [name for name, _, _ in FEED_LAYOUT[feed]]


#: Fact columns, in output order.
FACT_COLUMNS = ["transaction_id", "transaction_date", "transaction_type", "hdb_or_private",
                "rental_or_resale", "property_town", "property_district_number",
                "property_general_location", "property_type", "client",
                "agent_registration_number"]

#: Tie-break after the stamp: the staged columns in output order. Columns a feed
#: lacks are NULL throughout that feed, so one order serves all four feeds.
TIEBREAK = ["transaction_date", "property_town", "property_district_number",
             "property_general_location", "property_type", "client", "transaction_type",
             "agent_registration_number"]

#: Neighbours in :data:`TIEBREAK` whose combinations are few, as they describe a kind of deal.
DESCRIPTIVE = TIEBREAK[1:7]


def conform_feed(raw: DataFrame, feed: str) -> DataFrame:
    return conform(raw, feed_spec(feed))


def stg_feed(raw: DataFrame, feed: str, packing: Packing | None = None) -> DataFrame:
    """Staged feed: conformed, earliest load of each transaction id kept."""
    cols = feed_columns(feed)
    if packing is not None:
        return _earliest_packed(aligned_feed(raw, feed), ["transaction_id"], packing).select(*cols)
    tiebreak = [c for c in cols if c not in ("transaction_id", STAMP_OUT)]
    return keep_earliest(conform_feed(raw, feed), ["transaction_id"], STAMP_OUT, tiebreak)


def aligned_feed(raw: DataFrame, feed: str) -> DataFrame:
    """The conformed feed with the columns of all feeds (missing place columns NULL)."""
    cols = ["hdb_or_private", "rental_or_resale", "transaction_id", "transaction_date",
            "property_town", "property_district_number", "property_general_location",
            "property_type", "client", "transaction_type", "agent_registration_number",
            STAMP_OUT]
    df = conform_feed(raw, feed)
    present = set(df.columns)
    return df.select(*[
        F.col(c) if c in present else F.lit(None).cast(
            "long" if c == "property_district_number" else "string").alias(c)
        for c in cols])


def conformed_union(feeds: dict[str, DataFrame]) -> DataFrame:
    """The four conformed feeds aligned by name."""
    return reduce(DataFrame.unionByName, [aligned_feed(feeds[feed], feed) for feed in FEEDS])


def pack_feeds(feeds: dict[str, DataFrame]) -> Packing | None:
    """Number the kinds of deals in the feeds, so that large shuffles carry only the number."""
    return learn_packing(conformed_union(feeds), DESCRIPTIVE)


def _earliest_packed(rows: DataFrame, keys: list[str], packing: Packing) -> DataFrame:
    tiebreak = [TIEBREAK[0], PACKED, TIEBREAK[-1]]
    return packing.unpack(keep_earliest(packing.pack(rows), keys, STAMP_OUT, tiebreak))


def staged_union(feeds: dict[str, DataFrame], packing: Packing | None = None) -> DataFrame:
    """All four staged feeds with one dedup shuffle keyed by (feed, id)."""
    keys = [*FEED_KEY, "transaction_id"]
    if packing is not None:
        return _earliest_packed(conformed_union(feeds), keys, packing)
    return keep_earliest(conformed_union(feeds), keys, STAMP_OUT, TIEBREAK)


def fact_transactions(feeds: dict[str, DataFrame], packing: Packing | None = None) -> DataFrame:
    """Every staged row of the four feeds; the same id in two feeds stays twice."""
    return staged_union(feeds, packing).select(*FACT_COLUMNS)


# ------------------------------------------------------------------ dimensions

DIM_AGENT_COLUMNS = ["agent_id", "agent_registration_number", "agent_name", "agent_alias",
                     "agent_registration_validity_from", "agent_registration_validity_to",
                     "agent_photo_url", "agent_mobile_number", "agency_license_number",
                     "agency_name"]


def dim_agents(staged_agents: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each directory row with every contact row of its ``agent_id`` (or none)."""
    c = contacts.select(F.col("agent_id").alias("__cid"), "agent_mobile_number")
    joined = left_join_skipping_nulls(staged_agents, c, "agent_id", "__cid")
    return joined.select(*DIM_AGENT_COLUMNS)


def dim_agencies(staged_agents: DataFrame) -> DataFrame:
    """Head count and validity span per (licence, name) as written.

    ``count_distinct`` is planned as a two-level aggregate whose first shuffle
    is keyed by (licence, name, agent), so the few very large agencies are
    spread over many tasks before their counts are combined.
    """
    return (staged_agents.groupBy("agency_license_number", "agency_name")
            .agg(F.count_distinct("agent_id").alias("count_agents"),
                 F.min("agent_registration_validity_from")
                  .alias("earliest_agent_registration_validity_from"),
                 F.max("agent_registration_validity_to")
                  .alias("latest_agent_registration_validity_to")))


def observed_towns(staged: DataFrame) -> DataFrame:
    return (staged.where((F.col("hdb_or_private") == "hdb") & F.col("property_town").isNotNull())
                  .select("property_town").distinct())


def observed_districts(staged: DataFrame) -> DataFrame:
    return (staged.where((F.col("hdb_or_private") == "private")
                         & F.col("property_district_number").isNotNull())
                  .select("property_district_number", "property_general_location").distinct())


def dim_towns(staged: DataFrame, towns: DataFrame) -> DataFrame:
    """Observed towns with their region; exact, case-sensitive match."""
    lookup = broadcast_if_small(towns.select("property_town", "region",
                                             "central_region_category"))
    return observed_towns(staged).join(lookup, "property_town", "left").select(
        "property_town", "region", "central_region_category")


def dim_districts(staged: DataFrame, districts: DataFrame) -> DataFrame:
    """Observed (district, location) pairs with their region, matched as integers."""
    lookup = broadcast_if_small(districts.select("property_district_number", "region",
                                                 "central_region_category"))
    return observed_districts(staged).join(lookup, "property_district_number", "left").select(
        "property_district_number", "property_general_location", "region",
        "central_region_category")


# ------------------------------------------------------------------------ mart

MART_COLUMNS = ["transaction_id", "transaction_date", "transaction_type", "hdb_or_private",
                "rental_or_resale", "property_town", "property_district_number",
                "property_general_location", "property_region",
                "property_central_region_category", "property_type", "client", "agent_id",
                "agent_registration_number", "agent_name", "agent_alias",
                "agent_registration_validity_from", "agent_registration_validity_to",
                "agent_photo_url", "agent_mobile_number", "agency_license_number",
                "agency_name"]


def attach_places(fact: DataFrame, districts_dim: DataFrame, towns_dim: DataFrame,
                  unique_districts: bool = False) -> DataFrame:
    """Join district and town attributes with the sentinel rule for NULL keys.

    Adds ``__d_region``, ``__d_cat``, ``__t_region`` and ``__t_cat``. Both sides
    are small dimensions and are broadcast after a row count; the repeated
    sentinel keys of the fact therefore never meet in one shuffle partition.
    """
    d = districts_dim.select(F.col("property_district_number").alias("__d_num"),
                             F.col("region").alias("__d_region"),
                             F.col("central_region_category").alias("__d_cat"))
    if unique_districts:
        d = d.distinct()
    t = towns_dim.select(F.col("property_town").alias("__t_town"),
                         F.col("region").alias("__t_region"),
                         F.col("central_region_category").alias("__t_cat"))
    d = broadcast_if_small(d)
    t = broadcast_if_small(t)
    with_d = left_join_with_default(fact, d, "property_district_number", "__d_num",
                                    DISTRICT_SENTINEL, [d["__d_region"], d["__d_cat"]])
    return left_join_with_default(with_d, t, "property_town", "__t_town", TOWN_SENTINEL,
                                  [t["__t_region"], t["__t_cat"]])


def mart_transactions(fact: DataFrame, agents_dim: DataFrame, districts_dim: DataFrame,
                      towns_dim: DataFrame, unique_districts: bool = False,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      packing: Packing | None = None) -> DataFrame:
    """Fact rows with agent, contact, agency and region; every match multiplies.

    The agent dimension is broadcast when its measured size allows; otherwise
    the join is salted so the few very active agents do not each land in one
    task, and the fact is shuffled with ``packing``, if given.
    """
    a = agents_dim.withColumnRenamed("agent_registration_number", "__a_reg")
    if packing is None or fits_broadcast(a, max_broadcast_rows):
        with_agent = left_join_dimension(fact, a, "agent_registration_number", "__a_reg",
                                         max_broadcast_rows)
    else:
        with_agent = packing.unpack(salted_left_join(
            packing.pack(fact), a, "agent_registration_number", "__a_reg"))
    placed = attach_places(with_agent, districts_dim, towns_dim, unique_districts)
    return placed.select(
        *[F.coalesce(F.col("__d_region").cast("string"), F.col("__t_region").cast("string"))
          .alias(c) if c == "property_region" else
          F.coalesce(F.col("__d_cat").cast("string"), F.col("__t_cat").cast("string"))
          .alias(c) if c == "property_central_region_category" else F.col(c)
          for c in MART_COLUMNS])


def sentinel_join(fact: DataFrame, districts_dim: DataFrame, towns_dim: DataFrame) -> DataFrame:
    """Fact keys with district and town attributes joined under the sentinel rule."""
    return attach_places(fact, districts_dim, towns_dim).select(
        "hdb_or_private", "rental_or_resale", "transaction_id", "property_district_number",
        "property_town", F.col("__d_region").alias("district_region"),
        F.col("__d_cat").alias("district_category"),
        F.col("__t_region").alias("town_region"), F.col("__t_cat").alias("town_category"))
