"""Runnable model jobs: each takes a session and the folder of raw tables.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables
(registered as views under their own names); the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.operators.joins import materialize
from propledger.operators.dedup import keep_earliest
from propledger.operators.union import union_aligned
from propledger.plans import models as m
from propledger.plans.inputs import load_inputs
from propledger.schemas import FEEDS
from propledger.sources.raw import read_raw


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.fact_transactions(load_inputs(spark, base_dir).feeds)


def stg_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.stg_agents(read_raw(spark, base_dir, "agents"))


def stg_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.stg_contacts(read_raw(spark, base_dir, "mobile_numbers"))


def stg_hdb_rental(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.stg_feed(read_raw(spark, base_dir, "hdb_rental"), "hdb_rental")


def stg_hdb_resale(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.stg_feed(read_raw(spark, base_dir, "hdb_resale"), "hdb_resale")


def stg_private_rental(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.stg_feed(read_raw(spark, base_dir, "private_rental"), "private_rental")


def stg_private_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.stg_feed(read_raw(spark, base_dir, "private_sale"), "private_sale")


def dedup_keep_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.latest_contacts(m.stg_contacts(read_raw(spark, base_dir, "mobile_numbers")))


def agents_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.agents_latest(m.stg_agents(read_raw(spark, base_dir, "agents")))


def dim_agents(spark: SparkSession, base_dir: str, latest_contact_only: bool = False) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    contacts = m.stg_contacts(raw.mobile_numbers)
    if latest_contact_only:
        contacts = m.latest_contacts(contacts)
    return m.dim_agents(m.stg_agents(raw.agents), contacts)


def dim_agents_latest_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_agents(spark, base_dir, latest_contact_only=True)


def dim_agencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.dim_agencies(m.stg_agents(read_raw(spark, base_dir, "agents")))


def dim_towns(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return m.dim_towns(m.staged_union(raw.feeds), raw.towns).orderBy("property_town")


def dim_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return m.dim_districts(m.staged_union(raw.feeds), raw.districts).orderBy(
        "property_district_number")


def fact_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _fact(spark, base_dir)


def build_mart(spark: SparkSession, base_dir: str, latest_contact_only: bool = False,
               unique_districts: bool = False) -> DataFrame:
    """Mart from raw tables: the fact and every dimension are materialized once."""
    raw = load_inputs(spark, base_dir)
    fact = materialize(m.fact_transactions(raw.feeds))
    contacts = m.stg_contacts(raw.mobile_numbers)
    if latest_contact_only:
        contacts = m.latest_contacts(contacts)
    agents_dim = materialize(m.dim_agents(m.stg_agents(raw.agents), contacts))
    districts_dim = materialize(m.dim_districts(fact, raw.districts))
    towns_dim = materialize(m.dim_towns(fact, raw.towns))
    return m.mart_transactions(fact, agents_dim, districts_dim, towns_dim,
                               unique_districts=unique_districts)


def mart_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_mart(spark, base_dir)


def mart_latest_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_mart(spark, base_dir, latest_contact_only=True)


def mart_unique_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_mart(spark, base_dir, unique_districts=True)


def mart_both_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_mart(spark, base_dir, latest_contact_only=True, unique_districts=True)


def sentinel_join(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    fact = materialize(m.fact_transactions(raw.feeds))
    return m.sentinel_join(fact, materialize(m.dim_districts(fact, raw.districts)),
                           materialize(m.dim_towns(fact, raw.towns)))


RAW_FEED_COLUMNS = ["id", "transactionDate", "town", "district", "generalLocation", "property",
                    "client", "rentalType", "registrationNumber", "_accessed_at_utc"]


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four raw feeds by column name; missing columns NULL; every row kept."""
    feeds = [read_raw(spark, base_dir, f) for f in FEEDS]
    return union_aligned(feeds, RAW_FEED_COLUMNS)


def union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct place values per feed kind, NULL kept as a value."""
    raw = load_inputs(spark, base_dir)
    hdb = union_aligned([m.stg_feed(raw.feeds["hdb_rental"], "hdb_rental"),
                         m.stg_feed(raw.feeds["hdb_resale"], "hdb_resale")])
    prv = union_aligned([m.stg_feed(raw.feeds["private_rental"], "private_rental"),
                         m.stg_feed(raw.feeds["private_sale"], "private_sale")])
    towns = hdb.select(F.lit("town").alias("kind"), "property_town",
                       F.lit(None).cast("long").alias("property_district_number"),
                       F.lit(None).cast("string").alias("property_general_location"))
    districts = prv.select(F.lit("district").alias("kind"),
                           F.lit(None).cast("string").alias("property_town"),
                           "property_district_number", "property_general_location")
    return towns.unionByName(districts).distinct()


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest raw row per (feed, id) across the four feeds, in raw text form."""
    parts = [read_raw(spark, base_dir, f).withColumn("feed", F.lit(f)) for f in FEEDS]
    cols = ["feed", "id", "_accessed_at_utc", "transactionDate", "town", "district",
            "generalLocation", "property", "client", "rentalType", "registrationNumber"]
    raw = union_aligned(parts, cols)
    return keep_earliest(raw, ["feed", "id"], "_accessed_at_utc", cols[3:])


# ------------------------------------------------------------------- reference SQL

PHOTO_PREFIX_SQL = f"'{m.DEFAULT_PHOTO_PREFIX}'"

STG_AGENTS_SQL = f"""
SELECT id AS agent_id, registrationNumber AS agent_registration_number, name AS agent_name,
  businessName AS agent_alias,
  CAST(left(validityDateStart, 10) AS DATE) AS agent_registration_validity_from,
  CAST(left(validityDateEnd, 10) AS DATE) AS agent_registration_validity_to,
  awards AS agent_awards, disciplinaryActions AS agent_disciplinary_actions,
  {PHOTO_PREFIX_SQL} || id || '/photo' AS agent_photo_url,
  currentEa AS agency_name, licenseNumber AS agency_license_number,
  CAST(strptime(trim(_accessed_at_utc), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS last_updated_at_utc
FROM agents
"""

STG_CONTACTS_SQL = """
SELECT mobile_number AS agent_mobile_number, id AS agent_id,
  registration_number AS agent_registration_number,
  _accessed_at_utc AS mobile_number_last_updated_at
FROM mobile_numbers
"""

_HDB_CONFORM = """
SELECT 'hdb' AS hdb_or_private, '{kind}' AS rental_or_resale, id AS transaction_id,
  CAST(left(transactionDate, 10) AS DATE) AS transaction_date, town AS property_town,
  'HDB' AS property_type, client, {ttype} AS transaction_type,
  registrationNumber AS agent_registration_number, _accessed_at_utc AS last_updated_at_utc
FROM {table}
"""

_PRIVATE_CONFORM = """
SELECT 'private' AS hdb_or_private, '{kind}' AS rental_or_resale, id AS transaction_id,
  CAST(left(transactionDate, 10) AS DATE) AS transaction_date,
  CAST(district AS BIGINT) AS property_district_number,
  generalLocation AS property_general_location, property AS property_type, client,
  rentalType AS transaction_type, registrationNumber AS agent_registration_number,
  _accessed_at_utc AS last_updated_at_utc
FROM {table}
"""

_HDB_ORDER = ("last_updated_at_utc, transaction_date, property_town, property_type, client, "
              "transaction_type, agent_registration_number")
_PRIVATE_ORDER = ("last_updated_at_utc, transaction_date, property_district_number, "
                  "property_general_location, property_type, client, transaction_type, "
                  "agent_registration_number")


def _first_per_id(conformed: str, order: str) -> str:
    order_sql = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in order.split(","))
    return (f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
            f"transaction_id ORDER BY {order_sql}) AS __rn FROM ({conformed})) WHERE __rn = 1")


STG_HDB_RENTAL_SQL = _first_per_id(
    _HDB_CONFORM.format(kind="rental", ttype="rentalType", table="hdb_rental"), _HDB_ORDER)
STG_HDB_RESALE_SQL = _first_per_id(
    _HDB_CONFORM.format(kind="resale", ttype="'Resale'", table="hdb_resale"), _HDB_ORDER)
STG_PRIVATE_RENTAL_SQL = _first_per_id(
    _PRIVATE_CONFORM.format(kind="rental", table="private_rental"), _PRIVATE_ORDER)
STG_PRIVATE_SALE_SQL = _first_per_id(
    _PRIVATE_CONFORM.format(kind="sale", table="private_sale"), _PRIVATE_ORDER)

STAGING_CTES = f"""
stg_agents AS ({STG_AGENTS_SQL}),
stg_contacts AS ({STG_CONTACTS_SQL}),
stg_hdb_rental AS ({STG_HDB_RENTAL_SQL}),
stg_hdb_resale AS ({STG_HDB_RESALE_SQL}),
stg_private_rental AS ({STG_PRIVATE_RENTAL_SQL}),
stg_private_sale AS ({STG_PRIVATE_SALE_SQL}),
districts_typed AS (SELECT CAST(property_district_number AS BIGINT) AS property_district_number,
  region, central_region_category FROM districts),
latest_contacts AS (SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY agent_registration_number ORDER BY mobile_number_last_updated_at DESC NULLS LAST,
  agent_mobile_number ASC NULLS FIRST, agent_id ASC NULLS FIRST) AS __rn FROM stg_contacts)
  WHERE __rn = 1)
"""

FACT_CTE = """
fact AS (
  SELECT transaction_id, transaction_date, transaction_type, hdb_or_private, rental_or_resale,
    property_town, NULL::BIGINT AS property_district_number,
    NULL::VARCHAR AS property_general_location, property_type, client, agent_registration_number
  FROM stg_hdb_rental
  UNION ALL
  SELECT transaction_id, transaction_date, transaction_type, hdb_or_private, rental_or_resale,
    property_town, NULL::BIGINT, NULL::VARCHAR, property_type, client, agent_registration_number
  FROM stg_hdb_resale
  UNION ALL
  SELECT transaction_id, transaction_date, transaction_type, hdb_or_private, rental_or_resale,
    NULL::VARCHAR, property_district_number, property_general_location, property_type, client,
    agent_registration_number
  FROM stg_private_rental
  UNION ALL
  SELECT transaction_id, transaction_date, transaction_type, hdb_or_private, rental_or_resale,
    NULL::VARCHAR, property_district_number, property_general_location, property_type, client,
    agent_registration_number
  FROM stg_private_sale)
"""

DIM_CTES = """
dim_agents AS (
  SELECT a.agent_id, a.agent_registration_number, a.agent_name, a.agent_alias,
    a.agent_registration_validity_from, a.agent_registration_validity_to, a.agent_photo_url,
    c.agent_mobile_number, a.agency_license_number, a.agency_name
  FROM stg_agents a LEFT JOIN stg_contacts c ON a.agent_id = c.agent_id),
dim_agents_latest AS (
  SELECT a.agent_id, a.agent_registration_number, a.agent_name, a.agent_alias,
    a.agent_registration_validity_from, a.agent_registration_validity_to, a.agent_photo_url,
    c.agent_mobile_number, a.agency_license_number, a.agency_name
  FROM stg_agents a LEFT JOIN latest_contacts c ON a.agent_id = c.agent_id),
dim_towns AS (
  SELECT o.property_town, t.region, t.central_region_category
  FROM (SELECT property_town FROM stg_hdb_rental UNION SELECT property_town FROM stg_hdb_resale) o
  LEFT JOIN towns t ON o.property_town = t.property_town
  WHERE o.property_town IS NOT NULL),
dim_districts AS (
  SELECT o.property_district_number, o.property_general_location, d.region,
    d.central_region_category
  FROM (SELECT property_district_number, property_general_location FROM stg_private_rental
        UNION SELECT property_district_number, property_general_location FROM stg_private_sale) o
  LEFT JOIN districts_typed d ON o.property_district_number = d.property_district_number
  WHERE o.property_district_number IS NOT NULL)
"""

MODEL_CTES = "WITH " + STAGING_CTES + "," + FACT_CTE + "," + DIM_CTES


def _mart_sql(agents: str, districts: str) -> str:
    return MODEL_CTES + f"""
SELECT f.transaction_id, f.transaction_date, f.transaction_type, f.hdb_or_private,
  f.rental_or_resale, f.property_town, f.property_district_number, f.property_general_location,
  coalesce(CAST(d.region AS VARCHAR), CAST(t.region AS VARCHAR)) AS property_region,
  coalesce(CAST(d.central_region_category AS VARCHAR), CAST(t.central_region_category AS VARCHAR))
    AS property_central_region_category,
  f.property_type, f.client, a.agent_id, f.agent_registration_number, a.agent_name,
  a.agent_alias, a.agent_registration_validity_from, a.agent_registration_validity_to,
  a.agent_photo_url, a.agent_mobile_number, a.agency_license_number, a.agency_name
FROM fact f
LEFT JOIN {agents} a ON f.agent_registration_number = a.agent_registration_number
LEFT JOIN {districts} d ON coalesce(f.property_district_number, 0) = d.property_district_number
LEFT JOIN dim_towns t ON coalesce(f.property_town, ' ') = t.property_town
"""


_UNIQUE_DISTRICTS = ("(SELECT DISTINCT property_district_number, region, central_region_category "
                     "FROM dim_districts)")

MART_TRANSACTIONS_SQL = _mart_sql("dim_agents", "dim_districts")
MART_LATEST_CONTACT_SQL = _mart_sql("dim_agents_latest", "dim_districts")
MART_UNIQUE_DISTRICTS_SQL = _mart_sql("dim_agents", _UNIQUE_DISTRICTS)
MART_BOTH_OPTIONS_SQL = _mart_sql("dim_agents_latest", _UNIQUE_DISTRICTS)

DIM_AGENTS_SQL = MODEL_CTES + "SELECT * FROM dim_agents"
DIM_AGENTS_LATEST_CONTACT_SQL = MODEL_CTES + "SELECT * FROM dim_agents_latest"
DIM_TOWNS_SQL = MODEL_CTES + "SELECT * FROM dim_towns"
DIM_DISTRICTS_SQL = MODEL_CTES + "SELECT * FROM dim_districts"
FACT_TRANSACTIONS_SQL = MODEL_CTES + "SELECT * FROM fact"
DEDUP_KEEP_LATEST_SQL = MODEL_CTES + "SELECT * FROM latest_contacts"

DIM_AGENCIES_SQL = "WITH stg_agents AS (" + STG_AGENTS_SQL + """)
SELECT agency_license_number, agency_name, count(DISTINCT agent_id) AS count_agents,
  min(agent_registration_validity_from) AS earliest_agent_registration_validity_from,
  max(agent_registration_validity_to) AS latest_agent_registration_validity_to
FROM stg_agents GROUP BY agency_license_number, agency_name
"""

AGENTS_LATEST_SQL = "WITH stg_agents AS (" + STG_AGENTS_SQL + """)
SELECT agent_registration_number, agent_id, agent_name, agent_alias,
  agent_registration_validity_from, agent_registration_validity_to, agent_awards,
  agent_disciplinary_actions, agent_photo_url, agency_name, agency_license_number,
  last_updated_at_utc
FROM (SELECT *, row_number() OVER (PARTITION BY agent_registration_number
  ORDER BY last_updated_at_utc DESC NULLS LAST, agent_id NULLS FIRST, agent_name NULLS FIRST,
  agent_alias NULLS FIRST, agent_registration_validity_from NULLS FIRST,
  agent_registration_validity_to NULLS FIRST, agent_awards NULLS FIRST,
  agent_disciplinary_actions NULLS FIRST, agent_photo_url NULLS FIRST, agency_name NULLS FIRST,
  agency_license_number NULLS FIRST) AS rn FROM stg_agents) WHERE rn = 1
"""

SENTINEL_JOIN_SQL = MODEL_CTES + """
SELECT f.hdb_or_private, f.rental_or_resale, f.transaction_id, f.property_district_number,
  f.property_town, d.region AS district_region, d.central_region_category AS district_category,
  t.region AS town_region, t.central_region_category AS town_category
FROM fact f
LEFT JOIN dim_districts d ON coalesce(f.property_district_number, 0) = d.property_district_number
LEFT JOIN dim_towns t ON coalesce(f.property_town, ' ') = t.property_town
"""

UNION_BY_NAME_SQL = """
SELECT id, transactionDate, town, NULL::VARCHAR AS district, NULL::VARCHAR AS generalLocation,
  NULL::VARCHAR AS property, client, rentalType, registrationNumber, _accessed_at_utc
FROM hdb_rental
UNION ALL
SELECT id, transactionDate, town, NULL, NULL, NULL, client, NULL, registrationNumber,
  _accessed_at_utc FROM hdb_resale
UNION ALL
SELECT id, transactionDate, NULL, district, generalLocation, property, client, rentalType,
  registrationNumber, _accessed_at_utc FROM private_rental
UNION ALL
SELECT id, transactionDate, NULL, district, generalLocation, property, client, rentalType,
  registrationNumber, _accessed_at_utc FROM private_sale
"""

UNION_DISTINCT_SQL = MODEL_CTES + """
SELECT 'town' AS kind, property_town, NULL::BIGINT AS property_district_number,
  NULL::VARCHAR AS property_general_location FROM stg_hdb_rental
UNION
SELECT 'town', property_town, NULL, NULL FROM stg_hdb_resale
UNION
SELECT 'district', NULL, property_district_number, property_general_location
FROM stg_private_rental
UNION
SELECT 'district', NULL, property_district_number, property_general_location
FROM stg_private_sale
"""

RAW_FEEDS_SQL = """
raw_feeds AS (
  SELECT 'hdb_rental' AS feed, id, _accessed_at_utc, transactionDate, town,
    NULL::VARCHAR AS district, NULL::VARCHAR AS generalLocation, NULL::VARCHAR AS property,
    client, rentalType, registrationNumber FROM hdb_rental
  UNION ALL
  SELECT 'hdb_resale', id, _accessed_at_utc, transactionDate, town, NULL, NULL, NULL, client,
    NULL, registrationNumber FROM hdb_resale
  UNION ALL
  SELECT 'private_rental', id, _accessed_at_utc, transactionDate, NULL, district,
    generalLocation, property, client, rentalType, registrationNumber FROM private_rental
  UNION ALL
  SELECT 'private_sale', id, _accessed_at_utc, transactionDate, NULL, district,
    generalLocation, property, client, rentalType, registrationNumber FROM private_sale)
"""

DEDUP_KEEP_FIRST_SQL = "WITH " + RAW_FEEDS_SQL + """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY
  _accessed_at_utc NULLS FIRST, transactionDate NULLS FIRST, town NULLS FIRST,
  district NULLS FIRST, generalLocation NULLS FIRST, property NULLS FIRST, client NULLS FIRST,
  rentalType NULLS FIRST, registrationNumber NULLS FIRST) AS rn FROM raw_feeds) WHERE rn = 1
"""
