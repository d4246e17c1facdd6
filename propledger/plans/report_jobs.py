"""Runnable report jobs (session, folder of raw tables) and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.operators.joins import materialize
from propledger.operators.union import union_aligned
from propledger.plans import models as m
from propledger.plans import reports as r
from propledger.plans.inputs import load_inputs
from propledger.plans.model_jobs import MODEL_CTES, RAW_FEEDS_SQL
from propledger.schemas import FEEDS
from propledger.sources.raw import read_raw

#: Parameters of the parameterised reports when run from a folder.
EXPIRY_REFERENCE_DATE = "2025-10-15"
EXPIRY_WINDOW_DAYS = 90

RAW_UNION_COLUMNS = ["feed", "id", "_accessed_at_utc", "transactionDate", "town", "district",
                     "generalLocation", "property", "client", "rentalType",
                     "registrationNumber"]


def raw_feed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four raw feeds by name, tagged with the table they came from."""
    parts = [read_raw(spark, base_dir, f).withColumn("feed", F.lit(f)) for f in FEEDS]
    return union_aligned(parts, RAW_UNION_COLUMNS)


def _fact(spark, base_dir):
    return m.fact_transactions(load_inputs(spark, base_dir).feeds)


def _staged_agents(spark, base_dir):
    return m.stg_agents(read_raw(spark, base_dir, "agents"))


def agent_transaction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agent_transaction_counts(_fact(spark, base_dir))


def agency_transaction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agency_transaction_counts(_fact(spark, base_dir), _staged_agents(spark, base_dir))


def region_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return r.region_month_counts(m.fact_transactions(raw.feeds), raw.districts, raw.towns)


def town_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.town_month_counts(_fact(spark, base_dir))


def district_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.district_month_counts(_fact(spark, base_dir))


def top_agents_per_town(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.top_agents_per_town(_fact(spark, base_dir))


def agency_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return r.agency_market_share(m.fact_transactions(raw.feeds), m.stg_agents(raw.agents),
                                 raw.districts, raw.towns)


def agent_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agent_activity_span(_fact(spark, base_dir))


def agents_without_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agents_without_transactions(read_raw(spark, base_dir, "agents"),
                                         _fact(spark, base_dir))


def orphan_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.orphan_transactions(_fact(spark, base_dir), read_raw(spark, base_dir, "agents"))


def out_of_validity_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.out_of_validity_transactions(_fact(spark, base_dir),
                                          _staged_agents(spark, base_dir))


def cobroke_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.cobroke_transactions(raw_feed_union(spark, base_dir))


def load_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.load_corrections(raw_feed_union(spark, base_dir))


def feed_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.feed_load_summary(raw_feed_union(spark, base_dir))


def unmapped_places(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return r.unmapped_places(m.fact_transactions(raw.feeds), raw.districts, raw.towns)


def district_location_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    fact = materialize(m.fact_transactions(raw.feeds))
    return r.district_location_fanout(fact, m.dim_districts(fact, raw.districts))


def agency_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agency_name_variants(read_raw(spark, base_dir, "agents"))


def agent_record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agent_record_history(_staged_agents(spark, base_dir))


def contact_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.contact_coverage(read_raw(spark, base_dir, "agents"),
                              read_raw(spark, base_dir, "mobile_numbers"))


def shared_contact_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.shared_contact_numbers(read_raw(spark, base_dir, "mobile_numbers"))


def client_mix_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.client_mix_by_agent(_fact(spark, base_dir))


def transaction_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.transaction_type_mix(_fact(spark, base_dir))


def agent_monthly_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agent_monthly_rank(_fact(spark, base_dir))


def agent_rolling_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agent_rolling_activity(_fact(spark, base_dir))


def expiring_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.expiring_registrations(_staged_agents(spark, base_dir), EXPIRY_REFERENCE_DATE,
                                    EXPIRY_WINDOW_DAYS)


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.feed_quality_report(raw_feed_union(spark, base_dir),
                                 read_raw(spark, base_dir, "agents"))


def registration_number_check(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = {"agents": read_raw(spark, base_dir, "agents").select("registrationNumber"),
            "mobile_numbers": read_raw(spark, base_dir, "mobile_numbers")
            .select("registration_number")}
    for f in FEEDS:
        cols[f] = read_raw(spark, base_dir, f).select("registrationNumber")
    return r.registration_number_check(cols)


def approx_agents_per_agency(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.approx_agents_per_agency(read_raw(spark, base_dir, "agents"))


def approx_activity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.approx_activity_quantiles(_fact(spark, base_dir))


def approx_top_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.approx_top_agents(_fact(spark, base_dir))


# ------------------------------------------------------------------- reference SQL

_MONTH = "CAST(date_trunc('month', transaction_date) AS DATE)"

_AGENCY_CTE = """,
agency AS (SELECT agent_registration_number, agency_license_number FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_registration_number
    ORDER BY last_updated_at_utc DESC NULLS LAST, agency_license_number ASC NULLS FIRST) AS rn
  FROM stg_agents) WHERE rn = 1)
"""

_RAW_AGENCY_CTE = """,
raw_agency AS (SELECT registrationNumber AS agent_registration_number,
  licenseNumber AS agency_license_number FROM (
  SELECT *, row_number() OVER (PARTITION BY registrationNumber
    ORDER BY _accessed_at_utc DESC NULLS LAST, licenseNumber ASC NULLS FIRST) AS rn
  FROM agents) WHERE rn = 1)
"""

AGENT_TRANSACTION_COUNTS_SQL = MODEL_CTES + """
SELECT agent_registration_number, hdb_or_private, rental_or_resale, count(*) AS transactions
FROM fact GROUP BY ALL
"""

AGENCY_TRANSACTION_COUNTS_SQL = MODEL_CTES + _AGENCY_CTE + """
SELECT a.agency_license_number, count(*) AS transactions,
  count(DISTINCT f.agent_registration_number) AS active_agents
FROM fact f LEFT JOIN agency a ON f.agent_registration_number = a.agent_registration_number
GROUP BY a.agency_license_number
"""

_REGION_JOIN = """
FROM fact f
LEFT JOIN districts_typed d ON f.property_district_number = d.property_district_number
LEFT JOIN towns t ON f.property_town = t.property_town
"""

REGION_MONTH_COUNTS_SQL = MODEL_CTES + f"""
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month,
  coalesce(d.region, t.region) AS region, f.hdb_or_private, f.rental_or_resale,
  count(*) AS transactions
{_REGION_JOIN}
GROUP BY ALL
"""

TOWN_MONTH_COUNTS_SQL = MODEL_CTES + f"""
SELECT property_town, {_MONTH} AS month, rental_or_resale, count(*) AS transactions
FROM fact WHERE hdb_or_private = 'hdb' AND property_town IS NOT NULL GROUP BY ALL
"""

DISTRICT_MONTH_COUNTS_SQL = MODEL_CTES + f"""
SELECT property_district_number, {_MONTH} AS month, rental_or_resale, count(*) AS transactions
FROM fact WHERE hdb_or_private = 'private' AND property_district_number IS NOT NULL
GROUP BY ALL
"""

TOP_AGENTS_PER_TOWN_SQL = MODEL_CTES + """
SELECT * FROM (
  SELECT property_town, agent_registration_number, count(*) AS transactions,
    rank() OVER (PARTITION BY property_town ORDER BY count(*) DESC) AS rank
  FROM fact WHERE hdb_or_private = 'hdb' AND property_town IS NOT NULL
  GROUP BY property_town, agent_registration_number)
WHERE rank <= 10
"""

AGENCY_MARKET_SHARE_SQL = MODEL_CTES + _AGENCY_CTE + f""",
g AS (SELECT CAST(year(f.transaction_date) AS INTEGER) AS year,
  coalesce(d.region, t.region) AS region, a.agency_license_number, count(*) AS transactions
  {_REGION_JOIN}
  LEFT JOIN agency a ON f.agent_registration_number = a.agent_registration_number
  GROUP BY ALL)
SELECT year, region, agency_license_number, transactions,
  transactions / sum(transactions) OVER (PARTITION BY year, region) AS share
FROM g
"""

AGENT_ACTIVITY_SPAN_SQL = MODEL_CTES + f"""
SELECT agent_registration_number, min(transaction_date) AS first_date,
  max(transaction_date) AS last_date, count(*) AS transactions,
  count(DISTINCT {_MONTH}) AS active_months
FROM fact GROUP BY agent_registration_number
"""

AGENTS_WITHOUT_TRANSACTIONS_SQL = MODEL_CTES + _RAW_AGENCY_CTE + """
SELECT * FROM raw_agency ra WHERE NOT EXISTS (
  SELECT 1 FROM fact f WHERE f.agent_registration_number = ra.agent_registration_number)
"""

ORPHAN_TRANSACTIONS_SQL = MODEL_CTES + """
SELECT hdb_or_private, rental_or_resale, transaction_id, agent_registration_number,
  transaction_date
FROM fact f WHERE NOT EXISTS (
  SELECT 1 FROM agents a WHERE a.registrationNumber = f.agent_registration_number)
"""

OUT_OF_VALIDITY_TRANSACTIONS_SQL = MODEL_CTES + """,
periods AS (SELECT agent_registration_number, min(agent_registration_validity_from) AS valid_from,
  max(agent_registration_validity_to) AS valid_to FROM stg_agents GROUP BY 1)
SELECT f.hdb_or_private, f.rental_or_resale, f.transaction_id, f.agent_registration_number,
  f.transaction_date, p.valid_from, p.valid_to
FROM fact f JOIN periods p ON f.agent_registration_number = p.agent_registration_number
WHERE f.transaction_date IS NOT NULL
  AND (f.transaction_date < p.valid_from OR f.transaction_date > p.valid_to)
"""

COBROKE_TRANSACTIONS_SQL = "WITH " + RAW_FEEDS_SQL + """
SELECT feed, id, count(DISTINCT registrationNumber) AS agent_count,
  list_sort(array_agg(DISTINCT registrationNumber)) AS agents
FROM raw_feeds WHERE id IS NOT NULL AND registrationNumber IS NOT NULL
GROUP BY feed, id HAVING count(DISTINCT registrationNumber) >= 2
"""

_ROW_ORDER = ["transactionDate", "town", "district", "generalLocation", "property", "client",
              "rentalType", "registrationNumber"]
_FIRST_ORDER = ", ".join(["_accessed_at_utc NULLS FIRST"] + [f"{c} NULLS FIRST"
                                                              for c in _ROW_ORDER])
_LAST_ORDER = ", ".join(["_accessed_at_utc DESC NULLS LAST"] + [f"{c} DESC NULLS LAST"
                                                                 for c in _ROW_ORDER])
_DIFF_COLUMNS = ["transactionDate", "town", "district", "generalLocation", "property", "client",
                 "rentalType"]

LOAD_CORRECTIONS_SQL = "WITH " + RAW_FEEDS_SQL + f""",
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed, id
  ORDER BY {_FIRST_ORDER}) AS rn FROM raw_feeds WHERE id IS NOT NULL) WHERE rn = 1),
lasts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed, id
  ORDER BY {_LAST_ORDER}) AS rn FROM raw_feeds
  WHERE id IS NOT NULL AND _accessed_at_utc IS NOT NULL) WHERE rn = 1),
multi AS (SELECT feed, id FROM raw_feeds WHERE id IS NOT NULL GROUP BY feed, id
  HAVING count(DISTINCT _accessed_at_utc) >= 2)
""" + "\nUNION ALL\n".join(
    f"""SELECT f.feed, f.id, '{c}' AS column_name, f.{c} AS first_value, l.{c} AS last_value,
  f._accessed_at_utc AS first_stamp, l._accessed_at_utc AS last_stamp
FROM firsts f JOIN lasts l ON f.feed = l.feed AND f.id = l.id
JOIN multi x ON f.feed = x.feed AND f.id = x.id
WHERE f.{c} IS DISTINCT FROM l.{c}""" for c in _DIFF_COLUMNS)

FEED_LOAD_SUMMARY_SQL = "WITH " + RAW_FEEDS_SQL + """,
per_load AS (SELECT feed, _accessed_at_utc AS load_stamp, count(*) AS n,
  count(DISTINCT id) AS distinct_ids FROM raw_feeds GROUP BY 1, 2),
firsts AS (SELECT feed, id, CASE WHEN bool_or(_accessed_at_utc IS NULL) THEN NULL
  ELSE min(_accessed_at_utc) END AS first_stamp FROM raw_feeds WHERE id IS NOT NULL
  GROUP BY 1, 2),
newc AS (SELECT feed, first_stamp, count(*) AS new_ids FROM firsts GROUP BY 1, 2)
SELECT p.feed, p.load_stamp, p.n AS "rows", p.distinct_ids, coalesce(n.new_ids, 0) AS new_ids
FROM per_load p LEFT JOIN newc n
  ON p.feed = n.feed AND p.load_stamp IS NOT DISTINCT FROM n.first_stamp
"""

UNMAPPED_PLACES_SQL = MODEL_CTES + """
SELECT 'town' AS kind, property_town AS place, count(*) AS transactions FROM fact
WHERE property_town IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM towns t WHERE t.property_town = fact.property_town)
GROUP BY property_town
UNION ALL
SELECT 'district', CAST(property_district_number AS VARCHAR), count(*) FROM fact
WHERE property_district_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM districts_typed d
                  WHERE d.property_district_number = fact.property_district_number)
GROUP BY property_district_number
"""

DISTRICT_LOCATION_FANOUT_SQL = MODEL_CTES + """,
loc AS (SELECT property_district_number, count(*) AS locations FROM dim_districts
  GROUP BY 1 HAVING count(*) > 1),
cnt AS (SELECT property_district_number, count(*) AS transactions FROM fact
  WHERE property_district_number IS NOT NULL GROUP BY 1)
SELECT l.property_district_number, l.locations, coalesce(c.transactions, 0) AS transactions,
  coalesce(c.transactions, 0) * (l.locations - 1) AS extra_rows
FROM loc l LEFT JOIN cnt c ON l.property_district_number = c.property_district_number
"""

AGENCY_NAME_VARIANTS_SQL = """
SELECT licenseNumber AS agency_license_number, count(DISTINCT currentEa) AS name_count,
  list_sort(array_agg(DISTINCT currentEa)) AS names
FROM agents WHERE licenseNumber IS NOT NULL AND currentEa IS NOT NULL
GROUP BY licenseNumber HAVING count(DISTINCT currentEa) >= 2
"""

AGENT_RECORD_HISTORY_SQL = MODEL_CTES + """
SELECT agent_registration_number, agency_license_number, agency_name,
  min(last_updated_at_utc) AS first_seen, max(last_updated_at_utc) AS last_seen,
  count(*) AS records
FROM stg_agents GROUP BY ALL
"""

CONTACT_COVERAGE_SQL = MODEL_CTES + _RAW_AGENCY_CTE + """,
cov AS (SELECT agency_license_number, count(*) AS agents,
  sum(CASE WHEN EXISTS (SELECT 1 FROM mobile_numbers mn
    WHERE mn.registration_number = ra.agent_registration_number) THEN 1 ELSE 0 END)
    AS with_contact
  FROM raw_agency ra GROUP BY agency_license_number)
SELECT agency_license_number, agents, CAST(with_contact AS BIGINT) AS with_contact,
  with_contact / agents AS coverage FROM cov
"""

SHARED_CONTACT_NUMBERS_SQL = """
SELECT mobile_number, count(DISTINCT registration_number) AS agent_count,
  list_sort(array_agg(DISTINCT registration_number)) AS agents
FROM mobile_numbers WHERE registration_number IS NOT NULL
GROUP BY mobile_number HAVING count(DISTINCT registration_number) >= 2
"""

CLIENT_MIX_BY_AGENT_SQL = MODEL_CTES + """,
c AS (SELECT agent_registration_number, client, count(*) AS transactions FROM fact GROUP BY ALL)
SELECT agent_registration_number, client, transactions,
  transactions / sum(transactions) OVER (PARTITION BY agent_registration_number) AS share
FROM c
"""

TRANSACTION_TYPE_MIX_SQL = MODEL_CTES + """
SELECT hdb_or_private, rental_or_resale, transaction_type, property_type,
  count(*) AS transactions FROM fact GROUP BY ALL
"""

AGENT_MONTHLY_RANK_SQL = MODEL_CTES + f""",
c AS (SELECT {_MONTH} AS month, agent_registration_number, count(*) AS transactions
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY ALL)
SELECT month, agent_registration_number, transactions,
  rank() OVER (PARTITION BY month ORDER BY transactions DESC) AS rank
FROM c
"""

AGENT_ROLLING_ACTIVITY_SQL = MODEL_CTES + f""",
c AS (SELECT agent_registration_number, {_MONTH} AS month, count(*) AS transactions
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY ALL)
SELECT a.agent_registration_number, a.month, a.transactions,
  CAST((SELECT sum(b.transactions) FROM c b
   WHERE b.agent_registration_number = a.agent_registration_number
     AND b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month) AS BIGINT) AS trailing_12
FROM c a
"""

EXPIRING_REGISTRATIONS_SQL = MODEL_CTES + _AGENCY_CTE + f""",
ends AS (SELECT agent_registration_number, max(agent_registration_validity_to) AS valid_to
  FROM stg_agents GROUP BY 1)
SELECT e.agent_registration_number, a.agency_license_number, e.valid_to,
  CAST(e.valid_to - DATE '{EXPIRY_REFERENCE_DATE}' AS INTEGER) AS days_left
FROM ends e LEFT JOIN agency a ON e.agent_registration_number = a.agent_registration_number
WHERE e.valid_to >= DATE '{EXPIRY_REFERENCE_DATE}'
  AND e.valid_to <= DATE '{EXPIRY_REFERENCE_DATE}' + INTERVAL {EXPIRY_WINDOW_DAYS} DAY
"""

FEED_QUALITY_REPORT_SQL = "WITH " + RAW_FEEDS_SQL + """,
base AS (SELECT feed, count(*) AS n,
  count(*) FILTER (WHERE id IS NULL) AS null_ids,
  count(*) FILTER (WHERE _accessed_at_utc IS NULL) AS null_stamps,
  count(*) FILTER (WHERE CASE WHEN feed LIKE 'hdb%' THEN town IS NULL ELSE district IS NULL END)
    AS null_places,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM agents a
    WHERE a.registrationNumber = raw_feeds.registrationNumber)) AS unknown_agents
  FROM raw_feeds GROUP BY feed),
dist AS (SELECT feed, count(*) AS d FROM (SELECT DISTINCT * FROM raw_feeds) GROUP BY feed),
rep AS (SELECT feed, count(*) AS r FROM (SELECT feed, id FROM raw_feeds WHERE id IS NOT NULL
  GROUP BY feed, id HAVING count(*) >= 2) GROUP BY feed)
SELECT b.feed, b.n AS "rows", b.null_ids, b.null_stamps, b.n - dist.d AS duplicate_rows,
  coalesce(rep.r, 0) AS repeated_ids, b.null_places, b.unknown_agents
FROM base b JOIN dist ON b.feed = dist.feed LEFT JOIN rep ON b.feed = rep.feed
"""

_FORM = "regexp_full_match({c}, 'R[0-9]{{6}}[A-Z]')"

REGISTRATION_NUMBER_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {c} AS value, count(*) AS "rows" FROM {t}
WHERE {c} IS NULL OR NOT {_FORM.format(c=c)} GROUP BY {c}"""
    for t, c in [("agents", "registrationNumber"), ("mobile_numbers", "registration_number"),
                 ("hdb_rental", "registrationNumber"), ("hdb_resale", "registrationNumber"),
                 ("private_rental", "registrationNumber"), ("private_sale", "registrationNumber")])

APPROX_TOP_AGENTS_SQL = MODEL_CTES + """,
c AS (SELECT agent_registration_number, count(*) AS approx_transactions FROM fact GROUP BY 1)
SELECT * FROM c WHERE approx_transactions >= 0.01 * (SELECT sum(approx_transactions) FROM c)
"""


def cobroke_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.cobroke_components(raw_feed_union(spark, base_dir))


COBROKE_COMPONENTS_SQL = "WITH RECURSIVE " + RAW_FEEDS_SQL + """,
pairs AS (SELECT DISTINCT feed, id, registrationNumber AS reg FROM raw_feeds
  WHERE id IS NOT NULL AND registrationNumber IS NOT NULL),
edges AS (SELECT DISTINCT a.reg AS src, b.reg AS dst FROM pairs a JOIN pairs b
  ON a.feed = b.feed AND a.id = b.id AND a.reg <> b.reg),
reach(v, w) USING KEY (v, w) AS (
  SELECT src, dst FROM edges
  UNION SELECT r.v, e.dst FROM reach r JOIN edges e ON r.w = e.src),
comp AS (SELECT v, least(v, min(w)) AS component FROM reach GROUP BY v)
SELECT v AS agent_registration_number, component,
  count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""


def type_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.type_check(raw_feed_union(spark, base_dir))


TYPE_CHECK_SQL = "WITH " + RAW_FEEDS_SQL + """
SELECT feed, id, 'transactionDate' AS column_name, transactionDate AS value FROM raw_feeds
WHERE transactionDate IS NOT NULL AND NOT coalesce(
  regexp_full_match(left(transactionDate, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(left(transactionDate, 10), '%Y-%m-%d') IS NOT NULL, false)
UNION ALL
SELECT feed, id, 'district', district FROM raw_feeds
WHERE district IS NOT NULL AND NOT coalesce(regexp_full_match(district, '[+-]?[0-9]+')
  AND TRY_CAST(district AS BIGINT) IS NOT NULL, false)
"""


def agency_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agency_moves(_staged_agents(spark, base_dir))


def reporting_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.reporting_lag(m.staged_union(load_inputs(spark, base_dir).feeds))


AGENCY_MOVES_SQL = MODEL_CTES + """,
loads AS (SELECT agent_registration_number, last_updated_at_utc,
    min(agency_license_number) AS agency_license_number
  FROM stg_agents WHERE last_updated_at_utc IS NOT NULL GROUP BY ALL),
seq AS (SELECT *, lag(agency_license_number) OVER w AS from_license_number,
  row_number() OVER w AS n FROM loads
  WINDOW w AS (PARTITION BY agent_registration_number
               ORDER BY last_updated_at_utc))
SELECT agent_registration_number, from_license_number,
  agency_license_number AS to_license_number, last_updated_at_utc AS moved_at
FROM seq WHERE n > 1 AND from_license_number IS DISTINCT FROM agency_license_number
"""

REPORTING_LAG_SQL = MODEL_CTES + """,
staged AS (
  SELECT hdb_or_private, rental_or_resale, transaction_date, last_updated_at_utc
    FROM stg_hdb_rental
  UNION ALL SELECT hdb_or_private, rental_or_resale, transaction_date, last_updated_at_utc
    FROM stg_hdb_resale
  UNION ALL SELECT hdb_or_private, rental_or_resale, transaction_date, last_updated_at_utc
    FROM stg_private_rental
  UNION ALL SELECT hdb_or_private, rental_or_resale, transaction_date, last_updated_at_utc
    FROM stg_private_sale),
lagged AS (SELECT hdb_or_private, rental_or_resale,
  CAST(strptime(trim(last_updated_at_utc), '%Y-%m-%d %H:%M:%S') AS DATE) AS loaded,
  transaction_date FROM staged
  WHERE last_updated_at_utc IS NOT NULL AND transaction_date IS NOT NULL)
SELECT hdb_or_private, rental_or_resale, CAST(date_trunc('month', loaded) AS DATE) AS load_month,
  count(*) AS transactions, avg(loaded - transaction_date) AS mean_lag_days,
  CAST(max(loaded - transaction_date) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY ALL
"""


def agency_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.agency_flows(_staged_agents(spark, base_dir))


AGENCY_FLOWS_SQL = ("WITH moves AS (" + AGENCY_MOVES_SQL + """)
SELECT CAST(date_trunc('month', moved_at) AS DATE) AS month, from_license_number,
  to_license_number, count(DISTINCT agent_registration_number) AS agents
FROM moves GROUP BY ALL
""")
