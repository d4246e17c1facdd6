"""Runnable jobs on agents' history and activity (session, folder of raw tables), and their SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.plans import activity as ac
from propledger.plans import agent_history as ah
from propledger.plans import models as m
from propledger.plans.inputs import load_inputs
from propledger.plans.model_jobs import MODEL_CTES, STG_AGENTS_SQL
from propledger.session import scratch_dir
from propledger.sources.raw import read_raw


def agent_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The directory's history, stored load by load: all earlier loads first, then the last."""
    history = scratch_dir(spark, "agent-history")
    staged = m.stg_agents(read_raw(spark, base_dir, "agents"))
    last = F.lit(staged.agg(F.max(m.STAMP_OUT)).first()[0]).cast("timestamp_ntz")
    latest = F.coalesce(F.col(m.STAMP_OUT) == last, F.lit(False))
    for load in (staged.where(~latest), staged.where(latest)):
        ah.add_load(spark, load, history)
    return ah.read_history(spark, history)


def agency_at_deal(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return ah.agency_at_deal(m.fact_transactions(raw.feeds),
                             ah.agent_versions(m.stg_agents(raw.agents)))


def activity_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return ac.activity_cube(m.fact_transactions(raw.feeds), raw.districts, raw.towns)


def agent_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return ac.agent_cohorts(m.agents_latest(m.stg_agents(raw.agents)), m.fact_transactions(raw.feeds))


def agent_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return ac.agent_profiles(m.agents_latest(m.stg_agents(raw.agents)),
                             m.latest_contacts(m.stg_contacts(raw.mobile_numbers)),
                             m.fact_transactions(raw.feeds), raw.districts, raw.towns)


def agent_activity_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_inputs(spark, base_dir)
    return ac.agent_activity_forecast(m.fact_transactions(raw.feeds),
                                      m.agents_latest(m.stg_agents(raw.agents)))


# ------------------------------------------------------------------- reference SQL

_VALUES = ", ".join(ah.VALUES)

_VERSION_CTES = f"""
sightings AS (SELECT * EXCLUDE (rn) FROM (
  SELECT agent_registration_number, last_updated_at_utc AS seen, {_VALUES},
    row_number() OVER (PARTITION BY agent_registration_number, last_updated_at_utc
      ORDER BY {", ".join(f"{c} NULLS FIRST" for c in ah.VALUES)}) AS rn FROM stg_agents)
  WHERE rn = 1),
marked AS (SELECT *, row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER (
  PARTITION BY agent_registration_number ORDER BY seen) AS opens FROM sightings),
versions AS (SELECT agent_registration_number,
  row_number() OVER w AS version, {_VALUES}, seen AS valid_from, lead(seen) OVER w AS valid_to
  FROM marked WHERE opens WINDOW w AS (PARTITION BY agent_registration_number ORDER BY seen))
"""

AGENT_VERSIONS_SQL = f"WITH stg_agents AS ({STG_AGENTS_SQL}), {_VERSION_CTES} SELECT * FROM versions"

AGENCY_AT_DEAL_SQL = f"""{MODEL_CTES}, {_VERSION_CTES},
numbered AS (SELECT f.*, (SELECT max(v.version) FROM versions v
    WHERE v.agent_registration_number = f.agent_registration_number
      AND CAST(v.valid_from AS DATE) <= f.transaction_date) AS begun FROM fact f)
SELECT f.transaction_id, f.hdb_or_private, f.rental_or_resale, f.transaction_date,
  f.agent_registration_number, v.version, v.agent_name, v.agency_license_number, v.agency_name,
  CASE WHEN v.version IS NOT NULL THEN f.begun IS NULL END AS assumed
FROM numbered f LEFT JOIN versions v ON f.agent_registration_number = v.agent_registration_number
  AND v.version = coalesce(f.begun, 1) AND f.transaction_date IS NOT NULL
"""

_PLACED = """
placed AS (SELECT f.*, coalesce(d.region, t.region) AS region FROM fact f
  LEFT JOIN districts_typed d ON f.property_district_number = d.property_district_number
  LEFT JOIN towns t ON f.property_town = t.property_town)
"""

_LATEST = """
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
  PARTITION BY agent_registration_number ORDER BY last_updated_at_utc DESC NULLS LAST,
  agent_id NULLS FIRST, agent_name NULLS FIRST, agent_alias NULLS FIRST,
  agent_registration_validity_from NULLS FIRST, agent_registration_validity_to NULLS FIRST,
  agent_awards NULLS FIRST, agent_disciplinary_actions NULLS FIRST, agent_photo_url NULLS FIRST,
  agency_name NULLS FIRST, agency_license_number NULLS FIRST) AS rn FROM stg_agents) WHERE rn = 1)
"""

ACTIVITY_CUBE_SQL = f"""{MODEL_CTES}, {_PLACED},
grouped AS (SELECT year(transaction_date) AS year, region, hdb_or_private, rental_or_resale,
  agent_registration_number FROM placed)
SELECT concat_ws(',', {", ".join(f"CASE WHEN GROUPING({c}) = 0 THEN '{c}' END" for c in ac.CUBE)})
  AS grouped_by, {", ".join(ac.CUBE)}, count(*) AS transactions,
  count(DISTINCT agent_registration_number) AS active_agents
FROM grouped GROUP BY CUBE ({", ".join(ac.CUBE)})
"""

AGENT_COHORTS_SQL = f"""{MODEL_CTES}, {_LATEST},
agents_of AS (SELECT agent_registration_number, year(agent_registration_validity_from) AS cohort
  FROM latest WHERE agent_registration_validity_from IS NOT NULL),
years AS (SELECT unnest(range(min(year(transaction_date)), max(year(transaction_date)) + 1)) AS year
  FROM fact),
deals AS (SELECT a.cohort, year(f.transaction_date) AS year,
  count(DISTINCT f.agent_registration_number) AS active, count(*) AS n
  FROM fact f JOIN agents_of a USING (agent_registration_number) GROUP BY ALL)
SELECT c.cohort, y.year, c.agents, coalesce(d.active, 0) AS active_agents,
  coalesce(d.n, 0) AS transactions, coalesce(d.active, 0) / c.agents AS active_share
FROM (SELECT cohort, count(*) AS agents FROM agents_of GROUP BY cohort) c
JOIN years y ON y.year >= c.cohort
LEFT JOIN deals d ON d.cohort = c.cohort AND d.year = y.year
"""

AGENT_PROFILES_SQL = f"""{MODEL_CTES}, {_LATEST}, {_PLACED},
deals AS (SELECT agent_registration_number, count(*) AS n, max(transaction_date) AS last_date
  FROM fact GROUP BY ALL),
regions AS (SELECT agent_registration_number, region, row_number() OVER (
    PARTITION BY agent_registration_number ORDER BY count(*) DESC, region) AS rn
  FROM placed WHERE region IS NOT NULL GROUP BY agent_registration_number, region)
SELECT a.agent_registration_number, a.agent_name, a.agency_license_number, a.agency_name,
  c.agent_mobile_number, coalesce(d.n, 0) AS transactions, d.last_date AS last_transaction_date,
  r.region AS main_region, CASE WHEN a.agency_license_number IS NOT NULL THEN rank() OVER (
    PARTITION BY a.agency_license_number ORDER BY coalesce(d.n, 0) DESC) END AS agency_rank
FROM latest a
LEFT JOIN latest_contacts c ON a.agent_registration_number = c.agent_registration_number
LEFT JOIN deals d ON a.agent_registration_number = d.agent_registration_number
LEFT JOIN regions r ON a.agent_registration_number = r.agent_registration_number AND r.rn = 1
"""
