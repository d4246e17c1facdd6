"""Runnable whole-build jobs: rebuild and publish, and incremental fact upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propledger.plans import build as b
from propledger.plans import incremental as inc
from propledger.plans.erasure import NAMED_BY
from propledger.plans.erasure import erase_agents as erase
from propledger.plans.ingest_jobs import ANSWER_STATUS, FIRST_LOAD_RAW, LOAD_STAMP
from propledger.plans.inputs import load_inputs
from propledger.plans.mart_changes import mart_changes as changes_of_mart
from propledger.plans.model_checks import KEYS, REFERENCES, SCOPE, check_models
from propledger.plans.model_jobs import AGENTS_LATEST_SQL, MART_TRANSACTIONS_SQL, MODEL_CTES
from propledger.session import scratch_dir
from propledger.sources.lookups import read_districts, read_towns
from propledger.sources.raw import read_landed_pages, read_lookup_responses

#: Stamp at which the incremental job splits the raw rows into two loads.
MERGE_BOUNDARY = "2024-11-01 00:00:00"


def model_build(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = b.build_all(spark, load_inputs(spark, base_dir), scratch_dir(spark, "build"),
                        raw_dir=base_dir)
    return spark.read.parquet(paths["mart_transactions"])


def publish_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = b.build_all(spark, load_inputs(spark, base_dir), scratch_dir(spark, "publish"),
                        raw_dir=base_dir)
    return b.published_inventory(spark, paths)


def fact_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "fact-merge")
    first, later = inc.split_at(load_inputs(spark, base_dir).feeds, MERGE_BOUNDARY)
    for feeds in (first, later):
        inc.merge_into_fact(spark, feeds, f"{work}/state")
    return inc.fact_from_state(spark, f"{work}/state")


def first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart, built from landed pages and answers alone; no raw table is read."""
    work = scratch_dir(spark, "first-load")
    paths = b.build_from_landed(
        spark, read_landed_pages(spark, base_dir), read_lookup_responses(spark, base_dir),
        read_districts(spark, base_dir), read_towns(spark, base_dir), LOAD_STAMP, f"{work}/raw",
        f"{work}/quarantine", f"{work}/published")
    return spark.read.parquet(paths["mart_transactions"])


def model_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build all models and test their keys and references."""
    work, raw = scratch_dir(spark, "model-tests"), load_inputs(spark, base_dir)
    paths = b.build_all(spark, raw, f"{work}/published", raw_dir=base_dir)
    tables = {name: spark.read.parquet(paths[name]) for name in b.TABLES}
    return check_models(spark, {**tables, "districts": raw.districts, "towns": raw.towns},
                        f"{work}/failures")


def mart_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes_of_mart(load_inputs(spark, base_dir))


def erase_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase the agents whose registration has lapsed; the receipt of where they were named."""
    return erase(spark, base_dir, scratch_dir(spark, "erased"))


MODEL_BUILD_SQL = MART_TRANSACTIONS_SQL

FACT_INCREMENTAL_MERGE_SQL = MODEL_CTES + "SELECT * FROM fact"

PUBLISH_LAYERS_SQL = MODEL_CTES + """,
counts AS (
  SELECT 'staging' AS layer, 'stg_agents' AS model, 'view' AS kind, count(*) AS row_count
    FROM stg_agents
  UNION ALL SELECT 'staging', 'stg_contacts', 'view', count(*) FROM stg_contacts
  UNION ALL SELECT 'staging', 'stg_hdb_rental', 'view', count(*) FROM stg_hdb_rental
  UNION ALL SELECT 'staging', 'stg_hdb_resale', 'view', count(*) FROM stg_hdb_resale
  UNION ALL SELECT 'staging', 'stg_private_rental', 'view', count(*) FROM stg_private_rental
  UNION ALL SELECT 'staging', 'stg_private_sale', 'view', count(*) FROM stg_private_sale
  UNION ALL SELECT 'dimensions', 'dim_agents', 'table', count(*) FROM dim_agents
  UNION ALL SELECT 'dimensions', 'dim_agencies', 'table', count(*) FROM (
    SELECT DISTINCT agency_license_number, agency_name FROM stg_agents)
  UNION ALL SELECT 'dimensions', 'dim_towns', 'table', count(*) FROM dim_towns
  UNION ALL SELECT 'dimensions', 'dim_districts', 'table', count(*) FROM dim_districts
  UNION ALL SELECT 'facts', 'fact_transactions', 'table', count(*) FROM fact
  UNION ALL SELECT 'marts', 'mart_transactions', 'table', (SELECT count(*) FROM (
    SELECT 1 FROM fact f
    LEFT JOIN dim_agents a ON f.agent_registration_number = a.agent_registration_number
    LEFT JOIN dim_districts d ON coalesce(f.property_district_number, 0)
      = d.property_district_number
    LEFT JOIN dim_towns t ON coalesce(f.property_town, ' ') = t.property_town)))
SELECT * FROM counts
"""

FIRST_LOAD_SQL = MART_TRANSACTIONS_SQL.replace("WITH ", f"WITH {FIRST_LOAD_RAW}, ", 1)


def _unique(model: str, column: str, scope: str = "") -> str:
    return f"""SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS test,
  (SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL
    GROUP BY {column}{scope} HAVING count(*) > 1)) AS failures
UNION ALL SELECT '{model}', '{column}', 'not_null',
  (SELECT count(*) FROM {model} WHERE {column} IS NULL)"""


def _reference(model: str, column: str, source: str) -> str:
    return f"""SELECT '{model}', '{column}', 'relationships', (SELECT count(*) FROM {model}
  WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {source}
    WHERE {column} IS NOT NULL))"""


_TESTED = {**{model: (column, "") for model, column in KEYS.items()},
           **{model: (KEYS[model], ", hdb_or_private, rental_or_resale") for model in SCOPE}}
_SOURCES = {"districts": "districts_typed"}

MODEL_TESTS_SQL = (
    MODEL_CTES + f""", dim_agencies AS (SELECT DISTINCT agency_license_number, agency_name
  FROM stg_agents), fact_transactions AS (SELECT * FROM fact),
mart_transactions AS ({MART_TRANSACTIONS_SQL}),
tests AS (""" + "\nUNION ALL ".join(
        [_unique(model, *rest) for model, rest in _TESTED.items()]
        + [_reference(*key, _SOURCES.get(other, other)) for key, other in REFERENCES.items()])
    + ") SELECT *, failures = 0 AS passed FROM tests")

_RECORD_NUMBERS = f"""CASE WHEN {ANSWER_STATUS} = 'ok' THEN coalesce(
  json_extract_string(body, '$.data[*].registrationNumber'), []) ELSE [] END"""
_ANSWER_NUMBERS = {
    "landed_pages": f"list_append({_RECORD_NUMBERS}, request_key)",
    "interrupted_pages": f"""list_append(list_append({_RECORD_NUMBERS}, request_key),
  json_extract_string(request, '$.registrationNumber'))""",
    "lookup_responses": _RECORD_NUMBERS}

ERASE_AGENTS_SQL = f"""WITH latest AS ({AGENTS_LATEST_SQL}),
lapsed AS (SELECT agent_registration_number FROM latest WHERE agent_registration_validity_to
  < (SELECT CAST(max(last_updated_at_utc) AS DATE) FROM latest)),
named AS (""" + "\nUNION ALL ".join(
    [f"SELECT '{table}' AS table_name, {column} AS agent_registration_number FROM {table}"
     for table, column in NAMED_BY.items()]
    + [f"SELECT '{table}', unnest(list_distinct({numbers})) FROM {table}"
       for table, numbers in _ANSWER_NUMBERS.items()]) + """)
SELECT agent_registration_number, table_name, count(*) AS rows_found
FROM named JOIN lapsed USING (agent_registration_number) GROUP BY ALL
"""
