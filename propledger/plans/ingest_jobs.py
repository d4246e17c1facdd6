"""Runnable ingest jobs (session, folder of landed and raw tables) and reference SQL.

Jobs that write do so under a fresh folder inside the shared checkpoint root
and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propledger.plans import ingest as ing
from propledger.schemas import FEEDS, TRANSACTION_FIELDS
from propledger.session import scratch_dir
from propledger.sources import pages as pg
from propledger.sources.lookups import load_lookups
from propledger.sources.raw import (raw_scan, read_interrupted_pages, read_landed_pages,
                                    read_lookup_responses, read_raw)
from propledger.sources.sinks import TableExistsError, write_table

#: Parameters used when the jobs run from a folder.
RESUME_CURSOR = "R000050"
LOAD_STAMP = "2025-01-15 00:00:00 "
AUDIT_INSTANT = "2025-01-15T08:30:00Z"


def raw_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_scan(spark, base_dir)


def lookup_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_lookups(spark, base_dir, scratch_dir(spark, "lookups"))


def page_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.page_flatten(read_landed_pages(spark, base_dir))


def page_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.page_rejects(read_landed_pages(spark, base_dir))


def tag_and_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged records, written split by feed and read back."""
    out = scratch_dir(spark, "routed")
    tagged = ing.tagged_transaction_records(read_landed_pages(spark, base_dir))
    tagged.write.mode("errorifexists").partitionBy("feed").parquet(out)
    return spark.read.parquet(out).select("feed", *[f for f in TRANSACTION_FIELDS
                                                    if f != "registrationNumber"],
                                          "registrationNumber")


def first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.first_match(read_lookup_responses(spark, base_dir))


def crawl_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.crawl_frontier(read_landed_pages(spark, base_dir))


def page_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests started, finished and stopped early, over both tables of landed pages."""
    return pg.page_coverage(_all_pages(spark, base_dir))


def _all_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_landed_pages(spark, base_dir)
    return pages.unionByName(read_interrupted_pages(spark, base_dir).select(*pages.columns))


def record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.record_fields(read_landed_pages(spark, base_dir))


def failed_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.failed_fetches(read_interrupted_pages(spark, base_dir))


def recrawl_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.recrawl_order(_all_pages(spark, base_dir))


def crawl_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "crawl-backfill")
    return ing.backfill_crawls(spark, read_landed_pages(spark, base_dir), f"{work}/raw",
                               f"{work}/quarantine")


def resume_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.resume_keys(read_raw(spark, base_dir, "agents"), RESUME_CURSOR)


def request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.request_plan(read_raw(spark, base_dir, "agents"), RESUME_CURSOR)


def cursor_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.cursor_batches(read_raw(spark, base_dir, "agents"), RESUME_CURSOR)


def next_cursor(spark: SparkSession, base_dir: str) -> DataFrame:
    return ing.next_cursor(read_raw(spark, base_dir, "agents"),
                           [read_raw(spark, base_dir, f) for f in FEEDS])


def transaction_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "transaction-ingest")
    return ing.ingest_transactions(spark, read_landed_pages(spark, base_dir),
                                   read_raw(spark, base_dir, "agents"), RESUME_CURSOR, LOAD_STAMP,
                                   f"{work}/raw", f"{work}/quarantine")


def contact_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "contact-ingest")
    return ing.ingest_contacts(spark, read_lookup_responses(spark, base_dir), LOAD_STAMP,
                               f"{work}/raw", f"{work}/quarantine")


def directory_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "directory")
    return ing.snapshot_directory(spark, read_landed_pages(spark, base_dir), LOAD_STAMP,
                                  f"{work}/agents", f"{work}/quarantine").select(
        *ing.DIRECTORY_COLUMNS)


def audit_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = read_raw(spark, base_dir, "hdb_resale").select(
        "id", "transactionDate", "town", "client", "registrationNumber")
    return ing.with_load_stamp(rows, ing.stamp_text(AUDIT_INSTANT))


def write_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loader mode against a target that already holds the table's rows."""
    rows = read_raw(spark, base_dir, "hdb_rental")
    results = []
    for mode in ("replace", "append", "fail"):
        target = scratch_dir(spark, f"write-{mode}")
        write_table(rows, target, "replace")
        failed = False
        try:
            write_table(rows, target, mode)
        except TableExistsError:
            failed = True
        results.append((mode, spark.read.parquet(target).count(), failed))
    return spark.createDataFrame(results, "mode string, rows_after bigint, failed boolean")


# ------------------------------------------------------------------- reference SQL

_TX_FEEDS = "('hdb_rental', 'hdb_resale', 'private_rental', 'private_sale')"

#: Status of a landed body, as the page reader decides it.
ANSWER_STATUS = """CASE
  WHEN NOT json_valid(body) THEN 'not_json'
  WHEN json_type(body) <> 'OBJECT' THEN 'not_json'
  WHEN json_type(body, '$.data') IS NULL THEN 'ok'
  WHEN json_type(body, '$.data') = 'ARRAY' THEN 'ok'
  ELSE 'bad_data' END"""


#: Records of a body, 0 if there are none to read.
_LENGTH = "CASE WHEN json_valid(body) THEN coalesce(json_array_length(body, '$.data'), 0) ELSE 0 END"


def _kept_pages(where: str, source: str = "landed_pages") -> str:
    return f"""
classified AS (SELECT *, {ANSWER_STATUS} AS status FROM {source} WHERE {where}),
latest AS (SELECT * EXCLUDE (rn), coalesce(json_array_length(body, '$.data'), 0) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, request_key, page
    ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM classified WHERE status = 'ok') WHERE rn = 1),
stops AS (SELECT feed, request_key, min(page) FILTER (WHERE n < 100) AS stop
  FROM latest GROUP BY feed, request_key),
kept AS (SELECT l.* FROM latest l JOIN stops s ON l.feed = s.feed
  AND l.request_key = s.request_key WHERE s.stop IS NULL OR l.page <= s.stop),
records AS (SELECT k.feed, k.request_key, k.page, i.pos AS position,
  json_extract(k.body, '$.data[' || i.pos || ']') AS rec
  FROM kept k, LATERAL (SELECT unnest(range(CAST(k.n AS BIGINT))) AS pos) i)
"""


def _fields(names) -> str:
    return ", ".join(f"json_extract_string(rec, '$.{f}') AS {f}" for f in names)


PAGE_FLATTEN_SQL = "WITH " + _kept_pages(f"feed IN {_TX_FEEDS}") + f"""
SELECT feed, request_key, page, CAST(position AS INTEGER) AS position,
  {_fields(TRANSACTION_FIELDS)}
FROM records
"""

_TAGGED = [f for f in TRANSACTION_FIELDS if f != "registrationNumber"]

TAG_AND_ROUTE_SQL = "WITH " + _kept_pages(f"feed IN {_TX_FEEDS}") + f"""
SELECT feed, {_fields(_TAGGED)}, request_key AS registrationNumber FROM records
"""

TRANSACTION_INGEST_SQL = "WITH " + _kept_pages(
    f"feed IN {_TX_FEEDS} AND request_key IN (SELECT registrationNumber FROM agents "
    f"WHERE registrationNumber > '{RESUME_CURSOR}')") + f"""
SELECT feed, {_fields(_TAGGED)}, request_key AS registrationNumber,
  '{LOAD_STAMP}' AS _accessed_at_utc FROM records
"""

DIRECTORY_SNAPSHOT_SQL = "WITH " + _kept_pages("feed = 'directory'") + f"""
SELECT {_fields(ing.DIRECTORY_COLUMNS[:-1])}, '{LOAD_STAMP}' AS _accessed_at_utc FROM records
WHERE json_type(rec) <> 'NULL'
"""

PAGE_REJECTS_SQL = f"""
SELECT page_id, feed, request_key, page, fetched_at, status AS reason
FROM (SELECT *, {ANSWER_STATUS} AS status FROM landed_pages) WHERE status <> 'ok'
"""

PAGE_COVERAGE_SQL = f"""
WITH pages AS (SELECT feed, request_key, fetched_at, body FROM landed_pages
  UNION ALL SELECT feed, request_key, fetched_at, body FROM interrupted_pages),
requests AS (SELECT feed, request_key, CAST(min(fetched_at) AS DATE) AS day,
  bool_or({ANSWER_STATUS} = 'ok' AND {_LENGTH} < 100) AS done
  FROM pages GROUP BY ALL)
SELECT feed, day, count(*) AS started, count(*) FILTER (done) AS finished,
  count(*) FILTER (NOT done) AS stopped_early FROM requests GROUP BY ALL
"""

_BOTH = """(SELECT page_id, feed, request_key, page, body, fetched_at FROM landed_pages
  UNION ALL SELECT page_id, feed, request_key, page, body, fetched_at FROM interrupted_pages)"""

RECORD_FIELDS_SQL = f"""
WITH records AS (SELECT feed, fetched_at, unnest(json_extract(body, '$.data[*]')) AS rec
  FROM (SELECT *, {ANSWER_STATUS} AS status FROM landed_pages) WHERE status = 'ok'),
fields AS (SELECT feed, fetched_at, rec, unnest(json_keys(rec)) AS field
  FROM records WHERE json_type(rec) = 'OBJECT'),
typed AS (SELECT *, json_type(rec, '$."' || field || '"') AS kind FROM fields)
SELECT feed, field, CASE WHEN kind = 'VARCHAR' THEN 'string'
    WHEN kind IN ('NULL', 'ARRAY', 'OBJECT', 'BOOLEAN') THEN lower(kind) ELSE 'number' END AS kind,
  count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM typed GROUP BY ALL
"""

FAILED_FETCHES_SQL = f"""
WITH tried AS (SELECT * EXCLUDE (status), status AS http, {ANSWER_STATUS} AS readable
  FROM interrupted_pages),
last AS (SELECT *, row_number() OVER (PARTITION BY feed, request_key, page
    ORDER BY fetched_at DESC, page_id DESC) AS rn,
  count(*) OVER (PARTITION BY feed, request_key, page) AS attempts,
  bool_or(readable = 'ok') OVER (PARTITION BY feed, request_key, page) AS came FROM tried)
SELECT feed, request_key, page, attempts, fetched_at AS last_fetched_at, http AS status, request,
  http NOT BETWEEN 400 AND 499 OR http IN (408, 429) AS retry
FROM last WHERE rn = 1 AND NOT came
"""

RECRAWL_ORDER_SQL = "WITH " + _kept_pages(f"feed IN {_TX_FEEDS}", _BOTH) + f""",
requests AS (SELECT feed, request_key, max(fetched_at) AS last_fetched_at FROM classified
  WHERE status = 'ok' GROUP BY ALL),
dated AS (SELECT feed, request_key, json_extract_string(rec, '$.id') AS id,
  TRY_CAST(left(json_extract_string(rec, '$.transactionDate'), 10) AS DATE) AS day FROM records),
recent AS (SELECT r.feed, r.request_key, r.last_fetched_at, count(DISTINCT d.id) AS n
  FROM requests r LEFT JOIN dated d ON d.feed = r.feed AND d.request_key = r.request_key
    AND CAST(r.last_fetched_at AS DATE) - d.day BETWEEN 0 AND 364 GROUP BY ALL),
aged AS (SELECT *, CAST(max(last_fetched_at) OVER () AS DATE) - CAST(last_fetched_at AS DATE) AS days
  FROM recent)
SELECT row_number() OVER (ORDER BY n * days DESC, feed, request_key) AS position, feed, request_key,
  last_fetched_at, n AS recent_transactions, days AS days_since, n * days / 365 AS expected_new
FROM aged
"""

CRAWL_BACKFILL_SQL = f"""
WITH {_kept_pages(f"feed IN {_TX_FEEDS}", """(SELECT * REPLACE (request_key || '|' ||
  strftime(fetched_at, '%Y-%m-%d') AS request_key) FROM landed_pages)""")}
SELECT feed, {_fields(_TAGGED)}, split_part(request_key, '|', 1) AS registrationNumber,
  split_part(request_key, '|', 2) || ' 00:00:00 ' AS _accessed_at_utc FROM records
"""

_FIRST = """
SELECT lookup_key, fetched_at,
  json_extract_string(body, '$.data[0].id') AS id,
  json_extract_string(body, '$.data[0].registrationNumber') AS registration_number,
  json_extract_string(body, '$.data[0].name') AS name
FROM (SELECT *, {status} AS status FROM lookup_responses)
WHERE status = 'ok' AND coalesce(json_array_length(body, '$.data'), 0) > 0
"""

FIRST_MATCH_SQL = _FIRST.format(status=ANSWER_STATUS)

CONTACT_INGEST_SQL = f"""
SELECT lookup_key AS mobile_number, id, registration_number, name,
  '{LOAD_STAMP}' AS _accessed_at_utc FROM ({FIRST_MATCH_SQL})
"""

#: The six raw tables as landed answers alone give them.
FIRST_LOAD_RAW = ",\n".join([
    f"agents AS ({DIRECTORY_SNAPSHOT_SQL})", f"mobile_numbers AS ({CONTACT_INGEST_SQL})",
    f"landed AS ({TAG_AND_ROUTE_SQL})",
    *[f"{feed} AS (SELECT *, '{LOAD_STAMP}' AS _accessed_at_utc FROM landed WHERE feed = '{feed}')"
      for feed in FEEDS]])

CRAWL_FRONTIER_SQL = f"""
WITH classified AS (SELECT *, {ANSWER_STATUS} AS status FROM landed_pages),
readable AS (SELECT feed, request_key, page,
  min(coalesce(json_array_length(body, '$.data'), 0)) AS n_min
  FROM classified WHERE status = 'ok' GROUP BY feed, request_key, page),
finished AS (SELECT DISTINCT feed, request_key FROM readable WHERE n_min < 100),
reqs AS (SELECT DISTINCT feed, request_key FROM landed_pages),
cands AS (SELECT feed, request_key, 1 AS page FROM reqs
  UNION ALL SELECT feed, request_key, page + 1 FROM readable)
SELECT c.feed, c.request_key, CAST(min(c.page) AS INTEGER) AS next_page FROM cands c
WHERE NOT EXISTS (SELECT 1 FROM readable r WHERE r.feed = c.feed
    AND r.request_key = c.request_key AND r.page = c.page)
  AND NOT EXISTS (SELECT 1 FROM finished f WHERE f.feed = c.feed
    AND f.request_key = c.request_key)
GROUP BY c.feed, c.request_key
"""

RESUME_KEYS_SQL = f"""
SELECT registrationNumber, row_number() OVER (ORDER BY registrationNumber) AS position
FROM agents WHERE registrationNumber > '{RESUME_CURSOR}'
"""

REQUEST_PLAN_SQL = f"""
SELECT f.feed, k.registrationNumber AS request_key,
  CAST(json_object('sortAscFlag', false, 'sort', 'transactionDate',
    'registrationNumber', k.registrationNumber, 'page', 1, 'pageSize', 100) AS VARCHAR)
    AS payload
FROM (SELECT DISTINCT registrationNumber FROM agents
      WHERE registrationNumber > '{RESUME_CURSOR}') k,
  (SELECT unnest(['hdb_resale', 'hdb_rental', 'private_rental', 'private_sale']) AS feed) f
"""

CURSOR_BATCHES_SQL = f"""
WITH k AS (SELECT DISTINCT registrationNumber FROM agents
  WHERE registrationNumber > '{RESUME_CURSOR}'),
n AS (SELECT registrationNumber,
  (row_number() OVER (ORDER BY registrationNumber) - 1) // 100 + 1 AS batch FROM k)
SELECT registrationNumber, batch, max(registrationNumber) OVER (PARTITION BY batch)
  AS resume_after FROM n
"""

NEXT_CURSOR_SQL = """
WITH loaded AS (SELECT registrationNumber FROM hdb_rental UNION SELECT registrationNumber
  FROM hdb_resale UNION SELECT registrationNumber FROM private_rental
  UNION SELECT registrationNumber FROM private_sale),
c AS (SELECT max(registrationNumber) AS cursor FROM loaded
  WHERE registrationNumber IN (SELECT registrationNumber FROM agents))
SELECT c.cursor, (SELECT count(DISTINCT registrationNumber) FROM agents
  WHERE c.cursor IS NULL OR registrationNumber > c.cursor) AS pending FROM c
"""

AUDIT_STAMP_SQL = f"""
SELECT id, transactionDate, town, client, registrationNumber,
  '{ing.stamp_text(AUDIT_INSTANT)}' AS _accessed_at_utc FROM hdb_resale
"""

WRITE_MODES_SQL = """
SELECT 'replace' AS mode, count(*) AS rows_after, false AS failed FROM hdb_rental
UNION ALL SELECT 'append', 2 * count(*), false FROM hdb_rental
UNION ALL SELECT 'fail', count(*), true FROM hdb_rental
"""

LOOKUP_LOAD_SQL = """
SELECT 'districts' AS lookup, CAST(property_district_number AS BIGINT)
  AS property_district_number, NULL::VARCHAR AS property_town, region,
  central_region_category FROM districts
UNION ALL
SELECT 'towns', NULL, property_town, region, central_region_category FROM towns
"""

_DECLARED = {
    "agents": ["id", "registrationNumber", "name", "businessName", "validityDateStart",
               "validityDateEnd", "awards", "disciplinaryActions", "currentEa",
               "licenseNumber", "_accessed_at_utc"],
    "mobile_numbers": ["mobile_number", "id", "registration_number", "name",
                       "_accessed_at_utc"],
    "hdb_rental": ["id", "transactionDate", "town", "client", "rentalType",
                   "registrationNumber", "_accessed_at_utc"],
    "hdb_resale": ["id", "transactionDate", "town", "client", "registrationNumber",
                   "_accessed_at_utc"],
    "private_rental": ["id", "transactionDate", "district", "generalLocation", "property",
                       "client", "rentalType", "registrationNumber", "_accessed_at_utc"],
    "private_sale": ["id", "transactionDate", "district", "generalLocation", "property",
                     "client", "rentalType", "registrationNumber", "_accessed_at_utc"],
}

RAW_SCAN_JOB_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE {t}) WHERE lower(column_name) IN
  ({", ".join(repr(c.lower()) for c in cols)})) AS INTEGER) AS column_count"""
    for t, cols in _DECLARED.items())
