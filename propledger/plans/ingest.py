"""Ingest: from landed API answers to stamped rows in the raw tables.

The crawler itself (HTTP, retries) is not part of the library; it lands every
answer as a row. What the library does is the data work around it, as Spark
jobs over those landed rows:

* choose the keys still to crawl after a resume cursor, in text order, and
  number them into commit batches without funnelling them through one task;
* build the request table (one request per key and feed);
* flatten landed pages into records, tag each with the key it was requested
  for, stamp the write and append it to the raw table of its feed;
* quarantine answers that cannot be read, with the reason;
* commit in batches, each recorded once its rows are stored, and publish the run to
  the raw tables when all are.

A run is named by its load stamp, unless it is given a name. Its batches and its record of
them lie under ``<raw folder>/runs/<run>``, apart from the raw tables, so a later run appends
all its rows, while the same run, started again after a crash, goes on after its last
committed key. A raw table is a folder ``<table>.parquet`` with one sub-folder per run.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from propledger.functions.columns import STAMP_FORMAT
from propledger.operators.joins import broadcast_if_small, materialize
from propledger.operators.ranking import global_position
from propledger.schemas import FEED_COLUMNS, FEEDS, RAW_SCHEMAS, STAMP, TRANSACTION_FIELDS
from propledger.sources import pages as pg
from propledger.sources.raw import read_or_empty, read_raw, table_path

KEY = "registrationNumber"
TRANSACTION_PAYLOAD_SORT = "transactionDate"


def stamp_text(instant: dt.datetime | str) -> str:
    """Load stamp text for an instant: UTC ``yyyy-MM-dd HH:mm:ss`` plus one space."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") + " "


def with_load_stamp(df: DataFrame, stamp: str) -> DataFrame:
    """Put one load stamp (already in text form) on every row of a write."""
    return df.withColumn(STAMP, F.lit(stamp))


def with_write_time_stamp(df: DataFrame) -> DataFrame:
    """Stamp rows with the moment they are written, in the raw tables' text form."""
    return df.withColumn(STAMP, F.concat(
        F.date_format(F.current_timestamp(), STAMP_FORMAT), F.lit(" ")))


# ---------------------------------------------------------------- pending keys

def keys_after(agents: DataFrame, cursor: str | None) -> DataFrame:
    """Directory rows whose key is after ``cursor`` in code-point order."""
    if cursor is None:
        return agents.where(F.col(KEY).isNotNull())
    return agents.where(F.col(KEY) > F.lit(cursor))


def pending_keys(agents: DataFrame, cursor: str | None) -> DataFrame:
    return keys_after(agents, cursor).select(KEY).distinct()


def resume_keys(agents: DataFrame, cursor: str | None) -> DataFrame:
    """Keys after the cursor, repeats kept, with their 1-based place in key order."""
    keys = global_position(keys_after(agents, cursor).select(KEY), [KEY], "position")
    return keys.orderBy("position")


def request_plan(agents: DataFrame, cursor: str | None, feeds=FEEDS,
                 page_size: int = pg.PAGE_SIZE) -> DataFrame:
    """One first-page request per pending key and feed, with its JSON body."""
    keys = pending_keys(agents, cursor)
    plan = keys.select(F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"),
                       F.col(KEY).alias("request_key"))
    body = F.to_json(F.struct(F.lit(False).alias("sortAscFlag"),
                              F.lit(TRANSACTION_PAYLOAD_SORT).alias("sort"),
                              F.col("request_key").alias(KEY),
                              F.lit(1).alias("page"), F.lit(page_size).alias("pageSize")))
    return plan.withColumn("payload", body)


def cursor_batches(agents: DataFrame, cursor: str | None, batch_size: int = 100) -> DataFrame:
    """Pending keys numbered into batches of ``batch_size`` in key order.

    ``resume_after`` is the last key of the batch: the cursor a restart after
    that batch continues from.
    """
    ranked = global_position(pending_keys(agents, cursor), [KEY], "__pos")
    batched = ranked.withColumn("batch", F.floor((F.col("__pos") - 1) / batch_size) + 1)
    w = Window.partitionBy("batch")
    return batched.select(KEY, F.col("batch").cast("long").alias("batch"),
                          F.max(KEY).over(w).alias("resume_after"))


def next_cursor(agents: DataFrame, raw_feeds: list[DataFrame]) -> DataFrame:
    """Where a stopped crawl resumes: the last directory key already loaded.

    The cursor is one scalar; it is read back and used as a literal filter, so
    the pending count is a plain distributed aggregate.
    """
    directory = agents.select(F.col(KEY).alias("k")).where(F.col("k").isNotNull()).distinct()
    loaded = None
    for raw in raw_feeds:
        part = raw.select(F.col(KEY).alias("k")).distinct()
        loaded = part if loaded is None else loaded.unionByName(part)
    cursor = (loaded.distinct().join(directory, "k", "left_semi")
              .agg(F.max("k")).first()[0])
    pending = directory.where(F.col("k") > F.lit(cursor)) if cursor is not None else directory
    return pending.agg(F.count(F.lit(1)).alias("pending")).select(
        F.lit(cursor).cast("string").alias("cursor"), "pending")


# ------------------------------------------------------------ landed pages

def tagged_transaction_records(pages: DataFrame, page_size: int = pg.PAGE_SIZE) -> DataFrame:
    """Transaction records tagged with their request key, routed by ``feed``."""
    return pg.tag_with_request(pg.page_flatten(pages, page_size))


def run_name(name: str) -> str:
    """Folder name of a run, from its load stamp or the name it was given."""
    return re.sub("[^0-9A-Za-z]+", "-", name.strip())


def last_committed(spark: SparkSession, run_dir: str) -> str | None:
    """The last key that a run has committed."""
    return read_or_empty(spark, f"{run_dir}/done", _DONE).agg(F.max("through")).first()[0]


def _commit_batches(spark: SparkSession, rows: DataFrame, batches: DataFrame, after: str | None,
                    run_dir: str) -> DataFrame:
    """Store ``rows`` batch by batch (column ``through``), in order; returns all of the run.

    One job stores up to :data:`BATCHES_PER_JOB` batches in a folder, which is named by the key
    it starts after, and that is the last committed one. So a folder that a crash left half
    written is replaced, also if it ends elsewhere now.
    """
    stored = rows.drop("through").schema
    # One key per batch (one for a hundred agents).
    ends = [r[0] for r in batches.select("through").distinct().orderBy("through").collect()]
    for i in range(0, len(ends), BATCHES_PER_JOB):
        group = ends[i:i + BATCHES_PER_JOB]
        name = "start" if after is None else "after-" + quote(after, safe="")
        (rows.where(F.col("through").between(group[0], group[-1])).drop("through")
             .write.mode("overwrite").parquet(f"{run_dir}/rows/batch={name}"))
        spark.createDataFrame([(through,) for through in group], _DONE).coalesce(1).write.mode(
            "append").parquet(f"{run_dir}/done")
        after = group[-1]
    return read_or_empty(spark, f"{run_dir}/rows", stored)


#: Batches that one job stores. A crash costs at most the work of one job.
BATCHES_PER_JOB = 1000

_DONE = StructType([StructField("through", StringType())])


def ingest_transactions(spark: SparkSession, pages: DataFrame, agents: DataFrame,
                        cursor: str | None, stamp: str, raw_dir: str, quarantine_dir: str,
                        keys_per_commit: int = 100, page_size: int = pg.PAGE_SIZE,
                        run: str | None = None) -> DataFrame:
    """Landed pages of the pending agents -> stamped rows appended to the feeds' raw tables.

    One distributed pass flattens the pages of every key that the run has not committed
    yet; then the batches of keys are committed in order. ``run`` tells runs with the same
    stamp apart. Returns the rows of all runs.
    """
    run = run_name(run or stamp)
    run_dir = f"{raw_dir}/runs/transactions-{run}"
    after = last_committed(spark, run_dir)
    resume = cursor if after is None else after if cursor is None else max(cursor, after)
    batches = materialize(cursor_batches(agents, resume, keys_per_commit).select(
        F.col(KEY).alias("request_key"), F.col("resume_after").alias("through")), "commit-batches")
    pending = broadcast_if_small(materialize(
        pending_keys(agents, cursor).select(F.col(KEY).alias("request_key")), "pending-keys"))
    wanted = pages.where(F.col("feed").isin(list(FEEDS))).join(pending, "request_key")
    # Parse every body once; rejects and records both read the parsed pages.
    classified = materialize(pg.classify(wanted, TRANSACTION_FIELDS).drop("body"),
                             "parsed-pages")
    pg.rejects(classified).write.mode("overwrite").parquet(f"{quarantine_dir}/run={run}")
    todo = classified.join(broadcast_if_small(batches), "request_key")
    records = pg.explode_records(pg.select_pages(todo, page_size), TRANSACTION_FIELDS,
                                 keep=("feed", "request_key", "page", "through"))
    rows = with_load_stamp(records.select(
        "through", "feed", *[f for f in TRANSACTION_FIELDS if f != KEY],
        F.col("request_key").alias(KEY)), stamp)
    stored = _commit_batches(spark, rows, batches, after, run_dir)
    for feed, columns in FEED_COLUMNS.items():
        (stored.where(F.col("feed") == feed).select(*columns)
               .write.mode("overwrite").parquet(f"{table_path(raw_dir, feed)}/run={run}"))
    return read_feed_rows(spark, raw_dir)


def read_feed_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All rows of the four raw feed tables with their ``feed``, in one column order."""
    feeds = [read_or_empty(spark, table_path(raw_dir, feed), RAW_SCHEMAS[feed])
             .withColumn("feed", F.lit(feed)) for feed in FEEDS]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return whole.select("feed", *TRANSACTION_FIELDS, STAMP)


# ---------------------------------------------------------------- backfill

_CRAWLS = "crawl string, pages long, rejected long, records long"


def backfill_crawls(spark: SparkSession, pages: DataFrame, raw_dir: str, quarantine_dir: str,
                    page_size: int = pg.PAGE_SIZE) -> DataFrame:
    """Replay landed transaction pages as one crawl per UTC day, each appended to the raw tables.

    A crawl knows only its own pages, so a page fetched again on a later day adds its records
    again. ``<raw folder>/runs/crawls`` lists the finished crawls with their pages, rejected
    pages and records. Those are passed over; all others are replayed side by side, and one
    that was broken off replaces what it left. Returns the rows of all crawls.
    """
    log = f"{raw_dir}/runs/crawls"
    finished = materialize(read_or_empty(spark, log, _CRAWLS).select("crawl"), "finished-crawls")
    wanted = pages.where(F.col("feed").isin(list(FEEDS))).withColumn(
        "crawl", F.date_format("fetched_at", "yyyy-MM-dd"))
    wanted = wanted.join(broadcast_if_small(finished), "crawl", "left_anti")
    parsed = materialize(pg.classify(wanted, TRANSACTION_FIELDS).drop("body"), "parsed-pages")
    if parsed.isEmpty():
        return read_feed_rows(spark, raw_dir)
    run = F.concat(F.lit("crawl-"), "crawl").alias("run")
    _replace_runs(parsed.where(F.col("status") != "ok").select(
        "page_id", "feed", "request_key", "page", "fetched_at", F.col("status").alias("reason"), run),
        quarantine_dir)
    chosen = pg.select_pages(parsed, page_size, ("crawl", *pg.REQUEST))
    records = pg.explode_records(chosen, TRANSACTION_FIELDS, ("crawl", "feed", "request_key"))
    rows = records.drop(KEY).withColumnRenamed("request_key", KEY).withColumn(
        STAMP, F.concat("crawl", F.lit(" 00:00:00 ")))
    for feed, columns in FEED_COLUMNS.items():
        _replace_runs(rows.where(F.col("feed") == feed).select(*columns, run),
                      table_path(raw_dir, feed))
    kept = chosen.groupBy("crawl").agg(F.sum("n_records").alias("records"))
    (parsed.groupBy("crawl").agg(F.count(F.lit(1)).alias("pages"),
                                 F.count_if(F.col("status") != "ok").alias("rejected"))
           .join(kept, "crawl", "left")
           .select("crawl", "pages", "rejected",
                   F.coalesce("records", F.lit(0).cast("long")).alias("records"))
           .coalesce(1).write.mode("append").parquet(log))
    return read_feed_rows(spark, raw_dir)


def _replace_runs(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into one sub-folder per ``run``; other runs stay as they are."""
    (rows.hint("rebalance", "run").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))


# ---------------------------------------------------------------- contacts

CONTACT_COLUMNS = ["mobile_number", "id", "registration_number", "name", STAMP]


def contact_rows(responses: DataFrame, stamp: str | None) -> DataFrame:
    """First directory record of each non-empty answer, as a contact row."""
    first = pg.first_match(responses)
    rows = first.select(F.col("lookup_key").alias("mobile_number"), "id",
                        "registration_number", "name", "fetched_at")
    return with_load_stamp(rows, stamp) if stamp is not None else with_write_time_stamp(rows)


def ingest_contacts(spark: SparkSession, responses: DataFrame, stamp: str, raw_dir: str,
                    quarantine_dir: str, lookups_per_commit: int = 1000,
                    run: str | None = None) -> DataFrame:
    """Contact-lookup answers -> stamped rows appended to the contact table.

    Lookups are committed in the order of their answers (fetch time, then number); the
    last, short batch is committed too. ``run`` tells runs with the same stamp apart. Returns
    the rows of all runs.
    """
    run = run_name(run or stamp)
    run_dir = f"{raw_dir}/runs/contacts-{run}"
    after = last_committed(spark, run_dir)
    place = F.concat(F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(" "),
                     F.col("lookup_key"))
    (pg.classify(responses, pg.LOOKUP_FIELDS).where(F.col("status") == "not_json")
       .select("lookup_key", "fetched_at", F.col("status").alias("reason"))
       .write.mode("overwrite").parquet(f"{quarantine_dir}/run={run}"))
    placed = responses.withColumn(KEY, place)
    batches = materialize(cursor_batches(placed, after, lookups_per_commit).select(
        KEY, F.col("resume_after").alias("through")), "commit-batches")
    rows = contact_rows(responses, stamp).withColumn(KEY, F.concat(
        F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(" "),
        F.col("mobile_number")))
    rows = rows.join(batches, KEY).select("through", *CONTACT_COLUMNS)
    stored = _commit_batches(spark, rows, batches, after, run_dir)
    stored.select(*CONTACT_COLUMNS).write.mode("overwrite").parquet(
        f"{table_path(raw_dir, 'mobile_numbers')}/run={run}")
    return read_raw(spark, raw_dir, "mobile_numbers")


# --------------------------------------------------------------- directory

DIRECTORY_COLUMNS = ["id", "registrationNumber", "name", "businessName", "validityDateStart",
                     "validityDateEnd", "awards", "disciplinaryActions", "currentEa",
                     "licenseNumber", STAMP]


def snapshot_directory(spark: SparkSession, pages: DataFrame, stamp: str, agents_dir: str,
                       quarantine_dir: str, page_size: int = pg.PAGE_SIZE) -> DataFrame:
    """Replace the agent table with the records of the landed directory pages."""
    directory = pages.where(F.col("feed") == "directory")
    pg.page_rejects(directory).write.mode("overwrite").parquet(quarantine_dir)
    records = with_load_stamp(pg.directory_records(directory, page_size), stamp)
    records.select(*DIRECTORY_COLUMNS).write.mode("overwrite").parquet(agents_dir)
    return spark.read.parquet(agents_dir)
