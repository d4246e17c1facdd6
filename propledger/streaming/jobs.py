"""Streaming ingest and upkeep jobs (see the package docstring for the write rule)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.functions.columns import parse_stamp
from propledger.operators.joins import broadcast_if_small, materialize
from propledger.plans import incremental as inc
from propledger.plans import models as m
from propledger.plans.ingest import CONTACT_COLUMNS, KEY, with_write_time_stamp
from propledger.schemas import (FEEDS, LANDED_PAGES_SCHEMA, LOOKUP_FIELDS,
                                LOOKUP_RESPONSES_SCHEMA, RAW_SCHEMAS, STAMP,
                                TRANSACTION_FIELDS)
from propledger.sources import pages as pg
from propledger.sources.raw import read_or_empty

BATCH = "batch_id"


def _run(stream: DataFrame, handler, checkpoint: str,
         available_now: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()


def _append_partition(df: DataFrame, path: str, batch_id: int,
                      partition_by: tuple[str, ...] = ()) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH, *partition_by).parquet(path))


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# ------------------------------------------------------------ feed counts

def stream_feed_counts(spark: SparkSession, feed_paths: dict[str, str], out_dir: str,
                       checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Running raw-row counts per feed and load day.

    A streaming aggregate: Spark keeps one state row per (feed, day) in the
    checkpoint, so a restart resumes the counts instead of recounting, and rows
    that arrive out of stamp order still land in their own day. Each
    micro-batch replaces the published table with the complete counts.
    """
    streams = [file_stream(spark, path, RAW_SCHEMAS[feed], max_files)
               .select(F.lit(feed).alias("feed"),
                       F.to_date(parse_stamp(STAMP)).alias("load_date"))
               for feed, path in feed_paths.items()]
    counts = (reduce(DataFrame.unionByName, streams)
              .groupBy("feed", "load_date").agg(F.count(F.lit(1)).alias("rows")))

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_or_empty(spark, out_dir, "feed string, load_date date, rows long")


# ------------------------------------------------------ deduplicated fact

def stream_dedup_transactions(spark: SparkSession, feed_paths: dict[str, str], state_dir: str,
                              checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep the deduplicated fact current while raw rows arrive.

    Every micro-batch is merged into the stored fact by the
    keep-earliest rule, so a late row with an earlier (or no) stamp still wins
    its transaction, and a replayed batch changes nothing.
    """
    streams = {feed: file_stream(spark, path, RAW_SCHEMAS[feed], max_files)
               for feed, path in feed_paths.items()}

    def merge(df: DataFrame, batch_id: int) -> None:
        inc.merge_conformed(spark, df, state_dir)

    _run(m.conformed_union(streams), merge, checkpoint)
    return inc.fact_from_state(spark, state_dir)


# --------------------------------------------------------------- contacts

def contact_stream_append(spark: SparkSession, responses_path: str, contacts_dir: str,
                          quarantine_dir: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Contact-lookup answers arriving as files -> contact rows, exactly once."""
    stream = file_stream(spark, responses_path, LOOKUP_RESPONSES_SCHEMA, max_files)

    def write(df: DataFrame, batch_id: int) -> None:
        classified = pg.classify(df, LOOKUP_FIELDS).persist()
        bad = classified.where(F.col("status") == "not_json").select(
            "lookup_key", "fetched_at", F.col("status").alias("reason"))
        first = F.get(F.col("records"), 0)
        rows = (classified.where((F.col("status") == "ok") & (F.col("n_records") > 0))
                .select(F.col("lookup_key").alias("mobile_number"),
                        first.getField("id").alias("id"),
                        first.getField("registrationNumber").alias("registration_number"),
                        first.getField("name").alias("name")))
        _append_partition(bad, quarantine_dir, batch_id)
        _append_partition(with_write_time_stamp(rows), contacts_dir, batch_id)
        classified.unpersist()

    _run(stream, write, checkpoint)
    return read_or_empty(spark, contacts_dir, RAW_SCHEMAS["mobile_numbers"]).select(*CONTACT_COLUMNS)


# -------------------------------------------------------- landed pages

_PAGES = {"feed": "string", "request_key": "string", "page": "int", "page_id": "long",
          "fetched_at": "timestamp", "n_records": "int", "copy": "long", BATCH: "long"}
_ROWS = {c: "string" for c in ("feed", *TRANSACTION_FIELDS, STAMP)} | {"copy": "long", BATCH: "long"}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def incremental_append(spark: SparkSession, pages_path: str, raw_dir: str,
                       quarantine_dir: str, state_dir: str, checkpoint: str,
                       page_size: int = pg.PAGE_SIZE, max_files: int | None = None) -> DataFrame:
    """Landed transaction pages arriving as files -> raw feed rows, exactly once.

    Each micro-batch appends the records of its readable pages and notes the pages' numbers
    and sizes. A later page can change which records count: a good copy can follow a bad one,
    and a short page can turn up late. So this is decided on reading, by the notes alone, and
    nothing written is ever changed. A batch that is repeated after a crash replaces its own
    folders; without its notes, none of its records counts.
    """
    stream = file_stream(spark, pages_path, LANDED_PAGES_SCHEMA, max_files)

    def process(df: DataFrame, batch_id: int) -> None:
        wanted = df.where(F.col("feed").isin(list(FEEDS)))
        parsed = materialize(pg.classify(wanted, TRANSACTION_FIELDS).drop("body").withColumn(
            "copy", F.monotonically_increasing_id()), "parsed-pages")
        _append_partition(pg.rejects(parsed), quarantine_dir, batch_id)
        readable = parsed.where(F.col("status") == "ok")
        records = pg.explode_records(readable, TRANSACTION_FIELDS, ("feed", "request_key", "copy"))
        rows = with_write_time_stamp(records.select(
            "feed", *[f for f in TRANSACTION_FIELDS if f != KEY], F.col("request_key").alias(KEY),
            "copy"))
        _append_partition(rows, raw_dir, batch_id, ("feed",))
        _append_partition(readable.select(*[c for c in _PAGES if c != BATCH]), state_dir,
                          batch_id)

    _run(stream, process, checkpoint)
    return read_appended_rows(spark, raw_dir, state_dir, page_size)


def read_appended_rows(spark: SparkSession, raw_dir: str, state_dir: str,
                       page_size: int = pg.PAGE_SIZE) -> DataFrame:
    """The raw feed rows that count, given all pages that have arrived so far."""
    pages = read_or_empty(spark, state_dir, _ddl(_PAGES))
    chosen = materialize(pg.counting_pages(pages, page_size).select("copy", BATCH), "chosen-pages")
    return read_or_empty(spark, raw_dir, _ddl(_ROWS)).join(
        broadcast_if_small(chosen), ["copy", BATCH], "left_semi").select(
        "feed", *TRANSACTION_FIELDS, STAMP)
