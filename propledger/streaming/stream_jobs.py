"""Runnable streaming jobs over a folder of tables (each table file is the source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propledger.schemas import FEEDS
from propledger.session import scratch_dir
from propledger.streaming import jobs as sj


def source_path(base_dir: str, name: str) -> str:
    """Stream source for a table stored as ``<name>.parquet`` (file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"


def stream_feed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream-counts")
    return sj.stream_feed_counts(spark, {f: source_path(base_dir, f) for f in FEEDS},
                                 f"{work}/out", f"{work}/checkpoint")


def stream_dedup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream-fact")
    return sj.stream_dedup_transactions(spark, {f: source_path(base_dir, f) for f in FEEDS},
                                        f"{work}/state", f"{work}/checkpoint")


def contact_stream_append(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream-contacts")
    return sj.contact_stream_append(spark, source_path(base_dir, "lookup_responses"),
                                    f"{work}/mobile_numbers", f"{work}/quarantine",
                                    f"{work}/checkpoint")


def incremental_append(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream-pages")
    return sj.incremental_append(spark, source_path(base_dir, "landed_pages"), f"{work}/raw",
                                 f"{work}/quarantine", f"{work}/state", f"{work}/checkpoint")


STREAM_FEED_COUNTS_SQL = """
SELECT feed, CAST(strptime(trim(_accessed_at_utc), '%Y-%m-%d %H:%M:%S') AS DATE) AS load_date,
  count(*) AS "rows"
FROM (SELECT 'hdb_rental' AS feed, _accessed_at_utc FROM hdb_rental
      UNION ALL SELECT 'hdb_resale', _accessed_at_utc FROM hdb_resale
      UNION ALL SELECT 'private_rental', _accessed_at_utc FROM private_rental
      UNION ALL SELECT 'private_sale', _accessed_at_utc FROM private_sale)
GROUP BY ALL
"""
