"""Versions of agents' records, and what is derived from them, on rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from propledger.plans import agent_history as ah
from propledger.plans import models as m
from propledger.sources.raw import read_raw
from tests.oracle import spark_rows

RAW = ("registrationNumber string, id string, name string, businessName string, "
       "validityDateStart string, validityDateEnd string, awards string, "
       "disciplinaryActions string, currentEa string, licenseNumber string, _accessed_at_utc string")


def _staged(spark, *rows):
    """Rows ``(agent, agency, day of January)``."""
    return m.stg_agents(spark.createDataFrame(
        [(a, a.lower(), f"Name {a}", None, None, None, None, None, agency, "L", f"2025-01-{day:02d} 10:00:00 ")
         for a, agency, day in rows], RAW))


def _short(versions):
    return sorted((r[ah.AGENT], r["version"], r["agency_name"], r["valid_from"].day,
                   r["valid_to"] and r["valid_to"].day) for r in versions.collect())


FIRST = [("A", "x", 1), ("B", "x", 1), ("B", "w", 1), ("C", None, 1)]
SECOND = [("A", "x", 2), ("A", "x", 2), ("B", "y", 2), ("D", "z", 2)]
THIRD = [("A", "y", 3), ("B", "w", 3), ("C", None, 3)]
VERSIONS = [("A", 1, "x", 1, 3), ("A", 2, "y", 3, None), ("B", 1, "w", 1, 2), ("B", 2, "y", 2, 3),
            ("B", 3, "w", 3, None), ("C", 1, None, 1, None), ("D", 1, "z", 2, None)]


def test_loads_one_by_one_and_again(spark, tmp_path):
    history = str(tmp_path / "history")
    for load in (FIRST, SECOND, SECOND, THIRD, FIRST):  # a load that is known changes nothing
        ah.add_load(spark, _staged(spark, *load), history)
    assert _short(ah.read_history(spark, history)) == VERSIONS
    assert _short(ah.agent_versions(_staged(spark, *FIRST, *SECOND, *THIRD))) == VERSIONS
    with pytest.raises(ah.LoadOrderError):
        ah.add_load(spark, _staged(spark, ("A", "q", 3)).withColumn(
            m.STAMP_OUT, F.lit("2025-01-02 11:00:00").cast("timestamp_ntz")), history)


def test_a_load_that_was_broken_off_counts_once_it_is_repeated(spark, tmp_path):
    history = str(tmp_path / "history")
    ah.add_load(spark, _staged(spark, *FIRST), history)
    before = ah.read_history(spark, history).collect()
    # What a crash before the entry in the log leaves behind:
    spark.read.parquet(f"{history}/versions/load=1").limit(2).write.parquet(f"{history}/versions/load=2")
    assert sorted(ah.read_history(spark, history).collect()) == sorted(before)
    ah.add_load(spark, _staged(spark, *SECOND), history)
    ah.add_load(spark, _staged(spark, *THIRD), history)
    assert _short(ah.read_history(spark, history)) == VERSIONS


def test_an_empty_directory_has_no_versions(spark, tmp_path):
    ah.add_load(spark, _staged(spark, *FIRST).limit(0), str(tmp_path / "history"))
    assert ah.read_history(spark, str(tmp_path / "history")).count() == 0


def test_last_version_is_the_current_record(spark, data_root):
    staged = m.stg_agents(read_raw(spark, os.path.join(data_root, "odd"), "agents"))
    last = ah.agent_versions(staged).where(F.col("valid_to").isNull()).select(ah.AGENT, *ah.VALUES)
    assert spark_rows(last) == spark_rows(m.agents_latest(staged).select(ah.AGENT, *ah.VALUES))


def test_deals_count_for_the_agency_of_their_day(spark):
    versions = ah.agent_versions(_staged(spark, *FIRST, *SECOND, *THIRD))
    deals = [("1", "A", 2), ("2", "A", 3), ("3", "D", 1), ("4", "B", 2), ("5", "?", 2), ("6", "A", None)]
    fact = spark.createDataFrame(
        [(i, "hdb", "rental", day and dt.date(2025, 1, day), a) for i, a, day in deals],
        "transaction_id string, hdb_or_private string, rental_or_resale string, "
        f"transaction_date date, {ah.AGENT} string")
    got = {r["transaction_id"]: (r["version"], r["agency_name"], r["assumed"])
           for r in ah.agency_at_deal(fact, versions).collect()}
    assert got == {"1": (1, "x", False), "2": (2, "y", False), "3": (1, "z", True),
                   "4": (2, "y", False), "5": (None, None, None), "6": (None, None, None)}
