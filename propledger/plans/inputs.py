"""Load the raw tables and lookups a job needs from one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propledger.schemas import FEEDS
from propledger.sources.lookups import read_districts, read_towns
from propledger.sources.raw import read_raw


@dataclass
class RawInputs:
    agents: DataFrame
    mobile_numbers: DataFrame
    feeds: dict[str, DataFrame]
    districts: DataFrame
    towns: DataFrame


def load_inputs(spark: SparkSession, base_dir: str) -> RawInputs:
    """Raw tables under declared schemas and typed lookups (lazy; nothing is read yet)."""
    return RawInputs(
        agents=read_raw(spark, base_dir, "agents"),
        mobile_numbers=read_raw(spark, base_dir, "mobile_numbers"),
        feeds={feed: read_raw(spark, base_dir, feed) for feed in FEEDS},
        districts=read_districts(spark, base_dir),
        towns=read_towns(spark, base_dir),
    )
