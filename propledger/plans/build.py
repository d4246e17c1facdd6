"""Rebuild every model in one run and publish it by layer.

Staging models are registered as temporary views (they are cheap projections
and one top-1 window each); the fact, the dimensions and the mart are stored
as Parquet tables, each layer under its own folder, replacing the previous
build. The fact is written first and the place dimensions and the mart are
built from the stored fact, so the four feeds are deduplicated once per build.
Where transactions are shuffled, one number stands for the columns that describe
the kind of deal; the staging views read these numbers from the checkpoint folder.
Published folders must lie outside the raw folder: overwriting a table that
the same plan reads would destroy its own input.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.plans import ingest as ing
from propledger.plans import models as m
from propledger.plans.inputs import RawInputs
from propledger.schemas import FEEDS
from propledger.sources.raw import read_raw, table_path

STAGING_VIEWS = ["stg_agents", "stg_contacts", "stg_hdb_rental", "stg_hdb_resale",
                 "stg_private_rental", "stg_private_sale"]
TABLES = {"dim_agents": "dimensions", "dim_agencies": "dimensions", "dim_towns": "dimensions",
          "dim_districts": "dimensions", "fact_transactions": "facts",
          "mart_transactions": "marts"}


#: Codec of the two large tables: a fifth smaller than with Spark's default.
CODEC = "zstd"


class LayoutError(ValueError):
    """Published folders would overlap the raw folder."""


def overlaps(child: str, parent: str) -> bool:
    """Whether one folder is the other or lies inside it."""
    c, p = (x if "://" in x else os.path.abspath(x) for x in (child, parent))
    c, p = c.rstrip("/") + "/", p.rstrip("/") + "/"
    return c.startswith(p) or p.startswith(c)


def build_all(spark: SparkSession, raw: RawInputs, out_dir: str, raw_dir: str | None = None,
              photo_prefix: str = m.DEFAULT_PHOTO_PREFIX) -> dict[str, str]:
    """Build and publish all models; return the storage path of each table."""
    if raw_dir is not None and overlaps(out_dir, raw_dir):
        raise LayoutError(f"published folder {out_dir!r} overlaps raw folder {raw_dir!r}")
    paths = {name: f"{out_dir}/{layer}/{name}" for name, layer in TABLES.items()}
    lookups_dir = f"{out_dir}/lookups"

    # Lookups, typed, each as its own table.
    raw.districts.write.mode("overwrite").parquet(f"{lookups_dir}/districts")
    raw.towns.write.mode("overwrite").parquet(f"{lookups_dir}/towns")
    districts = spark.read.parquet(f"{lookups_dir}/districts")
    towns = spark.read.parquet(f"{lookups_dir}/towns")

    # Staging layer: views.
    staged_agents = m.stg_agents(raw.agents, photo_prefix)
    contacts = m.stg_contacts(raw.mobile_numbers)
    staged_agents.createOrReplaceTempView("stg_agents")
    contacts.createOrReplaceTempView("stg_contacts")
    packing = m.pack_feeds(raw.feeds)
    for feed, df in raw.feeds.items():
        m.stg_feed(df, feed, packing).createOrReplaceTempView(f"stg_{feed}")

    # Fact first; everything else that needs transactions reads it back.
    (m.fact_transactions(raw.feeds, packing).write.mode("overwrite")
     .parquet(paths["fact_transactions"], compression=CODEC))
    fact = spark.read.parquet(paths["fact_transactions"])

    # The four dimensions are independent of each other: submit them together
    # so that small jobs share the cluster instead of queueing one by one.
    dims = {
        "dim_agents": m.dim_agents(staged_agents, contacts),
        "dim_agencies": m.dim_agencies(staged_agents),
        "dim_towns": m.dim_towns(fact, towns).orderBy("property_town"),
        "dim_districts": m.dim_districts(fact, districts).orderBy("property_district_number"),
    }
    run_concurrently([
        (lambda df=df, path=paths[name]: df.write.mode("overwrite").parquet(path))
        for name, df in dims.items()])

    mart = m.mart_transactions(fact, spark.read.parquet(paths["dim_agents"]),
                               spark.read.parquet(paths["dim_districts"]),
                               spark.read.parquet(paths["dim_towns"]), packing=packing)
    mart.write.mode("overwrite").parquet(paths["mart_transactions"], compression=CODEC)
    paths["lookups"] = lookups_dir
    return paths


def run_concurrently(actions, workers: int = 4) -> None:
    """Run independent Spark actions from a few driver threads; re-raise the first error."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def published_inventory(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per published model with its layer, kind and row count."""
    parts = []
    for view in STAGING_VIEWS:
        parts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit("staging").alias("layer"), F.lit(view).alias("model"),
                             F.lit("view").alias("kind"), "row_count"))
    for name, layer in TABLES.items():
        parts.append(spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(layer).alias("layer"), F.lit(name).alias("model"),
                             F.lit("table").alias("kind"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_from_landed(spark: SparkSession, pages: DataFrame, responses: DataFrame,
                      districts: DataFrame, towns: DataFrame, stamp: str, raw_dir: str,
                      quarantine_dir: str, out_dir: str) -> dict[str, str]:
    """Set up everything from landed API answers: fill the six raw tables, build all models.

    Every agent that transactions were asked for counts, whether the directory lists it or
    not. Returns the storage path of each model.
    """
    if overlaps(out_dir, raw_dir):
        raise LayoutError(f"published folder {out_dir!r} overlaps raw folder {raw_dir!r}")
    ing.snapshot_directory(spark, pages, stamp, table_path(raw_dir, "agents"),
                           f"{quarantine_dir}/directory")
    ing.ingest_contacts(spark, responses, stamp, raw_dir, f"{quarantine_dir}/contacts")
    asked = pages.where(F.col("feed").isin(list(FEEDS))).select(F.col("request_key").alias(ing.KEY))
    ing.ingest_transactions(spark, pages, asked.distinct(), None, stamp, raw_dir,
                            f"{quarantine_dir}/transactions")
    raw = RawInputs(read_raw(spark, raw_dir, "agents"), read_raw(spark, raw_dir, "mobile_numbers"),
                    {feed: read_raw(spark, raw_dir, feed) for feed in FEEDS}, districts, towns)
    return build_all(spark, raw, out_dir, raw_dir=raw_dir)
