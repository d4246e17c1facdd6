"""Region lookups for districts and towns.

District numbers are zero-padded text in the seed (``01``) and must join as the
integer 1, so the loader types them; town names stay exactly as written. The
lookups are small and fixed, but they are still counted before being broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.functions.columns import strict_long
from propledger.schemas import LOOKUP_SCHEMAS


def read_lookup_text(spark: SparkSession, path: str, name: str,
                     fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(LOOKUP_SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.parquet(path)


def type_districts(df: DataFrame) -> DataFrame:
    return df.select(strict_long("property_district_number").alias("property_district_number"),
                     "region", "central_region_category")


def read_districts(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    ext = "csv" if fmt == "csv" else "parquet"
    path = f"{base_dir.rstrip('/')}/districts.{ext}"
    return type_districts(read_lookup_text(spark, path, "districts", fmt))


def read_towns(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    ext = "csv" if fmt == "csv" else "parquet"
    path = f"{base_dir.rstrip('/')}/towns.{ext}"
    return read_lookup_text(spark, path, "towns", fmt).select(
        "property_town", "region", "central_region_category")


def lookup_rows(districts: DataFrame, towns: DataFrame) -> DataFrame:
    """Both typed lookups in one relation, tagged with the lookup they came from."""
    d = districts.select(F.lit("districts").alias("lookup"), "property_district_number",
                         F.lit(None).cast("string").alias("property_town"),
                         "region", "central_region_category")
    t = towns.select(F.lit("towns").alias("lookup"),
                     F.lit(None).cast("long").alias("property_district_number"),
                     "property_town", "region", "central_region_category")
    return d.unionByName(t)


def load_lookups(spark: SparkSession, base_dir: str, out_dir: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write each typed lookup as its own table under ``out_dir``; return both."""
    read_districts(spark, base_dir, fmt).write.mode("overwrite").parquet(
        f"{out_dir}/districts")
    read_towns(spark, base_dir, fmt).write.mode("overwrite").parquet(f"{out_dir}/towns")
    return lookup_rows(spark.read.parquet(f"{out_dir}/districts"),
                       spark.read.parquet(f"{out_dir}/towns"))
