"""Scan the raw tables under declared all-text schemas.

The folder layout is one Parquet table per raw table, ``<base>/<name>.parquet``.
Names are matched to the files without regard to case (the loader writes
``registrationNumber``; SQL readers spell it in lower case), extra file columns
are ignored and declared columns the files lack read as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propledger.schemas import (INTERRUPTED_PAGES_SCHEMA, LANDED_PAGES_SCHEMA,
                                LOOKUP_RESPONSES_SCHEMA, RAW_SCHEMAS, RAW_TABLES)
from propledger.session import apply_runtime_conf


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    apply_runtime_conf(spark)
    schema = RAW_SCHEMAS[name]
    table = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return table.select(*schema.fieldNames())  # without the runs a table is stored by


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table, or no rows if nothing has been written yet; other errors are raised."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_raw_tables(spark: SparkSession, base_dir: str,
                    names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_raw(spark, base_dir, name) for name in names}


def read_landed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return spark.read.schema(LANDED_PAGES_SCHEMA).parquet(table_path(base_dir, "landed_pages"))


def read_interrupted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches over a poor line: landed pages with the request sent and its HTTP status."""
    apply_runtime_conf(spark)
    return spark.read.schema(INTERRUPTED_PAGES_SCHEMA).parquet(
        table_path(base_dir, "interrupted_pages"))


def read_lookup_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return spark.read.schema(LOOKUP_RESPONSES_SCHEMA).parquet(
        table_path(base_dir, "lookup_responses"))


def declared_columns_present(spark: SparkSession, path: str, name: str) -> int:
    """How many declared columns the files of a table actually carry (footers only)."""
    file_cols = {c.lower() for c in spark.read.parquet(path).columns}
    return sum(1 for f in RAW_SCHEMAS[name].fields if f.name.lower() in file_cols)


def raw_scan(spark: SparkSession, base_dir: str, names=RAW_TABLES) -> DataFrame:
    """Rows and declared columns seen per raw table; one count job for all tables."""
    parts = []
    for name in names:
        present = declared_columns_present(spark, table_path(base_dir, name), name)
        parts.append(read_raw(spark, base_dir, name)
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(present).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
