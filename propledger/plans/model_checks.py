"""Tests of the published models: what their readers rely on.

Each test reduces its model to one row per failing value, with the number of rows that have
it. These are stored, so that a failure can be looked into, and counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Columns that should be unique and filled. A transaction id is unique within its feed.
KEYS = {"dim_agents": "agent_registration_number", "dim_agencies": "agency_license_number",
        "dim_towns": "property_town", "dim_districts": "property_district_number",
        "fact_transactions": "transaction_id", "mart_transactions": "transaction_id"}
SCOPE = {name: ["hdb_or_private", "rental_or_resale"]
         for name in ("fact_transactions", "mart_transactions")}

#: Columns whose values must occur in another table, under the same name.
REFERENCES = {("fact_transactions", "agent_registration_number"): "dim_agents",
              ("dim_towns", "property_town"): "towns",
              ("dim_districts", "property_district_number"): "districts"}

#: Rows whose values one task counts.
ROWS_PER_TASK = 500_000

_TEST = ["model", "column_name", "test"]


def _failing(model: str, column: str, test: str, values: DataFrame) -> DataFrame:
    return values.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                         F.lit(test).alias("test"), F.col(column).cast("string").alias("value"), "rows")


def check_models(spark: SparkSession, tables: dict[str, DataFrame], failures_dir: str) -> DataFrame:
    """Run all tests on ``tables`` (models and lookups by name); one row per test.

    ``failures`` counts the repeated values of a ``unique`` test and the rows that fail a
    ``not_null`` or ``relationships`` test. The failing values are stored in ``failures_dir``.
    """
    found, tests = [], []
    for model, column in KEYS.items():
        keys, filled = [column, *SCOPE.get(model, [])], F.col(column).isNotNull()
        rows = F.count(F.lit(1)).alias("rows")
        # Values hardly repeat, so a task holds nearly all that it counts in memory.
        tasks = tables[model].count() // ROWS_PER_TASK + 1
        counted = tables[model].where(filled).select(*keys).repartition(tasks, *keys).groupBy(
            *keys).agg(rows)
        found += [_failing(model, column, "unique", counted.where(F.col("rows") > 1)),
                  _failing(model, column, "not_null",
                           tables[model].where(~filled).groupBy(*keys).agg(rows))]
        tests += [(model, column, "unique"), (model, column, "not_null")]
    for (model, column), other in REFERENCES.items():
        counted = tables[model].where(F.col(column).isNotNull()).groupBy(column).agg(
            F.count(F.lit(1)).alias("rows"))
        missing = counted.join(tables[other].select(column).distinct(), column, "left_anti")
        found.append(_failing(model, column, "relationships", missing))
        tests.append((model, column, "relationships"))
    (reduce(DataFrame.unionByName, found)
     .write.mode("overwrite").partitionBy("test").parquet(failures_dir))
    stored = spark.read.schema("model string, column_name string, value string, rows long, "
                               "test string").parquet(failures_dir)
    failures = stored.groupBy(*_TEST).agg(F.sum(
        F.when(F.col("test") == "unique", 1).otherwise(F.col("rows"))).alias("__n"))
    every = spark.createDataFrame(tests, ", ".join(f"{c} string" for c in _TEST))
    return (every.join(failures, _TEST, "left")
                 .withColumn("failures", F.coalesce("__n", F.lit(0)).cast("long"))
                 .select(*_TEST, "failures", (F.col("failures") == 0).alias("passed")))
