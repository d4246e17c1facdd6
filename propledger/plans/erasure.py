"""Erase agents: raw tables, landed answers and models without the agents to be forgotten.

The cleaned tables go to a new folder that takes the place of the old one; removing the old
folder is left to its owner. Logs of ingest runs, stream checkpoints and stored histories are
not carried over, as they can be made again from the cleaned tables.

An answer can hold records of several agents. It is cleaned so that loading it gives all others
the rows they had:

* pages requested for an erased agent go, and so do contact answers whose first record, the one
  that counts, is theirs (the next record must not take its place);
* a directory record leaves ``null`` behind, so that a full page does not turn into a short one,
  at which loading would stop;
* a transaction requested for another agent stays theirs and loses only the erased number;
* an unreadable answer that holds parts of records is emptied, since it can't be searched, and
  stays unreadable for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.operators.joins import broadcast_if_small, materialize
from propledger.plans import models as m
from propledger.plans.build import LayoutError, build_all, overlaps, run_concurrently
from propledger.plans.inputs import load_inputs
from propledger.schemas import FEEDS, LOOKUP_SCHEMAS
from propledger.session import passing_dir
from propledger.sources.pages import classify
from propledger.sources.raw import read_raw, table_path

#: Column by which the rows of a raw table name their agent.
NAMED_BY = {"agents": "registrationNumber", "mobile_numbers": "registration_number",
            **{feed: "registrationNumber" for feed in FEEDS}}
RESPONSES = ("landed_pages", "interrupted_pages", "lookup_responses")

_NUMBER = "$.registrationNumber"
_NUMBER_FIELD = r'"registrationNumber"\s*:\s*("(?:[^"\\]|\\.)*"|[^,}]*)'


def lapsed_agents(agents: DataFrame) -> DataFrame:
    """Numbers whose current registration ended before the day of the latest directory load."""
    staged = m.stg_agents(agents)
    today = staged.agg(F.to_date(F.max(m.STAMP_OUT))).first()[0]
    return m.agents_latest(staged).where(
        F.col("agent_registration_validity_to") < F.lit(today).cast("date")).select(
        F.col("agent_registration_number").alias("number"))


def _row_id(df: DataFrame) -> Column:
    """Equal rows share an id. Were two others to, each would only be searched for more numbers."""
    return F.xxhash64(*df.columns)


def _mentions(answers: DataFrame) -> DataFrame:
    """One row per answer and agent that it names.

    ``torn`` tells why an answer with parts of records can't be read; it is NULL for others.
    """
    empty = F.array().cast("array<string>")
    keys = [F.col(c) for c in ("request_key",) if c in answers.columns]
    if "request" in answers.columns:
        keys.append(F.get_json_object("request", _NUMBER))
    read = classify(answers.select(_row_id(answers).alias("row"), "body",
                                   (F.array(*keys) if keys else empty).alias("keys")),
                    ("registrationNumber",))
    named = F.concat("keys", F.coalesce(F.col("records.registrationNumber"), empty))
    torn = F.when((F.col("status") != "ok") & F.col("body").rlike(r'"data"\s*:\s*[\[{]'), F.col("status"))
    each = F.explode_outer(F.array_distinct(named)).alias("number")
    return read.select("row", torn.alias("torn"), each).where(
        F.col("number").isNotNull() | F.col("torn").isNotNull())


def _without_number(text: Column) -> Column:
    return F.regexp_replace(text, _NUMBER_FIELD, '"registrationNumber":null')


def clean_answers(answers: DataFrame, found: DataFrame) -> DataFrame:
    """``answers`` without the agents that ``found`` lists by row (``row``, ``gone``, ``torn``)."""
    marked = answers.withColumn("__row", _row_id(answers)).join(
        found.select(F.col("row").alias("__row"), F.col("gone").alias("__gone"),
                     F.col("torn").alias("__torn")), "__row", "left")

    def is_gone(number: Column) -> Column:
        return F.coalesce(F.array_contains("__gone", number), F.lit(False))

    texts = F.from_json("body", "data array<string>").getField("data")
    first = is_gone(F.get_json_object(F.get(texts, F.lit(0)), _NUMBER))
    if "feed" in answers.columns:
        dropped = is_gone(F.col("request_key"))
        kept = F.transform(texts, lambda x: F.when(~is_gone(F.get_json_object(x, _NUMBER)), x)
                                             .when(F.col("feed").isin(*FEEDS), _without_number(x)))
    else:
        dropped = F.col("__gone").isNotNull() & first
        kept = F.filter(texts, lambda x: ~is_gone(F.get_json_object(x, _NUMBER)))
    # What is no record is written as null, as which it is read in any case.
    entries = F.transform(kept, lambda x: F.when(F.json_object_keys(x).isNotNull(), x).otherwise("null"))
    body = (F.when(F.col("__torn") == "not_json", "")
             .when(F.col("__torn").isNotNull(), '{"data":null}')
             .when((F.size("__gone") > 0) & texts.isNotNull(),
                   F.concat(F.lit('{"data":['), F.array_join(entries, ","), F.lit("]}")))
             .otherwise(F.col("body")))
    cleaned = marked.where(~dropped).withColumn("body", body)
    if "request" in answers.columns:
        cleaned = cleaned.withColumn("request", F.when(
            is_gone(F.get_json_object("request", _NUMBER)), _without_number(F.col("request")))
            .otherwise(F.col("request")))
    return cleaned.select(*answers.columns)


def erase_agents(spark: SparkSession, base_dir: str, out_dir: str,
                 numbers: Sequence[str] | None = None) -> DataFrame:
    """Write the tables of ``base_dir`` and all models to ``out_dir`` without some agents.

    ``numbers`` are registration numbers, matched as exact text; by default those of
    :func:`lapsed_agents`. ``<out>/raw`` has the layout of ``base_dir`` and ``<out>/published``
    that of a full build. Returns the receipt: one row per erased agent and table that named it,
    with the number of such rows. What is stored on the way is removed at the end; only the
    receipt, in the shared scratch folder, still holds the numbers.
    """
    if overlaps(out_dir, base_dir):
        raise LayoutError(f"output folder {out_dir!r} overlaps the tables in {base_dir!r}")
    erased = (lapsed_agents(read_raw(spark, base_dir, "agents")) if numbers is None else
              spark.createDataFrame([(n,) for n in set(numbers)], "number string"))
    tables = {name: spark.read.parquet(table_path(base_dir, name))
              for name in (*NAMED_BY, *RESPONSES, *LOOKUP_SCHEMAS)}
    with passing_dir(spark, "erasure") as work:

        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{work}/{name}")
            return spark.read.parquet(f"{work}/{name}")

        erased = broadcast_if_small(stored(erased, "erased"))
        mentions = {name: stored(_mentions(tables[name]), f"mentions-{name}") for name in RESPONSES}
        named = {name: df.select(F.col(NAMED_BY[name]).cast("string").alias("number"))
                 for name, df in tables.items() if name in NAMED_BY} | mentions
        counts = [df.groupBy("number").agg(F.count(F.lit(1)).alias("rows_found")).select(
            "number", F.lit(name).alias("table_name"), "rows_found") for name, df in named.items()]
        receipt = materialize(reduce(DataFrame.unionByName, counts).join(erased, "number", "left_semi")
                              .withColumnRenamed("number", "agent_registration_number"),
                              "erasure-receipt")

        cleaned = {name: tables[name] for name in LOOKUP_SCHEMAS}
        for name, column in NAMED_BY.items():
            cleaned[name] = tables[name].join(
                erased, F.col(column).cast("string") == F.col("number"), "left_anti")
        for name in RESPONSES:
            hits = mentions[name].join(erased, "number", "left_semi").select("row", "number")
            torn = mentions[name].where(F.col("torn").isNotNull()).select("row", "torn")
            found = stored(hits.unionByName(torn, allowMissingColumns=True).groupBy("row").agg(
                F.collect_set("number").alias("gone"), F.max("torn").alias("torn")), f"found-{name}")
            cleaned[name] = clean_answers(tables[name], broadcast_if_small(found))
        run_concurrently([
            (lambda df=df, name=name: df.write.parquet(table_path(f"{out_dir}/raw", name)))
            for name, df in cleaned.items()])
    build_all(spark, load_inputs(spark, f"{out_dir}/raw"), f"{out_dir}/published",
              raw_dir=f"{out_dir}/raw")
    return receipt
