"""Landed pages of the register's paged JSON API.

A crawler fetches ``{"data": [record, ...]}`` pages of 100 records per request
and lands every response as one row (``landed_pages``). The jobs here turn
those rows into records with Spark's own JSON reader:

* a body is *readable* when it is a JSON object whose ``data`` is an array, or
  which has no ``data`` key at all (read as an empty page); a body that is not a
  JSON object is rejected as ``not_json`` and one whose ``data`` is NULL or not
  an array as ``bad_data``;
* of the copies of one page, the latest-fetched readable one counts;
* a request ends at its first page with fewer than ``page_size`` records; a
  request with no such page (the crawl stopped early) keeps all its pages.

Scale notes. Bodies are decoded once and the parsed pages stored, so no
branch of a plan decodes JSON a second time. Copies and stop pages are chosen
on page metadata only: a top-1 per page key and an aggregate per request. A
very active agent has many pages, so the join of the two is left to adaptive
execution, which splits the partitions of a hot request.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from propledger.functions.columns import date_prefix, valid_date_prefix
from propledger.operators.dedup import keep_one
from propledger.operators.joins import broadcast_if_small, materialize
from propledger.operators.ranking import global_position
from propledger.schemas import DIRECTORY_FIELDS, FEEDS, LOOKUP_FIELDS, TRANSACTION_FIELDS

#: Every field any record kind carries; used where only the shape of a body matters.
ALL_FIELDS = tuple(dict.fromkeys(TRANSACTION_FIELDS + DIRECTORY_FIELDS + LOOKUP_FIELDS))

PAGE_SIZE = 100
REQUEST = ("feed", "request_key")
PAGE_KEY = ("feed", "request_key", "page")


def envelope_schema(fields: Sequence[str]) -> StructType:
    record = StructType([StructField(f, StringType(), True) for f in fields])
    return StructType([StructField("data", ArrayType(record, True), True)])


def classify(df: DataFrame, fields: Sequence[str], body: str = "body") -> DataFrame:
    """Add ``status`` (ok / not_json / bad_data), ``records`` and ``n_records``.

    Values of every field are read as text; a field that is absent or JSON
    ``null`` is NULL. A body without ``data`` has an empty ``records`` array.
    """
    # The reader stops at the end of the first value and overlooks text after it. Inside
    # an array that text is an error, or makes a second element.
    whole = F.concat(F.lit("["), F.col(body), F.lit("]"))

    def only(kind: ArrayType) -> Column:
        values = F.from_json(whole, kind)
        return F.when(F.size(values) == 1, F.get(values, F.lit(0)))

    record = envelope_schema(fields)["data"].dataType.elementType
    data = only(ArrayType(envelope_schema(fields))).getField("data")
    # One record of another kind voids the array above; then each is read on its own.
    texts = only(ArrayType(StructType([StructField("data", ArrayType(StringType()))])))
    data = F.coalesce(data, F.transform(texts.getField("data"), lambda x: F.from_json(x, record)))
    # A parsed ``data`` array settles the status; only the other bodies (error
    # pages, missing or null ``data``) are scanned again for their keys.
    keys = F.json_object_keys(F.col(body))
    status = (F.when(F.col("__data").isNotNull(), F.lit("ok"))
               .when(keys.isNull() | only(ArrayType(StringType())).isNull(), F.lit("not_json"))
               .when(F.array_contains(keys, "data"), F.lit("bad_data"))
               .otherwise(F.lit("ok")))
    empty = F.array().cast(ArrayType(envelope_schema(fields)["data"].dataType.elementType))
    return (df.withColumn("__data", data)
              .withColumn("status", status)
              .withColumn("records", F.when(F.col("__data").isNotNull(), F.col("__data"))
                          .when(F.col("status") == "ok", empty))
              .withColumn("n_records", F.size(F.col("records")))
              .drop("__data"))


def rejects(classified: DataFrame) -> DataFrame:
    """Pages whose body could not be read, with the reason, for a later refetch."""
    return (classified.where(F.col("status") != "ok")
            .select("page_id", "feed", "request_key", "page", "fetched_at",
                    F.col("status").alias("reason")))


def page_rejects(pages: DataFrame) -> DataFrame:
    return rejects(classify(pages.select("page_id", "feed", "request_key", "page",
                                         "fetched_at", "body"), ALL_FIELDS))


def counting_pages(pages: DataFrame, page_size: int = PAGE_SIZE,
                   request: Sequence[str] = REQUEST) -> DataFrame:
    """Of readable ``pages`` (numbers and sizes are enough), those whose records count.

    That is the latest copy of each page, up to the first short page of its request.
    """
    latest = keep_one(pages, [*request, "page"], [F.col("fetched_at").desc_nulls_last(),
                                                  F.col("page_id").desc_nulls_last()])
    stops = (latest.groupBy(*[F.col(c).alias(f"__s_{c}") for c in request])
                   .agg(F.min(F.when(F.col("n_records") < page_size, F.col("page"))).alias("__stop")))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in request])
    return (latest.join(stops, same)
                  .where(F.col("__stop").isNull() | (F.col("page") <= F.col("__stop")))
                  .select(*pages.columns))


def select_pages(classified: DataFrame, page_size: int = PAGE_SIZE,
                 request: Sequence[str] = REQUEST) -> DataFrame:
    """The parsed pages whose records count; see :func:`counting_pages`.

    They are picked by their id, which is unique, so that records stay where they are.
    """
    readable = classified.where(F.col("status") == "ok")
    numbers = readable.select(*request, "page", "page_id", "fetched_at", "n_records")
    chosen = materialize(counting_pages(numbers, page_size, request)
                         .select(F.col("page_id").alias("__chosen")), "chosen-pages")
    return readable.join(broadcast_if_small(chosen), F.col("page_id") == F.col("__chosen"), "left_semi")


def explode_records(selected: DataFrame, fields: Sequence[str],
                    keep: Sequence[str] = ("feed", "request_key", "page")) -> DataFrame:
    """One row per record of the kept pages, with its 0-based ``position``."""
    exploded = selected.select(*keep, F.posexplode("records").alias("position", "rec"))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           *[F.col("rec").getField(f).alias(f) for f in fields])


def parsed_pages(pages: DataFrame, feeds: Sequence[str], fields: Sequence[str],
                 page_size: int = PAGE_SIZE) -> DataFrame:
    """The selected pages of ``feeds`` with their ``records`` (the record's own fields)."""
    wanted = pages.where(F.col("feed").isin(list(feeds)))
    # Bodies are decoded once and stored parsed; both branches of the page
    # selection then read columns instead of decoding JSON again.
    parsed = materialize(classify(wanted, fields).drop("body"), "parsed-pages")
    return select_pages(parsed, page_size)


def page_flatten(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Transaction records of the landed pages, as the crawl returned them."""
    return explode_records(parsed_pages(pages, FEEDS, TRANSACTION_FIELDS, page_size), TRANSACTION_FIELDS)


def tag_with_request(flat: DataFrame) -> DataFrame:
    """Records tagged with the agent they were requested for, routed by feed.

    The request key overwrites the record's own ``registrationNumber``: a record
    may name its co-broker, but the crawl asked on behalf of the request key.
    """
    return flat.select("feed", *[f for f in TRANSACTION_FIELDS if f != "registrationNumber"],
                       F.col("request_key").alias("registrationNumber"))


def directory_records(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Agent-directory records of the selected ``directory`` pages.

    ``null`` takes the place of an erased record. It counts for the size of its page, but gives
    no row.
    """
    chosen = parsed_pages(pages, ("directory",), DIRECTORY_FIELDS, page_size)
    filled = chosen.withColumn("records", F.filter("records", lambda x: x.isNotNull()))
    return explode_records(filled, DIRECTORY_FIELDS).select(*DIRECTORY_FIELDS)


def crawl_frontier(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Next page each unfinished request needs.

    A request is finished once a readable copy of one of its pages is short (a
    body without ``data`` counts as empty, hence short). Otherwise the next page
    is the first page number with no readable copy, so a page that only ever
    came back unreadable is asked for again. Everything runs on page metadata,
    joined on unique page keys.
    """
    meta = classify(pages.select("feed", "request_key", "page", "body"), ALL_FIELDS)
    requests = pages.select(*REQUEST).distinct()
    readable = materialize(meta.where(F.col("status") == "ok")
                               .groupBy(*PAGE_KEY)
                               .agg(F.min("n_records").alias("n_min")), "readable-pages")
    finished = readable.where(F.col("n_min") < page_size).select(*REQUEST).distinct()
    candidates = (requests.select(*REQUEST, F.lit(1).alias("page"))
                  .unionByName(readable.select(*REQUEST, (F.col("page") + 1).alias("page"))))
    gaps = candidates.join(readable.select(*PAGE_KEY), list(PAGE_KEY), "left_anti")
    return (gaps.join(finished, list(REQUEST), "left_anti")
                .groupBy(*REQUEST)
                .agg(F.min("page").cast("int").alias("next_page")))


def page_coverage(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per feed and day, the requests that started, finished and stopped early.

    A request's day is the UTC date of its first fetch, readable or not. It is finished
    once a readable page of it is short. Pages are reduced to one row per request before
    anything is counted by day.
    """
    meta = classify(pages.select("feed", "request_key", "fetched_at", "body"), ALL_FIELDS)
    short = F.coalesce((F.col("status") == "ok") & (F.col("n_records") < page_size), F.lit(False))
    requests = meta.groupBy(*REQUEST).agg(F.to_date(F.min("fetched_at")).alias("day"),
                                          F.max(short).alias("done"))
    return requests.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("started"), F.count_if("done").alias("finished"),
        F.count_if(~F.col("done")).alias("stopped_early"))


def first_match(responses: DataFrame) -> DataFrame:
    """First directory record of every non-empty contact-lookup answer."""
    c = classify(responses, LOOKUP_FIELDS)
    first = F.get(F.col("records"), 0)
    return (c.where((F.col("status") == "ok") & (F.col("n_records") > 0))
             .select("lookup_key", "fetched_at",
                     first.getField("id").alias("id"),
                     first.getField("registrationNumber").alias("registration_number"),
                     first.getField("name").alias("name")))


#: JSON kind of a value, by the first word of its type in Spark.
_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array",
          "OBJECT": "object", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number"}


def record_fields(pages: DataFrame) -> DataFrame:
    """Every field name that records carry, by feed and kind of value.

    Bodies are read without a schema, so fields that no raw table knows are listed as well,
    spelled as they are. Counts records, and tells when their pages were first and last seen.
    """
    readable = classify(pages.select("feed", "fetched_at", "body"), ALL_FIELDS).where(
        F.col("status") == "ok")
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    records = readable.select("feed", "fetched_at", F.explode(data).alias("record"))
    fields = records.select("feed", "fetched_at", F.explode(
        F.try_variant_get("record", "$", "map<string,variant>")).alias("field", "value"))
    kinds = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    written = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = F.when(F.col("value").isNull(), "null").otherwise(F.element_at(kinds, written))
    return fields.groupBy("feed", "field", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("records"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Pages of which no readable copy ever came, with the last request and its HTTP status.

    ``retry`` is false where the same request would meet the same error: client errors other
    than a timeout (408) or too many requests (429).
    """
    tried = classify(fetches.withColumnRenamed("status", "http_status"), ALL_FIELDS)
    last = F.max(F.struct("fetched_at", "page_id", "http_status", "request"))
    failed = tried.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), last.alias("last"),
        F.max(F.col("status") == "ok").alias("readable")).where(~F.col("readable"))
    status = F.col("last.http_status")
    lasting = status.between(400, 499) & ~status.isin(408, 429)
    return failed.select(*PAGE_KEY, "attempts", F.col("last.fetched_at").alias("last_fetched_at"),
                         status.alias("status"), "last.request", (~lasting).alias("retry"))


def recrawl_order(pages: DataFrame, days: int = 365, page_size: int = PAGE_SIZE) -> DataFrame:
    """Requests in the order in which asking again is likely to bring new transactions.

    A request is expected to bring new transactions at the rate of its last ``days`` days,
    for the time since it was last fetched. All requests with a readable page are listed.
    """
    wanted = pages.where(F.col("feed").isin(list(FEEDS)))
    parsed = materialize(classify(wanted, TRANSACTION_FIELDS).drop("body"), "parsed-pages")
    requests = materialize(parsed.where(F.col("status") == "ok").groupBy(*REQUEST).agg(
        F.max("fetched_at").alias("last_fetched_at")), "requests")
    newest = requests.agg(F.max("last_fetched_at")).first()[0]
    fetched = requests.select(*[F.col(c).alias(f"__{c}") for c in REQUEST],
                              F.to_date("last_fetched_at").alias("__day"))
    same = reduce(and_, [F.col(c) == F.col(f"__{c}") for c in REQUEST])
    dated = explode_records(select_pages(parsed, page_size), ("id", "transactionDate")).where(
        F.col("id").isNotNull() & valid_date_prefix("transactionDate"))
    age = F.datediff("__day", date_prefix("transactionDate"))
    recent = (dated.join(broadcast_if_small(fetched), same).where(age.between(0, days - 1))
                   .select(*REQUEST, "id").distinct()
                   .groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("__n")))
    known = requests.join(recent, list(REQUEST), "left").select(
        *REQUEST, "last_fetched_at",
        F.coalesce("__n", F.lit(0)).cast("long").alias("recent_transactions"),
        F.datediff(F.to_date(F.lit(newest)), F.to_date("last_fetched_at")).alias("days_since"))
    weight = F.col("recent_transactions") * F.col("days_since")
    placed = global_position(known.withColumn("__least", -weight), ["__least", *REQUEST])
    return placed.select("position", *REQUEST, "last_fetched_at", "recent_transactions", "days_since",
                         (weight / days).alias("expected_new"))
