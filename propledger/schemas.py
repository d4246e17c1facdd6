"""Declared schemas of the raw tables.

Raw tables are written by a loader that infers types from whatever the register
returned, so the library never trusts the files: every raw column is declared
as text and typed later, in staging.
"""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


#: Fields of one agent-directory record, in the register's spelling.
DIRECTORY_FIELDS = ("id", "registrationNumber", "name", "businessName",
                    "validityDateStart", "validityDateEnd", "awards",
                    "disciplinaryActions", "currentEa", "licenseNumber")

#: Fields a transaction record may carry, over all four feeds.
TRANSACTION_FIELDS = ("id", "transactionDate", "town", "district",
                      "generalLocation", "property", "client", "rentalType",
                      "registrationNumber")

#: Fields of a contact-lookup answer record.
LOOKUP_FIELDS = ("id", "registrationNumber", "name", "currentEa", "licenseNumber")

STAMP = "_accessed_at_utc"

#: The four transaction feeds and the raw columns each one holds.
FEED_COLUMNS = {
    "hdb_rental": ("id", "transactionDate", "town", "client", "rentalType",
                   "registrationNumber", STAMP),
    "hdb_resale": ("id", "transactionDate", "town", "client",
                   "registrationNumber", STAMP),
    "private_rental": ("id", "transactionDate", "district", "generalLocation",
                       "property", "client", "rentalType", "registrationNumber",
                       STAMP),
    "private_sale": ("id", "transactionDate", "district", "generalLocation",
                     "property", "client", "rentalType", "registrationNumber",
                     STAMP),
}
FEEDS = tuple(FEED_COLUMNS)

RAW_SCHEMAS = {
    "agents": text_schema(*DIRECTORY_FIELDS, STAMP),
    "mobile_numbers": text_schema("mobile_number", "id", "registration_number",
                                  "name", STAMP),
    **{feed: text_schema(*cols) for feed, cols in FEED_COLUMNS.items()},
}

LANDED_PAGES_SCHEMA = StructType([
    StructField("page_id", LongType(), True),
    StructField("feed", StringType(), True),
    StructField("request_key", StringType(), True),
    StructField("page", IntegerType(), True),
    StructField("body", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
])

INTERRUPTED_PAGES_SCHEMA = StructType([
    *LANDED_PAGES_SCHEMA.fields[:-2],
    StructField("request", StringType(), True),
    StructField("status", IntegerType(), True),
    *LANDED_PAGES_SCHEMA.fields[-2:],
])

LOOKUP_RESPONSES_SCHEMA = StructType([
    StructField("lookup_key", StringType(), True),
    StructField("body", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
])

LOOKUP_SCHEMAS = {
    "districts": text_schema("property_district_number", "region",
                             "central_region_category"),
    "towns": text_schema("property_town", "region", "central_region_category"),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
