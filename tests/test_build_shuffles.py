"""Transactions that are shuffled without the columns describing them: the same models."""

import pytest

from propledger.plans import models as m
from propledger.schemas import FEEDS, RAW_SCHEMAS

DEALS = [("1", "TOWN B", "5"), ("1", "TOWN A", "5"), ("1", None, "6"), ("2", None, "5"),
         ("2", "TOWN A", "5"), (None, "TOWN A", "4"), ("3", "TOWN C", None)]


@pytest.fixture
def feeds(spark, tmp_path):
    out = {}
    for feed in FEEDS:
        names = RAW_SCHEMAS[feed].fieldNames()
        rows = [{"id": i, "town": town, "generalLocation": town, "district": "7" if town else None,
                 "registrationNumber": f"R{n % 2}", "transactionDate": "2024-01-02",
                 "_accessed_at_utc": stamp} for n, (i, town, stamp) in enumerate(DEALS)]
        spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows],
                              RAW_SCHEMAS[feed]).write.parquet(f"{tmp_path}/{feed}")
        out[feed] = spark.read.schema(RAW_SCHEMAS[feed]).parquet(f"{tmp_path}/{feed}")
    return out


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_packed_feeds_keep_the_same_rows(feeds):
    packing = m.pack_feeds(feeds)
    assert _rows(m.fact_transactions(feeds, packing)) == _rows(m.fact_transactions(feeds))
    for feed in FEEDS:
        staged = m.stg_feed(feeds[feed], feed, packing)
        assert staged.columns == m.feed_columns(feed)
        assert _rows(staged) == _rows(m.stg_feed(feeds[feed], feed))


def test_mart_keeps_the_same_rows_when_the_fact_is_packed_for_its_join(spark, feeds):
    packing, fact = m.pack_feeds(feeds), m.fact_transactions(feeds)
    agents = spark.createDataFrame(
        [("1", "R1", "a"), ("1", "R1", "b")], "agent_id string, agent_registration_number string, "
        "agent_name string")
    for column in m.DIM_AGENT_COLUMNS:
        if column not in agents.columns:
            agents = agents.selectExpr("*", f"cast(null as string) as {column}")
    places = "region string, central_region_category string"
    districts = spark.createDataFrame([(7, "East", None)], f"property_district_number long, {places}")
    towns = spark.createDataFrame([("TOWN A", "West", None)], f"property_town string, {places}")
    plain, packed = (m.mart_transactions(fact, agents, districts, towns, max_broadcast_rows=1,
                                         packing=p) for p in (None, packing))
    assert _rows(packed) == _rows(plain)
    assert _rows(packed) == _rows(m.mart_transactions(fact, agents, districts, towns))
