"""Reports on rows worked out by hand."""

import datetime as dt

from propledger.plans import models as m
from propledger.plans import reports as r
from tests.test_edge_cases import T1, T2, agent, feeds, hdb, private, raw

FEB = dt.date(2024, 2, 1)


def _rows(df):
    return {tuple(x) for x in df.collect()}


def test_only_deals_strictly_outside_the_whole_period_are_reported(spark):
    first = agent("A", "1") | {"validityDateStart": "2024-01-10T00:00:00", "validityDateEnd": None}
    later = agent("A", "1") | {"validityDateStart": "2024-01-05T00:00:00",
                               "validityDateEnd": "2024-01-20T00:00:00"}
    open_end = agent("B", "2") | {"validityDateStart": None, "validityDateEnd": None}
    days = {"early": "04", "start": "05", "end": "20", "late": "21"}
    deals = [hdb(name, T1, reg="A", date=f"2024-01-{day}T00:00:00") for name, day in days.items()]
    deals += [hdb("undated", T1, reg="A", date=None), hdb("open", T1, reg="B"), hdb("unknown", T1, reg="C")]
    fact = m.fact_transactions(feeds(spark, hdb_rental=deals))
    got = r.out_of_validity_transactions(fact, m.stg_agents(raw(spark, "agents", [first, later, open_end])))
    period = (dt.date(2024, 1, 5), dt.date(2024, 1, 20))
    assert _rows(got) == {("hdb", "rental", "early", "A", dt.date(2024, 1, 4), *period),
                          ("hdb", "rental", "late", "A", dt.date(2024, 1, 21), *period)}


def test_coverage_counts_agents_once_in_their_latest_agency(spark):
    agents = [agent("A", "1", "L1", stamp=T1), agent("A", "1", "L2", stamp=T2), agent("B", "2", "L2"),
              agent("C", "3", None), agent("D", "4", "L3", stamp=T1), agent("D", "4", "L1", stamp=T1)]
    contacts = [{"mobile_number": n, "registration_number": reg}
                for n, reg in (("91", "A"), ("92", "A"), ("93", "D"), ("94", "elsewhere"))]
    got = r.contact_coverage(raw(spark, "agents", agents), raw(spark, "mobile_numbers", contacts))
    assert _rows(got) == {("L2", 2, 1, 0.5), (None, 1, 0, 0.0), ("L1", 1, 1, 1.0)}


def test_load_summary_counts_an_id_as_new_in_its_first_load_only(spark):
    rows = [("hdb_rental", "1", T1), ("hdb_rental", "1", T1), ("hdb_rental", "1", T2), ("hdb_rental", "2", T2),
            ("hdb_rental", None, T2), ("hdb_rental", "2", None), ("hdb_resale", "1", T2)]
    got = r.feed_load_summary(spark.createDataFrame(rows, "feed string, id string, _accessed_at_utc string"))
    assert _rows(got) == {("hdb_rental", T1, 2, 1, 1), ("hdb_rental", T2, 3, 2, 0),
                          ("hdb_rental", None, 1, 1, 1), ("hdb_resale", T2, 1, 1, 1)}


def test_market_shares_add_up_per_year_and_region(spark):
    deals = feeds(spark, hdb_rental=[hdb("1", T1, reg="A"), hdb("2", T1, reg="A"), hdb("3", T1, reg="B"),
                                     hdb("4", T1, reg="unknown"), hdb("5", T1, reg="A", town="ELSEWHERE")],
                  private_sale=[private("1", "09", "X", reg="B")])
    agents = m.stg_agents(raw(spark, "agents", [agent("A", "1", "L1"), agent("B", "2", "L2")]))
    districts = spark.createDataFrame([(9, "North", "C")], "property_district_number long, region string, "
                                      "central_region_category string")
    towns = spark.createDataFrame([("ASHFORD VALE", "East", "C")], "property_town string, region string, "
                                  "central_region_category string")
    got = r.agency_market_share(m.fact_transactions(deals), agents, districts, towns)
    assert _rows(got) == {(2024, "East", "L1", 2, 0.5), (2024, "East", "L2", 1, 0.25),
                          (2024, "East", None, 1, 0.25), (2024, None, "L1", 1, 1.0),
                          (2024, "North", "L2", 1, 1.0)}


def test_lag_runs_from_the_deal_to_its_first_load(spark):
    deals = [hdb("1", "2024-02-01 23:59:59 ", date="2024-01-30T00:00:00"),
             hdb("1", "2024-03-01 00:00:00 ", date="2024-01-30T00:00:00"),
             hdb("2", "2024-02-10 00:00:00 ", date="2024-02-05T00:00:00"),
             hdb("3", None), hdb("4", "2024-02-10 00:00:00 ", date=None)]
    got = r.reporting_lag(m.staged_union(feeds(spark, hdb_rental=deals)))
    assert _rows(got) == {("hdb", "rental", FEB, 2, 3.5, 5)}
