"""Hand-built rows for the semantics the models must keep exactly."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from propledger.operators.union import UnionTypeError, union_aligned
from propledger.plans import models as m
from propledger.plans import reports as r
from propledger.schemas import LANDED_PAGES_SCHEMA, LOOKUP_RESPONSES_SCHEMA, RAW_SCHEMAS
from propledger.sources import pages as pg

T1, T2 = "2024-10-01 08:00:00 ", "2024-10-02 08:00:00 "


def raw(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(full, schema)


def hdb(id_, stamp, client="Tenant", reg="R000001A", town="ASHFORD VALE", date="2024-01-02T00:00:00"):
    return {"id": id_, "transactionDate": date, "town": town, "client": client,
            "rentalType": "Room", "registrationNumber": reg, "_accessed_at_utc": stamp}


def private(id_, district, location, reg="R000001A", stamp=T1):
    return {"id": id_, "transactionDate": "2024-03-04T00:00:00", "district": district,
            "generalLocation": location, "property": "Condominium", "client": "Buyer",
            "rentalType": "New Sale", "registrationNumber": reg, "_accessed_at_utc": stamp}


def agent(reg, id_, licence="L1", name="AGENCY ONE", stamp=T1):
    return {"id": id_, "registrationNumber": reg, "name": "AGENT " + reg,
            "validityDateStart": "2020-01-01T00:00:00", "validityDateEnd": "2026-12-31T00:00:00",
            "currentEa": name, "licenseNumber": licence, "_accessed_at_utc": stamp}


def feeds(spark, **given):
    return {f: raw(spark, f, given.get(f, [])) for f in RAW_SCHEMAS if f in m.FEED_LAYOUT}


def test_earliest_load_wins_and_correction_is_ignored(spark):
    df = raw(spark, "hdb_rental", [hdb("1", T2, client="REVISED"), hdb("1", T1)])
    rows = m.stg_feed(df, "hdb_rental").collect()
    assert [(r.transaction_id, r.client) for r in rows] == [("1", "Tenant")]


def test_null_stamp_counts_as_earliest(spark):
    df = raw(spark, "hdb_rental", [hdb("1", T1, client="A"), hdb("1", None, client="B")])
    assert m.stg_feed(df, "hdb_rental").first().client == "B"


def test_tie_is_broken_the_same_under_any_split(spark):
    rows = [hdb("1", T1, reg="R000002B"), hdb("1", T1, reg="R000001A")]
    for parts in (1, 2, 5):
        df = raw(spark, "hdb_rental", rows).repartition(parts)
        assert m.stg_feed(df, "hdb_rental").first().agent_registration_number == "R000001A"


def test_dedup_is_idempotent(spark):
    rows = [hdb(str(i % 3), T1 if i % 2 else T2, client=str(i)) for i in range(10)]
    once = m.stg_feed(raw(spark, "hdb_rental", rows), "hdb_rental")
    keep = once.select(F.col("transaction_id").alias("id"),
                       F.col("agent_registration_number").alias("registrationNumber"),
                       F.col("last_updated_at_utc").alias("_accessed_at_utc"), "client",
                       F.col("transaction_type").alias("rentalType"),
                       F.col("property_town").alias("town"),
                       F.date_format("transaction_date", "yyyy-MM-dd'T'HH:mm:ss")
                       .alias("transactionDate"))
    twice = m.stg_feed(keep.select(*RAW_SCHEMAS["hdb_rental"].fieldNames()), "hdb_rental")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_same_id_in_two_feeds_stays_twice_and_null_ids_collapse(spark):
    f = feeds(spark, hdb_rental=[hdb("7", T1), hdb(None, T1), hdb(None, T2)],
              hdb_resale=[{k: v for k, v in hdb("7", T1).items() if k != "rentalType"}])
    fact = m.fact_transactions(f).collect()
    assert sorted((r.rental_or_resale, r.transaction_id) for r in fact
                  if r.transaction_id) == [("rental", "7"), ("resale", "7")]
    assert sum(1 for r in fact if r.transaction_id is None) == 1


def test_private_sale_is_tagged_sale_with_its_own_type(spark):
    df = raw(spark, "private_sale", [private("9", "09", "LOC")])
    row = m.stg_feed(df, "private_sale").first()
    assert (row.rental_or_resale, row.transaction_type, row.property_district_number) == (
        "sale", "New Sale", 9)


def test_malformed_district_fails_the_build(spark):
    df = raw(spark, "private_rental", [private("1", "", "LOC")])
    with pytest.raises(Exception):
        m.stg_feed(df, "private_rental").collect()


def test_stamp_with_trailing_space_parses_for_agents_only(spark):
    a = m.stg_agents(raw(spark, "agents", [agent("R000001A", "1")])).first()
    assert a.last_updated_at_utc == dt.datetime(2024, 10, 1, 8, 0, 0)
    s = m.stg_feed(raw(spark, "hdb_rental", [hdb("1", T1)]), "hdb_rental").first()
    assert s.last_updated_at_utc == T1


def test_photo_link_is_null_without_id(spark):
    a = m.stg_agents(raw(spark, "agents", [agent("R000001A", None)]), "P/").first()
    assert a.agent_photo_url is None
    b = m.stg_agents(raw(spark, "agents", [agent("R000001A", "42")]), "P/").first()
    assert b.agent_photo_url == "P/42/photo"


def test_licence_with_two_names_gives_two_agencies(spark):
    a = raw(spark, "agents", [agent("R000001A", "1", name="ONE"),
                              agent("R000002B", "2", name="ONE LTD")])
    assert m.dim_agencies(m.stg_agents(a)).count() == 2


def _mart(spark, agents, contacts, f, districts, towns, **opts):
    staged = m.stg_contacts(raw(spark, "mobile_numbers", contacts))
    if opts.pop("latest", False):
        staged = m.latest_contacts(staged)
    fact = m.fact_transactions(f)
    dims = m.dim_agents(m.stg_agents(raw(spark, "agents", agents)), staged)
    return m.mart_transactions(fact, dims, m.dim_districts(fact, districts),
                               m.dim_towns(fact, towns), **opts)


def _lookups(spark, districts=((9, "R9", "C9"),), towns=(("ASHFORD VALE", "RT", "CT"),)):
    d = spark.createDataFrame(list(districts), "property_district_number long, region string, "
                                               "central_region_category string")
    t = spark.createDataFrame(list(towns), "property_town string, region string, "
                                           "central_region_category string")
    return d, t


def test_two_numbers_repeat_the_transaction_unless_latest_only(spark):
    # Contact numbers below are made up for the test.
    contacts = [{"mobile_number": "5550000001", "id": "1", "registration_number": "R000001A",
                 "_accessed_at_utc": T1},
                {"mobile_number": "5550000002", "id": "1", "registration_number": "R000001A",
                 "_accessed_at_utc": T2}]
    d, t = _lookups(spark)
    f = feeds(spark, hdb_rental=[hdb("1", T1)])
    args = (spark, [agent("R000001A", "1")], contacts, f, d, t)
    assert _mart(*args).count() == 2
    rows = _mart(*args, latest=True).collect()
    assert [r.agent_mobile_number for r in rows] == ["5550000002"]


def test_district_with_two_locations_repeats_unless_unique(spark):
    d, t = _lookups(spark)
    f = feeds(spark, private_sale=[private("1", "09", "A"), private("2", "09", "B")])
    assert _mart(spark, [], [], f, d, t).count() == 4
    assert _mart(spark, [], [], f, d, t, unique_districts=True).count() == 2


def test_observed_sentinel_district_matches_every_row_without_one(spark):
    d, t = _lookups(spark, districts=((0, "R0", "C0"), (9, "R9", "C9")))
    f = feeds(spark, private_sale=[private("1", "00", "A"), private("2", "00", "B")],
              hdb_rental=[hdb("3", T1)])
    rows = [r for r in _mart(spark, [], [], f, d, t).collect() if r.transaction_id == "3"]
    assert len(rows) == 2
    assert {r.property_region for r in rows} == {"R0"}


def test_town_in_other_case_gets_no_region(spark):
    d, t = _lookups(spark)
    f = feeds(spark, hdb_rental=[hdb("1", T1, town="Ashford Vale")])
    row = m.dim_towns(m.fact_transactions(f), t).first()
    assert (row.property_town, row.region) == ("Ashford Vale", None)


def test_union_refuses_type_widening(spark):
    a = spark.createDataFrame([("1",)], "id string")
    b = spark.createDataFrame([(1,)], "ID long")
    with pytest.raises(UnionTypeError):
        union_aligned([a, b])


def _pages(spark, rows):
    full = [(i, feed, key, page, body, dt.datetime(2024, 9, 1, 0, 0, i))
            for i, (feed, key, page, body) in enumerate(rows)]
    return spark.createDataFrame(full, LANDED_PAGES_SCHEMA)


def _body(n, start=0):
    return json.dumps({"data": [{"id": str(start + i), "registrationNumber": "R000009Z"}
                                for i in range(n)]})


def test_paging_stops_at_first_short_page(spark):
    p = _pages(spark, [("hdb_rental", "R000001A", 1, _body(3, 0)),
                       ("hdb_rental", "R000001A", 2, _body(1, 10)),
                       ("hdb_rental", "R000001A", 3, _body(3, 20))])
    assert pg.page_flatten(p, page_size=3).count() == 4


def test_request_without_short_page_keeps_all_pages(spark):
    p = _pages(spark, [("hdb_rental", "R000001A", 1, _body(3, 0)),
                       ("hdb_rental", "R000001A", 2, _body(3, 10))])
    assert pg.page_flatten(p, page_size=3).count() == 6


def test_unreadable_bodies_are_classified(spark):
    # Deliberately broken bodies, made up for the test.
    p = _pages(spark, [("hdb_rental", "R000001A", 1, "{}"),
                       ("hdb_rental", "R000002B", 1, '{"data": null}'),
                       ("hdb_rental", "R000003C", 1, "<html>error</html>")])
    reasons = {r.request_key: r.reason for r in pg.page_rejects(p).collect()}
    assert reasons == {"R000002B": "bad_data", "R000003C": "not_json"}
    frontier = {r.request_key: r.next_page for r in pg.crawl_frontier(p).collect()}
    assert frontier == {"R000002B": 1, "R000003C": 1}


def test_records_are_tagged_with_the_request_key(spark):
    p = _pages(spark, [("hdb_rental", "R000001A", 1, _body(2))])
    tagged = pg.tag_with_request(pg.page_flatten(p)).collect()
    assert {r.registrationNumber for r in tagged} == {"R000001A"}


def test_first_match_keeps_first_record_only(spark):
    # Lookup answers made up for the test.
    body = json.dumps({"data": [{"id": "1", "registrationNumber": "R000001A", "name": "A"},
                                {"id": "2", "registrationNumber": "R000002B", "name": "B"}]})
    rows = [("5550000001", body, dt.datetime(2024, 10, 1)),
            ("5550000002", '{"data": []}', dt.datetime(2024, 10, 1)),
            ("5550000003", "not json", dt.datetime(2024, 10, 1))]
    got = pg.first_match(spark.createDataFrame(rows, LOOKUP_RESPONSES_SCHEMA)).collect()
    assert [(g.lookup_key, g.registration_number) for g in got] == [("5550000001", "R000001A")]


def test_load_corrections_reports_changed_client(spark):
    f = raw(spark, "hdb_rental", [hdb("1", T1, client="A"), hdb("1", T2, client="B"),
                                  hdb("2", T1), hdb("2", T1)]).withColumn("feed", F.lit("hdb_rental"))
    got = r.load_corrections(f).collect()
    assert [(g.id, g.column_name, g.first_value, g.last_value) for g in got] == [
        ("1", "client", "A", "B")]


def test_csv_lookup_reads_zero_padded_district_as_integer(spark, tmp_path):
    from propledger.sources.lookups import read_districts
    (tmp_path / "districts.csv").write_text(
        "property_district_number,region,central_region_category\n01,A,X\n28,B,Y\n")
    rows = sorted((r.property_district_number, r.region)
                  for r in read_districts(spark, str(tmp_path), fmt="csv").collect())
    assert rows == [(1, "A"), (28, "B")]


def test_write_modes_replace_append_and_refuse(spark, tmp_path):
    from propledger.sources.sinks import TableExistsError, write_table
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    path = str(tmp_path / "t")
    write_table(df, path, "replace")
    write_table(df, path, "append")
    assert spark.read.parquet(path).count() == 4
    write_table(df, path, "replace")
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(TableExistsError):
        write_table(df, path, "fail")
    assert spark.read.parquet(path).count() == 2


def test_build_refuses_to_publish_inside_the_raw_folder(spark, data_root):
    import os

    from propledger.plans.build import LayoutError, build_all
    from propledger.plans.inputs import load_inputs
    base = os.path.join(data_root, "sf0.001")
    with pytest.raises(LayoutError):
        build_all(spark, load_inputs(spark, base), os.path.join(base, "published"), raw_dir=base)


def test_next_cursor_is_null_when_nothing_loaded_is_in_the_directory(spark):
    from propledger.plans.ingest import next_cursor
    agents = raw(spark, "agents", [agent("R000001A", "1"), agent("R000002B", "2"),
                                   agent("R000002B", "2")])
    loaded = [raw(spark, "hdb_rental", [hdb("1", T1, reg="R999999Z")])]
    row = next_cursor(agents, loaded).first()
    assert (row.cursor, row.pending) == (None, 2)
    loaded = [raw(spark, "hdb_rental", [hdb("1", T1, reg="R000001A")])]
    row = next_cursor(agents, loaded).first()
    assert (row.cursor, row.pending) == ("R000001A", 1)


def test_cursor_batches_cut_every_hundred_keys(spark):
    from propledger.plans.ingest import cursor_batches
    keys = [f"R{i:06d}A" for i in range(250)]
    agents = raw(spark, "agents", [agent(k, str(i)) for i, k in enumerate(keys)] +
                 [agent(keys[7], "7")])
    got = {r.registrationNumber: (r.batch, r.resume_after)
           for r in cursor_batches(agents, None).collect()}
    assert len(got) == 250
    assert got[keys[0]] == (1, keys[99]) and got[keys[99]] == (1, keys[99])
    assert got[keys[100]] == (2, keys[199]) and got[keys[249]] == (3, keys[249])


def test_expiry_window_includes_both_ends(spark):
    rows = []
    for reg, end in (("R000001A", "2025-01-01"), ("R000002B", "2025-01-31"),
                     ("R000003C", "2025-02-01"), ("R000004D", "2024-12-31")):
        a = agent(reg, reg[-2:])
        a["validityDateEnd"] = end + "T00:00:00"
        rows.append(a)
    got = {x.agent_registration_number: x.days_left for x in
           r.expiring_registrations(m.stg_agents(raw(spark, "agents", rows)), "2025-01-01", 30)
           .collect()}
    assert got == {"R000001A": 0, "R000002B": 30}


def test_trailing_twelve_months_skip_empty_months(spark):
    dates = ["2023-01-05", "2023-01-20", "2023-06-01", "2024-01-10", "2024-02-01"]
    f = feeds(spark, hdb_rental=[hdb(str(i), T1, date=d + "T00:00:00")
                                 for i, d in enumerate(dates)])
    got = {(x.month.isoformat(), x.transactions, x.trailing_12) for x in
           r.agent_rolling_activity(m.fact_transactions(f)).collect()}
    assert got == {("2023-01-01", 2, 2), ("2023-06-01", 1, 3), ("2024-01-01", 1, 2),
                   ("2024-02-01", 1, 3)}


def test_top_agents_keep_ties_at_the_boundary(spark):
    rows, n = [], 0
    for agent_no, deals in enumerate([5, 4, 3, 3, 3, 3, 3, 3, 3, 3, 3, 2]):
        for _ in range(deals):
            rows.append(hdb(str(n), T1, reg=f"R{agent_no:06d}A"))
            n += 1
    got = r.top_agents_per_town(m.fact_transactions(feeds(spark, hdb_rental=rows))).collect()
    assert len(got) == 11
    assert max(x.rank for x in got) == 3


def test_bodies_with_odd_records_or_trailing_text(spark):
    bodies = {1: '{"data":[{"id":1}, 2]}', 2: '{"data":[]} trailing', 3: '{"data":[]}{"data":[]}',
              4: '{} x', 5: "{}", 6: '{"data":null}', 7: "<html>", 8: "", 9: None,
              10: '{"data":[{"id":"a"}], "more":1} ', 11: '{"data":{"id":1}}', 12: "[]"}
    rows = pg.classify(spark.createDataFrame(list(bodies.items()), "n int, body string"), ("id",))
    got = {r["n"]: (r["status"], r["n_records"] if r["status"] == "ok" else None)
           for r in rows.collect()}
    bad = ("not_json", None)
    assert got == {1: ("ok", 2), 2: bad, 3: bad, 4: bad, 5: ("ok", 0), 6: ("bad_data", None),
                   7: bad, 8: bad, 9: bad, 10: ("ok", 1), 11: ("bad_data", None), 12: bad}


def test_chain_of_agents_is_one_component(spark):
    from propledger.operators.graph import connected_components
    chain = [0, *range(199, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain[:-1], chain[1:])), "src int, dst int")
    found = connected_components(edges).collect()
    assert len(found) == 200 and {r["component"] for r in found} == {0}


def test_moves_compare_each_load_with_the_one_before(spark):
    rows = [("A", "2024-01-01", "L1"), ("A", "2024-01-01", "L2"), ("A", "2024-02-01", "L1"),
            ("B", "2024-01-01", "L1"), ("B", "2024-02-01", "L3")]
    agents = spark.createDataFrame(rows, "agent_registration_number string, last_updated_at_utc "
                                         "string, agency_license_number string")
    moves = [tuple(x) for x in r.agency_moves(agents).collect()]
    assert moves == [("B", "L1", "L3", "2024-02-01")]
