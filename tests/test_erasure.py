"""Erasing agents: nothing names them afterwards, and all others keep what they had."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from propledger.plans import ingest as ing
from propledger.plans.build import LayoutError
from propledger.plans.erasure import RESPONSES, erase_agents
from propledger.schemas import (INTERRUPTED_PAGES_SCHEMA, LANDED_PAGES_SCHEMA, LOOKUP_RESPONSES_SCHEMA,
                                LOOKUP_SCHEMAS, RAW_SCHEMAS)
from propledger.sources import pages as pg
from propledger.sources.raw import read_landed_pages, read_lookup_responses, read_raw, table_path
from tests.oracle import spark_rows

DAY = dt.datetime(2025, 1, 1)


def _texts(spark, folder):
    """Every stored row below ``folder``, as JSON text by table."""
    found = {}
    for parent, _, files in os.walk(folder):
        if any(f.endswith(".parquet") for f in files):
            rows = spark.read.parquet(parent)
            found[parent] = [r[0] for r in rows.select(F.to_json(F.struct("*"))).collect()]
    return found


def test_lapsed_agents_leave_no_trace_and_others_keep_their_rows(spark, data_root, tmp_path):
    base, out = os.path.join(data_root, "odd"), str(tmp_path / "out")
    receipt = erase_agents(spark, base, out)
    gone = {r[0] for r in receipt.select("agent_registration_number").distinct().collect()}
    assert gone
    texts = _texts(spark, out)
    assert {os.path.basename(p) for p in texts} >= {"mart_transactions", "dim_agents", "agents.parquet"}
    for path, rows in texts.items():
        assert not [r for r in rows if any(n in r for n in gone)], path

    def others(rows, column):
        return spark_rows(rows.where(~F.col(column).isin(*gone)))

    cleaned = f"{out}/raw"
    for name, schema in RAW_SCHEMAS.items():
        key = "registration_number" if name == "mobile_numbers" else "registrationNumber"
        assert spark_rows(read_raw(spark, cleaned, name)) == others(read_raw(spark, base, name), key)
    before, after = read_landed_pages(spark, base), read_landed_pages(spark, cleaned)
    for load, key in ((ing.tagged_transaction_records, "registrationNumber"),
                      (pg.directory_records, "registrationNumber")):
        assert spark_rows(load(after)) == others(load(before), key)
    assert spark_rows(pg.first_match(read_lookup_responses(spark, cleaned))) == others(
        pg.first_match(read_lookup_responses(spark, base)), "registration_number")
    assert erase_agents(spark, cleaned, str(tmp_path / "again")).count() == 0


def _record(number, **fields):
    return {"id": f"id-{number}", "registrationNumber": number, **fields}


def _body(*records):
    return json.dumps({"data": list(records)})


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Made-up answers that name the agents A to D in every way; A is to be erased."""
    base = str(tmp_path_factory.mktemp("small"))
    full = [_record(f"N{i}") for i in range(99)]
    torn = '{"data":[{"id":"id-A","registrationNumber":"A"},{"id"'
    landed = [
        (1, "directory", "all", 1, _body(*full[:50], _record("A", name="Ann"), *full[50:]), DAY),
        (2, "directory", "all", 2, _body(_record("D")), DAY),
        (3, "hdb_resale", "A", 1, _body(_record("A"), _record("B")), DAY),
        (4, "hdb_resale", "B", 1, _body(_record("A", town='a "town"', n=1.5), _record("B")), DAY),
        (5, "hdb_resale", "B", 1, torn, DAY),
        (6, "hdb_resale", "C", 1, '{"data": {"registrationNumber": "A"}}', DAY),
        (7, "hdb_resale", "C", 2, None, DAY), (8, "hdb_resale", "D", 1, "{}", DAY)]
    requests = [(9, "hdb_resale", "B", 1, '{"registrationNumber": "A", "page": 1}', 200, _body(), DAY),
                (10, "hdb_resale", "B", 2, None, 502, "<html>", DAY)]
    answers = [("1", _body(_record("A"), _record("B")), DAY), ("2", _body(_record("B"), _record("A")), DAY),
               ("3", _body(), DAY), ("3", _body(), DAY), ("4", None, DAY)]
    for name, rows, schema in (("landed_pages", landed, LANDED_PAGES_SCHEMA),
                               ("interrupted_pages", requests, INTERRUPTED_PAGES_SCHEMA),
                               ("lookup_responses", answers, LOOKUP_RESPONSES_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(table_path(base, name))
    for name, schema in (RAW_SCHEMAS | LOOKUP_SCHEMAS).items():
        rows = [{"registrationNumber": n, "id": f"id-{n}"} for n in "AABCD"] if name == "agents" else []
        spark.createDataFrame(rows, schema).write.parquet(table_path(base, name))
    return base


def test_every_kind_of_answer(spark, small, tmp_path):
    out = str(tmp_path / "out")
    receipt = erase_agents(spark, small, out, ["A", "unknown", "A"])
    assert {tuple(r) for r in receipt.collect()} == {
        ("A", "agents", 2), ("A", "landed_pages", 3), ("A", "interrupted_pages", 1),
        ("A", "lookup_responses", 2)}
    rows = {r.page_id: r for r in read_landed_pages(spark, f"{out}/raw").collect()}
    assert sorted(rows) == [1, 2, 4, 5, 6, 7, 8]
    directory = json.loads(rows[1].body)["data"]
    assert len(directory) == 100 and directory[50] is None and directory[99] == _record("N98")
    assert json.loads(rows[4].body)["data"] == [
        {"id": "id-A", "registrationNumber": None, "town": 'a "town"', "n": 1.5}, _record("B")]
    assert [rows[i].body for i in (5, 6, 7, 8)] == ["", '{"data":null}', None, "{}"]
    assert spark_rows(pg.page_rejects(read_landed_pages(spark, f"{out}/raw"))) == spark_rows(
        pg.page_rejects(read_landed_pages(spark, small)))
    listed = {r[1] for r in pg.directory_records(read_landed_pages(spark, f"{out}/raw")).collect()}
    assert listed == {"D"} | {f"N{i}" for i in range(99)}
    requests = {r.page_id: r.request for r in spark.read.parquet(
        table_path(f"{out}/raw", "interrupted_pages")).collect()}
    assert json.loads(requests[9]) == {"registrationNumber": None, "page": 1} and requests[10] is None
    answers = sorted((r.lookup_key, r.body) for r in read_lookup_responses(spark, f"{out}/raw").collect()
                     if r.body)
    assert [(k, json.loads(b)["data"]) for k, b in answers] == [("2", [_record("B")]), ("3", []), ("3", [])]
    assert erase_agents(spark, f"{out}/raw", str(tmp_path / "again"), ["A"]).count() == 0


def test_no_agent_to_erase_changes_nothing_readable(spark, small, tmp_path):
    out = str(tmp_path / "out")
    assert erase_agents(spark, small, out, []).count() == 0
    for name in RESPONSES:
        was, now = (spark.read.parquet(table_path(b, name)) for b in (small, f"{out}/raw"))
        assert now.count() == was.count() and now.columns == was.columns


def test_output_must_lie_outside_the_tables(spark, small):
    with pytest.raises(LayoutError):
        erase_agents(spark, small, f"{small}/out")
