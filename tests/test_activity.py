"""Activity reports on rows worked out by hand, and the forecast on a year it has not seen."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from propledger.plans import activity as ac
from propledger.plans import model_checks
from propledger.plans import models as m
from propledger.plans.inputs import load_inputs
from propledger.plans.model_checks import KEYS, REFERENCES, check_models

AGENT = "agent_registration_number"
FACT = ("transaction_id string, transaction_date date, hdb_or_private string, rental_or_resale string, "
        f"property_town string, property_district_number long, {AGENT} string")


@pytest.fixture(scope="module")
def places(spark):
    towns = spark.createDataFrame([("T1", "North", "-"), ("T2", "East", "-")],
                                  "property_town string, region string, central_region_category string")
    districts = spark.createDataFrame([(1, "North", "-")], "property_district_number long, "
                                      "region string, central_region_category string")
    return districts, towns


def _fact(spark, *rows):
    """Rows ``(agent, year, town)``; a number is a district."""
    return spark.createDataFrame([
        (str(i), year and dt.date(year, 6, 1), "private" if isinstance(place, int) else "hdb", "rental",
         None if isinstance(place, int) else place, place if isinstance(place, int) else None, agent)
        for i, (agent, year, place) in enumerate(rows)], FACT)


DEALS = [("A", 2020, "T1"), ("A", 2020, 1), ("B", 2020, "T1"), ("A", 2022, "T2"), ("B", None, "T9"),
         ("A", 2022, "T9"), ("X", 2023, "T2")]


def test_cube_tells_unknown_from_all_and_counts_agents_once(spark, places):
    rows = {r[:5]: r[5:] for r in map(tuple, ac.activity_cube(_fact(spark, *DEALS), *places).collect())}
    assert rows["", None, None, None, None] == (7, 3)
    assert rows["region", None, "North", None, None] == (3, 2)
    assert rows["region", None, None, None, None] == (2, 2)  # an unknown region
    assert rows["year", None, None, None, None] == (1, 1)
    assert rows["year,hdb_or_private", 2020, None, "hdb", None] == (2, 2)
    sums = {}
    for key, (n, _) in rows.items():
        sums[key[0]] = sums.get(key[0], 0) + n
    assert len(sums) == 16 and set(sums.values()) == {7}
    assert ac.activity_cube(_fact(spark, *DEALS).limit(0), *places).where("transactions > 0").count() == 0


def test_cube_bounds_the_groups_of_a_task(spark, places, monkeypatch):
    whole = sorted(ac.activity_cube(_fact(spark, *DEALS), *places).collect(), key=str)
    monkeypatch.setattr(ac, "GROUPS_PER_TASK", 2)
    dealt = ac.activity_cube(_fact(spark, *DEALS), *places)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 2  # agents, then tiny counts
    assert sorted(dealt.collect(), key=str) == whole


def _latest(spark, *rows):
    """Rows ``(agent, registered in, licence)``."""
    return spark.createDataFrame(
        [(a, year and dt.date(year, 1, 1), f"Name {a}", licence, licence) for a, year, licence in rows],
        f"{AGENT} string, agent_registration_validity_from date, agent_name string, "
        "agency_license_number string, agency_name string")


AGENTS = [("A", 2020, "L1"), ("B", 2021, "L1"), ("C", 2021, "L1"), ("D", None, None), ("E", 2030, "L2")]


def test_cohorts_have_a_row_for_every_year(spark):
    rows = sorted(map(tuple, ac.agent_cohorts(_latest(spark, *AGENTS), _fact(spark, *DEALS)).collect()))
    assert rows == [(2020, 2020, 1, 1, 2, 1.0), (2020, 2021, 1, 0, 0, 0.0), (2020, 2022, 1, 1, 2, 1.0),
                    (2020, 2023, 1, 0, 0, 0.0), (2021, 2021, 2, 0, 0, 0.0), (2021, 2022, 2, 0, 0, 0.0),
                    (2021, 2023, 2, 0, 0, 0.0)]
    assert ac.agent_cohorts(_latest(spark, *AGENTS), _fact(spark, *DEALS).limit(0)).count() == 0


def test_profiles_rank_within_the_agency(spark, places):
    contacts = spark.createDataFrame([("A", "1"), ("Z", "2")], f"{AGENT} string, agent_mobile_number string")
    tie = [("C", 2021, "T1"), ("C", 2021, "T2")]
    rows = ac.agent_profiles(_latest(spark, *AGENTS), contacts, _fact(spark, *DEALS, *tie), *places)
    got = {r[AGENT]: (r["agent_mobile_number"], r["transactions"], r["last_transaction_date"],
                      r["main_region"], r["agency_rank"]) for r in rows.collect()}
    assert got == {"A": ("1", 4, dt.date(2022, 6, 1), "North", 1), "B": (None, 2, dt.date(2020, 6, 1), "North", 2),
                   "C": (None, 2, dt.date(2021, 6, 1), "East", 2), "D": (None, 0, None, None, None),
                   "E": (None, 0, None, None, 1)}


def test_forecast_beats_last_year_on_an_unseen_year(spark, data_root):
    raw = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    fact = m.fact_transactions(raw.feeds)
    agents = m.agents_latest(m.stg_agents(raw.agents))
    end = fact.agg(F.max("transaction_date")).first()[0] - dt.timedelta(365)
    past = F.col("transaction_date") <= F.lit(end)
    known = agents.where(F.col("agent_registration_validity_from") <= F.lit(end))
    actual = fact.where(~past).groupBy(AGENT).agg(F.count(F.lit(1)).alias("actual"))
    rows = ac.agent_activity_forecast(fact.where(past), known).join(actual, AGENT, "left").fillna(
        0, ["actual"]).collect()
    errors = [(abs(r["expected"] - r["actual"]), abs(r["last_year"] - r["actual"])) for r in rows]
    assert sum(e for e, _ in errors) < 0.95 * sum(e for _, e in errors)


def test_forecast_leans_on_the_average_where_little_is_known(spark):
    deals = [(a, year, "T1") for year in range(2015, 2024) for a in "ABC" for _ in range("ABC".index(a) * 4 + 2)]
    agents = _latest(spark, ("A", 2015, "L"), ("N", 2023, "L"), ("O", 2015, "L"))
    rows = {r[AGENT]: r for r in ac.agent_activity_forecast(_fact(spark, *deals), agents).collect()}
    assert sorted(rows) == ["A", "B", "C", "N", "O"]
    assert rows["C"]["last_year"] == 10 and rows["N"]["last_year"] == 0
    expected = {a: r["expected"] for a, r in rows.items()}
    assert 0 < expected["O"] < expected["N"] < expected["C"] and expected["A"] < expected["B"] < expected["C"]
    assert all(0 < r["active_chance"] <= 1 for r in rows.values())
    assert ac.agent_activity_forecast(_fact(spark, ("A", None, "T1")), agents).count() == 0


def test_model_checks_count_and_store_failures(spark, tmp_path):
    key = {"agent_registration_number": "string", "agency_license_number": "string",
           "property_town": "string", "property_district_number": "long", "transaction_id": "string"}
    tables = {name: spark.createDataFrame([], f"{column} {key[column]}") for name, column in KEYS.items()}
    tables["fact_transactions"] = _fact(spark, ("A", 2020, "T1"), ("B", 2020, 1), ("B", 2021, 1))
    tables["mart_transactions"] = tables["fact_transactions"].withColumn("transaction_id", F.lit("7"))
    tables["dim_agents"] = spark.createDataFrame([("A",), ("A",), ("A",), (None,), (None,)], f"{AGENT} string")
    for (_, column), other in REFERENCES.items():
        tables.setdefault(other, spark.createDataFrame([], f"{column} {key[column]}"))
    rows = {r[:3]: r[3:] for r in map(tuple, check_models(spark, tables, str(tmp_path / "f")).collect())}
    assert len(rows) == 15
    failing = {k: n for k, (n, passed) in rows.items() if not passed}
    assert failing == {("dim_agents", AGENT, "unique"): 1, ("dim_agents", AGENT, "not_null"): 2,
                       ("fact_transactions", AGENT, "relationships"): 2,
                       ("mart_transactions", "transaction_id", "unique"): 1}
    stored = spark.read.parquet(str(tmp_path / "f")).where("test = 'relationships'").collect()
    assert [(r["value"], r["rows"]) for r in stored] == [("B", 2)]


@pytest.mark.parametrize("rows_per_task", [1, 2])
def test_model_checks_bound_the_rows_of_a_task(spark, tmp_path, monkeypatch, rows_per_task):
    monkeypatch.setattr(model_checks, "ROWS_PER_TASK", rows_per_task)
    test_model_checks_count_and_store_failures(spark, tmp_path)
