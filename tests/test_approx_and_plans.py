"""Approximate reports stay within their stated error; plans have the intended shape."""

import os

from pyspark.sql import functions as F

from propledger.plans import model_jobs as mj
from propledger.plans import models as m
from propledger.plans import report_jobs as rj
from propledger.plans import reports as r
from propledger.plans.inputs import load_inputs
from propledger.sources.raw import read_raw


def test_approx_agents_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    agents = read_raw(spark, base, "agents")
    exact = {row[0]: row[1] for row in agents.groupBy("licenseNumber")
             .agg(F.count_distinct("id")).collect()}
    for row in r.approx_agents_per_agency(agents).collect():
        want = exact[row.agency_license_number]
        assert abs(row.approx_agents - want) <= 0.05 * want


def test_activity_quantiles_within_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    fact = m.fact_transactions(load_inputs(spark, base).feeds)
    counts = r.agent_transaction_counts(fact).collect()
    for row in r.approx_activity_quantiles(fact).collect():
        values = sorted(c.transactions for c in counts
                        if (c.hdb_or_private, c.rental_or_resale)
                        == (row.hdb_or_private, row.rental_or_resale))
        assert row.agents == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in values if x < v) / len(values)
            at_or_below = sum(1 for x in values if x <= v) / len(values)
            assert v in values and below <= q + 0.01 and at_or_below >= q - 0.01


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (mj.fact_transactions, mj.dim_agencies, rj.load_corrections,
                rj.agency_transaction_counts, rj.type_check):
        plan = _plan(job(spark, base))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(mj.fact_transactions(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_mart_broadcasts_dimensions_and_never_shuffles_the_fact(spark, data_root):
    df = mj.mart_transactions(spark, os.path.join(data_root, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_cursor_filter_reaches_the_scan(spark, data_root):
    from propledger.plans.ingest import keys_after
    agents = read_raw(spark, os.path.join(data_root, "sf0.001"), "agents")
    plan = _plan(keys_after(agents, "R000050"))
    assert "GreaterThan(registrationNumber,R000050)" in plan


def test_salted_agent_join_equals_broadcast_join(spark, data_root):
    from propledger.operators.joins import materialize
    from tests.oracle import spark_rows
    raw = load_inputs(spark, os.path.join(data_root, "odd"))
    fact = materialize(m.fact_transactions(raw.feeds))
    agents = materialize(m.dim_agents(m.stg_agents(raw.agents),
                                      m.stg_contacts(raw.mobile_numbers)))
    d = m.dim_districts(fact, raw.districts)
    t = m.dim_towns(fact, raw.towns)
    broadcast = m.mart_transactions(fact, agents, d, t)
    salted = m.mart_transactions(fact, agents, d, t, max_broadcast_rows=0)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan
    assert spark_rows(salted) == spark_rows(broadcast)
