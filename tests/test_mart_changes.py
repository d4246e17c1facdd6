"""The change feed against marts built for single load days."""

import os
from collections import Counter

from pyspark.sql import functions as F

from propledger.plans import models as m
from propledger.plans.inputs import RawInputs, load_inputs
from propledger.plans.mart_changes import mart_changes


def _mart(raw):
    fact = m.fact_transactions(raw.feeds)
    return m.mart_transactions(fact, m.dim_agents(m.stg_agents(raw.agents), m.stg_contacts(raw.mobile_numbers)),
                               m.dim_districts(fact, raw.districts), m.dim_towns(fact, raw.towns))


def _until(raw, day):
    def cut(df):
        loaded = F.substring("_accessed_at_utc", 1, 10)
        return df.where(loaded.isNull() | (loaded <= F.lit(day)))

    return RawInputs(cut(raw.agents), cut(raw.mobile_numbers), {f: cut(df) for f, df in raw.feeds.items()},
                     raw.districts, raw.towns)


def test_changes_add_up_to_the_mart_of_every_day(spark, data_root):
    raw = load_inputs(spark, os.path.join(data_root, "odd"))
    changes = [tuple(r) for r in mart_changes(raw).collect()]
    assert {c[1] for c in changes} == {"added", "removed"}
    days = sorted({c[0] for c in changes if c[0]})
    for day in (days[0], days[len(days) // 3], days[-2], days[-1]):
        table = Counter()
        for load_day, change, *row in changes:
            if load_day is None or load_day <= day:
                table[tuple(row)] += 1 if change == "added" else -1
        assert +table == Counter(map(tuple, _mart(_until(raw, day)).collect())), day
        assert min(table.values()) >= 0


def test_a_further_day_delivers_only_its_changes(spark, data_root):
    raw = load_inputs(spark, os.path.join(data_root, "odd"))
    changes = Counter(map(tuple, mart_changes(raw).collect()))
    days = sorted({c[0] for c in changes if c[0]})
    before = Counter(map(tuple, mart_changes(_until(raw, days[-2])).collect()))
    assert before == Counter({c: n for c, n in changes.items() if c[0] != days[-1]})
    last = Counter(map(tuple, mart_changes(raw, after=days[-2]).collect()))
    assert last == changes - before


def test_wide_rows_are_read_once_and_never_grouped(spark, data_root):
    changes = mart_changes(load_inputs(spark, os.path.join(data_root, "sf0.001")))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 3 and "Aggregate" not in plan and "hashpartitioning" not in plan
