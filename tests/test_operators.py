"""Generic operators against brute-force versions, including one very frequent key."""

import random

from pyspark.sql import functions as F

from propledger.operators import dedup
from propledger.operators.graph import connected_components, star_edges
from propledger.operators.joins import materialize, salted_left_join
from propledger.operators.packing import PACKED, learn_packing
from propledger.operators.ranking import global_position


def test_global_position_numbers_rows_in_key_order_with_a_hot_key(spark):
    rng = random.Random(7)
    keys = ["K050"] * 400 + [f"K{rng.randrange(100):03d}" for _ in range(800)] + [None] * 5
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = global_position(df, ["k"], "pos", partitions=6).collect()
    assert sorted(r.pos for r in got) == list(range(1, len(keys) + 1))
    by_pos = [r.k for r in sorted(got, key=lambda r: r.pos)]
    assert by_pos == sorted(keys, key=lambda k: (k is not None, k or ""))


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    groups = [(g, f"A{rng.randrange(60):02d}") for g in range(80) for _ in range(rng.randrange(1, 4))]
    groups += [(999, f"A{i:02d}") for i in range(60, 70)]
    members = spark.createDataFrame(groups, "g long, v string")
    got = {r.vertex: r.component for r in
           connected_components(star_edges(members, ["g"], "v")).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for g, v in groups:
        by_group.setdefault(g, set()).add(v)
    for vs in by_group.values():
        vs = sorted(vs)
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    linked = {v for vs in by_group.values() if len(vs) > 1 for v in vs}
    want = {}
    for v in linked:
        want.setdefault(find(v), set()).add(v)
    want = {v: min(c) for c in want.values() for v in c}
    assert got == want


def test_salted_join_keeps_every_row_with_a_third_of_rows_on_one_key(spark):
    big = spark.createDataFrame(
        [("HOT" if i % 3 == 0 else None if i % 3 == 1 and i % 5 == 0 else f"K{i % 50}", i)
         for i in range(3000)], "k string, i long")
    small = spark.createDataFrame(
        [("HOT", "h1"), ("HOT", "h2")] + [(f"K{i}", f"v{i}") for i in range(40)],
        "sk string, v string")
    got = salted_left_join(big, small, "k", "sk", salts=8)
    plain = big.join(small, big["k"] == small["sk"], "left")
    norm = lambda df: sorted((r.k or "", r.i, r.v or "") for r in df.select("k", "i", "v").collect())
    assert norm(got) == norm(plain)
    assert got.where(F.col("k") == "HOT").count() == 2000
    assert got.where(F.col("k").isNull()).count() == 200


def test_null_keys_bypass_the_join_and_keep_their_rows(spark):
    from propledger.operators.joins import left_join_skipping_nulls
    left = spark.createDataFrame([(None if i % 3 == 0 else f"K{i % 7}", i) for i in range(300)],
                                 "k string, i long")
    right = spark.createDataFrame([("K1", "a"), ("K1", "b"), ("K2", "c")], "rk string, v string")
    got = left_join_skipping_nulls(left, right, "k", "rk")
    plain = left.join(right, left["k"] == right["rk"], "left")
    norm = lambda df: sorted((r.k or "", r.i, r.v or "") for r in df.select("k", "i", "v").collect())
    assert norm(got) == norm(plain)


def test_earliest_rows_are_sorted_only_after_the_shuffle_save_for_frequent_keys(spark, monkeypatch):
    rows = [(None if i % 3 == 0 else i % 40, str(i * 7 % 11), i) for i in range(400)]
    df = materialize(spark.createDataFrame(rows, "k int, stamp string, v int"))
    want = {}
    for k, stamp, v in rows:
        want[k] = min(want.get(k, (stamp, v)), (stamp, v))
    for full_bin in (0, 50, 100_000):  # all keys are frequent, one is, none is
        monkeypatch.setattr(dedup, "FULL_BIN", full_bin)
        got = dedup.keep_earliest(df, ["k"], "stamp", ["v"])
        assert sorted(got.collect(), key=str) == sorted(((k, *v) for k, v in want.items()), key=str)
    # The rows of usual keys go from the scan straight into the shuffle.
    plan = got._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_COL")
    assert len(plan) > 1 and "Sort" not in plan[1].split("Window")[0]


def test_packed_columns_come_back_and_sort_like_their_values(spark):
    values = [(None, "x"), ("x", None), (None, None), ("b", "é"), ("b", "a"), ("", "a")]
    rows = [(i, *values[i % 6]) for i in range(60)]
    df = materialize(spark.createDataFrame(rows, "i int, town string, kind string"))
    packing = learn_packing(df, ["town", "kind"])
    packed = packing.pack(df)
    assert packed.columns == ["i", PACKED]
    assert sorted(map(tuple, packing.unpack(packed).collect())) == rows
    by_number = [values[r["i"] % 6] for r in packed.where("i < 6").orderBy(PACKED).collect()]
    assert by_number == sorted(values, key=lambda v: [(x is not None, x or "") for x in v])
    assert learn_packing(df, ["town", "kind"], max_rows=2) is None
