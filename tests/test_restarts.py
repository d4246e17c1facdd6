"""Restart and rerun behaviour of the writing jobs: nothing lost, nothing repeated."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from propledger.plans import incremental as inc
from propledger.plans import ingest as ing
from propledger.plans import models as m
from propledger.plans.inputs import load_inputs
from propledger.schemas import FEEDS, LANDED_PAGES_SCHEMA, LOOKUP_RESPONSES_SCHEMA, RAW_SCHEMAS
from propledger.sources import pages as pg
from propledger.sources.raw import read_landed_pages, read_lookup_responses, read_raw
from propledger.streaming import jobs as sj
from tests.oracle import spark_rows


def _base(data_root):
    return os.path.join(data_root, "odd")


def _split_feeds(spark, base, folder, late_first):
    """Write each raw feed in two arrivals; the later-stamped half arrives first."""
    paths = {}
    for feed in FEEDS:
        df = read_raw(spark, base, feed)
        cut = F.col("_accessed_at_utc") >= F.lit("2024-11-01")
        first, second = (df.where(cut), df.where(~cut | F.col("_accessed_at_utc").isNull()))
        if not late_first:
            first, second = second, first
        paths[feed] = (f"{folder}/{feed}", first, second)
    return paths


def test_stream_fact_equals_batch_whatever_the_arrival_order(spark, data_root, tmp_path):
    base = _base(data_root)
    parts = _split_feeds(spark, base, str(tmp_path / "src"), late_first=True)
    for path, first, _ in parts.values():
        first.write.parquet(path)
    sources = {f: p[0] for f, p in parts.items()}
    args = (spark, sources, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    sj.stream_dedup_transactions(*args)
    for path, _, second in parts.values():
        second.write.mode("append").parquet(path)
    got = sj.stream_dedup_transactions(*args)
    again = sj.stream_dedup_transactions(*args)
    want = m.fact_transactions(load_inputs(spark, base).feeds)
    assert spark_rows(got) == spark_rows(want)
    assert spark_rows(again) == spark_rows(want)


def test_streams_are_empty_before_the_first_file(spark, tmp_path):
    sources = {feed: str(tmp_path / "src" / feed) for feed in FEEDS}
    for path in sources.values():
        os.makedirs(path)
    for job in (sj.stream_dedup_transactions, sj.stream_feed_counts):
        folder = tmp_path / job.__name__
        assert job(spark, sources, str(folder / "out"), str(folder / "ckpt")).count() == 0


def test_first_rows_of_the_stream_are_read_and_stored_once(spark, tmp_path, monkeypatch):
    sources = {feed: str(tmp_path / "src" / feed) for feed in FEEDS}
    for feed, path in sources.items():
        rows = spark.createDataFrame([("1", "2024-11-02"), ("1", "2024-11-01")], "id string, _accessed_at_utc string")
        rows.write.parquet(path)
    monkeypatch.setattr(inc, "materialize", None)  # no copy of the rows on their way
    fact = sj.stream_dedup_transactions(spark, sources, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    assert sorted(r.rental_or_resale for r in fact.collect()) == ["rental", "rental", "resale", "sale"]


def test_fact_merge_can_be_broken_off_and_repeated(spark, data_root, tmp_path):
    feeds, state = load_inputs(spark, _base(data_root)).feeds, str(tmp_path / "state")
    # A merge that was broken off has stored some of its rows; here also some late ones.
    some = {f: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0) for f, df in feeds.items()}
    inc.merge_into_fact(spark, some, state)
    inc.merge_into_fact(spark, feeds, state)
    stored = spark.read.parquet(state).count()
    inc.merge_into_fact(spark, feeds, state)
    assert spark.read.parquet(state).count() == stored
    assert spark_rows(inc.fact_from_state(spark, state)) == spark_rows(m.fact_transactions(feeds))


def test_only_transactions_with_replaced_rows_are_compared_again(spark, tmp_path):
    def feeds(*rows):
        made = {f: spark.createDataFrame([], RAW_SCHEMAS[f]) for f in FEEDS}
        made["hdb_resale"] = made["hdb_resale"].unionByName(spark.createDataFrame(
            [(i, town, stamp) for i, town, stamp in rows], "id string, town string, _accessed_at_utc string"),
            allowMissingColumns=True)
        return made

    def fact():
        return sorted((r.transaction_id, r.property_town) for r in inc.fact_from_state(spark, state).collect())

    state = str(tmp_path / "state")
    inc.merge_into_fact(spark, feeds(("1", "A", "2024-11-02"), ("2", "A", "2024-11-02")), state)
    inc.merge_into_fact(spark, feeds(("1", "B", "2024-11-01"), ("2", "B", "2024-11-03"), ("3", "B", None)), state)
    assert fact() == [("1", "B"), ("2", "A"), ("3", "B")]
    inc.merge_into_fact(spark, feeds(("1", "C", None), ("3", "C", "2024-11-01")), state)
    assert fact() == [("1", "C"), ("2", "A"), ("3", "B")]
    replaced = spark.read.parquet(state).where("replaces_stored")
    assert [(r.transaction_id, r.property_town) for r in replaced.orderBy("property_town").collect()] == [
        ("1", "B"), ("1", "C")]


def test_stream_counts_survive_restart(spark, data_root, tmp_path):
    base = _base(data_root)
    parts = _split_feeds(spark, base, str(tmp_path / "src"), late_first=True)
    for path, first, _ in parts.values():
        first.write.parquet(path)
    sources = {f: p[0] for f, p in parts.items()}
    args = (spark, sources, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    sj.stream_feed_counts(*args)
    for path, _, second in parts.values():
        second.write.mode("append").parquet(path)
    sj.stream_feed_counts(*args)
    got = sj.stream_feed_counts(*args)
    total = sum(read_raw(spark, base, f).count() for f in FEEDS)
    assert got.agg(F.sum("rows")).first()[0] == total


def test_page_stream_restarts_without_loss_or_repeats(spark, data_root, tmp_path):
    base = _base(data_root)
    pages = read_landed_pages(spark, base)
    cut = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    src = str(tmp_path / "pages")
    pages.where(F.col("fetched_at") <= F.lit(cut)).write.parquet(src)
    args = (spark, src, str(tmp_path / "raw"), str(tmp_path / "q"), str(tmp_path / "state"),
            str(tmp_path / "ckpt"))
    sj.incremental_append(*args)
    pages.where(F.col("fetched_at") > F.lit(cut)).write.mode("append").parquet(src)
    sj.incremental_append(*args)
    got = sj.incremental_append(*args).drop("_accessed_at_utc")
    want = pg.tag_with_request(pg.page_flatten(pages))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_contact_stream_restarts_without_loss_or_repeats(spark, data_root, tmp_path):
    base = _base(data_root)
    answers = read_lookup_responses(spark, base)
    cut = answers.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    src = str(tmp_path / "answers")
    answers.where(F.col("fetched_at") <= F.lit(cut)).write.parquet(src)
    args = (spark, src, str(tmp_path / "contacts"), str(tmp_path / "q"), str(tmp_path / "ckpt"))
    sj.contact_stream_append(*args)
    answers.where(F.col("fetched_at") > F.lit(cut)).write.mode("append").parquet(src)
    sj.contact_stream_append(*args)
    got = sj.contact_stream_append(*args).drop("_accessed_at_utc")
    want = ing.contact_rows(answers, "x").drop("_accessed_at_utc", "fetched_at")
    assert spark_rows(got) == spark_rows(want)


def _page(page_id, key, n, feed="hdb_rental", page=1):
    body = json.dumps({"data": [{"id": f"{key}-{i}", "town": "T"} for i in range(n)]})
    return page_id, feed, key, page, body, dt.datetime(2025, 1, 1, 0, 0, page_id)


def _crawl(spark, keys, n=2):
    pages = spark.createDataFrame([_page(i, k, n) for i, k in enumerate(keys)], LANDED_PAGES_SCHEMA)
    agents = spark.createDataFrame([(k,) for k in keys], "registrationNumber string")
    return pages, agents


def _ids(rows):
    return sorted(r["id"] for r in rows.collect())


def test_transaction_ingest_appends_each_run_once(spark, tmp_path):
    keys = [f"R{i:03d}" for i in range(7)]
    folders = [str(tmp_path / n) for n in ("raw", "q")]

    def run(stamp):
        return ing.ingest_transactions(
            spark, *_crawl(spark, keys), None, stamp, *folders, keys_per_commit=3)

    once = sorted(f"{k}-{i}" for k in keys for i in range(2))
    assert _ids(run("2025-01-01 00:00:00 ")) == once
    assert _ids(run("2025-01-01 00:00:00 ")) == once  # the same run again
    assert _ids(run("2025-01-02 00:00:00 ")) == sorted(2 * once)  # a second crawl
    third = ing.ingest_transactions(spark, *_crawl(spark, keys), None, "2025-01-02 00:00:00 ", *folders,
                                    run="another crawl in the same second")
    assert _ids(third) == sorted(3 * once)


def test_transaction_ingest_resumes_after_a_crash_with_a_grown_directory(
        spark, tmp_path, monkeypatch):
    keys = [f"R{i:03d}" for i in range(0, 14, 2)]
    folders = [str(tmp_path / n) for n in ("raw", "q")]
    args = ["2025-01-01 00:00:00 ", *folders]
    create, commits = spark.createDataFrame, []

    def fail_at_the_second_record(rows, schema, *rest, **kw):
        if schema is ing._DONE:
            commits.append(rows)
            if len(commits) == 2:  # the rows of this batch are stored, its record is not
                raise RuntimeError("crash")
        return create(rows, schema, *rest, **kw)

    monkeypatch.setattr(spark, "createDataFrame", fail_at_the_second_record)
    monkeypatch.setattr(ing, "BATCHES_PER_JOB", 1)
    with pytest.raises(RuntimeError):
        ing.ingest_transactions(spark, *_crawl(spark, keys), None, *args, keys_per_commit=3)
    monkeypatch.undo()
    grown = sorted([*keys, "R005", "R009"])
    got = ing.ingest_transactions(spark, *_crawl(spark, grown), None, *args, keys_per_commit=3)
    assert _ids(got) == sorted(f"{k}-{i}" for k in grown for i in range(2))


def test_ingest_without_anything_to_write_gives_no_rows(spark, tmp_path):
    folders = [str(tmp_path / n) for n in ("raw", "q")]
    pages, agents = _crawl(spark, ["R001"], n=0)
    assert ing.ingest_transactions(spark, pages, agents, "R9", "A ", *folders).count() == 0
    assert ing.ingest_transactions(spark, pages, agents, None, "B ", *folders).count() == 0
    answers = spark.createDataFrame([("1", '{"data":[]}', dt.datetime(2025, 1, 1))],
                                    LOOKUP_RESPONSES_SCHEMA)
    assert ing.ingest_contacts(spark, answers, "A ", *folders).count() == 0


def test_contact_ingest_appends_each_run_once(spark, data_root, tmp_path):
    answers = read_lookup_responses(spark, os.path.join(data_root, "sf0.01"))
    folders = [str(tmp_path / n) for n in ("raw", "q")]

    def run(stamp):
        return ing.ingest_contacts(spark, answers, stamp, *folders, lookups_per_commit=2000)

    rows = pg.first_match(answers).count()
    assert run("2025-01-01 ").count() == rows
    assert run("2025-01-01 ").count() == rows
    assert run("2025-01-02 ").count() == 2 * rows


def test_models_can_be_built_on_what_ingest_wrote(spark, data_root, tmp_path):
    from propledger.plans.build import build_all
    base, raw = _base(data_root), str(tmp_path / "raw")
    pages = read_landed_pages(spark, base)
    ing.snapshot_directory(spark, pages, "2025-01-01 00:00:00 ", f"{raw}/agents.parquet",
                           str(tmp_path / "q0"))
    ing.ingest_transactions(spark, pages, read_raw(spark, raw, "agents"), None,
                            "2025-01-01 00:00:00 ", raw, str(tmp_path / "q1"))
    ing.ingest_contacts(spark, read_lookup_responses(spark, base), "2025-01-01 00:00:00 ", raw,
                        str(tmp_path / "q2"))
    for name in ("districts", "towns"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{raw}/{name}.parquet")
    paths = build_all(spark, load_inputs(spark, raw), str(tmp_path / "out"), raw_dir=raw)
    assert spark.read.parquet(paths["mart_transactions"]).count() > 0


def test_page_stream_gives_the_same_rows_for_any_split(spark, data_root, tmp_path):
    pages = read_landed_pages(spark, _base(data_root))
    want = pg.tag_with_request(pg.page_flatten(pages))
    src = str(tmp_path / "pages")
    # Good copies, bad copies and neighbouring pages arrive in any order, some pages twice.
    again = pages.where(F.col("page_id") % 7 == 0)
    pages.unionByName(again).repartition(6, F.xxhash64("page_id", F.rand(3))).write.parquet(src)
    got = sj.incremental_append(spark, src, str(tmp_path / "raw"), str(tmp_path / "q"),
                                str(tmp_path / "state"), str(tmp_path / "ckpt"), max_files=1)
    got = got.drop("_accessed_at_utc")
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
    assert spark.read.parquet(str(tmp_path / "state")).select("batch_id").distinct().count() == 6


def test_page_stream_takes_a_late_good_copy_and_a_late_short_page(spark, tmp_path):
    src, work = str(tmp_path / "pages"), [str(tmp_path / x) for x in ("raw", "q", "state", "ckpt")]
    empty = (1, "hdb_rental", "R1", 1, "{}", dt.datetime(2025, 1, 1))

    def arrive(*pages):
        spark.createDataFrame(pages, LANDED_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        return sorted(r["id"] for r in sj.incremental_append(spark, src, *work, page_size=3).collect())

    assert arrive(empty) == []
    assert arrive(_page(2, "R1", 3)) == ["R1-0", "R1-1", "R1-2"]
    assert arrive(_page(4, "R1", 1, page=3)) == ["R1-0", "R1-0", "R1-1", "R1-2"]
    assert arrive(_page(3, "R1", 2, page=2)) == ["R1-0", "R1-0", "R1-1", "R1-1", "R1-2"]


def test_page_stream_repeats_a_batch_that_crashed(spark, tmp_path, monkeypatch):
    src, work = str(tmp_path / "pages"), [str(tmp_path / x) for x in ("raw", "q", "state", "ckpt")]
    spark.createDataFrame([_page(i, f"R{i}", 2) for i in range(4)], LANDED_PAGES_SCHEMA).write.parquet(src)
    write = sj._append_partition

    def crash(df, path, *args):
        if path == work[2]:
            raise RuntimeError("crash before the pages are noted")
        write(df, path, *args)

    monkeypatch.setattr(sj, "_append_partition", crash)
    with pytest.raises(Exception, match="crash before"):
        sj.incremental_append(spark, src, *work)
    assert sj.read_appended_rows(spark, work[0], work[2]).count() == 0
    monkeypatch.setattr(sj, "_append_partition", write)
    for _ in range(2):
        assert sj.incremental_append(spark, src, *work).count() == 8


def test_backfill_appends_each_day_once(spark, tmp_path, monkeypatch):
    raw, bad = str(tmp_path / "raw"), str(tmp_path / "q")

    def day(n, page):
        return (*page[:5], dt.datetime(2025, 1, n, 12, page[0]))

    pages = [day(1, _page(1, "R1", 2)), day(1, _page(2, "R1", 2)), day(1, _page(3, "R2", 1, "private_sale")),
             day(2, _page(4, "R1", 2)), (5, "hdb_rental", "R3", 1, "<html>", dt.datetime(2025, 1, 3)),
             (6, "directory", "A", 1, "{}", dt.datetime(2025, 1, 4))]
    first, everything = (spark.createDataFrame(p, LANDED_PAGES_SCHEMA) for p in (pages[:3], pages))
    stamps = ["2025-01-01 00:00:00 "] * 3
    assert sorted(r[-1] for r in ing.backfill_crawls(spark, first, raw, bad).collect()) == stamps
    replace = ing._replace_runs

    def crash(rows, path):
        if "private_sale" in path:
            raise RuntimeError("crash between two tables")
        replace(rows, path)

    monkeypatch.setattr(ing, "_replace_runs", crash)
    with pytest.raises(RuntimeError):
        ing.backfill_crawls(spark, everything, raw, bad)
    monkeypatch.setattr(ing, "_replace_runs", replace)
    for _ in range(2):
        rows = ing.backfill_crawls(spark, everything, raw, bad).collect()
        assert sorted(r[-1] for r in rows) == stamps + ["2025-01-02 00:00:00 "] * 2
    assert sorted(map(tuple, spark.read.parquet(f"{raw}/runs/crawls").collect())) == [
        ("2025-01-01", 3, 0, 3), ("2025-01-02", 1, 0, 2), ("2025-01-03", 1, 1, 0)]
    assert [r["reason"] for r in spark.read.parquet(bad).collect()] == ["not_json"]


def test_model_build_twice_gives_the_same_tables(spark, data_root, tmp_path):
    from propledger.plans.build import TABLES, build_all
    base = os.path.join(data_root, "odd")
    out = str(tmp_path / "published")
    first = build_all(spark, load_inputs(spark, base), out, raw_dir=base)
    before = {n: spark_rows(spark.read.parquet(first[n])) for n in TABLES}
    second = build_all(spark, load_inputs(spark, base), out, raw_dir=base)
    after = {n: spark_rows(spark.read.parquet(second[n])) for n in TABLES}
    assert before == after
    assert spark.table("stg_hdb_rental").count() > 0
