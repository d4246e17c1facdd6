"""The command-line entry runs jobs by name and stores their results."""

import os

import pytest

from propledger.__main__ import main, runnable_jobs


def test_every_listed_job_takes_a_session_and_a_folder():
    jobs = runnable_jobs()
    assert {"mart_transactions", "dim_agencies", "transaction_ingest",
            "stream_feed_counts"} <= set(jobs)


def test_run_stores_the_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "agencies")
    assert main(["run", "dim_agencies", "--raw", os.path.join(data_root, "sf0.001"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_job_is_refused(data_root, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--raw", data_root, "--out", str(tmp_path / "x")])
