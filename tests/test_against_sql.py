"""Every job with reference SQL gives the same rows as that SQL run in DuckDB.

Runs on the smallest scale and on the small copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from tests.oracle import assert_same, duck
from tests.registry import ALL

SCALES = ["odd", "sf0.001"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", ALL, ids=[a[0] for a in ALL])
def test_job_matches_sql(spark, data_root, connections, scale, name, job, sql):
    base = os.path.join(data_root, scale)
    assert_same(job(spark, base), connections[scale], sql)
