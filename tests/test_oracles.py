"""Every job with a DuckDB statement returns the same rows as that statement."""

import pytest

from tests.compare import assert_same, duck_tables
from tidemark.oracles import oracle_queries
from tidemark.plans import jobs, reads

ORACLES = oracle_queries()


def job(name):
    return getattr(reads, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    con = duck_tables(tables_dir)
    assert_same(job(name)(spark, tables_dir), con, ORACLES[name])
