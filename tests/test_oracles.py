"""Jobs with an independent DuckDB statement return the same rows as it."""

import glob
import os

import duckdb
import pytest

from starload import jobs
from starload.plans.oracles import oracle_statements

STATEMENTS = oracle_statements()


def _rows(rows):
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sources(request, data_dir):
    path = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in glob.glob(f"{path}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return path, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_its_statement(spark, sources, name):
    path, con = sources
    expected = con.execute(STATEMENTS[name]).fetchall()
    columns = [d[0] for d in con.description]
    df = getattr(jobs, name)(spark, path)
    assert df.columns == columns
    assert _rows(df.collect()) == _rows(expected)
