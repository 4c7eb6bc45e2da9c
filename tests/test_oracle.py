"""Every job with a DuckDB statement returns the same rows as that statement, at sf0.01
and on the small tables seeded with NULLs, repeated rows and repeated keys."""

import os

import duckdb
import pytest

import lakeweave.plans.entrypoints as jobs
from lakeweave.plans.duckdb_sql import QUERIES
from tests.compare import diff, multiset
from tests.conftest import data_dir

TABLES = (
    "raw_transactions", "topic_messages", "raw_returns", "raw_customers", "raw_products", "raw_stores",
    "raw_regions", "raw_calendar", "run_events", "access_grants", "catalog_objects", "object_tags",
)


FOLDERS = ["sf0.01"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.fixture(scope="module", params=FOLDERS)
def duck(request):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir(request.param)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, duck, name):
    duck, folder = duck
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cur = duck.execute(QUERIES[name])
    expected = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    assert multiset(got) == multiset(expected), diff(got, expected)
