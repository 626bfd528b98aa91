"""Reports whose result SQL can state are compared with DuckDB over the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from issueshift.plans import catalog, oracles


def _counter(records):
    return Counter(tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r)
                   for r in records)


def _duck(root):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def database(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} database")
    return root, _duck(root)


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_report_matches_sql(spark, database, name):
    root, con = database
    df = getattr(catalog, name)(spark, root)
    rel = con.execute(oracles.ORACLES[name])
    assert [d[0] for d in rel.description] == df.columns
    got = _counter(tuple(r) for r in df.collect())
    want = _counter(rel.fetchall())
    assert got == want
