"""Each query that has reference SQL equals it, run by DuckDB over the same sf0.01 tables."""

from __future__ import annotations

import decimal
import os

import pytest

from dapur import jobs
from dapur.reference_sql import all_reference_sql

SQL = all_reference_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _compare(spark, con, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    cur = con.execute(SQL[name])
    want = sorted((_norm(tuple(r)) for r in cur.fetchall()), key=repr)
    assert df.columns == [d[0] for d in cur.description]
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, name):
    from conftest import sf_dir

    _compare(spark, duck, sf_dir("0.01"), name)


@pytest.fixture(scope="module")
def odd_folder():
    """The small copy of the tables with nulls, repeated rows and repeated keys, when present."""
    from conftest import data_root

    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.mark.parametrize("name", sorted(n for n in SQL if not n.startswith("stream_")))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    from conftest import duck_over

    _compare(spark, duck_over(odd_folder), odd_folder, name)
