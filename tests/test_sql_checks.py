"""Compare jobs with their reference SQL (DuckDB) on the sf0.01 tables and
on the small table copy that holds nulls, repeats and duplicate keys."""

import datetime as dt
import math
import os

import duckdb
import pytest

from shelfscope import jobs
from shelfscope.sql import ORACLES

TABLES = ("drop_files", "drop_lines", "vendor_map", "review_history")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = con.execute(ORACLES[name]).fetchall()
    df = getattr(jobs, name)(spark, root)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
