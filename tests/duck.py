"""Running reference SQL in DuckDB over a data folder and comparing results."""

import datetime as dt
import math
import os

import duckdb


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in os.listdir(data_dir):
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{data_dir}/{file}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_matches(frame, data_dir, sql, rel=1e-9):
    """The DataFrame equals the SQL's result as a multiset of rows, doubles within ``rel``."""
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in frame.columns] == [c.lower() for c in cols]
    got = sorted((tuple(_norm(v) for v in r) for r in frame.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not bad, bad[:3]
