"""Compare a Spark query with its DuckDB reference SQL as multisets of rows."""

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir, sql, require_rows=True):
    cols, expected = duck_rows(data_dir, sql)
    got = rows_of(df)
    assert list(df.columns) == list(cols), (df.columns, cols)
    if require_rows:
        assert expected, "reference returned no rows"
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
