"""Comparison helpers: normalise rows from Spark and DuckDB and compare as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df):
    return df.columns, sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)


def pandas_rows(pdf, cols):
    return sorted((tuple(norm(None if (isinstance(x, float) and math.isnan(x)) else x)
                         for x in r) for r in pdf[cols].itertuples(index=False)), key=_key)
