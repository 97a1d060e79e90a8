"""Compare a Spark result with the rows of an independently written SQL query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0")
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and callable(v.item):
        return _norm(v.item())
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return [tuple(_norm(x) for x in r) for r in res]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, con, sql, columns=None, show=5):
    columns = columns or df.columns
    got = sorted(spark_rows(df, columns), key=_key)
    want = sorted(duck_rows(con, sql, columns), key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:show]
        missing = [r for r in want if r not in gs][:show]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")


def assert_same_rows_df(got_df, want_df, columns=None, show=5):
    """Compare two Spark results as multisets of rows."""
    columns = columns or want_df.columns
    got = sorted(spark_rows(got_df, columns), key=_key)
    want = sorted(spark_rows(want_df, columns), key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:show]
        missing = [r for r in want if r not in gs][:show]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")
