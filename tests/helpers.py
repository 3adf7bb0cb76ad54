"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    recs = [dict(zip(names, r)) for r in data]
    return rows_of(recs, columns)


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v if not isinstance(v, float) else round(v, 6)))
                 for v in row)


def assert_same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    """Multiset equality of two row lists, floats within a tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                if isinstance(u, dt.date) and not isinstance(u, dt.datetime) and isinstance(v, dt.datetime):
                    v = v.date()
                assert u == v, (x, y)
