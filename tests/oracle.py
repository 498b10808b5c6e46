"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd

from tests.conftest import duck_for


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sortable(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return x


def sort_key(row):
    """Non-float columns first, then floats rounded, so tiny float noise does
    not change the pairing of rows."""
    exact = [x for x in row if not isinstance(x, float)]
    floats = [x for x in row if isinstance(x, float)]
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in exact + floats)


def assert_matches_sql(df, sql: str, folder: str, rel=1e-6):
    columns = df.columns
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    con = duck_for(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    g = sorted(got, key=sort_key)
    w = sorted(want, key=sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for a, b in zip(g, w):
        for x, y, name in zip(a, b, columns):
            if isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), f"{name}: {x} vs {y}"
                for xe, ye in zip(x, y):
                    if isinstance(xe, float) or isinstance(ye, float):
                        assert xe is not None and ye is not None and math.isclose(xe, ye, rel_tol=rel, abs_tol=1e-6), f"{name}: {x} vs {y}"
                    else:
                        assert xe == ye, f"{name}: {x} vs {y}"
            elif isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{name}: {x} vs {y} in {a} / {b}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{name}: {x} vs {y} in {a} / {b}"
            else:
                assert x == y, f"{name}: {x!r} vs {y!r} in {a} / {b}"
