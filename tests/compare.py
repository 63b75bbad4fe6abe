"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=9):
    got, want = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
