"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, digits: int = 6):
    """A hashable, comparable form of one value: doubles rounded, structs and lists recursed."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (int,)):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), digits) + 0.0
    return v


def rows_of(rows, digits: int = 6):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def same_rows(spark_df, duck_con, sql: str, digits: int = 6):
    """Return (equal, spark rows, duckdb rows) after normalising both sides."""
    got = rows_of(spark_df.collect(), digits)
    exp = rows_of(duck_con.execute(sql).fetchall(), digits)
    return got == exp, got, exp
