"""Run expected-result SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _plain(v, digits: int | None = None):
    """A comparable value: UTC-naive datetimes, tuples for rows and arrays."""
    if isinstance(v, float):
        if math.isnan(v):
            return v if digits is None else "nan"
        return v if digits is None else round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_plain(x, digits) for x in v)
    return v


def normalise(rows, digits: int | None = 6) -> Counter:
    return Counter(tuple(_plain(x, digits) for x in r) for r in rows)


def diff(spark_rows, duck: list[tuple], limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(spark_rows, duck: list[tuple]) -> bool:
    """Equal multisets of rows, floats equal to about nine significant digits.

    Rows are matched after rounding floats to six places; rows that differ
    only because a value sits on a rounding boundary are matched again by
    sorting on a coarser rounding and comparing the unrounded values.
    """
    if normalise(spark_rows) == normalise(duck):
        return True
    left = sorted(normalise(spark_rows, None).elements(), key=lambda r: repr(_plain(r, 3)))
    right = sorted(normalise(duck, None).elements(), key=lambda r: repr(_plain(r, 3)))
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))
