"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("yellow_trips", "yellow_trips_reissue", "zone_lookup", "vendor_seed", "payment_seed",
          "trip_feed")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sortable(x):
    if isinstance(x, float):
        return ("n", "nan") if math.isnan(x) else ("n", round(x, 6))
    if isinstance(x, (int, decimal.Decimal)) and not isinstance(x, bool):
        return ("n", round(float(x), 6))
    if isinstance(x, tuple):
        return ("t", str(x))
    return (type(x).__name__, x)


def _key(row):
    return tuple((x is None, _sortable(x) if x is not None else ("", 0)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, columns) -> list[str]:
    """Differences between two row multisets (order ignored), as messages."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    out = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if not _close(x, y):
                out.append(f"{c}: spark={x!r} sql={y!r} in {ra}")
                break
        if len(out) > 5:
            break
    return out


def compare(df, sql: str, root: str) -> list[str]:
    """Run ``sql`` on DuckDB and diff it with the rows of Spark DataFrame ``df``."""
    con = duck(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return [f"columns {df.columns} != {cols}"]
    return diff([tuple(r) for r in df.collect()], duck_rows, cols)
