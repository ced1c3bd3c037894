"""Compare a Spark result with the same query's reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from cargolake.plans import reference_sql

FEED_VIEWS = [
    "order_list",
    "freight_rates",
    "wh_capacities",
    "wh_costs",
    "products_per_plant",
    "plant_ports",
    "put_events",
    "catalogue_exports",
]


def duckdb_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for view in FEED_VIEWS:
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{view}.parquet')")
    rel = con.sql(reference_sql.statement(name))
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else "", _sortable(x)) for x in row)


def _sortable(x):
    if x is None:
        return ""
    n = _norm(x)
    if n[0] == "nan":
        return "~nan"
    return repr(n[1]) if not isinstance(n[1], (int, float)) else f"{n[1]:+025.10f}"


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=1e-9, abs_tol=1e-12)
    return na == nb


def assert_same_rows(spark_df, folder: str, name: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(folder, name)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), f"{name}: {len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_close(x, y) for x, y in zip(a, e)), f"{name}: {a} != {e}"
