"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "claims",
    "cat_overrides",
    "peril_map",
    "premiums",
    "expense_loads",
    "policies",
    "policy_groups",
    "policy_movements",
    "finance_plan",
    "selected_pattern",
    "claims_archive",
    "finance_plan_archive",
)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _canon(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value.replace(tzinfo=None)
    if hasattr(value, "to_pydatetime"):
        return _canon(value.to_pydatetime(), digits)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_canon(v, digits) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _canon(value.item(), digits)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def canonical_rows(rows, columns, digits: int = 10):
    out = [tuple(_canon(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duckdb_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()], cols


def diff(spark_df, con, sql, digits: int = 10):
    """Empty string when equal, else a short description of the difference."""
    columns = spark_df.columns
    s_rows = canonical_rows(spark_rows(spark_df), columns, digits)
    d_raw, d_cols = duckdb_rows(con, sql)
    missing = [c for c in columns if c not in d_cols]
    if missing:
        return f"SQL lacks columns {missing}"
    d_rows = canonical_rows(d_raw, columns, digits)
    if s_rows == d_rows:
        return ""
    s_set, d_set = s_rows, d_rows
    only_s = [r for r in s_set if r not in d_set][:3]
    only_d = [r for r in d_set if r not in s_set][:3]
    return f"rows spark={len(s_rows)} sql={len(d_rows)}; only spark {only_s}; only sql {only_d}"
