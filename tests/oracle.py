"""Run a query's reference SQL in DuckDB over the same Parquet tables and compare row sets."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if v is not None and type(v).__name__ == "Decimal":
        return norm(float(v))
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(folder).sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)


def diff(df, folder: str, sql: str) -> str:
    """Empty when the DataFrame and the SQL give the same columns and rows, else a short report."""
    got = spark_rows(df)
    cols, want = sql_rows(folder, sql)
    if list(df.columns) != list(cols):
        return f"columns differ: {df.columns} vs {cols}"
    if got != want:
        gs, ws = set(got), set(want)
        return (
            f"rows {len(got)} vs {len(want)}; only query: {sorted(gs - ws, key=repr)[:3]}; "
            f"only sql: {sorted(ws - gs, key=repr)[:3]}"
        )
    return ""
