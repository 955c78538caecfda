"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

LANDED_TABLES = ("bar_lines", "fetch_log", "ticker_list", "model_pairs")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the landed tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(
    spark_cols: list[str],
    spark_rows: list[tuple],
    ref_cols: list[str],
    ref_rows: list[tuple],
    keys: list[str] | None = None,
    rel: float = 1e-9,
    abs_tol: float = 1e-12,
) -> None:
    """Assert equal columns and rows, ignoring row order; doubles compared with tolerance."""
    assert [c.lower() for c in spark_cols] == [c.lower() for c in ref_cols], (spark_cols, ref_cols)
    assert len(spark_rows) == len(ref_rows), f"row count {len(spark_rows)} != {len(ref_rows)}"
    idx = [spark_cols.index(k) for k in keys] if keys else list(range(len(spark_cols)))

    def prep(rows):
        normed = [tuple(_norm(v) for v in r) for r in rows]
        return sorted(normed, key=lambda r: _sort_key([r[i] for i in idx]) + _sort_key(r))

    a_rows, b_rows = prep(spark_rows), prep(ref_rows)
    for n, (a, b) in enumerate(zip(a_rows, b_rows)):
        for c, x, y in zip(spark_cols, a, b):
            assert _close(x, y, rel, abs_tol), f"row {n} column {c}: {x!r} != {y!r}\n{a}\n{b}"


def assert_df_matches_sql(df, con, sql: str, keys: list[str] | None = None, **tol) -> None:
    rows = [tuple(r) for r in df.collect()]
    ref_cols, ref_rows = duck_rows(con, sql)
    assert_rows_match(df.columns, rows, ref_cols, ref_rows, keys=keys, **tol)
