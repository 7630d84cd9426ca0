"""Comparison helpers: Spark results against DuckDB SQL or hand-computed rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW = ["traces", "address_labels", "block_times", "block_responses", "kline_pages", "query_executions"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in RAW:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, columns, key_len, rel=1e-9):
    """Compare as multisets ordered by the first ``key_len`` columns."""
    ours = sorted(rows_of(spark_df, columns), key=lambda r: tuple(str(x) for x in r[:key_len]))
    theirs = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=lambda r: tuple(str(x) for x in r[:key_len]))
    assert len(ours) == len(theirs), f"row counts differ: {len(ours)} vs {len(theirs)}"
    for a, b in zip(ours, theirs):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n  spark  {a}\n  duckdb {b}"


def assert_matches_sql(spark_df, con, sql, key_len, rel=1e-9):
    rel_ = con.sql(sql)
    columns = spark_df.columns
    assert [c for c in rel_.columns] == columns, f"columns differ: {rel_.columns} vs {columns}"
    assert_same_rows(spark_df, rel_.fetchall(), columns, key_len, rel)
