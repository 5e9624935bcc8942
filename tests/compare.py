"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ["chart_of_accounts", "accounts", "journal_entries", "settlements", "settlement_events",
                  "mpc_signatures", "signing_calls", "signing_shares", "outbox_events", "bus_messages", "api_requests", "role_permissions",
                  "actor_roles", "watchlist_entries"]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in sorted(v.items())})
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return bool(v)
    return v


def spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(df, con, sql):
    """Compare on the columns the SQL returns (columns it leaves open, such as
    generated ids, are not compared)."""
    columns = con.sql(sql).columns
    got, want = spark_rows(df.select(*columns), columns), duck_rows(con, sql, columns)
    if got != want:
        g, w = set(got), set(want)
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"extra {sorted(g - w, key=repr)[:5]}; missing {sorted(w - g, key=repr)[:5]}")
    return len(got)
