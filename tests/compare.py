"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "market_pages",
    "market_records",
    "asset_mapping",
    "loaded_assets",
    "loaded_prices",
    "loaded_calendar",
    "loaded_categories",
    "loaded_platforms",
    "page_deliveries",
]


def data_dir(scale: str) -> str:
    """A scale's table folder below TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    msgs = [f"spark {len(a)} rows, duckdb {len(b)} rows"]
    msgs += [f"only spark: {r}" for r in sorted(sa - sb, key=repr)[:limit]]
    msgs += [f"only duckdb: {r}" for r in sorted(sb - sa, key=repr)[:limit]]
    return msgs
