"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "listing_pages", "detail_pages", "envelope_files", "qa_archive",
    "registry_responses", "department_keywords",
]


def duck(sf_dir: str, tables: list[str] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables or TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    columns = columns or spark_df.columns
    got = bag(spark_df.select(*columns).collect())
    quoted = ", ".join(f'"{c}"' for c in columns)
    ref = con.execute(f"SELECT {quoted} FROM ({sql})").fetchall()
    want = bag(ref)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
