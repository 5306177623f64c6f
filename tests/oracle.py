"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb

RAW_TABLES = [
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "products",
    "sellers",
    "geolocation",
    "product_category_translation",
]

SQL_DIRS = [
    Path(__file__).resolve().parent.parent / "commerce_lake" / sub
    for sub in ("plans", "streaming", "operators")
]


def sql_path(name: str) -> Path | None:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    return None


def reference_sql(name: str) -> str:
    """Full DuckDB statement: the shared silver WITH list plus the query's own part."""
    shared = (SQL_DIRS[0] / "silver_tables.sql").read_text()
    own = sql_path(name).read_text()
    shared_body = "\n".join(l for l in shared.splitlines() if not l.startswith("--"))
    return "WITH " + shared_body + ",\n" + own


def duckdb_result(data_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def compare(spark_df, data_dir: str, name: str, ordered: bool = False) -> None:
    """Assert the Spark result equals the reference SQL's rows (as a multiset unless ordered)."""
    got_cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want_cols, want_rows = duckdb_result(data_dir, name)
    want = [tuple(_norm(x) for x in r) for r in want_rows]
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{name}: {len(bad)} of {len(got)} rows differ, first {bad[:3]}"
