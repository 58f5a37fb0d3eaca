"""Comparing a DataFrame with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = [
    "forum_posts", "post_votes", "forum_export_lines", "text_lines", "exam_scores", "price_lines",
    "shop_customers", "shop_orders", "region_sales", "loans", "loan_ratings", "loan_payments",
]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, t + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Decimals as floats; structs as tuples, also within lists."""
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, dict | tuple):
        return tuple(_norm(x) for x in (v.values() if isinstance(v, dict) else v))
    return float(v) if isinstance(v, decimal.Decimal) else v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got, want = (sorted((_norm(tuple(row)) for row in rows), key=_key) for rows in (got, want))
    for x, y in zip(got, want):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None) == (v is None), f"{x} != {y}"
                if u is not None:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    rel = connect(tables_dir).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows([tuple(r) for r in df.collect()], [tuple(r) for r in rel.fetchall()])
