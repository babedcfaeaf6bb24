"""Compare a Spark result with a SQL statement evaluated by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("meetings", "agenda_pages", "calendar_feed", "title_stop_words")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key of the exact (non-float) values; None sorts first."""
    return tuple(
        (0, "") if v is None else (1, "") if isinstance(v, float) else (2, repr(v))
        for v in row
    )


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_match(got, want, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row lists are equal as multisets, floats within tolerance."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        exact_g = Counter(_key(r) + tuple(v for v in r if not isinstance(v, float)) for r in got)
        exact_w = Counter(_key(r) + tuple(v for v in r if not isinstance(v, float)) for r in want)
        return (
            f"{len(got)} rows, expected {len(want)}; missing e.g. {list(exact_w - exact_g)[:3]}; "
            f"extra e.g. {list(exact_g - exact_w)[:3]}"
        )
    order = lambda r: tuple(repr(v) if not isinstance(v, float) else "" for v in r)
    got.sort(key=order)
    want.sort(key=order)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)):
            return f"row differs: got {g}, expected {w}"
    return None


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    problem = rows_match([tuple(r) for r in spark_df.collect()], expected, rel=rel)
    assert problem is None, problem
