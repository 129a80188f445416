"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "deaths", "vaccinations", "housing", "movies", "purchase_rows",
    "channel_pages", "playlist_pages", "video_pages", "comment_pages",
    "documents", "benchmark", "embeddings",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(row):
    """Sort key that puts rows differing only in the last float digits next to each other."""
    return tuple((x is None, f"{x:.3g}" if isinstance(x, float) else repr(x)) for x in row)


def assert_same_rows(got, want, ordered: bool = False) -> None:
    """Same rows (as a multiset unless ``ordered``); floats equal to a relative 1e-6."""
    if ordered:
        assert len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want)), (got[:5], want[:5])
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())
    extra = list((g - w).elements())
    if missing or extra:
        pairs = zip(sorted(extra, key=_coarse), sorted(missing, key=_coarse))
        same = len(missing) == len(extra) and all(_close(a, b) for a, b in pairs)
        assert same, f"{len(got)} vs {len(want)} rows; missing {missing[:5]}; extra {extra[:5]}"
