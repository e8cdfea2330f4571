"""Helpers to compare a Spark result with a DuckDB statement over the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import os

FEED_TABLES = ("loan_types", "credit_scores", "job_categories", "borrowers", "loan_products", "applications",
               "loans", "data_load_status")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with one view per feed Parquet file under ``root``."""
    import duckdb

    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", str(v))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff_rows(left, right, limit: int = 5) -> str:
    """Human-readable multiset difference of two row lists ('' when equal)."""
    from collections import Counter

    a, b = Counter(normalise(left)), Counter(normalise(right))
    only_a, only_b = list((a - b).elements()), list((b - a).elements())
    if not only_a and not only_b:
        return ""
    return (f"{len(only_a)} rows only in the first, {len(only_b)} only in the second\n"
            f"first: {only_a[:limit]}\nsecond: {only_b[:limit]}")
