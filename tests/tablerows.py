"""Rows of reference SQL and of DataFrames, and their comparison."""

from __future__ import annotations

from pathlib import Path

import duckdb

TABLES = (
    "purchases attendance cities city_years books authors venue_hours venues_flat venues_nested "
    "rated_books campuses census zip_county population part supplier nation region"
).split()


def duck(folder: str, sql: str):
    """Run reference SQL in DuckDB over the Parquet tables of ``folder``; rows as tuples."""
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _sort_key(r: tuple) -> tuple:
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    key = _sort_key
    na = sorted([tuple(_norm(v) for v in r) for r in a], key=key)
    nb = sorted([tuple(_norm(v) for v in r) for r in b], key=key)
    return na == nb
