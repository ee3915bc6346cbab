"""Shared test helpers: table folders, DuckDB views over them, and comparable result rows."""

from __future__ import annotations

import os

import duckdb

from pointsmith.sources.tables import SCHEMAS


def data_dir(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(v):
    """Comparable form of a result value: rounded floats, sorted maps and struct lists."""
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((normalise(k), normalise(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, sorted((tuple(normalise(x) for x in r) for r in res.fetchall()), key=repr)
