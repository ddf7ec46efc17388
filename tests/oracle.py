"""Run a query's SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "fileset",
    "filesetentry",
    "originalfile",
    "image",
    "datasetimagelink",
    "dataset",
    "projectdatasetlink",
    "project",
    "experimenter",
    "experimentergroup",
    "event_log",
    "fileset_catalog",
)


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(table_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def canonical(value, digits: int = 9):
    if hasattr(value, "asDict"):
        return {k: canonical(v, digits) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: canonical(v, digits) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [canonical(v, digits) for v in value]
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return str(value.normalize()) if value == value.to_integral_value() else str(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def row_keys(rows, cols=None, digits: int = 9) -> list[str]:
    out = []
    for r in rows:
        d = r.asDict(recursive=False) if hasattr(r, "asDict") else dict(zip(cols, r))
        out.append(json.dumps(canonical(d, digits), sort_keys=True, default=str))
    return sorted(out)


def compare(df, sql: str, table_dir: str, digits: int = 9) -> None:
    """Assert that ``df`` and ``sql`` return the same rows (any order), columns and names."""
    cols, expected = duckdb_rows(sql, table_dir)
    assert df.columns == cols, (df.columns, cols)
    got = row_keys(df.collect(), digits=digits)
    want = row_keys(expected, cols, digits=digits)
    if got != want:
        extra = sorted(set(got) - set(want))[:3]
        missing = sorted(set(want) - set(got))[:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; unexpected {extra}; missing {missing}")
