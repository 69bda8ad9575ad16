"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = (
    "api_pages", "stg_couriers", "stg_restaurants", "stg_deliveries",
    "dds_couriers", "dds_restaurants", "dds_deliveries", "dm_courier_ledger",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    return v


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(tables_dir: str, sql: str):
    return duck(tables_dir).execute(sql).fetchall()


def _by_value(rows, columns, numeric_text):
    idx = [columns.index(c) for c in numeric_text]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                try:
                    r[i] = decimal.Decimal(r[i])
                except decimal.InvalidOperation:
                    pass
        out.append(tuple(r))
    return out


def _parsed_json(rows, columns, json_text):
    idx = [columns.index(c) for c in json_text]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True, ensure_ascii=False)
        out.append(tuple(r))
    return out


def assert_same(df, tables_dir: str, sql: str, numeric_text: tuple[str, ...] = (),
                json_text: tuple[str, ...] = ()):
    """Compare as bags of rows; ``numeric_text`` columns hold numbers as text, compared by
    value, and ``json_text`` columns hold JSON, compared parsed."""
    con = duck(tables_dir)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    got_rows = spark_rows(df)
    assert list(df.columns) == want_cols, f"columns {df.columns} != {want_cols}"
    if numeric_text:
        got_rows = _by_value(got_rows, want_cols, numeric_text)
        want_rows = _by_value(want_rows, want_cols, numeric_text)
    if json_text:
        got_rows = _parsed_json(got_rows, want_cols, json_text)
        want_rows = _parsed_json(want_rows, want_cols, json_text)
    got = normalised(got_rows)
    want = normalised(want_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"first difference at sorted row {i}: {g} != {w}"
