"""Helpers shared by the tests: data folders, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from starloom.schemas import RAW_WITH_FIXES

RAW_NAMES = [*[s.name for s in RAW_WITH_FIXES], "crm_sales_loads"]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, columns=None):
    """Compare two (columns, rows) results as multisets, after normalizing numbers and dates."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns differ: {a_cols} vs {e_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in a_rows)
    e = Counter(tuple(_norm(v) for v in r) for r in e_rows)
    if a != e:
        extra = list((a - e).elements())[:5]
        missing = list((e - a).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} vs {sum(e.values())}; unexpected {extra}; missing {missing}"
        )
