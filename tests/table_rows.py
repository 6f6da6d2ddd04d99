"""Table folders and row comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

TABLES = ["dose_records", "municipal_dose_records", "regions", "population_sheet", "census_sheet", "case_releases"]


def data_folder(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return _norm(float(v)) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, sql_columns, sql_rows, rel_tol=1e-9):
    """The Spark result and the SQL result hold the same multiset of rows."""
    assert list(spark_df.columns) == list(sql_columns), (spark_df.columns, sql_columns)
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(sql_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
