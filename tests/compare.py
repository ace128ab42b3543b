"""Row-set comparison of a Spark result with expected-result SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from whospoke.sources.tables import TABLE_SCHEMAS


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return rel.fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    cols = df.columns
    got = normalize(spark_rows(df))
    want = normalize(duck_rows(data_dir, sql, cols))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} != duckdb {w}"
