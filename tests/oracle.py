"""Compare Spark results with DuckDB statements over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "offense_codes",
    "incidents",
    "weblog_lines",
    "passengers_train",
    "passengers_test",
    "documents",
    "pages",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize(con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert df.columns == columns
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


# DuckDB type names and the Spark types they stand for.
DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": ("timestamp", "timestamp_ntz"),
    "VARCHAR[]": "array<string>",
}


def assert_same_schema(df, con, sql: str):
    """Column names and types of ``df`` equal those of the DuckDB statement."""
    want = con.execute(f"DESCRIBE {sql}").fetchall()
    got = df.dtypes
    assert [c for c, _ in got] == [r[0] for r in want]
    for (c, t), r in zip(got, want):
        expected = DUCK_TO_SPARK.get(r[1], r[1])
        assert t in expected if isinstance(expected, tuple) else t == expected, (c, t, r[1])
