"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

STUDY_TABLES = ["dm", "ex", "ds", "ae", "suppdm", "suppds", "suppae", "xport_files"]

DUCK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "BOOLEAN": "boolean",
    "BLOB": "binary",
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STUDY_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(df, con, sql: str, ordered: bool = False) -> None:
    """Assert that ``df`` and the SQL give the same columns, types and rows."""
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert df.columns == duck_cols, (df.columns, duck_cols)
    assert spark_types == duck_types, list(zip(df.columns, spark_types, duck_types))
    expected = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    if not ordered:
        expected.sort(key=_key)
        got.sort(key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
