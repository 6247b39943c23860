"""Comparison helpers: Spark results against DuckDB SQL or Python expectations, as multisets."""

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

LIB = Path(__file__).resolve().parent.parent / "stagehand"
TABLES = ("departments", "jobs", "hired_employees", "landed_objects", "landed_lines", "arrivals")


def library_sql(rel: str) -> str:
    return (LIB / rel).read_text()


def _value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(x) for x in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return rows_of(con.sql(sql).df())


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())


def assert_same(df, sql: str, folder: str) -> None:
    got, want = spark_rows(df), duck_rows(sql, folder)
    if got != want:
        got_set, want_set = set(got), set(want)
        diff = {
            "rows": (len(got), len(want)),
            "only_spark": [r for r in got if r not in want_set][:5],
            "only_duckdb": [r for r in want if r not in got_set][:5],
        }
        raise AssertionError(diff)
