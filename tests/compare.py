"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d") + " 00:00:00.000000"
    if isinstance(v, (int, np.integer)):
        return Decimal(int(v))
    if isinstance(v, Decimal):
        return v.quantize(Decimal("1e-6")).normalize() if v == v else None
    if isinstance(v, (float, np.floating)):
        return Decimal(repr(round(float(v), 6))).quantize(Decimal("1e-6")).normalize()
    return str(v)


def normalized_rows(pdf: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def compare(spark_df, sql: str, root: str) -> tuple[bool, str]:
    """(equal, message) between a Spark DataFrame and DuckDB SQL over `root`'s tables."""
    got = spark_df.toPandas()
    want = duck_connection(root).execute(sql).df()
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = normalized_rows(got), normalized_rows(want)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{len(got)} vs {len(want)} rows; only spark: {only_a}; only reference: {only_b}"
