"""Order-free comparison of a Spark result with the DuckDB result of the same query."""

import math

import duckdb
import pandas as pd

TABLES = ["applicants", "bureau_reports", "model_scores", "model_runs", "bin_plan"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp) and v == v.normalize():  # DuckDB hands dates over as midnights
        return v.date()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same(spark_rows: pd.DataFrame, ref_rows: pd.DataFrame) -> None:
    assert list(spark_rows.columns) == list(ref_rows.columns), (list(spark_rows.columns), list(ref_rows.columns))
    left = rows_of(spark_rows, spark_rows.columns)
    right = rows_of(ref_rows, ref_rows.columns)
    assert len(left) == len(right), (len(left), len(right))
    for x, y in zip(left, right):
        assert all(close(a, b) for a, b in zip(x, y)), (x, y)
