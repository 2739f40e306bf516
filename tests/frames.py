"""Comparison helpers: run SQL in DuckDB over raw tables and compare with Spark results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = [
    "dishes", "sale_tickets", "sale_items", "dish_prices", "predictions", "app_users", "seasonal_factors",
    "ml_models", "model_training_history", "model_manifests", "job_requests",
]


def duck(base_dir: str, sql: str):
    """Run ``sql`` in DuckDB over the raw tables of ``base_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if type(v).__name__ == "Decimal":
        v = float(v)
    if type(v).__name__ == "Timestamp":
        v = v.to_pydatetime()
    return v


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if type(a).__name__ == "datetime" and type(b).__name__ == "date":
        a = a.date()
    if type(b).__name__ == "datetime" and type(a).__name__ == "date":
        b = b.date()
    return a == b


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.3f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def assert_frames_match(spark_df, expected_pdf, columns=None, rel=1e-9, abs_=1e-6):
    """Compare a Spark result with a pandas frame as multisets of rows, with float tolerance."""
    columns = columns or list(expected_pdf.columns)
    got = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    exp = [tuple(r) for r in expected_pdf[columns].itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        ok = all(_same(a, b, rel, abs_) for a, b in zip(g, e))
        assert ok, f"row differs:\n got {g}\n exp {e}"
