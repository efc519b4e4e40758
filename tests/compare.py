"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("users", "businesses", "reviews", "tips", "photos", "checkins", "ratings", "holdout", "lexicon", "business_history", "listings")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        items = [_norm(x) for x in v]
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted(items, key=repr))
        return tuple(items)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if type(v).__name__ in ("Timestamp", "datetime"):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if type(v).__name__ == "date":
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if v is pd.NaT:
        return None
    return v


def _rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c].asDict() if hasattr(r[c], "asDict") else r[c]) for c in df.columns))
    return out


def _rows_of_pandas(pdf: pd.DataFrame, columns: list[str], date_columns: set[str]) -> list[tuple]:
    out = []
    pdf = pdf[columns].copy()
    for c in date_columns:
        pdf[c] = pdf[c].map(lambda x: None if pd.isna(x) else pd.Timestamp(x).date())
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, tuple)) and type(x).__name__ != "ndarray" and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, reference: pd.DataFrame, tol: float = 1e-6) -> None:
    columns = spark_df.columns
    assert list(reference.columns) == columns, (list(reference.columns), columns)
    got = sorted(_rows_of_spark(spark_df), key=_key)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    want = sorted(_rows_of_pandas(reference, columns, dates), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
