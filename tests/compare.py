"""Compare a Spark result with DuckDB SQL over the same tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["gaze_raw", "gaze_stream", "session_controls", "snapshot_log", "stimulus_catalog",
          "eeg_epochs", "eeg_labels", "gaze_trials", "fusion_readings"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, cols, digits):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, dict)) and not hasattr(v, "tolist")
                                        and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=repr)


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 4, rel: float = 1e-7):
    """Same multiset of rows; floats equal within ``rel`` (rows are ordered on rounded values)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    for frame in (got, expected):
        for c in cols:
            if pd.api.types.is_datetime64_any_dtype(frame[c]) and getattr(frame[c].dt, "tz", None) is not None:
                frame[c] = frame[c].dt.tz_localize(None)
    full_a = rows_of(got, cols, 15)
    full_b = rows_of(expected, cols, 15)
    assert len(full_a) == len(full_b), (len(full_a), len(full_b))
    key = lambda r: repr(tuple(_norm(v, digits) if isinstance(v, (float, tuple)) else v for v in r))
    a, b = sorted(full_a, key=key), sorted(full_b, key=key)
    mism = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mism, mism[:5]
