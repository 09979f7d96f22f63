"""Comparison of a Spark result with a DuckDB result, row by row after sorting by key."""

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(pdf: pd.DataFrame, columns, keys):
    records = [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
    key_idx = [columns.index(k) for k in keys]
    return sorted(records, key=lambda r: tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in key_idx))


def assert_same(spark_df, duck_con, sql, keys, rel=1e-9, abs_tol=1e-9, columns=None, ordered=False):
    """Spark DataFrame and DuckDB query give the same rows (columns by name)."""
    left = spark_df.toPandas()
    right = duck_con.execute(sql).df()
    columns = columns or list(left.columns)
    missing = [c for c in columns if c not in right.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if ordered:
        lrows = [tuple(_norm(v) for v in r) for r in left[columns].itertuples(index=False, name=None)]
        rrows = [tuple(_norm(v) for v in r) for r in right[columns].itertuples(index=False, name=None)]
    else:
        lrows, rrows = rows_of(left, columns, keys), rows_of(right, columns, keys)
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        for c, x, y in zip(columns, a, b):
            assert _close(x, y, rel, abs_tol), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n{a}\n{b}"
