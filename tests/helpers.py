"""Comparison helpers shared by the tests."""

import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want, label=""):
    a, b = bag(got), bag(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{label}: {len(a)} vs {len(b)} rows; only in spark {list(sa - sb)[:3]}; only in sql {list(sb - sa)[:3]}"
        )


def duck(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con
