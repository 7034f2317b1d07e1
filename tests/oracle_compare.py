"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["images", "images_legacy", "submissions", "photo_files", "exif_tags",
          "annotation_edits", "location_edits", "gazetteer", "folders", "rules"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(_norm(d[c], digits) for c in columns))
    return sorted(out, key=repr)


def _key(row):
    return repr(tuple("<float>" if isinstance(v, float) else v for v in row))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df, con, sql):
    """(ok, message) after comparing as multisets of rows; doubles are compared
    with a relative tolerance of 1e-9 (sums of doubles depend on their order)."""
    columns = df.columns
    got = sorted(rows_of_spark(df, columns, 12), key=lambda r: (_key(r), repr(r)))
    want = sorted(rows_of_duck(con, sql, columns, 12), key=lambda r: (_key(r), repr(r)))
    if len(got) == len(want) and all(
            len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
            for a, b in zip(got, want)):
        return True, f"{len(got)} rows"
    bad = [(a, b) for a, b in zip(got, want) if not all(_close(x, y) for x, y in zip(a, b))]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; first differences {bad[:3]}"
