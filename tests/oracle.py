"""Compare a Spark result with the same query answered by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    import glob
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return round(float(v), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def compare(spark_rows, duck_rows, digits: int = 9, ordered: bool = False) -> list[str]:
    a = [tuple(_norm(v, digits) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    if ordered:
        diffs = [f"row {i}: spark={x} duckdb={y}" for i, (x, y) in enumerate(zip(a, b)) if x != y]
        if len(a) != len(b):
            diffs.insert(0, f"row counts differ: spark={len(a)} duckdb={len(b)}")
        return diffs[:10]
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark={len(a)} duckdb={len(b)}")
    out += [f"only in spark: {r}" for r in only_a[:5]]
    out += [f"only in duckdb: {r}" for r in only_b[:5]]
    return out
