"""Result comparison helpers: a Spark frame against DuckDB SQL over the same tables."""

import datetime as dt
import math

import duckdb

TABLE_NAMES = ("sensor_messages", "bronze_readings", "silver_readings", "gold_alerts", "incidents")


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("n", float(v))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("s",) + tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return ("s",) + tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v))
    return ("x", str(v))


def _sort_key(row):
    return tuple(("n", float(f"{c[1]:.6g}")) if c[0] == "n" else c for c in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b, rel=1e-7):
    if a == b:
        return True
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == "n" and y[0] == "n" and math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-12):
            continue
        if x[0] == "s" and y[0] == "s" and _close(x, y, rel):
            continue
        return False
    return True


def assert_same_rows(df, sql: str, root: str):
    """The frame and the SQL give the same multiset of rows (floats within a relative 1e-7)."""
    cols, expected = duckdb_rows(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, mismatches[:5]
