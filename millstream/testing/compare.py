"""Compare a Spark DataFrame with the result of expected-result SQL over the same Parquet tables.

Both sides are normalised before comparing: timestamps become epoch
microseconds, dates become days since the epoch, floats are compared with a
relative tolerance, and rows are compared as multisets (order ignored).
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

TABLES = [
    "sensor_messages",
    "reading_archive",
    "equipment_roster",
    "view_updates",
    "console_lines",
    "maintenance_log",
    "service_history",
    "documents",
]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = '"' + n.replace('"', '""') + '"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"({q} - DATE '1970-01-01') AS {q}")
        else:
            exprs.append(q)
    con.register("_result_rel", rel)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM _result_rel").fetchall()
    return names, [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0:
        return 0.0
    return v


def _split(row):
    """Non-float values (the match key) and float values (compared with a tolerance)."""
    key, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            key.append("<float>")
            floats.append(v)
        else:
            key.append(v)
    return tuple(key), tuple(floats)


def _close(a: tuple, b: tuple, rel: float) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
            return False
    return True


def compare(df: DataFrame, sql: str, root: str, rel: float = 1e-9) -> list[str]:
    """Problems found comparing ``df`` with ``sql``; empty when they agree.

    Rows are matched on their non-float columns; rows sharing those are
    paired in sorted order and their floats compared with relative
    tolerance ``rel``.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return [f"columns differ: spark={s_cols} sql={d_cols}"]
    if len(s_rows) != len(d_rows):
        return [f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}"]
    groups: dict = {}
    for side, rows in ((0, s_rows), (1, d_rows)):
        for r in rows:
            k, f = _split(r)
            groups.setdefault(k, ([], []))[side].append(f)
    bad = []
    for k, (a, b) in groups.items():
        if len(a) != len(b):
            bad.append((k, len(a), len(b)))
            continue
        for x, y in zip(sorted(a, key=lambda t: [(math.isnan(v), v) for v in t]),
                        sorted(b, key=lambda t: [(math.isnan(v), v) for v in t])):
            if not _close(x, y, rel):
                bad.append((k, x, y))
                break
    if bad:
        return [f"rows differ: spark={len(s_rows)} sql={len(d_rows)}; first differences {bad[:5]}"]
    return []
