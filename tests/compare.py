"""Helpers to compare Spark results with DuckDB results of the SQL statements kept beside each query."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("mail_archive", "mail_files", "mail_json", "mail_threads", "staff_lines", "role_lines")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if hasattr(v, "asDict"):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            items = zip(v["key"], v["value"])
        else:
            items = v.items()
        return ("m", tuple(sorted((norm(k), norm(x)) for k, x in items)))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    return [tuple(norm(x) for x in r) for r in cur.fetchall()], [d[0] for d in cur.description]


def same_rows(a, b):
    key = lambda r: repr(r)
    return sorted(a, key=key) == sorted(b, key=key)
