"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["calendar", "teams", "players", "roster_slots", "crosswalk", "batting_lines",
          "pitching_lines", "pitches"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, spark_cols, duck_rows, duck_cols, show: int = 5) -> str:
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}\n"
            f"only spark: {only_a}\nonly duckdb: {only_b}")


def compare(df, root: str, sql: str) -> str:
    duck_cols, duck = duckdb_rows(root, sql)
    return diff([tuple(r) for r in df.collect()], df.columns, duck, duck_cols)
