"""Run DuckDB SQL over a folder of tables and compare with Spark rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("corpus_lines", "stopword_cells", "termstat_cells", "rating_lines", "edge_lines")


def norm(v):
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def run_sql(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_rows, duck_rows):
    a = Counter(norm(tuple(r)) for r in spark_rows)
    b = Counter(norm(tuple(r)) for r in duck_rows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert not only_spark and not only_duck, f"spark only: {only_spark}\nduckdb only: {only_duck}"
