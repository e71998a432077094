"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("task_export", "export_files", "report_requests")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def assert_same_rows(spark_df, con, sql: str):
    """The Spark result and the DuckDB statement hold the same multiset of
    rows (floats compared to six decimals) under the same column names."""
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    got = rows(spark_df.collect())
    want = rows(rel.fetchall())
    only_spark = got - want
    only_duck = want - got
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
