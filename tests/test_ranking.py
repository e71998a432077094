"""Distributed row numbering equals a brute-force window, also with one
group holding most rows and after the input is reshuffled."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from taskpulse.operators.ranking import number_rows, number_top


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None, ""])
        rows.append((group, rnd.choice([None, 0, 1, 2, 5, 10**12, -3]), i // 7, i % 7))
    return spark.createDataFrame(rows, "g string, v bigint, file_id bigint, line_no bigint")


def _brute(df, order, group):
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("want", F.row_number().over(w))


def test_grouped_numbering_matches_window(spark):
    df = _data(spark)
    order = [F.desc("v"), F.asc("file_id"), F.asc("line_no")]
    got = number_rows(df, order, group=["g"], name="pos", base=0)
    want = _brute(df, order, ["g"])
    joined = got.join(want, ["file_id", "line_no"]).where(F.col("pos") != F.col("want") - 1)
    assert got.count() == df.count()
    assert joined.count() == 0


def test_global_numbering_matches_window(spark):
    df = _data(spark).repartition(5)
    order = [F.asc("v"), F.asc("file_id"), F.asc("line_no")]
    got = number_rows(df, order)
    want = _brute(df, order, [])
    assert got.join(want, ["file_id", "line_no"]).where(F.col("position") != F.col("want")).count() == 0
    assert sorted(r.position for r in got.collect()) == list(range(1, df.count() + 1))


def test_top_keeps_order(spark):
    df = _data(spark)
    top = number_top(df.where(F.col("v").isNotNull()), [F.desc("v"), F.asc("file_id"), F.asc("line_no")], 5).collect()
    assert [r.position for r in top] == [1, 2, 3, 4, 5]
    assert all(r.v == 10**12 for r in top)
