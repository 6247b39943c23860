"""Positions, running maxima and neighbours over range slices equal their one-window definitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stagehand.operators.ordering import max_before, neighbour, positions
from tests.helpers import spark_rows


def _rows():
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        # One hot group holds most rows; a NULL group and small groups follow.
        g = "hot" if i % 3 else rnd.choice([None, "a", "b", "c"])
        v = rnd.choice([None, rnd.randint(0, 50)])
        rows.append((i, g, rnd.randint(0, 20), v))
    return rows


SCHEMA = "id int, g string, t int, v int"


def test_positions_equal_row_number(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    order = [F.col("t"), F.col("id")]
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    for slices in (1, 3, 16):
        got = positions(df, ["g"], order, slices=slices)
        assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_positions_without_groups(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    order = [F.desc("t"), F.asc("id")]
    got = positions(df, [], order, slices=7).select("id", "position")
    expected = sorted(_rows(), key=lambda r: (-r[2], r[0]))
    assert sorted(tuple(r) for r in got.collect()) == sorted((r[0], i + 1) for i, r in enumerate(expected))


def test_max_before_equals_window(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    order = ["t", "id"]
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    for slices in (1, 5, 32):
        got = max_before(df, ["g"], order, "v", "m", slices=slices)
        assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_neighbour_equals_lag_and_lead(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    value, w = F.struct("v", "t"), Window.partitionBy("g").orderBy("t", "id")
    for following, shift in ((False, F.lag), (True, F.lead)):
        want = df.withColumn("beside", shift(value).over(w)).select("id", "g", "t", "v", "beside.*")
        for slices in (1, 3, 16, 300):
            got = neighbour(df, ["g"], ["t", "id"], value, "beside", following, slices)
            assert spark_rows(got.select("id", "g", "t", "v", "beside.*")) == spark_rows(want)
    assert neighbour(df.limit(0), ["g"], ["t", "id"], value, "beside").count() == 0


def test_neighbour_sends_rows_by_group_once(spark):
    got = neighbour(spark.createDataFrame(_rows(), SCHEMA), ["g"], ["t", "id"], F.struct("v"), "beside")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(g#") == 1


def test_no_row_is_lost_beside_an_unused_wide_column(spark):
    rows = spark.range(30_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.repeat(F.col("id").cast("string"), 20).alias("text")
    )
    got = positions(rows, ["g"], ["v"]).groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("m"))
    assert {tuple(r) for r in got.collect()} == {(g, 10_000, 10_000, 10_000) for g in range(3)}
