"""Numbering inside large groups equals a plain row_number over each group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators.ranking import first_k, numbered


def skewed(spark):
    # One group holds most rows, a NULL group and many small groups hold the rest.
    ids = spark.range(0, 5000)
    return ids.select(
        F.when(F.col("id") % 10 < 7, F.lit("hot"))
         .when(F.col("id") % 10 == 7, F.lit(None).cast("string"))
         .otherwise(F.concat(F.lit("g"), (F.col("id") % 37).cast("string"))).alias("grp"),
        (F.col("id") * 7919 % 1000).alias("t"),
        F.col("id"))


def test_numbered_matches_row_number(spark):
    df = skewed(spark)
    order = [F.col("t").desc(), F.col("id").asc()]
    got = {(r.grp, r.id): r.position for r in numbered(df, ["grp"], order, num_partitions=7).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {(r.grp, r.id): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want


def test_numbered_without_groups(spark):
    df = skewed(spark)
    got = [r.id for r in numbered(df, [], [F.col("id").desc()], num_partitions=5)
           .orderBy("position").collect()]
    assert got == list(range(4999, -1, -1))


def test_first_k(spark):
    df = skewed(spark)
    top = first_k(df, ["grp"], [F.col("t").desc(), F.col("id").asc()], 3)
    assert top.groupBy("grp").count().filter("count > 3").count() == 0
    assert top.filter(F.col("grp") == "hot").count() == 3
