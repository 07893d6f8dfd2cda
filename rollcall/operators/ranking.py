"""Numbering rows within groups without gathering a group into one task.

``row_number()`` over ``Window.partitionBy(group)`` sends each group to a
single task, so a member who holds a large share of all ballots would make one
task sort that whole share.  ``numbered`` instead range-partitions the rows on
(group, order) so a large group is split over many tasks, numbers rows inside
each task, and adds the count of the same group's rows in earlier tasks.  Only
a small table of (task, group) counts is combined across tasks.

For top-k per group (``position <= k``) prefer ``first_k``: Spark then keeps
at most k rows per group in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import new_work_folder


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written as Parquet to a fresh shared work folder, read back.

    Every later use reads the same rows, even if an executor is lost, and
    the plan above starts from the written files.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join_key(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def numbered(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
             position_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``position`` inside each group, in ``order``.

    Rows that tie on every order key get distinct positions in an unspecified
    order among themselves.  The range-sorted rows are written once to the
    shared work folder, so both uses of them see the same task and sequence
    numbers, even after a lost executor.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order)
    ranged = stored_once(df.repartitionByRange(n, *keys)
                         .sortWithinPartitions(*keys)
                         .withColumn("_task", F.spark_partition_id())
                         .withColumn("_seq", F.monotonically_increasing_id()),
                         "numbered")
    per_task = (ranged.groupBy("_task", *group_cols)
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_task.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    o = offsets.alias("o")
    r = ranged.alias("r")
    cond = (F.col("r._task") == F.col("o._task"))
    if group_cols:
        cond = cond & _join_key(r, o, group_cols)
    out = r.join(o, cond, "inner").select(
        "r.*",
        (F.col("o._offset") + F.col("r._seq") - F.col("o._first") + 1).cast("int").alias(position_col))
    return out.drop("_task", "_seq")


def first_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
            position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based position.

    Spark plans the filtered ``row_number`` with a per-task group limit before
    the shuffle, so a large group sends at most k rows from each task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w))
            .filter(F.col(position_col) <= k))
