"""Votes to follow up: those that scheduled loads miss, and questions by stage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import columns as C
from rollcall.sources import xml as X


def missed_votes(landed: DataFrame, raw_votes: DataFrame, mark: dt.datetime) -> DataFrame:
    """Listed votes that aren't stored and whose sitting has no start after ``mark``.

    Scheduled loads take only sittings after the mark, so these need a backfill.
    reason is 'late' for a sitting at or before the mark, 'no_start' for one listed
    without a start and 'unlisted' for one that no sitting list names.
    """
    listed = (X.extract_agenda_votes(landed).select("sitting_id", "vote_id")
              .filter(F.col("vote_id").isNotNull()).distinct()
              .join(raw_votes.select("vote_id"), "vote_id", "left_anti"))
    starts = (X.extract_sittings(landed).groupBy("sitting_id")
              .agg(F.max("start_time").alias("start_time"), F.lit(True).alias("_listed")))
    results = (landed.filter((F.col("endpoint") == "vote_results") & F.col("request_key").isNotNull())
               .select(F.col("request_key").alias("vote_id"), F.lit(True).alias("_result")).distinct())
    start = F.col("start_time")
    return (listed.join(starts, "sitting_id", "left")
            .filter(start.isNull() | (start <= F.lit(mark).cast("timestamp_ntz")))
            .join(results, "vote_id", "left")
            .select("sitting_id", "vote_id", "start_time",
                    F.when(start.isNotNull(), "late").when(F.col("_listed"), "no_start")
                    .otherwise("unlisted").alias("reason"),
                    F.col("_result").isNotNull().alias("has_result")))


def question_stages(raw_votes: DataFrame) -> DataFrame:
    """One row per question and stage: when it was voted on, how often and how it last ended.

    The last vote is the one with the latest time, then the largest vote id; of its
    stored copies the smallest row id counts.
    """
    votes = (raw_votes.withColumn("outcome", C.vote_outcome("description"))
             .groupBy("question", "stage", "vote_time", "vote_id")
             .agg(F.min(F.struct("row_id", "outcome")).alias("shown")))
    stages = votes.groupBy("question", "stage").agg(
        F.count_distinct("vote_id").alias("n_votes"),
        F.min("vote_time").alias("first_time"), F.max("vote_time").alias("last_time"),
        F.max(F.struct("vote_time", "vote_id", "shown.outcome")).alias("last"))
    order = Window.partitionBy("question").orderBy(F.col("first_time").asc_nulls_last(),
                                                   F.col("stage").asc_nulls_last())
    return stages.select("question", "stage", F.row_number().over(order).alias("stage_no"), "n_votes",
                         "first_time", "last_time", F.col("last.outcome").alias("last_outcome"))
