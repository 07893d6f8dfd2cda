"""Tagging timestamped rows with the validity intervals (terms) they fall in.

A term is a closed interval of whole days: a row is inside when its timestamp
lies between the start date at 00:00 and the end date at 00:00, both included.
An open term ends on the day after the report's ``as_of`` date.

Terms may overlap, even under one name. So time is cut at every border of a term:
each piece between two borders knows all the terms that cover it, and a row joins
exactly one piece, whatever the number of its terms. The join matches on the calendar
year first and then on the bounds, so Spark chooses how to run it from the sizes it sees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import columns as C
from rollcall.functions import vocabulary as V


def term_intervals(terms: DataFrame, as_of: str, with_all_terms: bool) -> DataFrame:
    """(term_name, start_date, end_date, all_terms, lo, hi) for the model terms.

    ``lo`` and ``hi`` are the inclusive timestamp bounds.  With
    ``with_all_terms`` the all-time option is added, from 1970-01-01 to the day
    after ``as_of``.  ``end_date`` stays NULL for an open term.
    """
    out = terms.select("term_name", "start_date", "end_date", F.lit(False).alias("all_terms"))
    if with_all_terms:
        out = out.unionByName(all_terms_option(terms.sparkSession, as_of)
                              .withColumn("all_terms", F.lit(True)))
    return with_bounds(out.distinct(), as_of)


def all_terms_option(spark, as_of: str) -> DataFrame:
    """The single 'all terms' option row."""
    return spark.range(1).select(
        F.lit(V.ALL_TERMS).alias("term_name"),
        F.lit(V.ALL_TERMS_START).cast("date").alias("start_date"),
        F.date_add(F.lit(as_of).cast("date"), 1).alias("end_date"),
    )


def with_bounds(options: DataFrame, as_of: str) -> DataFrame:
    return options.withColumns({
        "lo": C.day_start("start_date"),
        "hi": C.day_start(C.interval_end("end_date", as_of)),
    })


#: The least step between two timestamps, by which closed intervals become half-open ones.
_STEP = "INTERVAL '0.000001' SECOND"


def elementary_intervals(intervals: DataFrame) -> DataFrame:
    """Time cut at every border: (since, until, covering), with the intervals that cover each piece.

    A piece starts at since and ends before until. Pieces don't overlap, and those that
    nothing covers are left out. Intervals that end before they start cover nothing.
    The intervals are the terms of a parliament: few enough for one row.
    """
    step = F.expr(_STEP)
    known = intervals.where("lo <= hi").agg(F.collect_list(F.struct(*intervals.columns)).alias("all"))
    borders = F.array_sort(F.array_distinct(F.flatten(F.transform("all", lambda t: F.array(t["lo"], t["hi"] + step)))))
    pieces = known.withColumn("borders", borders).select("all", "borders", F.posexplode("borders").alias("i", "since"))
    return (pieces.withColumn("until", F.get("borders", F.col("i") + 1))
            .select("since", "until", F.filter("all", lambda t: (t["lo"] <= F.col("since")) & (t["hi"] >= F.col("since"))).alias("covering"))
            .where("until is not null and size(covering) > 0"))


def _covered(rows: DataFrame, intervals: DataFrame, ts_col: str, how: str, what: Column) -> DataFrame:
    """Rows with ``what`` of their piece in the column _found; NULL times are in no piece."""
    ts = F.col(ts_col)
    last = F.col("until") - F.expr(_STEP)
    by_year = elementary_intervals(intervals).select(
        "since", "until", what.alias("_found"), F.explode(F.sequence(F.year("since"), F.year(last))).alias("_year"))
    inside = (ts >= F.col("since")) & (ts < F.col("until"))
    return (rows.withColumn("_row_year", F.year(ts)).join(by_year, (F.col("_row_year") == F.col("_year")) & inside, how)
            .drop("_year", "_row_year", "since", "until"))


def tag_intervals(rows: DataFrame, intervals: DataFrame, ts_col: str = "vote_time") -> DataFrame:
    """Every (row, interval) pair with ``lo <= ts <= hi``; NULL times never match.

    A row on a boundary at exactly 00:00 pairs with both adjoining intervals.
    The interval columns are appended to the row's columns.
    """
    found = _covered(rows, intervals, ts_col, "inner", F.col("covering"))
    return found.select(*rows.columns, F.explode("_found").alias("_found")).select(*rows.columns, "_found.*")


def tag_names(rows: DataFrame, intervals: DataFrame, ts_col: str = "vote_time", how: str = "inner") -> DataFrame:
    """Every row with each ``term_name`` that it falls in, once per name however many intervals have it.

    With ``how="left"`` a row inside no interval is kept once, with a NULL name.
    """
    explode = F.explode_outer if how == "left" else F.explode
    return with_names(rows, intervals, ts_col, how).select(*rows.columns, explode("term_names").alias("term_name"))


def with_names(rows: DataFrame, intervals: DataFrame, ts_col: str = "vote_time", how: str = "inner") -> DataFrame:
    """Every row once, with the distinct names of the intervals that it falls in as the array ``term_names``."""
    names = F.array_distinct(F.transform("covering", lambda t: t["term_name"]))
    return _covered(rows, intervals, ts_col, how, names).select(*rows.columns, F.col("_found").alias("term_names"))
