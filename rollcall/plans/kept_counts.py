"""Choice counts kept beside the stored votes, so that member pages need no pass over all ballots.

Facts are counted by member, choice and day. Terms begin and end at midnight, so a day's
votes fall in the same terms, but for those at midnight itself, which are counted apart.
Changed terms therefore leave the counts right.

An update counts only the ballots stored since the one before, and those that still waited
for their vote. It starts anew where votes or ballots were replaced, as a repair does. Its
rows count once it is noted, so an update that stops half-way changes nothing. Run one
update at a time, and not during a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V
from rollcall.operators import models, reports
from rollcall.plans.store import TableStore

COUNTS, COUNT_SCHEMA = "kept_counts", "member_name STRING, choice STRING, vote_time TIMESTAMP_NTZ, n BIGINT"
#: Ballots whose vote wasn't stored at the latest update.
WAITING, WAITING_SCHEMA = "waiting_ballots", "first_name STRING, last_name STRING, choice STRING, parent_id STRING"
#: Finished updates, with the segments that they wrote and the newest ones that they read.
UPDATES, UPDATE_SCHEMA = "count_updates", "number INT, starts_anew BOOLEAN, counts INT, waiting INT, raw_votes INT, raw_ballots INT"
#: After so many updates the next one merges their counts.
MERGED_AFTER = 30


def updates(store: TableStore) -> list[Row]:
    """The updates whose counts make up the present ones, oldest first."""
    if not store.exists(UPDATES):
        return []
    noted = sorted(store.read(UPDATES, UPDATE_SCHEMA).collect(), key=lambda r: r["number"])
    return noted[max(i for i, r in enumerate(noted) if r["starts_anew"]):]


def kept_counts(store: TableStore) -> DataFrame:
    """member_name, choice, vote_time (a time that stands for its day) and n; a group may have several rows."""
    paths = [store.segment_path(COUNTS, r["counts"]) for r in updates(store)]
    return store.spark.read.schema(COUNT_SCHEMA).parquet(*paths)


def _count(facts: DataFrame) -> DataFrame:
    day = F.col("vote_time").cast("date").cast("timestamp_ntz")
    time = F.when(F.col("vote_time") == day, day).otherwise(day + F.expr("INTERVAL '12' HOUR"))
    return (facts.where("vote_time is not null").groupBy("member_name", "choice", time.alias("vote_time"))
            .agg(F.count(F.lit(1)).alias("n")))


def _must_start_anew(store: TableStore, last: Row) -> bool:
    """Whether rows counted before may have gone, or may have met further votes with their row id."""
    if store.replaced_since("raw_votes", last["raw_votes"]) or store.replaced_since("raw_ballots", last["raw_ballots"]):
        return True
    new = store.read_since("raw_votes", last["raw_votes"])
    if new is None:
        return False
    same_id = store.read("raw_votes").join(new.select("row_id").distinct(), "row_id", "left_semi")
    return same_id.count() > new.where("row_id is not null").count()


def update(store: TableStore) -> None:
    """Bring the counts up to the stored votes and ballots."""
    done = updates(store)
    anew = not done or _must_start_anew(store, done[-1])
    read = {name: store.last_segment(name) for name in ("raw_votes", "raw_ballots")}
    columns = ["first_name", "last_name", "choice", "parent_id"]
    if anew:
        ballots = store.read("raw_ballots").select(columns)
    else:
        ballots = store.spark.read.schema(WAITING_SCHEMA).parquet(store.segment_path(WAITING, done[-1]["waiting"]))
        new = store.read_since("raw_ballots", done[-1]["raw_ballots"])
        if new is not None:
            ballots = ballots.unionByName(new.select(columns))
    votes = store.read("raw_votes")
    counts = _count(models.ballot_facts(ballots, votes))
    if not anew and len(done) >= MERGED_AFTER:
        counts = (kept_counts(store).unionByName(counts).groupBy("member_name", "choice", "vote_time").agg(F.sum("n").alias("n")))
        anew = True
    store.append(COUNTS, counts)
    waiting = ballots.where("parent_id is not null").join(votes.select(F.col("row_id").alias("parent_id")), "parent_id", "left_anti")
    store.append(WAITING, waiting.select(columns))
    number = done[-1]["number"] + 1 if done else 1
    row = (number, anew, store.last_segment(COUNTS), store.last_segment(WAITING), read["raw_votes"], read["raw_ballots"])
    store.append(UPDATES, store.spark.createDataFrame([row], UPDATE_SCHEMA).coalesce(1))


def member_vs_chamber(store: TableStore, member: str = V.DEFAULT_MEMBER, term: str = V.ALL_TERMS,
                      as_of: str = V.DEFAULT_AS_OF) -> DataFrame:
    """The member's choice shares beside the chamber's, from the kept counts alone."""
    return reports.member_vs_chamber(models.model_terms(store.read("raw_terms")), kept_counts(store), member, term, as_of, n="n")
