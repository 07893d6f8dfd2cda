"""Load jobs: from fetched feed documents to the stored raw tables.

The order of writes is what makes a run safe without transactions:

1. Fetched documents are landed before any parsing, so retries and later steps
   never re-read the raw feed.  The landed table remembers every document seen, so
   a run checks and stores only those that came since the last one.
2. Terms, sessions and members are replaced or merged.
3. The vote load stages its rows first.  Staging fails, writing nothing, when a
   selected vote has no usable result.  Then ballots are appended, then votes,
   each skipping rows whose deterministic ``row_id`` is already stored.
4. Sittings are replaced last.  The next run's high-water mark is the latest
   stored sitting start, so a run that stops early leaves the mark unchanged
   and the rerun finds the same sittings.

Because ids are hashes of feed keys, a rerun after a stop at any point appends
exactly what is missing, and so does a load from an earlier cutoff.  A stored vote
has all its ballots, so only ballots of new votes are looked up, and only in what was
written since the oldest load that never finished.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions import columns as C
from rollcall.functions import vocabulary as V
from rollcall.operators.models import COUNT_COLUMNS, VOTE_COLUMNS
from rollcall.plans.store import TableStore
from rollcall.sources import feed as FD
from rollcall.sources import xml as X

STEPS = ("terms", "sessions", "members", "sittings", "votes")

#: Every document seen, with its status; bodies of usable ones only.
LANDED = "landed_docs"
LANDED_SCHEMA = ("doc_id BIGINT, endpoint STRING, request_key STRING, fetched_at TIMESTAMP_NTZ, "
                 "status STRING, list_digest STRING, body STRING")
#: Ids of the landed documents that the latest run parses.
CHOSEN = "chosen_docs"


@dataclass
class Written:
    table_name: str
    mode: str
    n_rows: int


def high_water_mark(sittings: DataFrame) -> DataFrame:
    """One row: the latest non-NULL sitting start, or 1970-01-01 00:00:00."""
    return sittings.agg(F.coalesce(F.max("start_time"),
                                   F.lit(V.EMPTY_MARK).cast("timestamp_ntz")).alias("mark"))


def read_mark(store: TableStore) -> str:
    """The stored mark as text; 1970-01-01 when sittings are missing or empty."""
    if not store.exists("raw_sittings"):
        return V.EMPTY_MARK
    return str(high_water_mark(store.read("raw_sittings")).first()["mark"])


def land(store: TableStore, feed: DataFrame) -> DataFrame:
    """Land documents not seen before; returns the ones that loads parse.

    The result equals ``land_feed_documents`` of the whole feed, but only new documents
    are checked and stored. Documents seen earlier that ``feed`` no longer holds don't count.
    """
    new = feed
    if store.exists(LANDED):
        new = feed.join(store.read(LANDED, LANDED_SCHEMA).select("doc_id"), "doc_id", "left_anti")
    store.append(LANDED, FD.checked_documents(new))
    seen = store.read(LANDED, LANDED_SCHEMA).drop("body").join(feed.select("doc_id"), "doc_id", "left_semi")
    store.replace(CHOSEN, FD.chosen_documents(seen))
    chosen = store.read(CHOSEN, "doc_id BIGINT")
    return (store.read(LANDED, LANDED_SCHEMA).join(chosen, "doc_id", "left_semi")
            .select("doc_id", "endpoint", "request_key", "fetched_at", "body"))


def documents_of(landed: DataFrame, endpoint: str, keys: DataFrame) -> DataFrame:
    """The documents of ``endpoint`` for the keys in a one-column frame, so that no others are parsed."""
    wanted = keys.toDF("request_key").distinct()
    return landed.filter(F.col("endpoint") == endpoint).join(wanted, "request_key", "left_semi")


def filter_new_sittings(sittings: DataFrame, since: str) -> DataFrame:
    """Sittings starting strictly after ``since``; NULL starts never qualify."""
    return sittings.filter(F.col("start_time") > F.lit(since).cast("timestamp_ntz"))


def listed_sittings(landed: DataFrame, before: str | None = None) -> DataFrame:
    """The sittings that the feed lists; with ``before``, those without a start or starting earlier."""
    sittings = X.extract_sittings(landed)
    if before is None:
        return sittings
    start = F.col("start_time")
    return sittings.filter(start.isNull() | (start < F.lit(before).cast("timestamp_ntz")))


# -- dimension loads -----------------------------------------------------------

def ingest_terms(store: TableStore, landed: DataFrame) -> Written:
    return Written("raw_terms", "replace", store.replace("raw_terms", X.extract_terms(landed)))


def ingest_sessions(store: TableStore, landed: DataFrame) -> Written:
    return Written("raw_sessions", "replace",
                   store.replace("raw_sessions", X.extract_sessions(landed)))


def ingest_sittings(store: TableStore, landed: DataFrame, before: str | None = None) -> Written:
    return Written("raw_sittings", "replace",
                   store.replace("raw_sittings", listed_sittings(landed, before)))


def member_batch(feed: DataFrame) -> DataFrame:
    """Members of the latest usable document per term."""
    latest = FD.latest_fetch(feed, "members").filter(FD.document_status() == "ok")
    return X.extract_members(latest)


def merge_members(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert by person id: the batch row of the numerically largest term wins.

    Stored rows of ids absent from the batch stay as they are, repeats included.
    """
    order = Window.partitionBy("member_id").orderBy(
        F.col("term_id").try_cast("bigint").desc_nulls_last(), F.col("term_id").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("first_name", "last_name", "gender", "bio_url")])
    winners = (batch.withColumn("_rank", F.row_number().over(order))
               .filter(F.col("_rank") == 1).drop("_rank"))
    kept = stored.join(winners.select("member_id"), "member_id", "left_anti")
    return kept.select(*winners.columns).unionByName(winners)


def ingest_members(store: TableStore, feed: DataFrame,
                   quarantine: str | None = None) -> Written:
    """Merge the member lists; unusable documents are quarantined by term key."""
    if quarantine is not None:
        FD.quarantine_malformed(feed).write.mode("errorifexists").parquet(quarantine)
    merged = merge_members(store.read("raw_members"), member_batch(feed))
    return Written("raw_members", "merge", store.replace("raw_members", merged))


def preview_refresh(store: TableStore, feed: DataFrame) -> DataFrame:
    """Records that a refresh would add to or remove from the stored terms, sessions, members and sittings.

    A changed record is one removed and one added. Nothing is stored, and how often a
    table repeats a record doesn't matter.
    """
    landed = FD.land_feed_documents(feed)
    refreshed = {"raw_terms": X.extract_terms(landed), "raw_sessions": X.extract_sessions(landed),
                 "raw_members": merge_members(store.read("raw_members"), member_batch(feed)),
                 "raw_sittings": listed_sittings(landed)}

    def changes(name: str, after: DataFrame) -> DataFrame:
        before = store.read(name)
        record = F.array(*[F.col(c).cast("string") for c in before.columns]).alias("record")
        sides = before.select(record, F.lit(True).alias("old")).unionAll(after.select(record, F.lit(False).alias("old")))
        return (sides.groupBy("record").agg(F.bool_or("old").alias("before"), F.bool_and("old").alias("gone"))
                .where(~F.col("before") | F.col("gone"))
                .select(F.lit(name).alias("table_name"), F.when(F.col("gone"), "removed").otherwise("added").alias("change"), "record"))

    return reduce(DataFrame.unionAll, [changes(name, after) for name, after in refreshed.items()])


# -- vote load -------------------------------------------------------------------

def candidate_votes(landed: DataFrame, since: str, before: str | None = None) -> DataFrame:
    """Agenda votes of the sittings listed after ``since``, with their row ids."""
    sittings = filter_new_sittings(listed_sittings(landed, before), since).select("sitting_id").distinct()
    return X.assign_row_ids(X.extract_agenda_votes(documents_of(landed, "proceedings", sittings)))


def selected_votes(stored: DataFrame, landed: DataFrame, since: str,
                   wait_for_results: bool = False, before: str | None = None) -> DataFrame:
    """Vote rows with their ``ballots`` that a load from ``since`` selects, stored or not.

    ``stored`` holds vote_id and row_id of the votes that are there already.
    A vote id already stored is skipped with all its occurrences, unless the
    stored row carries one of this load's own row ids: an earlier load wrote it,
    perhaps without all its ballots, and this one completes it.
    A selected vote without a landed result fails the job, or with
    ``wait_for_results`` is left out until its result arrives.
    """
    candidates = candidate_votes(landed, since, before)
    stored = (stored.select("vote_id", "row_id")
              .join(candidates.select("vote_id"), "vote_id", "left_semi"))
    ours = candidates.select("row_id")
    foreign = stored.join(ours, "row_id", "left_anti").select("vote_id").distinct()
    selected = candidates.join(foreign, "vote_id", "left_anti")
    wanted = documents_of(landed, "vote_results", selected.select("vote_id"))
    results = X.extract_vote_results(wanted).withColumnRenamed("vote_id", "_result_vote_id")
    on = selected["vote_id"] == results["_result_vote_id"]
    if wait_for_results:
        j = selected.join(results, on, "inner")
    else:
        j = selected.join(results, on, "left").filter(
            X.require_match(F.col("_result_vote_id").isNotNull(), F.col("vote_id")))
    consensus = C.is_consensus("heading")
    return j.select(
        "sitting_id", "stage", C.question_label("title", "nr").alias("question"), "vote_id",
        "started_at", "ended_at", "description", "heading",
        C.is_closed(consensus, "n_voted").alias("is_closed"),
        consensus.alias("is_consensus"), "vote_time", *COUNT_COLUMNS, "row_id",
        "ballots")


def ballots_of(votes: DataFrame) -> DataFrame:
    """One row per ballot of each vote row, linked by the vote's row id."""
    b = votes.select("vote_id", "sitting_id", F.col("row_id").alias("parent_id"),
                     F.posexplode("ballots").alias("list_idx", "b"))
    return b.select("vote_id", "sitting_id", F.col("list_idx").cast("bigint").alias("list_idx"),
                    "b.member_id", "b.first_name", "b.last_name", "b.faction", "b.choice",
                    "parent_id", X.ballot_row_id("parent_id", "list_idx").alias("row_id"))


NEW_VOTE_SCHEMA = ("sitting_id STRING, stage STRING, question STRING, vote_id STRING, "
                   "started_at STRING, ended_at STRING, description STRING, heading STRING, "
                   "is_closed BOOLEAN, is_consensus BOOLEAN, vote_time TIMESTAMP_NTZ, "
                   "n_voted INT, n_total INT, n_for INT, n_against INT, n_abstained INT, "
                   "row_id STRING")
NEW_BALLOT_SCHEMA = ("vote_id STRING, sitting_id STRING, list_idx BIGINT, member_id STRING, "
                     "first_name STRING, last_name STRING, faction STRING, choice STRING, "
                     "parent_id STRING, row_id STRING")


def stored_row_ids(store: TableStore, table: str, rows: DataFrame, link: str) -> DataFrame:
    """Distinct row ids of the stored rows that share a ``link`` value with ``rows``."""
    return (store.read(table).select(link, "row_id")
            .join(rows.select(link), link, "left_semi").select("row_id").distinct())


#: Vote loads, each with the last segments before it, and again once it has finished.
OPEN_LOADS, OPEN_SCHEMA = "vote_loads", "staging STRING, table_name STRING, last_segment INT, finished BOOLEAN"


class VoteLoad:
    """An incremental vote load from ``since``, staged before anything is appended.

    ``selected`` holds every vote row that the load covers, ``votes`` those of them
    that weren't stored when it was staged, and ``ballots`` the ballots of all.
    """

    def __init__(self, store: TableStore, since: str, staging: str):
        self.store = store
        self.since = since
        self.staging = staging.rstrip("/")
        spark = store.spark
        staged = spark.read.schema(f"{NEW_VOTE_SCHEMA}, is_new BOOLEAN").parquet(f"{self.staging}/votes")
        self.selected = staged.drop("is_new")
        self.votes = staged.filter("is_new").drop("is_new")
        self.ballots = spark.read.schema(NEW_BALLOT_SCHEMA).parquet(f"{self.staging}/ballots")

    @classmethod
    def stage(cls, store: TableStore, landed: DataFrame, since: str, staging: str,
              before: str | None = None) -> "VoteLoad":
        """Plan the load and write its rows to ``staging``; a missing result fails here."""
        selected = selected_votes(store.read("raw_votes"), landed, since, before=before)
        votes, ballots = selected.drop("ballots"), ballots_of(selected)
        stored = stored_row_ids(store, "raw_votes", votes, "vote_id").withColumn("_stored", F.lit(True))
        (votes.join(stored, "row_id", "left").withColumn("is_new", F.col("_stored").isNull())
         .drop("_stored").write.mode("errorifexists").parquet(f"{staging}/votes"))
        ballots.write.mode("errorifexists").parquet(f"{staging}/ballots")
        load = cls(store, since, staging)
        load._mark(finished=False)
        return load

    def _append(self, table: str, rows: DataFrame) -> Written:
        """Append the rows that neither this load nor one that stopped has stored yet."""
        loads = self.store.read(OPEN_LOADS, OPEN_SCHEMA).where(F.col("table_name") == table)
        finished = loads.where("finished").select("staging")
        oldest = loads.join(finished, "staging", "left_anti").agg(F.min("last_segment")).first()[0]
        recent = self.store.read_since(table, oldest or 0)
        todo = rows if recent is None else rows.join(recent.select("row_id"), "row_id", "left_anti")
        return Written(table, "append", self.store.append(table, todo))

    def append_ballots(self) -> Written:
        new = self.votes.select(F.col("row_id").alias("parent_id"))
        return self._append("raw_ballots", self.ballots.join(new, "parent_id", "left_semi"))

    def append_votes(self) -> Written:
        return self._append("raw_votes", self.votes)

    def run(self) -> list[Written]:
        written = [self.append_ballots(), self.append_votes()]
        self._mark(finished=True)
        return written

    def _mark(self, finished: bool) -> None:
        rows = [(self.staging, t, self.store.last_segment(t), finished) for t in ("raw_ballots", "raw_votes")]
        self.store.append(OPEN_LOADS, self.store.spark.createDataFrame(rows, OPEN_SCHEMA).coalesce(1))

    def report(self) -> DataFrame:
        """Stored vote rows of the vote ids this load selected, with their ballot counts."""
        ids = self.selected.select("vote_id").distinct()
        votes = self.store.read("raw_votes").join(ids, "vote_id", "left_semi").select("vote_id", "row_id")
        counts = (self.store.read("raw_ballots").select("parent_id")
                  .join(votes.select(F.col("row_id").alias("parent_id")), "parent_id", "left_semi")
                  .groupBy("parent_id").agg(F.count(F.lit(1)).alias("n_ballots")))
        return (votes.join(counts, votes["row_id"] == counts["parent_id"], "left")
                .select("vote_id", "row_id", F.coalesce("n_ballots", F.lit(0)).alias("n_ballots")))


# -- runs --------------------------------------------------------------------------

def refresh_tables(store: TableStore, feed: DataFrame, work: str, start: int = 0,
                   end: int = len(STEPS), since: str | None = None, before: str | None = None) -> list[Written]:
    """Run the loads of ``STEPS[start:end]``; votes and ballots before sittings.

    With ``before``, sittings that start then or later wait for another run.
    """
    chosen = set(STEPS[start:end])
    work = f"{work}/run-{uuid.uuid4().hex[:12]}"
    if since is None:
        since = read_mark(store)
    landed = land(store, feed)
    done: list[Written] = []
    if "terms" in chosen:
        done.append(ingest_terms(store, landed))
    if "sessions" in chosen:
        done.append(ingest_sessions(store, landed))
    if "members" in chosen:
        done.append(ingest_members(store, feed, f"{work}/quarantine-members"))
    if "votes" in chosen:
        done.extend(VoteLoad.stage(store, landed, since, f"{work}/staging-votes", before=before).run())
    if "sittings" in chosen:
        done.append(ingest_sittings(store, landed, before))
    return done


def written_frame(spark: SparkSession, rows: list[Written], with_status: bool = False) -> DataFrame:
    schema = "table_name STRING, mode STRING, n_rows BIGINT" + (", status STRING" if with_status else "")
    data = [Row(r.table_name, r.mode, int(r.n_rows), *(["ok"] if with_status else [])) for r in rows]
    return spark.createDataFrame(data, schema)


def publish_models(store: TableStore, database: str | None = None) -> list[Written]:
    """Register the four models as views over the current raw tables.

    They are lasting views of the catalog's ``database``, which follow every later
    write to the warehouse, or else temporary ones that follow writes by ``store``.
    """
    from rollcall.operators import models as M

    if database is not None:
        store.publish_to(database)
        return [Written(name, "view", store.spark.table(f"`{database}`.{name}").count())
                for name in ("terms", "members", "votes", "ballots")]

    views = {
        "terms": lambda s: M.model_terms(s.read("raw_terms")),
        "members": lambda s: M.model_members(s.read("raw_members")),
        "votes": lambda s: M.model_votes(s.read("raw_votes")),
        "ballots": lambda s: M.model_ballots(s.read("raw_ballots"), s.read("raw_votes")),
    }
    out = []
    for name, build in views.items():
        store.publish(name, build)
        out.append(Written(name, "view", store.spark.table(name).count()))
    return out


def export_report_tables(store: TableStore) -> list[Written]:
    """Store the fact table and three models once, for the reports to read.

    Facts and votes are partitioned by the year of the vote, so a report that
    adds a year predicate for its term window reads only those years.
    """
    from rollcall.operators import models as M

    year = {"vote_year": F.year("vote_time")}
    tables = {
        "facts": (M.ballot_facts(store.read("raw_ballots"), store.read("raw_votes"))
                  .withColumns(year), ["vote_year"]),
        "votes": (M.model_votes(store.read("raw_votes")).withColumns(year), ["vote_year"]),
        "terms": (M.model_terms(store.read("raw_terms")), None),
        "members": (M.model_members(store.read("raw_members")), None),
    }
    return [Written(name, "replace", store.replace(f"report_{name}", df, parts))
            for name, (df, parts) in tables.items()]


def read_report(store: TableStore, name: str, with_year: bool = False) -> DataFrame:
    """A stored report table (facts, votes, terms or members) with the columns of its model.

    ``with_year`` keeps vote_year of facts and votes, by which report windows skip folders.
    """
    table = store.read(f"report_{name}")
    return table if with_year else table.drop("vote_year")


def full_refresh_run(store: TableStore, feed: DataFrame, work: str, before: str | None = None,
                     database: str | None = None) -> list[Written]:
    """Read the mark, load all five resources, publish the models, audit the run."""
    since = read_mark(store)
    written = refresh_tables(store, feed, work, 0, len(STEPS), since, before)
    written += publish_models(store, database)
    audit = written_frame(store.spark, written, with_status=True)
    store.append("load_audit", audit.withColumn("run_at", F.current_timestamp()))
    return written


def scheduled_runs(store: TableStore, feed: DataFrame, work: str, cutoffs: Sequence[str],
                   database: str | None = None) -> DataFrame:
    """One full run per cutoff, each from the mark that the run before stored.

    A run takes no sitting that starts at its cutoff or later. Returns the audit rows of
    all runs. A failing run stops the job and leaves what earlier runs stored.
    """
    audits = []
    for number, before in enumerate(cutoffs, 1):
        since = read_mark(store)
        _note_start(store)
        audit = written_frame(store.spark, full_refresh_run(store, feed, work, before, database), with_status=True)
        audits.append(audit.select(F.lit(number).alias("run_no"), F.lit(since).cast("timestamp_ntz").alias("since"), *audit.columns))
    return reduce(DataFrame.unionAll, audits)


RAW_TABLES = ("raw_terms", "raw_sessions", "raw_members", "raw_sittings", "raw_votes", "raw_ballots")
#: Each scheduled run with the newest segment of every raw table before it, and again once it is taken back.
RUNS, RUN_SCHEMA = "scheduled_runs", "run INT, table_name STRING, segment INT, undone BOOLEAN"


def _runs(store: TableStore) -> list[Row]:
    return store.read(RUNS, RUN_SCHEMA).collect() if store.exists(RUNS) else []


def _note_start(store: TableStore) -> None:
    run = max((r["run"] for r in _runs(store)), default=0) + 1
    store.append(RUNS, store.spark.createDataFrame([(run, t, store.last_segment(t), False) for t in RAW_TABLES], RUN_SCHEMA).coalesce(1))


def undo_runs(store: TableStore, runs: int = 1) -> DataFrame:
    """Take back the latest scheduled runs: every raw table gets the rows that it had before them.

    Returns table_name, n_rows and the restored mark. Runs count as taken back only when all
    tables are restored, so the same call finishes what a stopped one has begun.
    """
    noted = _runs(store)
    undone = {r["run"] for r in noted if r["undone"]}
    left = sorted({r["run"] for r in noted} - undone)
    if not 0 < runs <= len(left):
        raise ValueError(f"can't take back {runs} runs of {len(left)}")
    before = {r["table_name"]: r["segment"] for r in noted if r["run"] == left[-runs]}
    rows = [(name, store.restore(name, before[name])) for name in RAW_TABLES]
    taken = [(run, None, None, True) for run in left[-runs:]]
    store.append(RUNS, store.spark.createDataFrame(taken, RUN_SCHEMA).coalesce(1))
    return store.spark.createDataFrame(rows, "table_name STRING, n_rows BIGINT").withColumn("mark", F.lit(read_mark(store)).cast("timestamp_ntz"))


def repair_duplicate_votes(store: TableStore) -> DataFrame:
    """Drop vote copies (keeping the smallest row id) and their ballots."""
    from rollcall.operators import quality as Q

    votes = store.read("raw_votes")
    repaired = Q.repair_duplicate_votes(votes)
    dropped = Q.dropped_copies(votes, repaired).withColumnRenamed("row_id", "parent_id")
    ballots = store.read("raw_ballots").join(dropped, "parent_id", "left_anti")
    store.replace("raw_ballots", ballots)
    store.replace("raw_votes", repaired)
    return store.read("raw_votes").select(*VOTE_COLUMNS)


def fetch_into_feed(store: TableStore, keys: DataFrame, transport, parallelism: int, attempt: int = 1) -> DataFrame:
    """Fetch the documents of each key and append them to the stored feed table."""
    from rollcall.sources.fetch import fetch_by_key

    fetched = fetch_by_key(keys, transport, parallelism, attempt)
    path = store.next_path("feed_docs", "append")
    fetched.write.mode("errorifexists").parquet(path)
    return store.spark.read.schema(
        "doc_id BIGINT, endpoint STRING, request_key STRING, fetched_at TIMESTAMP_NTZ, "
        "http_status INT, body STRING").parquet(path)


HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(start_time), TIMESTAMP '1970-01-01 00:00:00') AS mark FROM raw_sittings
"""
