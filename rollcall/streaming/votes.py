"""Streaming vote ingest: fetched documents arrive as a stream of feed rows.

Each micro-batch is handled with ``foreachBatch``:

1. The batch's documents are stored under ``received/batch=<id>/attempt=<uuid>``,
   partitioned by endpoint and a hash bucket of the request key.  A replayed
   batch writes a new attempt; readers drop the repeats by key, so nothing is
   ever overwritten or deleted.
2. The sittings the batch can complete are found: sittings whose entry or
   proceedings arrived now, and sittings holding a vote whose result arrived
   now (through an index of (sitting, vote) pairs kept from parsed
   proceedings, stored bucketed both by sitting and by vote so either lookup
   reads only the buckets of its keys).
3. Only the received documents of those sittings and their votes are landed
   and parsed, and vote rows are built as in the batch load, except that a
   vote whose result has not arrived yet simply waits.  Proceedings and
   results are read from the key buckets of the touched keys only (partition
   pruning on the bucket folders), so a batch does not rescan every document
   received before; sitting lists, one per session, are read whole.
4. The rows are compared with those that the stream last gave for the same
   sittings.  New ones are appended, ballots first.  If a later document has
   changed or withdrawn a vote, its old version is first taken out of the stored
   tables, which rewrites them; equal documents change nothing.

The cutoff is the stored mark when the stream first starts, and votes stored by then
stay untouched.  Replays, restarts and any split into micro-batches end with
the same rows as one batch load over all documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.plans import loads
from rollcall.plans.store import RAW_SCHEMAS, TableStore
from rollcall.sources import feed as FD
from rollcall.sources import xml as X

INDEX_SCHEMA = "sitting_id STRING, vote_id STRING"

# Number of hash buckets of request keys that received documents are stored in.
RECEIVED_BUCKETS = 256
RECEIVED_SCHEMA = RAW_SCHEMAS["feed_docs"] + ", key_bucket INT"
TOUCHED_SCHEMA = "request_key STRING, endpoint STRING, key_bucket INT"
#: Vote rows as the stream gave them, with a digest of the row and its ballots.
GIVEN_SCHEMA = loads.NEW_VOTE_SCHEMA + ", digest STRING, batch INT, attempt STRING"
FEED_FIELDS = ("doc_id", "endpoint", "request_key", "fetched_at", "http_status", "body")


def key_bucket(key: Column | str = "request_key") -> Column:
    """Hash bucket of a request key, 0 to RECEIVED_BUCKETS - 1."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(RECEIVED_BUCKETS)).cast("int")


class VoteStream:
    """State and batch logic of one streaming vote ingest."""

    def __init__(self, store: TableStore, state: str, since: str | None = None):
        self.store = store
        self.spark = store.spark
        self.state = state.rstrip("/")
        self.since = self._kept_since(since)

    def _kept_since(self, since: str | None) -> str:
        """The cutoff that the stream first started with; later starts keep it.

        The votes stored by then are noted before it, as they belong to other loads.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.state}/since/_SUCCESS")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            since = since if since is not None else loads.read_mark(self.store)
            self.store.read("raw_votes").select("vote_id", "row_id").write.mode("overwrite").parquet(f"{self.state}/stored-before")
            self.spark.createDataFrame([(since,)], "since STRING").coalesce(1).write.mode("overwrite").parquet(f"{self.state}/since")
        return self.spark.read.parquet(f"{self.state}/since").first()["since"]

    def _received(self, buckets: list[int]) -> DataFrame:
        """Received sitting lists, and proceedings and results in ``buckets``, once each."""
        df = self.spark.read.schema(RECEIVED_SCHEMA).parquet(f"{self.state}/received")
        endpoint = F.col("endpoint")
        keep = ((endpoint == "sittings")
                | (endpoint.isin("proceedings", "vote_results")
                   & F.col("key_bucket").isin(*buckets)))
        return df.filter(keep).select(*FEED_FIELDS).dropDuplicates(["doc_id"])

    def _written(self, df: DataFrame, kind: str, batch_id: int, attempt: str) -> DataFrame:
        """``df`` written once into this batch attempt's state and read back."""
        path = self._folder(kind, batch_id, attempt)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write_index(self, rows: DataFrame, batch_id: int, attempt: str) -> None:
        """Store new (sitting, vote) pairs twice, bucketed by sitting and by vote."""
        for by in ("sitting_id", "vote_id"):
            (rows.withColumn("key_bucket", key_bucket(by)).hint("rebalance", "key_bucket")
             .write.partitionBy("key_bucket").mode("errorifexists")
             .parquet(self._folder(f"index-by-{by}", batch_id, attempt)))

    def _index(self, by: str, keys: DataFrame) -> DataFrame:
        """Stored (sitting_id, vote_id) pairs whose ``by`` is in ``keys``, from their buckets only."""
        buckets = self._buckets(keys.select(key_bucket(by)))
        pairs = (self.spark.read.schema(INDEX_SCHEMA + ", key_bucket INT")
                 .parquet(f"{self.state}/index-by-{by}")
                 .filter(F.col("key_bucket").isin(*buckets))
                 .select("sitting_id", "vote_id"))
        return pairs.join(keys.select(by), by, "left_semi").distinct()

    @staticmethod
    def _buckets(df: DataFrame) -> list[int]:
        """The distinct bucket numbers in a one-column frame (at most RECEIVED_BUCKETS)."""
        return sorted(r[0] for r in df.distinct().collect())

    def _folder(self, kind: str, batch_id: int, attempt: str) -> str:
        return f"{self.state}/{kind}/batch={batch_id}/attempt={attempt}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        attempt = uuid.uuid4().hex[:12]
        # Rebalance keeps each bucket folder to a few files; adaptive execution
        # still splits a bucket that holds a large share of the batch.
        (batch.withColumn("key_bucket", key_bucket())
         .hint("rebalance", "endpoint", "key_bucket").write
         .partitionBy("endpoint", "key_bucket").mode("errorifexists")
         .parquet(self._folder("received", batch_id, attempt)))
        new = (spark.read.schema(RECEIVED_SCHEMA)
               .parquet(self._folder("received", batch_id, attempt)).select(*FEED_FIELDS))

        new_usable = new.filter(FD.document_status() == "ok")
        self._write_index(X.extract_agenda_votes(new_usable).select("sitting_id", "vote_id")
                          .distinct(), batch_id, attempt)

        key = F.col("request_key")
        arrived_results = new.filter(F.col("endpoint") == "vote_results") \
            .select(key.alias("vote_id")).distinct()
        # A newer list of a session may leave out sittings that an older one had.
        listed = loads.documents_of(self._received([]), "sittings", new.filter(F.col("endpoint") == "sittings").select(key))
        touched_sittings = self._written(
            new.filter(F.col("endpoint") == "proceedings").select(key.alias("sitting_id"))
            .unionByName(X.extract_sittings(listed.filter(FD.document_status() == "ok")).select("sitting_id"))
            .unionByName(self._index("vote_id", arrived_results).select("sitting_id"))
            .distinct(), "touched-sittings", batch_id, attempt)
        touched_votes = self._index("sitting_id", touched_sittings) \
            .select(F.col("vote_id").alias("request_key"))
        touched = self._written(
            touched_sittings.select(F.col("sitting_id").alias("request_key"),
                                    F.lit("proceedings").alias("endpoint"))
            .unionByName(touched_votes.withColumn("endpoint", F.lit("vote_results")))
            .distinct().withColumn("key_bucket", key_bucket()), "touched", batch_id, attempt)
        needed = self._received(self._buckets(touched.select("key_bucket")))
        sittings = F.col("endpoint") == "sittings"
        wanted = needed.filter(sittings).unionByName(
            needed.filter(~sittings).join(touched.select("endpoint", "request_key"),
                                          ["endpoint", "request_key"], "left_semi"))
        landed = FD.land_feed_documents(wanted)
        before = self.spark.read.parquet(f"{self.state}/stored-before")
        selected = loads.selected_votes(before, landed, self.since, wait_for_results=True)
        digest = F.sha2(F.to_json(F.struct(*selected.columns)), 256)
        votes = self._written(selected.withColumn("digest", digest), "selected", batch_id, attempt)
        self._store(votes, self._given(batch_id).join(touched_sittings, "sitting_id", "left_semi"), batch_id, attempt)
        votes.drop("ballots").write.mode("errorifexists").parquet(self._folder("given", batch_id, attempt))
        touched_sittings.write.mode("errorifexists").parquet(self._folder("done", batch_id, attempt))

    def _store(self, votes: DataFrame, earlier: DataFrame, batch_id: int, attempt: str) -> None:
        """Bring the stored tables from the ``earlier`` rows of some sittings to ``votes``."""
        same = ["row_id", "digest"]
        gone = self._written(earlier.join(votes, same, "left_anti").select("row_id"), "gone", batch_id, attempt)
        if not gone.isEmpty():
            for table, link in (("raw_ballots", "parent_id"), ("raw_votes", "row_id")):
                self.store.replace(table, self.store.read(table).join(gone.toDF(link), link, "left_anti"))
        new = votes.join(earlier, same, "left_anti")
        # A stopped attempt may have stored some of them.
        for table, rows, link in (("raw_ballots", loads.ballots_of(new), "parent_id"), ("raw_votes", new, "vote_id")):
            stored = loads.stored_row_ids(self.store, table, rows, link)
            self.store.append(table, rows.join(stored, "row_id", "left_anti"))

    def _given(self, before_batch: int | None = None) -> DataFrame:
        """What the stream now holds for each sitting: the rows of the last batch that touched it."""
        if before_batch == 0:
            return self.spark.createDataFrame([], GIVEN_SCHEMA)
        turn = F.struct("batch", "attempt")
        done = self.spark.read.schema("sitting_id STRING, batch INT, attempt STRING").parquet(f"{self.state}/done")
        rows = self.spark.read.schema(GIVEN_SCHEMA).parquet(f"{self.state}/given")
        if before_batch is not None:
            done, rows = (df.filter(F.col("batch") < before_batch) for df in (done, rows))
        last = done.groupBy("sitting_id").agg(F.max(turn).alias("last")).select("sitting_id", "last.*")
        return rows.join(last, ["sitting_id", "batch", "attempt"], "left_semi")

    def emitted(self) -> DataFrame:
        """The vote rows that the stream has stored, as its latest documents give them."""
        return self._given().drop("digest", "batch", "attempt")

    def run(self, feed_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
            file_glob: str | None = None) -> None:
        """Process every feed file available in ``feed_dir``, then stop.

        ``file_glob`` limits the source to matching file names.
        """
        reader = self.spark.readStream.schema(RAW_SCHEMAS["feed_docs"])
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (reader.parquet(feed_dir).writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
