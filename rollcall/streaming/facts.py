"""Keeping the ballot fact table current while votes and ballots are appended.

Stored ballots and votes are read as one stream of two sources. Each micro-batch joins
its ballots to all votes so far, and earlier ballots to its votes. What came before is
kept as Parquet in buckets of the vote's row id, and a batch reads only the buckets it
touches, so no operator state grows with the tables.

A batch counts once its facts are committed, which happens last. A replayed batch writes
new folders and readers take one committed folder per batch, so restarts neither lose nor
repeat facts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.models import ballot_facts
from rollcall.plans.store import RAW_SCHEMAS

BUCKETS = 64
#: The column that holds a vote's row id, and the columns that facts need.
SOURCES = {
    "raw_ballots": ("parent_id", ["parent_id", "member_id", "first_name", "last_name", "faction", "choice", "list_idx", "row_id"]),
    "raw_votes": ("row_id", ["row_id", "vote_id", "question", "description", "vote_time", "is_consensus"]),
}


class FactStream:
    """The fact table under ``root``, kept from folders that ballots and votes are appended to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self, table: str) -> dict[int, str]:
        """One complete folder of ``table`` for each batch."""
        folder = self._path(f"{self.root}/{table}")
        names = [s.getPath().getName() for s in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return {int(name.partition("-")[0]): f"{self.root}/{table}/{name}" for name in sorted(names)
                if self._files.exists(self._path(f"{self.root}/{table}/{name}/_SUCCESS"))}

    def _write(self, rows: DataFrame, table: str, batch: int, by: list[str]) -> None:
        rows.write.partitionBy(*by).parquet(f"{self.root}/{table}/{batch:012d}-{uuid.uuid4().hex[:12]}")

    def _kept(self, table: str, batches: range, buckets: list[int]) -> DataFrame:
        """Rows that the given batches put into the given buckets."""
        names, found = ",".join(map(str, buckets)), self._committed(table)
        paths = [f"{found[b]}/bucket={{{names}}}" for b in batches if b in found] if buckets else []
        paths = [path for path in paths if self._files.globStatus(self._path(path))]
        return (self.spark.read.schema(RAW_SCHEMAS[table]).parquet(*paths) if paths
                else self.spark.createDataFrame([], RAW_SCHEMAS[table]))

    def _add(self, rows: DataFrame, batch: int) -> None:
        if batch in self._committed("facts"):
            return
        touched = {}
        for table, (key, columns) in SOURCES.items():
            new = rows.filter(F.col("source") == table).select(*columns, F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket"))
            self._write(new.filter(F.col(key).isNotNull()).repartition("bucket"), table, batch, ["bucket"])
            written = self.spark.read.schema(f"{RAW_SCHEMAS[table]}, bucket INT").parquet(self._committed(table)[batch])
            touched[table] = [r["bucket"] for r in written.select("bucket").distinct().collect()]
        now, before = range(batch, batch + 1), range(batch)
        facts = (ballot_facts(self._kept("raw_ballots", now, touched["raw_ballots"]), self._kept("raw_votes", range(batch + 1), touched["raw_ballots"]))
                 .unionAll(ballot_facts(self._kept("raw_ballots", before, touched["raw_votes"]), self._kept("raw_votes", now, touched["raw_votes"]))))
        self._write(facts, "facts", batch, [])

    def run(self, ballots: str, votes: str, max_files_per_trigger: int | None = None,
            ballots_glob: str | None = None, votes_glob: str | None = None) -> None:
        """Add the facts of all files not read yet. The globs limit the file names in each folder."""
        def source(folder: str, table: str, glob: str | None) -> DataFrame:
            options = {"pathGlobFilter": glob, "maxFilesPerTrigger": max_files_per_trigger}
            reader = self.spark.readStream.schema(RAW_SCHEMAS[table]).options(**{k: v for k, v in options.items() if v})
            return reader.parquet(folder).select(F.lit(table).alias("source"), *SOURCES[table][1])

        rows = source(ballots, "raw_ballots", ballots_glob).unionByName(source(votes, "raw_votes", votes_glob), allowMissingColumns=True)
        (rows.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def facts(self) -> DataFrame:
        """The facts so far."""
        schema = ballot_facts(*(self.spark.createDataFrame([], RAW_SCHEMAS[t]) for t in SOURCES)).schema
        paths = list(self._committed("facts").values())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
