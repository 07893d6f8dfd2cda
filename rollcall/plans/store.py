"""A versioned Parquet table store for the raw tables.

Plain Parquet has no transactions and cannot overwrite a path that the same
job reads.  Each table is therefore a chain of *segment* folders under
``<root>/<table>/``, named ``<sequence>-base`` (a full replacement) or
``<sequence>-append`` (rows added).  A segment counts only once Spark has
written its ``_SUCCESS`` marker, so a write that fails part-way is invisible.
The current table is the newest committed base segment plus every committed
append segment after it.  Until a table's first base segment exists, a store
can fall back to a read-only *seed* folder holding ``<table>.parquet``.

Folders are listed through the Hadoop FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.plans import published
from rollcall.tables import table_path

RAW_SCHEMAS = {
    "raw_terms": "term_id STRING, term_name STRING, start_date STRING, end_date STRING",
    "raw_sessions": "term_id STRING, session_id STRING",
    "raw_sittings": "session_id STRING, sitting_id STRING, start_time TIMESTAMP_NTZ",
    "raw_members": ("term_id STRING, member_id STRING, first_name STRING, last_name STRING, "
                    "gender STRING, bio_url STRING"),
    "raw_votes": ("sitting_id STRING, stage STRING, question STRING, vote_id STRING, "
                  "started_at STRING, ended_at STRING, description STRING, heading STRING, "
                  "is_closed BOOLEAN, is_consensus BOOLEAN, vote_time TIMESTAMP_NTZ, "
                  "n_voted STRING, n_total STRING, n_for STRING, n_against STRING, "
                  "n_abstained STRING, row_id STRING"),
    "raw_ballots": ("member_id STRING, first_name STRING, last_name STRING, faction STRING, "
                    "choice STRING, parent_id STRING, list_idx BIGINT, row_id STRING"),
    "feed_docs": ("doc_id BIGINT, endpoint STRING, request_key STRING, "
                  "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"),
}

#: The table of catalog databases that show a warehouse.
PUBLISHED = "published"


class TableStore:
    """Tables stored as committed segment folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Views published over this store: name -> function of the store giving its rows.
        self.views: dict = {}

    def publish(self, name: str, build) -> None:
        """Register ``build(store)`` as temporary view ``name``, re-registered on every write."""
        self.views[name] = build
        build(self).createOrReplaceTempView(name)

    def publish_to(self, database: str) -> None:
        """Show the raw tables and the models as lasting views of a catalog database.

        Later writes to this warehouse, by any job, keep the views current.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/catalog'")
        if database not in self._databases():
            self.append(PUBLISHED, self.spark.createDataFrame([(database,)], "database STRING"))
        for name in published.RAW_TABLES:
            self._show(database, name)
        published.show_models(self.spark, database)

    def _databases(self) -> list[str]:
        if not self.exists(PUBLISHED):
            return []
        return [r["database"] for r in self.read(PUBLISHED, "database STRING").distinct().collect()]

    def _show(self, database: str, name: str) -> None:
        published.show_table(self.spark, database, name, self.read(name).columns,
                             self.current_paths(name) or self._seed_paths(name))

    def _republish(self, written: str) -> None:
        for name, build in self.views.items():
            build(self).createOrReplaceTempView(name)
        if written in published.RAW_TABLES:
            for database in self._databases():
                self._show(database, written)

    # -- listing -------------------------------------------------------------

    def _segments(self, name: str) -> list[tuple[int, str, str, bool]]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            if not status.isDirectory():
                continue
            base = status.getPath().getName()
            seq, _, kind = base.partition("-")
            if not seq.isdigit() or kind not in ("base", "append"):
                continue
            path = f"{self.root}/{name}/{base}"
            done = self._fs.exists(self._Path(f"{path}/_SUCCESS"))
            out.append((int(seq), kind, path, done))
        return sorted(out)

    def current_paths(self, name: str, until: int | None = None) -> list[str] | None:
        """Committed folders that make up the table now; None if only the seed has it.

        With ``until``, the folders that made it up when that segment was the newest.
        """
        committed = [s for s in self._segments(name) if s[3] and (until is None or s[0] <= until)]
        bases = [i for i, s in enumerate(committed) if s[1] == "base"]
        if bases:
            return [s[2] for s in committed[bases[-1]:]]
        appends = [s[2] for s in committed]
        return [*self._seed_paths(name), *appends] if appends else None

    def _seed_paths(self, name: str) -> list[str]:
        if self.seed is None:
            return []
        p = table_path(self.seed, name)
        return [p] if self._fs.exists(self._Path(p)) else []

    def exists(self, name: str) -> bool:
        return self.current_paths(name) is not None or bool(self._seed_paths(name))

    # -- reading -------------------------------------------------------------

    def schema(self, name: str) -> StructType | str | None:
        return RAW_SCHEMAS.get(name)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The current rows of ``name``."""
        paths = self.current_paths(name)
        if paths is None:
            paths = self._seed_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        schema = schema or self.schema(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def restore(self, name: str, segment: int) -> int:
        """Make the table what it was when ``segment`` was its newest; returns its row count."""
        paths = self.current_paths(name, segment) or self._seed_paths(name)
        return self.replace(name, self.spark.read.schema(self.schema(name)).parquet(*paths))

    def last_segment(self, name: str) -> int:
        """The number of the table's newest segment; 0 if there is only the seed."""
        return max((s[0] for s in self._segments(name)), default=0)

    def segment_path(self, name: str, segment: int) -> str:
        """The folder of a committed segment."""
        return next(s[2] for s in self._segments(name) if s[0] == segment and s[3])

    def read_since(self, name: str, segment: int) -> DataFrame | None:
        """The rows written after a segment, or None if there are none."""
        paths = [s[2] for s in self._segments(name) if s[3] and s[0] > segment]
        return self.spark.read.schema(self.schema(name)).parquet(*paths) if paths else None

    def replaced_since(self, name: str, segment: int) -> bool:
        """Whether the whole table was written anew after a segment."""
        return any(s[3] and s[1] == "base" and s[0] > segment for s in self._segments(name))

    # -- writing -------------------------------------------------------------

    def next_path(self, name: str, kind: str) -> str:
        """The folder the next ``kind`` ('base' or 'append') segment of ``name`` goes to."""
        return self._next_path(name, kind)

    def _next_path(self, name: str, kind: str) -> str:
        segs = self._segments(name)
        seq = (segs[-1][0] + 1) if segs else 1
        return f"{self.root}/{name}/{seq:06d}-{kind}"

    def _write(self, name: str, df: DataFrame, kind: str,
               partition_by: list[str] | None = None) -> str:
        path = self._next_path(name, kind)
        cols = df.columns
        schema = self.schema(name)
        if schema is not None:
            want = (self.spark.createDataFrame([], schema).schema
                    if isinstance(schema, str) else schema)
            cols = [df[f.name].cast(f.dataType).alias(f.name) for f in want.fields]
        writer = df.select(*cols).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._republish(name)
        return path

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Make ``df`` the whole table; returns its row count."""
        path = self._write(name, df, "base", partition_by)
        return self.spark.read.parquet(path).count()

    def append(self, name: str, df: DataFrame) -> int:
        """Add the rows of ``df``; returns the number of rows added."""
        path = self._write(name, df, "append")
        return self.spark.read.schema(df.schema if self.schema(name) is None
                                      else self.schema(name)).parquet(path).count()
