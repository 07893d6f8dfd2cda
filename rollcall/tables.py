"""Reading the stored tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``
(for example ``raw_votes.parquet``).  Readers select only the columns a job
needs, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_terms",
    "raw_sessions",
    "raw_sittings",
    "raw_members",
    "raw_votes",
    "raw_ballots",
    "feed_docs",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The path for a stream over table ``name``, which may be one file or a folder of files.

    Streams take a plain path for a folder and a pattern for either.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))
