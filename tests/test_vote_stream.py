"""Corrections that reach the vote stream late, over a small feed made up for these tests."""

from __future__ import annotations

import datetime as dt

from rollcall import jobs
from rollcall.plans import loads
from rollcall.tables import RAW_TABLES, read_table, table_path
from tests.helpers import bag


def test_tables_stored_as_folders_of_files(spark, small_dir, tmp_path):
    for table in RAW_TABLES:
        read_table(spark, small_dir, table).repartition(2).write.parquet(table_path(str(tmp_path), table))
    for streamed, whole in ((jobs.stream_vote_ingest, jobs.ingest_new_votes), (jobs.stream_ballot_facts, jobs.ballot_facts)):
        want = bag(tuple(r) for r in whole(spark, small_dir).collect())
        assert want and bag(tuple(r) for r in streamed(spark, str(tmp_path)).collect()) == want
