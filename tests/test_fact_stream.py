"""The fact stream over several batches and restarts equals the fact table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.session import new_work_folder
from rollcall.streaming.facts import FactStream
from rollcall.tables import read_table
from tests.helpers import bag


def test_ballots_before_and_after_their_votes(spark, small_dir):
    source = tempfile.mkdtemp(prefix="facts-", dir="/tmp")
    stream_root = new_work_folder(spark, "test-facts")
    ballots, votes = (read_table(spark, small_dir, t) for t in ("raw_ballots", "raw_votes"))
    late_ballot = F.pmod(F.xxhash64("row_id"), F.lit(3)) == 0
    late_vote = F.pmod(F.xxhash64("row_id"), F.lit(2)) == 0
    for turn in (False, True):
        ballots.filter(late_ballot == turn).repartition(2).write.mode("append").parquet(f"{source}/ballots")
        votes.filter(late_vote == turn).repartition(2).write.mode("append").parquet(f"{source}/votes")
        stream = FactStream(spark, stream_root)
        stream.run(f"{source}/ballots", f"{source}/votes", max_files_per_trigger=1)
    want = bag(tuple(r) for r in jobs.ballot_facts(spark, small_dir).collect())
    assert bag(tuple(r) for r in stream.facts().collect()) == want
    # A replayed batch and a restart without new files add nothing.
    stream._add(spark.createDataFrame([], "source STRING"), 0)
    FactStream(spark, stream_root).run(f"{source}/ballots", f"{source}/votes")
    assert bag(tuple(r) for r in stream.facts().collect()) == want
