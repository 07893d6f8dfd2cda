"""Roll-call analytics on Spark.

Turns the parliament's XML feed into stored tables (terms, sessions, members,
sittings, votes and ballots), models them as a ballot-level fact table and
answers member and chamber questions as DataFrame jobs.

Subpackages:

* ``functions``  column expressions shared by every layer
* ``sources``    feed documents: validation, landing, XML extraction, fetching
* ``operators``  models, data-quality checks and report queries
* ``plans``      load jobs over a versioned table store
* ``streaming``  Structured Streaming versions of the incremental loads
"""

from rollcall.tables import read_table

__all__ = ["read_table"]
