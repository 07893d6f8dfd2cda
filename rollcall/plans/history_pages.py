"""Histories stored so that any page of any member is one short read.

Numbering a history takes a sort over all of its rows. It is done once, when the
histories are stored. Rows then lie in one folder per member, in files sorted by
term and position, so a page reads the files and row groups around its own rows,
however deep in the history it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V
from rollcall.operators.reports import HISTORY_COLUMNS


def store_histories(histories: DataFrame, path: str, in_order: bool = False) -> DataFrame:
    """Write numbered histories to the new folder ``path``, and read them from there.

    A member with very many rows is split over several files, each with its own range of positions.
    ``in_order`` says that each task has such a range already, as ``bulk.all_member_histories``
    leaves them, so that the rows needn't be dealt out again.
    """
    keys = ["member_name", "term_name", "position"]
    dealt = histories if in_order else histories.repartitionByRange(*keys)
    (dealt.sortWithinPartitions(*keys)
     .write.mode("errorifexists").partitionBy("member_name").parquet(path))
    return histories.sparkSession.read.schema(histories.schema).parquet(path)


def page_after(histories: DataFrame, member: str = V.DEFAULT_MEMBER, term: str = V.ALL_TERMS,
               after: int = 0, size: int = V.HISTORY_PAGE_SIZE) -> DataFrame:
    """The next ``size`` rows of a member's stored history after the row at position ``after``.

    Pass 0 for the first page, then the last position shown. Past the end, and for a
    member or term without rows, the page is empty.
    """
    position = F.col("position")
    return (histories.filter((F.col("member_name") == member) & (F.col("term_name") == term)
                             & (position > after) & (position <= after + size))
            .select(*HISTORY_COLUMNS, "position"))
