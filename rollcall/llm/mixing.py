"""Mix sources to target weights by pivotal rounding.

A source's target fixes how many copies of its documents the mix should hold, a
fraction as a rule. Two documents with fractions trade words at random, in
proportion, until one has a whole number of copies. The other one meets the next.
Each group of documents leaves one fraction at most, and these meet again in
groups, up a tree, until every source has settled all but its last document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import new_work_folder

WEIGHTS = (5, 2, 1)
#: The mix holds this share of all words, and no source is repeated more often than MOST.
SHARE, MOST = 1.5, 2.0
#: Documents of a source that one task settles.
GROUP_DOCS = 20_000


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``target`` words of each source, given source and source_size, one row a source.

    Sources take the weights in turn, by name, null last. Those that would pass
    ``most`` times their size stop there, and the others share the rest. In the order
    in which sources fill up, the first that isn't filled gives the common level.
    """
    by_name, by_fill = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fills_at", "turn")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1)
    return (sizes.withColumn("turn", turn)
            .withColumn("weight", F.array(*map(F.lit, weights))[F.col("turn") % len(weights)].cast("double"))
            .withColumn("cap", F.col("source_size") * most)
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "turn", "level"))).over(whole)["level"])
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target")))


def settle(part: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Parts of a copy after all trades: 0 or 1 but for one at most; the sum of part * size stays."""
    part, held = part.copy(), -1
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        give = min(part[held] * size[held], (1 - part[i]) * size[i])
        take = min((1 - part[held]) * size[held], part[i] * size[i])
        giver, taker, words = (held, i, give) if draw[i] * (give + take) < take else (i, held, take)
        if words == part[giver] * size[giver]:
            part[taker], part[giver] = min(1.0, part[taker] + words / size[taker]), 0.0
        else:
            part[giver], part[taker] = part[giver] - words / size[giver], 1.0
        held = next((j for j in (held, i) if 0 < part[j] < 1), -1)
    return part


def _settled(last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "id", "size"], kind="stable")
        part = settle(rows["part"].to_numpy(), rows["size"].to_numpy(), rows["draw"].to_numpy())
        return rows.assign(part=np.round(part) if last else part)
    return run


def mix(docs: DataFrame, id_col: str, text_col: str = "text", source_col: str = "source", group_docs: int = GROUP_DOCS, **how) -> DataFrame:
    """id, source, size, source_size, target and copies for every row, repeated rows too.

    Copies are whole numbers. A source's copied words miss its target by less than
    one document. Texts without words get no copies. The same rows give the same mix.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "mix")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = kept(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    goals = kept(targets(sources, **how).join(sources.select(F.col("source").alias("s"), "n_docs"), F.col("source").eqNullSafe(F.col("s")))
                 .drop("s").withColumn("number", F.monotonically_increasing_id()), "targets")
    most = goals.agg(F.max("n_docs")).first()[0] or 0
    part = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = (F.pmod(F.xxhash64("id", "size"), F.lit(1 << 40)) / (1 << 40)).alias("draw")
    group = F.pmod(F.hash("id", "size"), F.ceil(F.col("n_docs") / group_docs)).cast("long").alias("group")
    open_rows = (rows.withColumnRenamed("source", "s").join(goals, F.col("source").eqNullSafe(F.col("s")))
                 .select("id", "size", "number", F.floor(part).alias("whole"), (part - F.floor(part)).alias("part"), draw, group))
    levels = 1 + (0 if most <= group_docs else math.ceil(math.log(most / group_docs, 1000)))
    settled = None
    for level in range(levels):
        last = level == levels - 1
        done = kept(open_rows.groupBy("number", "group").applyInPandas(_settled(last), open_rows.schema), f"level-{level}")
        whole = done.where("part in (0, 1)")
        settled = whole if settled is None else settled.union(whole)
        open_rows = done.where("part not in (0, 1)").withColumn("group", F.lit(0).cast("long") if level == levels - 2 else F.floor(F.col("group") / 1000))
    return (settled.join(goals, "number")
            .select("id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("long").alias("copies")))
