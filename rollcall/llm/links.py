"""Connected components of links, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import new_work_folder


def label(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of 0 to n - 1 reaches by the links a-b."""
    own = np.arange(n)
    while True:
        x, y = own[a], own[b]
        apart = x != y
        if not apart.any():
            return own
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(own, np.maximum(x, y), np.minimum(x, y))
        while (own[own] != own).any():
            own = own[own]


def _stars(batches):
    """Link what a task holds to the smallest id of each of its components."""
    for batch in batches:
        ids, ends = np.unique(np.concatenate([c.to_numpy() for c in batch.columns]), return_inverse=True)
        root = label(len(ids), *np.split(ends, 2))
        far = root != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[root[far]])], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reached) for every linked id.

    links has long columns a and b; loops, repeats and null ends don't count. Every
    round hangs each id below its smallest neighbour, moves all links to the tops and
    drops those within a tree, which at least halves the tops that still have links.
    No step needs the links of one id together, and tables in the shared folder cut the lineage.
    """
    spark, folder = links.sparkSession, new_work_folder(links.sparkSession, "components")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def ordered(frame: DataFrame) -> DataFrame:
        return frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    edges = kept(ordered(links.where("a is not null and b is not null")).mapInArrow(_stars, "a long, b long").distinct(), "links")
    found, turn = spark.createDataFrame([], "id long, component long"), 0
    while not edges.isEmpty():
        top = kept(edges.groupBy("a").agg(F.min("b").alias("b")), f"top-{turn}-0")
        step = 0
        while True:
            above = top.select(F.col("a").alias("b"), F.col("b").alias("c"))
            if top.join(above, "b", "left_semi").isEmpty():
                break
            step += 1
            top = kept(top.join(above, "b", "left").select("a", F.coalesce("c", "b").alias("b")), f"top-{turn}-{step}")
        up = top.select(F.col("a").alias("component"), F.col("b").alias("up"))
        found = (found.join(up, "component", "left").select("id", F.coalesce("up", "component").alias("component"))
                 .union(top.select("a", "b")))
        moved = edges.join(top.withColumnRenamed("b", "c"), "a").select(F.col("c").alias("a"), "b")
        moved = moved.join(top.select(F.col("a").alias("b"), F.col("b").alias("c")), "b", "left").select("a", F.coalesce("c", "b").alias("b"))
        turn += 1
        edges = kept(ordered(moved), f"links-{turn}")
    return kept(found, "found")
