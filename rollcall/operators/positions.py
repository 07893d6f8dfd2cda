"""Members of a term on one axis, by how they voted.

The axis is the first principal component of the term's votes. Each task adds up the
products of members' scores over its votes, Spark sums these over all tasks, and one
task per term solves the resulting matrix. Its size is the square of the number of
people who sat in the term, however many votes there were.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V
from rollcall.operators.bulk import tag_terms
from rollcall.operators.models import ballots_by_vote

SCORES = {V.CHOICE_FOR: 1, V.CHOICE_ABSTAINED: 0, V.CHOICE_AGAINST: -1}


def _products(batches):
    """Sums over a task's votes of x(a) * x(b), for members a <= b of each term."""
    numbers: dict = defaultdict(dict)
    sums: dict = defaultdict(lambda: np.zeros((64, 64)))
    for batch in batches:
        for term, members, scores in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            known = numbers[term]
            at = np.array([known.setdefault(m, len(known)) for m in members])
            total = sums[term]
            if len(known) > len(total):
                total = sums[term] = np.pad(total, (0, 2 * len(known) - len(total)))
            x = np.array(scores) - np.mean(scores)
            total[np.ix_(at, at)] += np.outer(x, x)
    for term, known in numbers.items():
        names, total = sorted(known), sums[term]
        at = np.array([known[m] for m in names])
        for i, name in enumerate(names):
            yield pa.RecordBatch.from_pydict({"term_name": pa.array([term] * (len(names) - i), pa.string()), "a": [name] * (len(names) - i),
                                              "b": names[i:], "product": total[at[i], at[i:]]})


def _axis(pairs: pd.DataFrame) -> pd.DataFrame:
    """Positions along the direction that explains most of one term's votes."""
    names = np.unique(pairs["a"])
    a, b = np.searchsorted(names, pairs["a"]), np.searchsorted(names, pairs["b"])
    products = np.zeros((len(names), len(names)))
    products[a, b] = products[b, a] = pairs["product"]
    whole = np.trace(products)
    if whole > 1e-12:
        values, vectors = np.linalg.eigh(products)
        position, explained = vectors[:, -1], values[-1] / whole
    else:
        position, explained = np.zeros(len(names)), 0.0
    return pd.DataFrame({"term_name": pairs["term_name"].iloc[0], "member_id": names, "position": position, "explained": explained})


def member_positions(raw_ballots: DataFrame, raw_votes: DataFrame, terms: DataFrame, as_of: str) -> DataFrame:
    """Each member's place on the axis of each term, and the share of differences that it explains.

    For, abstained and against count 1, 0 and -1; other ballots don't count. Scores are
    taken from the mean of the vote, and members without one stand at that mean.
    When nobody ever differed, all positions are 0. The sign of an axis has no meaning.
    """
    score = F.coalesce(*[F.when(F.col("choice") == c, F.lit(float(s))) for c, s in SCORES.items()])
    scored = (ballots_by_vote(raw_ballots, raw_votes).withColumn("score", score)
              .filter(F.col("score").isNotNull() & F.col("member_id").isNotNull())
              .groupBy("parent_id", "member_id").agg(F.avg("score").alias("score"))
              .groupBy("parent_id").agg(F.collect_list(F.struct("member_id", "score")).alias("scores")))
    times = tag_terms(raw_votes.select(F.col("row_id").alias("parent_id"), "vote_time"), terms, as_of, with_all_terms=False)
    votes = scored.join(times.select("parent_id", "term_name").hint("shuffle_hash"), "parent_id")
    pairs = (votes.select("term_name", "scores.member_id", "scores.score")
             .mapInArrow(_products, "term_name string, a string, b string, product double")
             .groupBy("term_name", "a", "b").agg(F.sum("product").alias("product")))
    places = pairs.groupBy("term_name").applyInPandas(_axis, "term_name string, member_id string, position double, explained double")
    counts = (votes.select("term_name", F.explode("scores.member_id").alias("member_id"))
              .groupBy("term_name", "member_id").agg(F.count("*").alias("n_votes")))
    same = counts["term_name"].eqNullSafe(places["term_name"]) & (counts["member_id"] == places["member_id"])
    return counts.join(places, same).select(counts["term_name"], counts["member_id"], "n_votes", "position", "explained")
