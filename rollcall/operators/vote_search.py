"""Finding votes by topic: words match by their beginnings, without case or diacritics."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from rollcall.operators.ranking import numbered

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters and digits of the lower-cased text, without its combining marks."""
    plain = unicodedata.normalize("NFD", text.lower())
    return _WORD.findall("".join(c for c in plain if not unicodedata.category(c).startswith("M")))


@F.pandas_udf(ArrayType(StringType()))
def _words(texts: pd.Series) -> pd.Series:
    return texts.map(words_of)


def search_votes(raw_votes: DataFrame, text: str) -> DataFrame:
    """vote_id, score and position of the votes with a word that starts like one of ``text``.

    A vote's words are those of its distinct questions and descriptions. Votes rank by
    how often they hold the searched words, rare words and short texts counting more
    (BM25 with k1 = 1.2 and b = 0.75). Every distinct text is read once.
    """
    searched = sorted(set(words_of(text)))
    if not searched:
        return raw_votes.limit(0).select("vote_id", F.lit(0.0).alias("score"), F.lit(0).alias("position"))
    texts = (raw_votes.select("vote_id", F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in ("question", "description")])).alias("t"))
             .select("vote_id", "t.*").distinct())
    read = texts.select("text").where("text is not null").distinct().withColumn("words", _words("text"))

    def starting(t):
        return F.size(F.filter("words", lambda w: w.startswith(t)))

    starts = [starting(t).alias(f"f{i}") for i, t in enumerate(searched)]
    counted = read.select("text", F.size("words").alias("length"), *starts)
    votes = (texts.join(counted, "text", "left").groupBy("vote_id")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("length", *(f"f{i}" for i in range(len(searched))))])).checkpoint()
    total = votes.agg(F.count("*").alias("n"), F.avg("length").alias("length"),
                      *[F.count_if(F.col(f"f{i}") > 0).alias(f"f{i}") for i in range(len(searched))]).first()

    def part(i):
        rarity = F.log(F.lit(1 + (total["n"] - total[f"f{i}"] + 0.5) / (total[f"f{i}"] + 0.5)))
        f = F.col(f"f{i}")
        return rarity * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(total["length"] or 1.0))

    found = votes.where(reduce(lambda a, b: a | b, [F.col(f"f{i}") > 0 for i in range(len(searched))]))
    scored = found.select("vote_id", F.round(reduce(lambda a, b: a + b, map(part, range(len(searched)))), 6).alias("score"))
    return numbered(scored, [], [F.col("score").desc(), F.col("vote_id")]).select("vote_id", "score", "position")
