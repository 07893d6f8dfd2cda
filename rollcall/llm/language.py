"""Language identification by prediction by partial matching over bytes.

Every language has a tree of byte contexts of up to ``ORDER`` bytes. A text costs
the bits that a language's frozen tree takes to code it: a byte seen after the
longest known context is coded by its share there, any other byte costs an
escape and is coded after a context shorter by one byte. The cheapest language wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.text import KeyIndex, pieces

ORDER = 3
#: Documents of each language that its tree is fitted on, at most.
SAMPLE_DOCS = 600
#: A language's documents are first ranked in this many parts, so that no task ranks all.
BUCKETS = 64
UNKNOWN = "und"
LETTER = "\\p{L}"


def _grams(data: np.ndarray, depth: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that end a run of ``length`` bytes within their text, and the runs as keys."""
    at = np.flatnonzero(depth >= length - 1)
    key = np.full(len(at), length << 56, dtype=np.uint64)
    for back in range(length):
        key |= data[at - back].astype(np.uint64) << np.uint64(8 * back)
    return at, key


def _depth(piece) -> np.ndarray:
    """How many bytes of its own text stand before each byte."""
    return np.arange(len(piece.data)) - np.repeat(piece.starts[:-1], np.diff(piece.starts))


class ContextTrees:
    """Frozen trees of all languages: for each run of bytes that any language has
    seen, the bits of its last byte and the escape after it, by language."""

    def __init__(self, counts: pd.DataFrame):
        """counts: lang, gram (key of a run of 1 to ORDER + 1 bytes), n."""
        self.langs = sorted(counts["lang"].unique())
        keys, row = np.unique(counts["gram"].to_numpy().astype(np.uint64), return_inverse=True)
        n = np.zeros((len(keys), len(self.langs)))
        n[row, np.searchsorted(self.langs, counts["lang"])] = counts["n"]
        self.index = KeyIndex(keys)
        length = (keys >> np.uint64(56)).astype(int)
        total, kinds = np.zeros_like(n), np.zeros_like(n)
        context = np.where(length > 1, self._shorter(keys, length, last=True), -1)
        for k in range(2, ORDER + 2):
            np.add.at(total, context[length == k], n[length == k])
            np.add.at(kinds, context[length == k], n[length == k] > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0).astype(np.float32)
            first = length == 1
            root_n, root_kinds = n[first].sum(0), (n[first] > 0).sum(0)
            self.root = np.log2((root_n + root_kinds) / root_kinds).astype(np.float32) + 8
            self.bits = np.zeros_like(self.escape)
            self.bits[first] = np.where(n[first] > 0, np.log2((root_n + root_kinds) / n[first]), self.root)
            tail = self._shorter(keys, length, last=False)
            for k in range(2, ORDER + 2):
                own, before = length == k, context[length == k]
                coded = np.log2((total[before] + kinds[before]) / n[own])
                self.bits[own] = np.where(n[own] > 0, coded, self.escape[before] + self.bits[tail[own]])

    def _shorter(self, keys: np.ndarray, length: np.ndarray, last: bool) -> np.ndarray:
        """Rows of the runs without their last (else first) byte."""
        width = 8 * np.maximum(length - 1, 0).astype(np.uint64)
        body = keys & np.uint64((1 << 56) - 1)
        body = body >> np.uint64(8) if last else body & ((np.uint64(1) << width) - np.uint64(1))
        return self.index.find(body | (np.maximum(length - 1, 0).astype(np.uint64) << np.uint64(56)))

    def cost(self, piece) -> np.ndarray:
        """Bits of every text in every language."""
        data, depth = piece.data, _depth(piece)
        out = np.zeros((len(data), len(self.langs)), dtype=np.float32)
        left = np.ones(len(data), dtype=bool)
        for length in range(ORDER + 1, 0, -1):
            at, key = _grams(data, np.where(left, depth, -1), length)
            row = self.index.find(key)
            known = row >= 0
            out[at[known]] += self.bits[row[known]]
            left[at[known]] = False
            if length > 1 and not known.all():
                at, key = at[~known], key[~known]
                body = (key & np.uint64((1 << 56) - 1)) >> np.uint64(8)
                before = self.index.find(body | np.uint64((length - 1) << 56))
                out[at[before >= 0]] += self.escape[before[before >= 0]]
        out[left] += self.root
        texts = np.zeros((piece.rows, len(self.langs)))
        full = np.diff(piece.starts) > 0
        if full.any():
            texts[full] = np.add.reduceat(out, piece.starts[:-1][full], axis=0, dtype=np.float64)
        return texts


def _sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, sample_docs: int) -> DataFrame:
    """lang and text of at most ``sample_docs`` documents a language, chosen by a hash of their ids.

    The chosen ids are broadcast, so that texts stay where they are read. Their number
    depends on the languages, not on the documents.
    """
    order = [F.xxhash64("id"), F.col("id")]
    bucket = F.pmod(F.xxhash64("id", F.lit("bucket")), F.lit(BUCKETS))
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    chosen = (rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("bucket", bucket)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "bucket").orderBy(*order))).where(F.col("rank") <= sample_docs)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= sample_docs).select("id"))
    return (rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .join(chosen.hint("broadcast"), "id", "left_semi").select("lang", "text"))


def fit(labelled: DataFrame, id_col: str, text_col: str = "text", lang_col: str = "lang",
        sample_docs: int = SAMPLE_DOCS) -> ContextTrees | None:
    """Trees from at most ``sample_docs`` whole documents a language, chosen by a hash
    of their ids. Rows without text or language teach nothing; None without any rows."""
    texts = _sample(labelled, id_col, text_col, lang_col, sample_docs)

    def count(batches):
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for piece in pieces(batch["text"]):
                names = np.repeat(langs[piece.first:piece.first + piece.rows], np.diff(piece.starts))
                depth = _depth(piece)
                for lang in set(names):
                    for length in range(1, ORDER + 2):
                        _, key = _grams(piece.data, np.where(names == lang, depth, -1), length)
                        gram, n = np.unique(key, return_counts=True)
                        yield pa.RecordBatch.from_pydict(
                            {"lang": [lang] * len(gram), "gram": gram.astype(np.int64), "n": n.astype(np.int64)})

    counts = (texts.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return ContextTrees(counts) if len(counts) else None


def identify(docs: DataFrame, trees: ContextTrees | None, id_col: str, text_col: str = "text") -> DataFrame:
    """``id_col``, lang_pred and score for every row, repeated rows too.

    The score is the winner's share when each language weighs 2 to the power of
    minus its bits. Text that is null or has no letter gets ``und`` and 0. Equal
    costs go to the first language by name.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(LETTER), F.col(text_col)).alias("text"))
    if trees is None:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kind = rows.schema["id"].dataType.simpleString()

    def predict(batches):
        model = shared.value
        names = np.array([*model.langs, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = [], []
            for piece in pieces(batch["text"]):
                cost = model.cost(piece)
                cheapest = cost.min(axis=1, keepdims=True)
                empty = np.diff(piece.starts) == 0
                best.append(np.where(empty, len(model.langs), cost.argmin(axis=1)))
                score.append(np.where(empty, 0, 1 / np.exp2(cheapest - cost).sum(axis=1)))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(names[np.concatenate(best)]), pa.array(np.concatenate(score))],
                    names=["id", "lang_pred", "score"])

    return (rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
