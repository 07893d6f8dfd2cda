"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet one sentence can make a document toxic.
Each sentence gets a logistic score from its words, and a document is toxic unless
all its sentences are harmless (noisy-or). Fitting the documents' labels through
that rule tells the sentences apart. Words count as a whole and by their stem, their
first four bytes, as insults are inflected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.text import ALNUM, LOWER, KeyIndex, hash_spans, mix, pieces, sums, words_of

#: Labelled documents that the model is fitted on, at most.
SAMPLE_DOCS = 8000
#: A word counts if so many sampled documents hold it, and toxic ones hold it more
#: often than chance allows, by so many standard deviations.
LEAST_DOCS, LEAST_EXCESS = 4, 3.0
STEM_BYTES = 4
STEPS = 250
STOPS = np.zeros(256, dtype=bool)
STOPS[list(b".!?\n")] = True
START = -6.0


def _sentences(piece) -> np.ndarray:
    """Where sentences start, with the end of the data: at each text and after . ! ? and line feeds."""
    after = np.flatnonzero(STOPS[piece.data]) + 1
    return np.unique(np.concatenate([piece.starts, after]))


def _features(piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and stems with the places where they start, and each text's first one."""
    starts, ends, words, first = words_of(piece, ALNUM)
    stems = mix(hash_spans(LOWER[piece.data], starts, np.minimum(ends, starts + STEM_BYTES)))
    return np.repeat(starts, 2), np.stack([words, stems], axis=1).ravel(), 2 * first


class Weights:
    """A weight for each known word, and one for every sentence."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, start: float):
        self.index, self.weights, self.start = KeyIndex(words), np.append(weights, 0.0), start

    def sentences(self, piece) -> tuple[np.ndarray, np.ndarray]:
        """Sentence borders, and the log-odds of each sentence; one without known words is harmless."""
        starts, words, _ = _features(piece)
        cuts = _sentences(piece)
        row = self.index.find(words)
        at = np.searchsorted(starts, cuts)
        odds = sums(self.weights[row], at) + self.start
        return cuts, np.where(sums((row >= 0).astype(np.int64), at) > 0, odds, -50.0)


def learn(labels: np.ndarray, docs: np.ndarray, sentences: np.ndarray, words: np.ndarray, n_words: int) -> tuple[np.ndarray, float]:
    """Word weights and the common weight by gradient steps on the noisy-or likelihood.

    labels by document, docs by sentence (its document), sentences and words by
    occurrence (its sentence, its word).
    """
    w, step = np.zeros(n_words + 1), np.full(n_words + 1, 1e-8)
    w[-1] = START
    for _ in range(STEPS):
        odds = np.clip(np.bincount(sentences, w[words], len(docs)) + w[-1], -30, 30)
        p = 1 / (1 + np.exp(-odds))
        harmless = np.exp(np.bincount(docs, np.log1p(-p), len(labels)))
        pull = np.where(labels, -harmless / np.maximum(1 - harmless, 1e-12), 1.0)[docs] * p
        slope = np.append(np.bincount(words, pull[sentences], n_words), pull.sum()) + 0.02 * np.append(w[:-1], 0)
        step += slope**2
        w -= 0.5 * slope / np.sqrt(step)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> Weights:
    """Weights from at most ``sample_docs`` whole documents, chosen by a hash of their ids.

    labels has columns id and toxic; rows without a label teach nothing. One task
    fits the weights, on word numbers only.
    """
    chosen = (labels.where("id is not null and toxic is not null").groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_docs))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("toxic", "text")

    def encode(batches):
        for batch in batches:
            toxic = batch["toxic"].to_pylist()
            for piece in pieces(batch["text"]):
                starts, words, first = _features(piece)
                sentence = np.searchsorted(_sentences(piece), starts, side="right").astype(np.int32)
                parts = [(w.tobytes(), s.tobytes()) for w, s in zip(np.split(words, first[1:-1]), np.split(sentence, first[1:-1]), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(toxic[piece.first:piece.first + piece.rows], pa.int64()), *(pa.array(x, pa.binary()) for x in zip(*parts, strict=True))],
                    names=["toxic", "words", "sentences"])

    def train(batches):
        labels, docs, sentences, words, n = [], [], [], [], 0
        for batch in batches:
            for toxic, w, s in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, s = np.unique(np.frombuffer(s, dtype=np.int32), return_inverse=True)
                words.append(np.frombuffer(w, dtype=np.uint64))
                sentences.append(s + n)
                docs.append(np.full(len(own), len(labels)))
                labels.append(toxic > 0)
                n += len(own)
        if not n:
            return
        docs, sentences, words = np.concatenate(docs), np.concatenate(sentences), np.concatenate(words)
        known, word = np.unique(words, return_inverse=True)
        pair = np.unique(word.astype(np.int64) * len(labels) + docs[sentences])
        labels = np.array(labels)
        held = np.bincount(pair // len(labels), minlength=len(known))
        toxic = np.bincount(pair // len(labels), labels[pair % len(labels)], len(known))
        usual = held * labels.mean()
        common = (held >= LEAST_DOCS) & (toxic - usual >= LEAST_EXCESS * np.sqrt(usual * (1 - labels.mean())) + 1e-9)
        use = common[word]
        weights, start = learn(labels, docs, sentences[use], (np.cumsum(common) - 1)[word[use]], int(common.sum()))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(known[common], np.uint64(0)).view(np.int64)), pa.array(np.append(weights, start))], names=["word", "weight"])

    encoded = rows.mapInArrow(encode, "toxic long, words binary, sentences binary")
    model = encoded.repartition(1).mapInArrow(train, "word long, weight double").toPandas()
    if not len(model):
        return Weights(np.zeros(0, dtype=np.uint64), np.zeros(0), START)
    return Weights(model["word"].to_numpy()[:-1].astype(np.int64).view(np.uint64), model["weight"].to_numpy()[:-1], float(model["weight"].iloc[-1]))


def score(docs: DataFrame, weights: Weights, id_col: str, text_col: str = "text", limit: float = 0.3) -> DataFrame:
    """``id_col``, score (0 to 1) and offending for every row, repeated rows too.

    offending lists the sentences whose own score reaches ``limit``, as start, end
    (characters, end exclusive) and score. Null and empty texts score 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def judge(batches):
        for batch in batches:
            scores, found = [], [[] for _ in range(batch.num_rows)]
            for piece in pieces(batch["text"]):
                cuts, odds = shared.value.sentences(piece)
                p = 1 / (1 + np.exp(-np.clip(odds, -50, 30)))
                first = np.searchsorted(cuts, piece.starts)
                scores.append(1 - np.exp(sums(np.log1p(-p), first)))
                bad = np.flatnonzero(p >= limit)
                if len(bad):
                    chars = np.append(0, np.cumsum((piece.data & 0xC0) != 0x80))
                    text = np.searchsorted(piece.starts, cuts[bad], side="right") - 1
                    base = chars[piece.starts[text]]
                    for i, a, b, s in zip(text + piece.first, chars[cuts[bad]] - base, chars[cuts[bad + 1]] - base, p[bad], strict=True):
                        found[i].append({"start": a, "end": b, "score": s})
            if scores:
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(scores)), pa.array(found, pa.list_(span))], names=["id", "score", "offending"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, score double, offending array<struct<start: long, end: long, score: double>>").withColumnRenamed("id", id_col)
