"""Benchmark decontamination with an FM-index for each shard of training text.

A shard is one Arrow batch of documents. Its words are numbered by the benchmark's
own vocabulary. A phrase can't span a word that no benchmark item has, so only
runs of known words are indexed. Phrases are searched backwards through the
wavelet ranks of the Burrows-Wheeler transform, found again by sampled suffix
positions, and merged to spans.

The phrases are worked out on executors, in parts of a bounded size that are kept in
the shared store. Tasks load one part at a time, so a benchmark may have any size.
"""

from __future__ import annotations

import pickle
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rollcall.llm import store
from rollcall.llm.text import ALNUM, KeyIndex, pieces, with_columns, words_of
from rollcall.session import new_work_folder

WINDOW = 10
#: Every how many positions a suffix position is kept.
SAMPLED = 8
#: Characters of benchmark text whose phrases a task holds at once, more or less.
PART_CHARS = 8_000_000


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by sorting on prefixes of doubling length."""
    rank, length = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(np.diff(key[order]) > 0))
        if new[-1] == len(rank) - 1 or length >= len(rank):
            return order
        rank[order] = new
        length *= 2


class FMIndex:
    """Full-text index of numbered words; 0 separates runs and ends the text."""

    def __init__(self, words: np.ndarray, n_words: int):
        n = len(words)
        symbols = words.astype(np.int64)
        gaps = symbols == 0
        order = suffix_order(np.where(gaps, np.cumsum(gaps) - gaps.sum(), symbols))
        last = words[order - 1]
        self.first = np.append(0, np.cumsum(np.bincount(words, minlength=n_words + 1)))
        self.levels, column = [], last
        for bit in range(int(n_words).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)).astype(np.int32), int(n - ones.sum())))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        kept = (order % SAMPLED == 0) | (words[order - 1] == 0)
        self.kept, self.positions = np.append(0, np.cumsum(kept)), order[kept]
        self.size = n

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands in the transform before each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            is_one = (word >> bit) & 1 == 1
            row = np.where(is_one, zeros + ones[row], row - ones[row])
            start = np.where(is_one, zeros + ones[start], start - ones[start])
        return row - start

    def word_before(self, row: np.ndarray) -> np.ndarray:
        """The word before the suffix at each row."""
        word = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            is_one = ones[row + 1] > ones[row]
            word |= is_one.astype(word.dtype) << bit
            row = np.where(is_one, zeros + ones[row], row - ones[row])
        return word

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase, as [low, high)."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            word = phrases[live, lengths[live] - 1 - step]
            low[live] = self.first[word] + self.rank(word, low[live])
            high[live] = self.first[word] + self.rank(word, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """The text position of the suffix at each row: step back to one that is kept."""
        at, steps = np.zeros_like(row), np.zeros_like(row)
        left, row = np.arange(len(row)), row.copy()
        while len(left):
            own = row[left]
            kept = self.kept[own + 1] > self.kept[own]
            at[left[kept]] = self.positions[self.kept[own[kept]]] + steps[left[kept]]
            left = left[~kept]
            word = self.word_before(row[left])
            row[left] = self.first[word] + self.rank(word, row[left])
            steps[left] += 1
        return at


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), with the range of each."""
    size = np.maximum(high - low, 0)
    of = np.repeat(np.arange(len(low)), size)
    return low[of] + np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size), of


class Phrases:
    """The distinct windows of some benchmark items as word numbers, and the items that hold each."""

    def __init__(self, ids: list, texts: pa.Array, window: int):
        hashes, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for piece in pieces(texts):
            _, _, own, first = words_of(piece, ALNUM)
            hashes.append(own)
            sizes.append(np.diff(first))
        size = np.concatenate(sizes)
        known, number = np.unique(np.concatenate(hashes), return_inverse=True)
        self.vocabulary, self.n_words = KeyIndex(known), len(known)
        first = np.cumsum(size) - size
        at, item = _ranges(first, first + np.where(size > 0, np.maximum(size - window + 1, 1), 0))
        words = np.zeros((len(at), window), dtype=np.int32)
        for i in range(window):
            inside = size[item] > i
            words[inside, i] = number[at[inside] + i] + 1
        self.words, phrase = np.unique(words, axis=0, return_inverse=True)
        self.lengths = (self.words > 0).sum(axis=1)
        self.shortest = int(self.lengths.min(initial=window))
        holds = np.unique(np.stack([phrase.reshape(-1), item]), axis=1)
        self.ids, self.items = ids, holds[1]
        self.first_item = np.searchsorted(holds[0], np.arange(len(self.words) + 1))

    def items_of(self, pairs: np.ndarray, found: dict[int, set]) -> None:
        """Add the ids of the items that hold each text's phrases to its set."""
        at, of = _ranges(self.first_item[pairs[1]], self.first_item[pairs[1] + 1])
        for text, item in np.unique(np.stack([pairs[0][of], self.items[at]]), axis=1).T.tolist():
            if self.ids[item] is not None:
                found.setdefault(text, set()).add(self.ids[item])


def _shard(column: pa.Array, phrases: Phrases):
    """Words by text, (text, word, start, end) of those within phrases, in bytes, and (text, phrase) pairs."""
    n_words, symbols, where = [], [], []
    for piece in pieces(column):
        starts, ends, words, first = words_of(piece, ALNUM)
        n_words.append(np.diff(first))
        number = phrases.vocabulary.find(words) + 1
        text = np.repeat(np.arange(piece.rows), np.diff(first))
        breaks = np.append(True, (text[1:] != text[:-1]) | (number[1:] == 0) | (number[:-1] == 0)) if len(text) else np.zeros(0, bool)
        run = np.cumsum(breaks) - 1
        use = np.flatnonzero((number > 0) & (np.bincount(run, minlength=1)[run] >= phrases.shortest)) if len(run) else run
        gap = np.flatnonzero(breaks[use])
        symbols.append(np.insert(number[use], gap, 0))
        place = np.stack([text[use] + piece.first, use - first[text[use]], starts[use] - piece.starts[text[use]], ends[use] - piece.starts[text[use]]])
        where.append(np.insert(place, gap, -1, axis=1))
    n_words = np.concatenate([np.zeros(0, dtype=np.int64), *n_words])
    symbols = np.append(np.concatenate([np.zeros(0, dtype=np.int64), *symbols]), 0)
    if len(symbols) == 1 or not len(phrases.words):
        return n_words, np.zeros((4, 0), dtype=np.int64), np.zeros((2, 0), dtype=np.int64)
    where = np.concatenate([*where, np.full((4, 1), -1)], axis=1)
    index = FMIndex(symbols, phrases.n_words)
    rows, phrase = _ranges(*index.search(phrases.words, phrases.lengths))
    at = index.locate(rows)
    covers = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(covers, at, 1)
    np.add.at(covers, at + phrases.lengths[phrase], -1)
    return n_words, where[:, np.cumsum(covers[:-1]) > 0], np.unique(np.stack([where[0, at], phrase]), axis=1)


def _merged(words: np.ndarray) -> np.ndarray:
    """(text, start, end) of each run of neighbours among (text, word, start, end) in order."""
    text, word, start, end = words
    new = np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1] + 1))[:len(text)]
    return np.stack([text[new], start[new], end[np.append(new[1:], True)[:len(text)]]], axis=1)


def search(docs: DataFrame, benchmark: DataFrame, item_col: str, text_col: str = "text", window: int = WINDOW, rewrite: bool = False) -> DataFrame:
    """Find benchmark phrases in every row's text; all rows stay, repeated ones too.

    A phrase is ``window`` consecutive words of an item, or all words of a shorter one.
    Adds n_words, n_hit (words within a phrase) and items (sorted ids of the items met;
    a null id is never listed). The text goes, or with ``rewrite`` stays without the
    merged spans. Null and empty texts, documents or items, hold no words.
    """
    folder = new_work_folder(docs.sparkSession, "phrases")
    item_type = benchmark.schema[item_col].dataType
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(F.length("text") > 0).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0

    def save(phrases: Phrases) -> str:
        path = f"{folder}/{uuid.uuid4().hex}"
        store.write(path, pickle.dumps(phrases))
        return path

    def build(rows: pa.Table) -> pa.Table:
        return pa.table({"path": [save(Phrases(rows["item"].to_pylist(), rows["text"].combine_chunks(), window))]})

    part = F.pmod(F.xxhash64("item", "text"), F.lit(-(-chars // PART_CHARS) or 1)).alias("part")
    paths = [r.path for r in items.groupBy(part).applyInArrow(build, "path string").collect()]
    paths = paths or [save(Phrases([], pa.array([], pa.string()), window))]

    def mark(batches):
        held = phrases = None
        for batch in batches:
            hits, found = [], {}
            for path in paths:
                if path != held:
                    held, phrases = path, pickle.loads(store.read(path))
                n_words, hit, pairs = _shard(batch[text_col], phrases)
                phrases.items_of(pairs, found)
                hits.append(hit)
            hit = np.unique(np.concatenate(hits, axis=1), axis=1)
            added = {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(np.bincount(hit[0], minlength=batch.num_rows), pa.int64()),
                     "items": pa.array([sorted(found.get(i, ())) for i in range(batch.num_rows)])}
            if rewrite:
                texts = batch[text_col].to_pylist()
                for text, start, end in _merged(hit)[::-1].tolist():
                    own = texts[text] if isinstance(texts[text], bytes) else texts[text].encode()
                    texts[text] = own[:start] + own[end:]
                added[text_col] = pa.array([x.decode() if isinstance(x, bytes) else x for x in texts], pa.string())
                yield with_columns(batch, added)
            else:
                yield with_columns(batch, added).drop_columns([text_col])

    new = ("n_words", "n_hit", "items")
    schema = StructType([f for f in docs.schema if f.name not in new and (rewrite or f.name != text_col)])
    for name in new[:2]:
        schema.add(name, LongType())
    return docs.mapInArrow(mark, schema.add("items", ArrayType(item_type)))
