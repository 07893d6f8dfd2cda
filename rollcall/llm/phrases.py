"""Phrases whose words stand together more often than chance, counted with burstable tries.

Each task numbers the words it meets and counts runs of up to three words in a shallow
trie. Its leaves are hash containers, each for a range of runs; a full container bursts
into two. When the trie is full it leaves the task as runs sorted by phrase, with one
count for every node. The runs are dealt into partitions by a hash of the phrase, not of
its first word, so that phrases with a frequent beginning are spread over all tasks; each
partition's runs are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.text import LOWER, hash_spans, mix, pieces, spans
from rollcall.session import new_work_folder

#: Runs in a container before it bursts, and in a whole trie before it leaves the task.
BURST_RUNS, SPILL_RUNS = 1 << 17, 1 << 20
#: One partition of merged runs for so many bytes of text.
PART_BYTES = 1 << 22
#: A run is three word numbers of 21 bits; number 0 stands after the end of a piece.
WORD_BITS = 21
WORDS = (1 << WORD_BITS) - 1
CHUNK_BYTES = 1 << 20
ADD_KEYS = 1 << 16
#: Phrases written out at once when a trie leaves the task.
WRITE_PHRASES = 1 << 16

STOPS = np.zeros(256, dtype=bool)
STOPS[list(b".,;:!?\n\v\f\r")] = True
INSIDE = ~STOPS
INSIDE[[32, 9]] = False


class Container:
    """Counts by 63-bit key in an open hash table that doubles when half full."""

    def __init__(self, bits: int = 12):
        self.keys, self.counts, self.size = np.zeros(1 << bits, dtype=np.uint64), np.zeros(1 << bits, dtype=np.int64), 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts to keys; keys may repeat, and none is 0."""
        for a in range(0, len(keys), ADD_KEYS):
            some = keys[a:a + ADD_KEYS]
            while 2 * (self.size + len(some)) > len(self.keys):
                held = self.items()
                self.keys, self.counts = np.zeros(2 * len(self.keys), dtype=np.uint64), np.zeros(2 * len(self.keys), dtype=np.int64)
                self._insert(*held)
            self._insert(some, counts[a:a + ADD_KEYS])

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        last = np.uint64(len(self.keys) - 1)
        at, left = (mix(keys) & last).astype(np.int64), np.arange(len(keys))
        while len(left):
            own, place = keys[left], at[left]
            free = self.keys[place] == 0
            self.keys[place[free]] = own[free]
            left = left[self.keys[place] != own]
            at[left] = (at[left] + 1) & int(last)
        self.counts += np.bincount(at, counts, len(self.keys)).astype(np.int64)
        self.size = int(np.count_nonzero(self.keys))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        used = np.flatnonzero(self.keys)
        return self.keys[used], self.counts[used]


class Trie:
    """Containers for consecutive ranges of runs, split between first words where possible."""

    def __init__(self):
        self.borders, self.leaves = np.zeros(1, dtype=np.uint64), [Container()]

    def __len__(self) -> int:
        return sum(leaf.size for leaf in self.leaves)

    def add(self, keys: np.ndarray) -> None:
        leaf = np.searchsorted(self.borders, keys, side="right") - 1
        order = np.argsort(leaf, kind="stable")
        cuts = np.searchsorted(leaf[order], np.arange(len(self.leaves) + 1))
        for i in range(len(self.leaves) - 1, -1, -1):
            own = keys[order[cuts[i]:cuts[i + 1]]]
            if len(own):
                self.leaves[i].add(own, np.ones(len(own), dtype=np.int64))
                if self.leaves[i].size > BURST_RUNS:
                    self._burst(i)

    def _burst(self, i: int) -> None:
        keys, counts = self.leaves[i].items()
        middle = np.partition(keys, len(keys) // 2)[len(keys) // 2]
        for tail in (2 * WORD_BITS, WORD_BITS, 0):  # between first words, else second, else third
            border = middle >> np.uint64(tail) << np.uint64(tail)
            if border > keys.min():
                break
        high = keys >= border
        self.leaves[i:i + 1] = [Container(), Container()]
        self.borders = np.insert(self.borders, i + 1, border)
        self.leaves[i].add(keys[~high], counts[~high])
        self.leaves[i + 1].add(keys[high], counts[high])


class Counter:
    """Phrase counts of one language within a task, leaving it in runs for ``n_parts`` partitions."""

    def __init__(self, lang: str, n_parts: int):
        self.lang, self.n_parts, self.words, self.trie = lang, n_parts, {}, Trie()

    def add(self, texts: pa.Array):
        """Count all runs of whole texts; full tries come out as batches of rows."""
        for piece in pieces(texts, CHUNK_BYTES):
            data = LOWER[piece.data]
            starts, ends = spans(piece, INSIDE[data])
            if not len(starts):
                continue
            part = np.cumsum(STOPS[data])[starts] + np.searchsorted(piece.starts, starts, side="right")
            # Cut very long texts into stretches whose words fit the numbers; runs reach over the cuts.
            for a in range(0, len(starts), WORDS // 4):
                b = min(a + WORDS // 4, len(starts))
                yield from self._count(data, starts[a:b + 2], ends[a:b + 2], part[a:b + 2], b - a)

    def _count(self, data, starts, ends, part, n):
        letters = data[starts[0]:ends[-1]]
        letters = letters[INSIDE[letters]]
        offsets = np.append(0, np.cumsum(ends - starts))
        found = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        own = found.dictionary.to_pylist()
        if len(self.words) + len(own) > WORDS or len(self.words) + len(self.trie) > SPILL_RUNS:
            yield from self.spill()
        number = np.fromiter((self.words.setdefault(w, len(self.words) + 1) for w in own), dtype=np.uint64, count=len(own))
        word = np.append(number[found.indices.to_numpy()], np.zeros(2, dtype=np.uint64))
        part = np.append(part, [-1, -2])
        second = np.where(part[1:n + 1] == part[:n], word[1:n + 1], 0)
        third = np.where(part[2:n + 2] == part[:n], word[2:n + 2], 0)
        self.trie.add((((word[:n] << np.uint64(WORD_BITS)) | second) << np.uint64(WORD_BITS)) | third)

    def spill(self):
        """Everything counted so far, with one count for each node of the trie: a row for each partition, sorted by phrase."""
        leaves, names = [leaf.items() for leaf in self.trie.leaves], pa.array(list(self.words), pa.binary())
        self.words, self.trie = {}, Trie()
        if not len(names):
            return
        keys, counts = (np.concatenate(x) for x in zip(*leaves, strict=True))
        del leaves
        yield from self._runs(pa.array([b""], pa.binary()), np.zeros(1, dtype=np.uint64), np.array([counts.sum()]))
        order = pc.sort_indices(names).to_numpy()
        names, rank = names.take(pa.array(order)), np.zeros(len(order) + 1, dtype=np.uint64)
        rank[order + 1] = np.arange(1, len(order) + 1)
        ends = np.frombuffer(names.buffers()[1], dtype=np.int32)[:len(names) + 1].astype(np.int64)
        hashes = hash_spans(np.frombuffer(names.buffers()[2], dtype=np.uint8), ends[:-1], ends[1:])
        low, shifts = np.uint64(WORDS), [np.uint64(s) for s in (2 * WORD_BITS, WORD_BITS, 0)]
        keys = sum(rank[(keys >> s & low).astype(np.int64)] << s for s in shifts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        for size in (1, 2, 3):
            node = keys >> shifts[size - 1]
            full = np.flatnonzero(node & low)
            if len(full):
                node = node[full]
                first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
                words = [(node[first] >> s & low).astype(np.int64) - 1 for s in shifts[3 - size:]]
                found = np.zeros(len(first), dtype=np.uint64)
                for word in words:
                    found = mix(found + hashes[word])
                total = np.add.reduceat(counts[full], first)
                del node, full, first
                yield from self._runs(words, found, total, names)
        pa.default_memory_pool().release_unused()

    def _runs(self, words, hashes: np.ndarray, counts: np.ndarray, names: pa.Array | None = None):
        """One row for each partition, in batches, so that only some phrases are spelt out at a time."""
        part = (hashes % np.uint64(self.n_parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used, first = np.unique(part[order], return_index=True)
        cuts = np.append(first, len(order))
        a = 0
        while a < len(used):
            b = max(a + 1, int(np.searchsorted(cuts, cuts[a] + WRITE_PHRASES, side="right")) - 1)
            some, own = order[cuts[a]:cuts[b]], pa.array(cuts[a:b + 1] - cuts[a], pa.int32())
            spelt = words
            if names is not None:
                spelt = [names.take(pa.array(word[some])) for word in words]
                spelt = spelt[0] if len(spelt) == 1 else pc.binary_join_element_wise(*spelt, pa.scalar(b" ", pa.binary()))
            phrases = pc.binary_join(pa.ListArray.from_arrays(own, spelt), pa.scalar(b"\n", pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(self.lang, pa.string()), b - a), pa.array(used[a:b]), phrases.cast(pa.string()), pa.ListArray.from_arrays(own, pa.array(counts[some]))],
                                             names=["lang", "part", "phrases", "counts"])
            a = b


def _merged(runs: pa.Table, least: int) -> pa.Table:
    """Phrases of one partition with their counts over all its runs. No word holds a line feed."""
    phrases, counts = pc.split_pattern(runs["phrases"], "\n"), runs["counts"]
    total = pa.table({"phrase": pc.list_flatten(phrases), "n": pc.list_flatten(counts)}).group_by("phrase").aggregate([("n", "sum")])
    total = total.filter(pc.or_(pc.greater_equal(total["n_sum"], least), pc.equal(total["phrase"], "")))
    size = pc.if_else(pc.equal(total["phrase"], ""), 0, pc.add(pc.count_substring(total["phrase"], " "), 1))
    return pa.table({"lang": pa.repeat(runs["lang"][0], len(total)), "phrase": total["phrase"], "size": size.cast(pa.int32()), "a": total["n_sum"]})


def count(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 1) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words, up to 3) and ``a`` (occurrences) of phrases with ``least`` or more.

    The empty phrase of size 0 counts all words of a language, whatever least is.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    n_parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def runs(batches):
        counters: dict[str, Counter] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                yield from counters.setdefault(lang, Counter(lang, n_parts)).add(batch["text"].filter(pc.equal(batch["lang"], lang)))
                while len(counters) > 8 or sum(len(c.trie) for c in counters.values()) > SPILL_RUNS:  # all languages share the room
                    yield from counters.pop(max(counters, key=lambda x: len(counters[x].trie))).spill()
        for counter in counters.values():
            yield from counter.spill()

    return (rows.mapInArrow(runs, "lang string, part long, phrases string, counts array<long>")
            .groupBy("lang", "part").applyInArrow(lambda found: _merged(found, least), "lang string, phrase string, size int, a long"))


def score_of(a: str, l: str, r: str) -> str:
    """SQL for a * a / (l * r) in millionths, rounded down: exact for counts of up to 15 digits."""
    a, l, r = (f"cast({x} as decimal(15, 0))" for x in (a, l, r))
    return f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({l} * {r})"


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language that stand together most.

    Texts are lower-cased (A-Z) and end a phrase at punctuation and line ends. A phrase
    needs ``least`` occurrences a. Cut in two parts that occur l and r times, it scores
    a * a / (l * r) millionths, rounded down; its weakest cut counts. A pair of words is
    dropped if one longer frequent phrase covers ``covered`` per cent of its occurrences.
    Columns: lang, rank, phrase, a, l, r, n (all words of the language) and score.

    Null languages count as ``und``; null and empty texts, and texts without words, add
    nothing. Repeated rows count each time. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "phrases")
    count(docs, lang_col, text_col, least).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    part = counts.where("size in (1, 2)").select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    words = F.split("phrase", " ")

    def cut(size: int, k: int) -> DataFrame:
        """Phrases of ``size`` words with the counts of their first k words and of the rest."""
        rows = counts.where(F.col("size") == size).select(
            "lang", "phrase", "size", "a", F.array_join(F.slice(words, 1, k), " ").alias("head"), F.array_join(F.slice(words, k + 1, size - k), " ").alias("tail"))
        return (rows.join(part.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"])
                .join(part.select("lang", F.col("part").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
                .withColumn("k", F.lit(k)))

    cuts = cut(2, 1).union(cut(3, 1).select(cut(2, 1).columns)).union(cut(3, 2).select(cut(2, 1).columns)).withColumn("score", F.expr(score_of("a", "l", "r")))
    scored = (cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "size", "a", "cut.score", "cut.l", "cut.r"))
    longer = counts.where("size = 3").select("lang", "a", F.explode(F.array(F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where((F.col("size") == 3) | F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
