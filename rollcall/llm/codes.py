"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Most entries can't be nearest to anything in a given region. So each part is first
placed in a coarse grid cell, and for every cell seen the task remembers the entries
that no other entry beats throughout the cell's box. Only those are measured exactly.
All arithmetic is on whole numbers, so codes and errors are the same on every run.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import new_work_folder

#: Components are counted in steps of 1/SCALE; larger ones than MOST would not fit exact sums.
SCALE, MOST = 4096, 1 << 14
#: A task forgets its cells when it has so many of them.
MEMO_CELLS = 1 << 17


@dataclass
class Codebooks:
    """Whole-number entries by part, entry and position."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal text joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class Cells:
    """Entries that can be nearest, remembered for each grid cell of one part position."""

    def __init__(self, book: np.ndarray):
        self.book, (n, width) = book, book.shape
        spread = int(np.abs(book - book.mean(axis=0)).mean()) if n else 0
        self.shift = max(0, spread.bit_length() - 1)
        self.bits = min(16, 64 // width)
        self.half = 1 << max(self.bits - 1, 0)
        self.forget()

    def forget(self) -> None:
        self.keys, self.open = np.zeros(0, dtype=np.uint64), np.zeros((0, len(self.book)), dtype=bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Entries whose least distance to the cell's box is within every entry's greatest one."""
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        least = np.maximum(np.maximum(low - self.book, self.book - high), 0)
        most = np.maximum(np.abs(low - self.book), np.abs(high - self.book))
        found = (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)
        rim = (cells <= -self.half) | (cells >= self.half - 1)  # cells at the rim have no outer border
        return found | rim.any(axis=1)[:, None]

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """For each part and entry, whether the entry may be the nearest."""
        if self.bits < 2:
            return np.ones((len(parts), len(self.book)), dtype=bool)
        cells = np.clip(parts >> self.shift, -self.half, self.half - 1)
        keys = np.zeros(len(parts), dtype=np.uint64)
        for column in (cells + self.half).astype(np.uint64).T:
            keys = (keys << np.uint64(self.bits)) | column
        seen, first, cell = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(seen, self.keys, assume_unique=True)
        if new.any():
            if len(self.keys) + new.sum() > MEMO_CELLS:
                self.forget()
                new[:] = True
            known = np.concatenate([self.keys, seen[new]])
            order = np.argsort(known)
            self.open = np.concatenate([self.open, self._undominated(cells[first[new]])])[order]
            self.keys = known[order]
        return self.open[np.searchsorted(self.keys, seen)][cell]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lowest on ties, and its squared distance."""
        best, entry = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), dtype=np.int64)
        may = self.candidates(parts)
        for i, own in enumerate(self.book):
            rows = np.flatnonzero(may[:, i])
            apart = ((parts[rows] - own) ** 2).sum(axis=1)
            closer = apart < best[rows]
            best[rows[closer]], entry[rows[closer]] = apart[closer], i
        return entry, best


def _steps(column: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as whole numbers of steps, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) and np.abs(values).max() > MOST:
        raise ValueError(f"vector components beyond {MOST} can't be coded exactly")
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1)


def _assigned(batches, books: np.ndarray):
    """For each batch its parts by position, with their nearest entries and squared distances."""
    cells = [Cells(book) for book in books]
    for batch in batches:
        if batch.num_rows:
            parts = np.split(_steps(batch["vector"]), len(books), axis=1)
            yield batch, parts, [own.nearest(part) for own, part in zip(cells, parts, strict=True)]


def usable(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id``, ``vector`` and other columns of the rows whose vector has only finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *others)


def fit(rows: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks for ``id`` and ``vector``, started from the smallest ids and refined on all rows.

    Each round moves every entry to the mean, rounded down, of the parts nearest to it.
    Tasks send one sum for each entry, never their rows.
    """
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(n_entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return Codebooks(np.zeros((n_parts, 0, 1), dtype=np.int64))
    if len(first[0]) % n_parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {n_parts} equal parts")
    books = np.stack(np.split(_steps(first), n_parts, axis=1))

    def totals(batches):
        n, total = np.zeros(books.shape[:2], dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
        for _, parts, found in _assigned(batches, books):
            for i, (part, (entry, _)) in enumerate(zip(parts, found, strict=True)):
                order = np.argsort(entry, kind="stable")
                used, start = np.unique(entry[order], return_index=True)
                total[i, used] += np.add.reduceat(part[order], start, axis=0)
                n[i] += np.bincount(entry, minlength=books.shape[1])
        at = np.indices(books.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*at, total.ravel(), np.repeat(n.ravel(), books.shape[2]))],
                                         names=["part", "entry", "position", "total", "n"])

    for _ in range(rounds):
        sums = (rows.select("vector").mapInArrow(totals, "part long, entry long, position long, total long, n long")
                .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toPandas())
        books = books.copy()
        books[sums["part"], sums["entry"], sums["position"]] = sums["total"] // sums["n"]
    return Codebooks(books)


def encode(rows: DataFrame, books: Codebooks, *others: str) -> DataFrame:
    """``id``, ``code`` (two hex digits for each part) and ``error`` (squared distance) of every row."""
    entries = books.entries
    digits = np.frombuffer("".join(f"{i:02x}" for i in range(entries.shape[1])).encode(), dtype="S2")

    def code(batches):
        for batch, _, found in _assigned(batches, entries):
            text = np.stack([digits[entry] for entry, _ in found], axis=1).view(f"S{2 * len(found)}")[:, 0]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(text.astype(str)), pa.array(sum(far for _, far in found)), *(batch[c] for c in others)],
                                             names=["id", "code", "error", *others])

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others]
    return rows.select("id", "vector", *others).mapInArrow(code, ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", "code string", "error long", *kinds]))


def compress(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> DataFrame:
    """``id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every usable vector.

    Vectors that are null or empty, or hold null or non-finite components, give no
    row, nor do those of another length than the usable vector with the smallest id.
    label_error is the error summed over all rows with an equal label; null labels
    count as equal. Repeated rows are coded and counted each time. With fewer than
    n_entries vectors, the codebooks have that many entries. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_work_folder(vectors.sparkSession, "codes")
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable(named, "id", "vector", "label").write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector").alias("n")).first()
    rows = rows.where(F.size("vector") == (first["n"] if first else 0))
    books = fit(rows, n_parts, n_entries, rounds)
    encode(rows, books, "label").write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
