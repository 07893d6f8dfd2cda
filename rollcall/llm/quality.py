"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model.

The model codes the kind of each byte (one of 40) after the four bytes before it.
How often each kind follows each four bytes in trusted text is a table that grows
with the text. Documents are stored in blocks, and the contexts of each block are
joined to that table, so every task reads only the counts that its own documents need.
Contexts that are rare or new fall back on the kinds of the last three bytes. Those
shorter runs number 40**4 at most, so their finished model (20 MB) goes to every task.

Texts are dealt to two halves by their hash, and each half is judged by the counts
of the other, so no text vouches for itself or its copies. Each language's limits are
quantiles of its trusted documents' perplexity.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from rollcall.llm.store import discard, opened, stored_bytes
from rollcall.llm.text import KeyIndex, hash_spans, pieces, sums, with_columns
from rollcall.session import new_work_folder

KINDS = 40
ORDER = 4
#: Bytes before each byte that the growing table counts by.
CONTEXT = 4
#: Stored bytes of documents that look their contexts up together, as whole input partitions.
BLOCK_BYTES = 64 << 20
#: Bits of the table that sorts out most texts that aren't trusted before they are shuffled.
PLACES = 1 << 25
#: Shares of a language's trusted documents below its lower and its upper limit.
LOW, HIGH = 0.001, 0.999
#: Where a language has too few trusted documents to show those quantiles, they are worked out
#: from these two, which one odd document hardly moves: in a normal distribution the outer ones
#: lie REACH times as far from the median.
INNER, REACH = (0.05, 0.95), 3.0902 / 1.6449
#: Each context with the kinds that follow it, each as its count times KINDS plus its number.
COUNTS = "context long, followers array<long>"
#: Bytes of average trusted text that each text is padded with, so that short texts aren't judged on chance.
PADDING = 150


def _kinds() -> np.ndarray:
    """Letters by themselves; capitals, digits, white space, marks and other bytes in groups."""
    kind = np.full(256, 35, dtype=np.int32)
    kind[97:123] = np.arange(26)
    kind[65:91], kind[48:58], kind[[9, 11, 12, 13, 32]], kind[10] = 26, 27, 28, 29
    for i, marks in enumerate((b".", b",", b"!?", b"-'\"()", b"|")):
        kind[list(marks)] = 30 + i
    kind[128:] = 36 + np.arange(128) % 4
    return kind


KIND = _kinds()


def _before(piece, codes: np.ndarray, back: int, feed: int) -> np.ndarray:
    """The code ``back`` places before each byte; a text starts after line feeds, whose code is ``feed``."""
    out = np.roll(codes, back)
    for i in range(back):
        at = piece.starts[:-1] + i
        out[at[at < piece.starts[1:]]] = feed
    return out


def _halves(piece, other: bool) -> np.ndarray:
    """The half, 0 or 1, that each byte's text belongs to, or the other one."""
    half = (hash_spans(piece.data, piece.starts[:-1], piece.starts[1:]) & np.uint64(1)).astype(np.int32) ^ int(other)
    return np.repeat(half, np.diff(piece.starts))


def _runs(piece, other: bool = False) -> np.ndarray:
    """The number of the run of kinds that ends at each byte, in the text's own half or the other."""
    own = KIND[piece.data]
    run = own + _halves(piece, other) * KINDS**ORDER
    for back in range(1, ORDER):
        run += _before(piece, own, back, KIND[10]) * KINDS**back
    return run


def _contexts(piece, other: bool = False) -> np.ndarray:
    """The number of the bytes before each byte, in the text's own half or the other."""
    context = _halves(piece, other).astype(np.int64)
    for back in range(CONTEXT, 0, -1):
        context = context << 8 | _before(piece, piece.data, back, 10)
    return context


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4.

    The estimate needs rare counts to be the most frequent ones; tiny corpora take usual values.
    """
    if not n[0] > n[1] > n[2] > n[3] > 0:
        return np.array([0, 0.5, 1, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1, k - 0.05) for k in (1, 2, 3))])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Bits of the last kind after those before it, for runs of any length.

    counts has one axis for each place in the run. Each shorter model counts in how
    many ways its runs are continued to the left, and each takes three discounts.
    """
    size = counts.shape[0]
    shorter = (np.exp2(-kneser_ney((counts > 0).sum(axis=0))) if counts.ndim > 1
               else np.full(size, 1 / size))
    cut = _discounts([int((counts == k).sum()) for k in range(1, 5)])[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        share = (counts - cut) / total + cut.sum(axis=-1, keepdims=True) / total * shorter
    return -np.log2(np.where(total > 0, share, shorter))


class Followers:
    """Shares of the kinds that follow the contexts of one block."""

    def __init__(self, contexts: np.ndarray, counts: pa.ListArray, discounts: np.ndarray):
        ends = np.cumsum(counts.value_lengths().to_numpy())
        held, first = counts.flatten().to_numpy(), np.append(0, ends)[:-1]
        n, kind = held // KINDS, held % KINDS
        cut = discounts[np.minimum(n, 3)]
        total = sums(n, np.append(0, ends)).astype(np.float64)
        self.contexts, self.left = KeyIndex(contexts), np.append(sums(cut, np.append(0, ends)) / total, 1)
        self.runs = KeyIndex(np.repeat(np.arange(len(first)), ends - first) * KINDS + kind)
        self.share = np.append((n - cut) / np.repeat(total, ends - first), 0)

    def bits(self, contexts: np.ndarray, kinds: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Bits of each kind after its context, given its bits after shorter ones."""
        row = self.contexts.find(contexts.astype(np.uint64))
        run = np.full(len(row), -1)
        seen = np.flatnonzero(row >= 0)
        run[seen] = self.runs.find((row[seen] * KINDS + kinds[seen]).astype(np.uint64))
        return -np.log2(self.share[run] + self.left[row] * np.exp2(-shorter))


@dataclass
class Model:
    """The folder of counts by context and their discounts, bits by shorter run of both halves,
    average bits of trusted text, and (lower, upper) perplexity by language."""

    counts: str
    discounts: np.ndarray
    bits: np.ndarray
    usual: float = 0.0
    limits: dict = field(default_factory=dict)

    def coded(self, column: pa.Array, followers: Followers) -> tuple[np.ndarray, np.ndarray]:
        """Bits and bytes of each text."""
        bits, size = [np.zeros(0)], [np.zeros(0, dtype=np.int64)]
        for piece in pieces(column):
            shorter = self.bits[_runs(piece, other=True)].astype(np.float64)
            bits.append(sums(followers.bits(_contexts(piece, other=True), KIND[piece.data], shorter), piece.starts))
            size.append(np.diff(piece.starts))
        return np.concatenate(bits), np.concatenate(size)

    def perplexity(self, bits: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Perplexity per byte; NaN for empty texts."""
        return np.where(size > 0, np.exp2((bits + PADDING * self.usual) / (size + PADDING)), np.nan)

    def accepts(self, langs: list, perplexity: np.ndarray) -> np.ndarray:
        """Whether each perplexity lies within its language's limits; unknown languages take the widest."""
        widest = (min((x[0] for x in self.limits.values()), default=0.0),
                  max((x[1] for x in self.limits.values()), default=np.inf))
        low, high = np.array([self.limits.get(x, widest) for x in langs]).reshape(-1, 2).T
        return (perplexity >= low) & (perplexity <= high)


def _limits(n: int, low: float, inner_low: float, middle: float, inner_high: float, high: float) -> tuple[float, float]:
    """The outer quantiles of n perplexities, or their estimates where n is too small to show them.

    The fewer documents, the less certain are the inner quantiles too; the estimates leave room for that error.
    """
    if n * LOW >= 1:
        return low, high
    reach = REACH * (1 + n**-0.5)
    return middle * (inner_low / middle) ** reach, middle * (inner_high / middle) ** reach


def _in_blocks(docs: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """docs stored with the number of a block for each row (column _block), and their folder."""
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, purpose)
    rows = docs.withColumn("_block", F.spark_partition_id())
    rows.write.option("compression", "zstd").parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    last = rows.agg(F.max("_block")).first()[0] or 0
    together = max(1, (last + 1) * BLOCK_BYTES // max(1, stored_bytes(spark, folder)))
    return rows.withColumn("_block", F.expr(f"int(_block div {together})")), folder


def _by_block(batch: pa.RecordBatch):
    """Each block's number and rows."""
    block = batch["_block"].to_numpy()
    for number in np.unique(block):
        yield int(number), batch.filter(pa.array(block == number))


def _look_up(rows: DataFrame, model: Model, text_col: str) -> str:
    """A folder with the counts that each block of rows needs, joined by context."""
    spark, folder = rows.sparkSession, new_work_folder(rows.sparkSession, "followers")

    def ask(batches):
        asked = {}
        for batch in batches:
            for block, part in _by_block(batch):
                for piece in pieces(part[text_col]):
                    asked[block] = _distinct(np.concatenate([asked.get(block, np.zeros(0, dtype=np.int64)), _contexts(piece, other=True)]))
        for block, contexts in asked.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(contexts), block, dtype=np.int32)), pa.array(contexts)], names=["block", "context"])

    asked = rows.select("_block", text_col).mapInArrow(ask, "block int, context long").repartition("context").distinct()
    (asked.join(spark.read.schema(COUNTS).parquet(model.counts), "context").repartition("block", F.col("context") % 16)
     .write.partitionBy("block").parquet(folder))
    return folder


def _coded(rows: DataFrame, model: Model, folder: str, text_col: str, finish, schema) -> DataFrame:
    """What ``finish`` makes of each batch of rows, given the bits and bytes of their texts."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def code(batches):
        held, followers = None, None
        for batch in batches:
            for block, part in _by_block(batch):
                if block != held:
                    held, followers = block, _followers(f"{folder}/block={block}", shared.value.discounts)
                yield finish(shared.value, part.drop_columns(["_block"]), *shared.value.coded(part[text_col], followers))

    return rows.mapInArrow(code, schema)


def _followers(folder: str, discounts: np.ndarray) -> Followers:
    system, path = opened(folder)
    files = [x.path for x in system.get_file_info(fs.FileSelector(path, allow_not_found=True)) if x.path.endswith(".parquet")]
    tables = [pq.read_table(system.open_input_file(x), columns=["context", "followers"]) for x in files]
    found = pa.concat_tables([pa.table({"context": pa.array([], pa.int64()), "followers": pa.array([], pa.list_(pa.int64()))}),
                              *(x.cast(pa.schema({"context": pa.int64(), "followers": pa.list_(pa.int64())})) for x in tables)]).combine_chunks()
    return Followers(found["context"].to_numpy(), found["followers"].combine_chunks(), discounts)


def _trusted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of docs with an id in ids. A bit table of bounded size drops most others before the join."""
    place = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(PLACES))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = ids.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    maybe = docs.withColumn("_word", word).join(F.broadcast(marks), "_word").where(F.getbit("_marks", bit) == 1)
    return maybe.join(ids.hint("shuffle_hash"), "id", "left_semi").select(docs.columns)


def _short_bits(rows: DataFrame) -> np.ndarray:
    """Bits by shorter run in both halves of the trusted rows. The counts are let go before other jobs start."""
    def count(batches):
        total = np.zeros(2 * KINDS**ORDER, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch["text"]):
                total += np.bincount(_runs(piece), minlength=len(total))
        run = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(total[run])], names=["run", "n"])

    sent = rows.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * KINDS**ORDER, dtype=np.int64)
    counts[sent["run"]] = sent["n"]
    return np.stack([kneser_ney(half.reshape((KINDS,) * ORDER)).ravel() for half in counts.reshape(2, -1)]).astype(np.float32).ravel()


def fit(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count all texts of docs whose id is in the column ``id`` of trusted, and set the limits on them."""
    spark = docs.sparkSession
    ids = trusted.select("id").where("id is not null").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    rows, stored = _in_blocks(_trusted(texts, ids).select("lang", "text"), "trusted")

    def count_long(batches):
        for batch in batches:
            for piece in pieces(batch["text"], 4 << 20):
                run, n = np.unique(_contexts(piece) * KINDS + KIND[piece.data], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(n)], names=["run", "n"])

    folder = new_work_folder(spark, "counts")
    (rows.select("text").mapInArrow(count_long, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
     .groupBy(F.expr(f"run div {KINDS}").alias("context")).agg(F.collect_list(F.col("n") * KINDS + F.col("run") % KINDS).alias("followers"))
     .write.parquet(folder))
    few = (spark.read.schema(COUNTS).parquet(folder).select(F.explode("followers").alias("n"))
           .groupBy(F.expr(f"n div {KINDS}").alias("n")).count().where("n <= 4").collect())
    few = {r[0]: r[1] for r in few}
    model = Model(folder, _discounts([few.get(k, 0) for k in range(1, 5)]), _short_bits(rows))
    if not rows.isEmpty():
        _set_limits(model, rows)
    discard(spark, stored)
    return model


def _set_limits(model: Model, rows: DataFrame) -> None:
    """Take the average bits and each language's limits from the trusted rows."""
    spark, folder, found = rows.sparkSession, new_work_folder(rows.sparkSession, "coded"), _look_up(rows, model, "text")

    def finish(_, batch, bits, size):
        return pa.RecordBatch.from_arrays([batch["lang"], pa.array(bits), pa.array(size)], names=["lang", "bits", "size"])

    schema = StructType([rows.schema["lang"]]).add("bits", "double").add("size", "long")
    _coded(rows, model, found, "text", finish, schema).write.parquet(folder)
    discard(spark, found)
    coded = spark.read.schema(schema).parquet(folder)
    model.usual = coded.agg(F.sum("bits") / F.sum("size")).first()[0]
    perplexity = F.pow(F.lit(2.0), (F.col("bits") + PADDING * model.usual) / (F.col("size") + PADDING))
    shares = [LOW, INNER[0], 0.5, INNER[1], HIGH]
    seen = coded.groupBy("lang").agg(F.count("*").alias("n"), F.percentile_approx(perplexity, shares, 10_000).alias("x"))
    model.limits = {r.lang: _limits(r.n, *r.x) for r in seen.collect()}


def score(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The lang column, and each row's perplexity and decision, without its text; other columns stay.

    Texts that are null or empty have no perplexity and are rejected.
    """
    return _judged(docs, model, text_col, lang_col, keep_text=False)


def keep_good(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows that the model accepts, with their columns as they are."""
    return _judged(docs, model, text_col, lang_col, keep_text=True)


def _judged(docs: DataFrame, model: Model, text_col: str, lang_col: str, keep_text: bool) -> DataFrame:
    rows, _ = _in_blocks(docs, "judged")

    def finish(model, batch, bits, size):
        perplexity = model.perplexity(bits, size)
        good = pa.array(model.accepts(batch[lang_col].to_pylist(), perplexity))
        if keep_text:
            return batch.filter(good)
        return with_columns(batch, {"perplexity": pa.array(perplexity, from_pandas=True), "accepted": good}).drop_columns([text_col])

    schema = docs.schema
    if not keep_text:
        schema = StructType([f for f in docs.schema if f.name not in (text_col, "perplexity", "accepted")])
        schema = schema.add("perplexity", DoubleType()).add("accepted", "boolean")
    return _coded(rows, model, _look_up(rows, model, text_col), text_col, finish, schema)
