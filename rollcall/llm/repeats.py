"""Remove passages that stand earlier in the corpus, byte by byte.

Every string of ``length`` bytes has an anchor, its least hashed run of GRAM bytes.
Equal strings have equal anchors, so only anchors that occur twice matter. The
stretch of all strings around an anchor often repeats as a whole. Where stretches
differ, their suffixes are sorted by the difference-cover algorithm, in parts of
bounded size: sort sampled triples, recurse on their names, merge the other
suffixes, and compare neighbours. Where an anchor's stretches fill several parts,
the first of each part's equal strings are then compared across parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.text import hash_spans, mix, pieces, powers, prefix_sums
from rollcall.session import new_work_folder

GRAM = 24
#: Bytes of stretches that one suffix sort takes, about.
SORTED_BYTES = 400_000
#: Stretches of several anchors are sorted together up to about this size. Small sorts stay in a processor's cache.
TOGETHER_BYTES = 100_000
#: Bytes of text whose anchors are sought at once.
ANCHORED_BYTES = 1 << 18

#: Bits that tell most anchors without a repeat, or with equal stretches only, apart before the exact join (4 MB each).
PLACES = 1 << 25


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of whole numbers from 1 on, in order, for up to two million of them."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    t = np.append(text.astype(np.int64), [0, 0, 0])
    base = int(t.max()) + 1
    one, two = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    at = np.concatenate([one, two])
    triples = (t[at] * base + t[np.minimum(at + 1, n)]) * base + t[np.minimum(at + 2, n)]
    distinct, name = np.unique(triples, return_inverse=True)
    if len(distinct) == len(at):
        sampled = at[np.argsort(name)]
    else:
        order = suffix_order(np.concatenate([name[:len(one)] + 2, [1], name[len(one):] + 2]))
        order = order[order != len(one)]
        sampled = at[order - (order > len(one))]
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    sampled = sampled[sampled < n]
    wide = n + 4

    def short(i: np.ndarray) -> np.ndarray:
        return t[i] * wide + rank[i + 1]

    def long(i: np.ndarray) -> np.ndarray:
        return (t[i] * base + t[i + 1]) * wide + rank[i + 2]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(short(rest))]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(short(first), short(rest)) + np.searchsorted(long(second), long(rest))
    free = np.ones(n, dtype=bool)
    free[place] = False
    out = np.empty(n, dtype=np.int64)
    out[place], out[free] = rest, sampled
    return out


def _anchors(piece, length: int):
    """Of each anchor: text, start and end of its stretch, gram hash, and hash of the whole stretch.

    A stretch covers all strings of ``length`` bytes that have this anchor.
    """
    data, starts = piece.data, piece.starts
    long = np.diff(starts) >= length
    none = np.zeros(0, dtype=np.int64)
    if not long.any():
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    total, inverse = prefix_sums(data), powers(len(data) + 1)[1]
    gram = mix((total[GRAM:] - total[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    best = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < wanted:
        best = np.minimum(best[:len(best) - (wanted - width)], best[wanted - width:])
    new = np.append(True, best[1:] != best[:-1])
    new[starts[:-1][long]] = True
    start = np.flatnonzero(new)
    text = np.searchsorted(starts, start, side="right") - 1
    within = start + length <= starts[text + 1]
    start, text = start[within], text[within]
    end = np.minimum(np.append(start[1:], len(data)) - 1 + length, starts[text + 1])
    at = (best[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = mix((total[end] - total[start]) * inverse[start] + (at - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (end - start).astype(np.uint64))
    return text, start, end, gram[at], whole


def _repeats_in_text(text: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether the same stretch stands earlier in the same text."""
    order = np.lexsort((np.arange(len(text)), whole, text))
    again = np.zeros(len(text), dtype=bool)
    again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (whole[order[1:]] == whole[order[:-1]])
    return again


def _has(places: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Whether the bit of each gram's place is set."""
    place = np.mod(gram.view(np.int64), PLACES)
    return ((places[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool)


def _stretches(batch: pa.RecordBatch, length: int, repeated: np.ndarray, mixed: np.ndarray):
    """The stretches around a batch's anchors that may occur twice.

    Only those whose bytes may have to be sorted carry them: their anchor may have other
    stretches too, and the same stretch doesn't stand earlier in the text.
    """
    for piece in pieces(batch["text"], ANCHORED_BYTES):
        text, start, end, gram, whole = _anchors(piece, length)
        again = _repeats_in_text(text, whole)
        use = again | _has(repeated, gram)
        text, start, end, gram, whole, again = (x[use] for x in (text, start, end, gram, whole, again))
        body = [piece.data[a:b].tobytes() if needed else None for a, b, needed in zip(start, end, _has(mixed, gram) & ~again, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(batch["id"].to_numpy()[text + piece.first]),
                                          pa.array(start - piece.starts[text]), pa.array(end - piece.starts[text]), pa.array(again), pa.array(body, pa.binary())],
                                         names=["gram", "whole", "id", "start", "end", "again", "body"])


def _sorted_strings(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Sort the strings of stretches (gram, split, id, start, bytes) and find those that stand earlier among them.

    Gives the runs of such strings, with a null string hash. Of split anchors it also
    gives each string's first place, with the string's hash, to compare it with other parts.
    """
    grams, split, ids, begins = (np.array(column) for column in list(zip(*rows, strict=True))[:4])
    sizes = np.array([len(r[4]) for r in rows])
    data = np.frombuffer(b"".join(r[4] for r in rows), dtype=np.uint8)
    first = np.cumsum(sizes) - sizes
    of = np.repeat(np.arange(len(rows)), sizes)
    inner = np.arange(len(data)) - first[of]
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[inner[order] + length <= sizes[of[order]]]
    hashes = hash_spans(data, order, order + length)
    new = np.append(True, hashes[1:] != hashes[:-1])
    use = ~new | np.append(~new[1:], False) | split[of[order]]
    order, hashes, group = order[use], hashes[use], np.cumsum(new)[use]
    place = begins[of[order]] + inner[order]
    by_place = np.lexsort((place, ids[of[order]], group))
    begin = np.diff(group[by_place], prepend=0) > 0
    lead = by_place[np.maximum.accumulate(np.where(begin, np.arange(len(begin)), 0))]
    later = (ids[of[order[by_place]]] != ids[of[order[lead]]]) | (place[by_place] != place[lead])
    at = np.sort(order[by_place[later]])
    cut = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (of[at[1:]] != of[at[:-1]]))) if len(at) else at
    end = at[np.append(cut[1:], len(at)) - 1] if len(at) else at
    head = by_place[begin & split[of[order[by_place]]]]
    at = np.append(at[cut], order[head])
    end = np.append(end, order[head])
    known = np.arange(len(at)) < len(cut)
    string = np.append(np.zeros(len(cut), dtype=np.int64), hashes[head].view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(grams[of[at]]), pa.array(string, mask=known), pa.array(ids[of[at]]), pa.array(begins[of[at]] + inner[at]),
                                       pa.array(begins[of[end]] + inner[end] + length)], names=["gram", "string", "id", "start", "end"])


def repeated_runs(docs: DataFrame, id_col: str, text_col: str = "text", length: int = 100) -> DataFrame:
    """``id``, ``start`` and ``end`` (bytes) of runs covered by strings that start earlier; runs may overlap."""
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "repeats")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= length)).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def name(batches):
        for batch in batches:
            for piece in pieces(batch["text"], ANCHORED_BYTES):
                text, _, _, gram, whole = _anchors(piece, length)
                new = ~_repeats_in_text(text, whole)
                ids = batch["id"].to_numpy()[text[new] + piece.first]
                yield pa.RecordBatch.from_arrays([pa.array(gram[new].view(np.int64)), pa.array(whole[new].view(np.int64)), pa.array(ids)], names=["gram", "whole", "id"])

    grams = (texts.mapInArrow(name, "gram long, whole long, id long").groupBy("gram")
             .agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"), F.min("id").alias("first"))
             .where("n > 1").select("gram", "first", (F.col("low") != F.col("high")).alias("mixed")))
    grams = kept(grams, "grams")
    place = F.pmod("gram", F.lit(PLACES))

    def places(anchors: DataFrame):
        bits = np.zeros((PLACES // 32768, 4096), dtype=np.uint8)
        parts = anchors.groupBy(F.shiftright(place, 15).cast("int").alias("part")).agg(F.bitmap_construct_agg(place % 32768))
        for part, held in parts.collect():
            bits[part] = np.frombuffer(held, dtype=np.uint8)
        return spark.sparkContext.broadcast(bits.ravel())

    repeated, differing = places(grams), places(grams.where("mixed"))

    def occur(batches):
        for batch in batches:
            yield from _stretches(batch, length, repeated.value, differing.value)

    found = texts.mapInArrow(occur, "gram long, whole long, id long, start long, end long, again boolean, body binary")
    found = kept(found.join(grams, "gram", "left").where("again or first is not null")
                 .withColumn("body", F.expr("if(mixed and not again, body, null)")), "stretches")
    runs = [found.where("again or (not mixed and id > first)").select("id", "start", "end")]
    mixed = found.where("mixed and not again")
    leads = mixed.groupBy("gram", "whole").agg(F.min("id").alias("lead"))
    mixed = kept(mixed.drop("first").join(leads, ["gram", "whole"]), "mixed")
    runs.append(mixed.where("id > lead").select("id", "start", "end"))
    leads = mixed.where("id = lead").select("gram", "whole", "id", "start", "body")
    large = (leads.groupBy("gram").agg(F.ceil(F.sum(F.length("body")) / SORTED_BYTES).alias("parts")).where("parts > 1"))

    def sort(batches):
        rows, size, last = [], 0, None
        for batch in batches:
            for gram, part, *row in zip(*(batch[c].to_pylist() for c in ("gram", "part", "id", "start", "body")), strict=True):
                if (gram, part) != last and size > TOGETHER_BYTES:
                    yield _sorted_strings(rows, length)
                    rows, size = [], 0
                rows.append((gram, part is not None, *row))
                size, last = size + len(row[2]), (gram, part)
        if rows:
            yield _sorted_strings(rows, length)

    strings = kept(leads.join(large, "gram", "left").withColumn("part", F.expr("pmod(xxhash64(whole), parts)")).drop("whole", "parts")
                   .repartition("gram", "part").sortWithinPartitions("gram", "part")
                   .mapInArrow(sort, "gram long, string long, id long, start long, end long"), "strings")
    runs.append(strings.where("string is null").select("id", "start", "end"))
    order = Window.partitionBy("gram", "string").orderBy("id", "start")
    runs.append(strings.where("string is not null").withColumn("place", F.rank().over(order)).where("place > 1").select("id", "start", "end"))
    out = runs[0]
    for more in runs[1:]:
        out = out.union(more)
    return out


def remove(docs: DataFrame, id_col: str, text_col: str = "text", length: int = 100) -> DataFrame:
    """id, kept (the remaining bytes), n_bytes, n_removed and n_spans for every row.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a
    document with a smaller id, or earlier in the same one. Null texts are empty.
    Rows without an id stay whole and count for no other. Rows that repeat an id
    must repeat its text, and get the same result.
    """
    spans = (repeated_runs(docs, id_col, text_col, length).groupBy("id")
             .agg(F.collect_set(F.struct("start", "end")).alias("runs")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for text, runs in zip(part["text"].to_pylist(), part["runs"].to_pylist(), strict=True):
                    pieces_left, at, spans_, end = [], 0, 0, -1
                    for run in sorted(runs or (), key=lambda r: r["start"]):
                        if run["start"] > end:
                            pieces_left.append(text[at:run["start"]])
                            spans_ += 1
                        end = at = max(end, run["end"])
                    left = b"".join([*pieces_left, text[at:]])
                    out.append((left, len(text), len(text) - len(left), spans_))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True))],
                                                 names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.join(spans.hint("shuffle_hash"), "id", "left").mapInArrow(cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
