"""Jaccard join of texts on word n-grams, with signature trees.

Two linked sets share one of the few rarest n-grams of either, so sets meet in
families that share such n-grams. Each piece of a family is joined by a signature
tree: nodes hold the OR of their sets' token bitmaps and a range of sizes, and a
traversal of node pairs drops those whose greatest possible overlap is too
small, or whose sets are all linked already. What is left is counted exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.links import components, label
from rollcall.llm.store import discard
from rollcall.llm.text import SPACED, mix, pieces, words_of
from rollcall.session import new_work_folder

#: Counters of how common n-grams are. They only set the order of rarity, which any
#: value keeps right; a byte each goes to every task.
COUNTERS = 1 << 20
SLICE = 1 << 16
#: Sets in one piece of a large family.
PIECE_SETS = 1024
FANOUT = 8
#: Shown n-grams in one part of those that are searched for shared ones.
PART_TOKENS = 1 << 20
#: Bits that tell most texts without a partner apart before the exact join (1 MB).
PLACES = 1 << 23


def _shingles(piece, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of n_words words; a shorter text is one run."""
    _, _, words, first = words_of(piece, SPACED)
    count = np.diff(first)
    own = np.repeat(np.arange(piece.rows), count)
    place = np.arange(len(words)) - first[own]
    start = np.flatnonzero((place == 0) | (place <= count[own] - n_words))
    length = np.minimum(n_words, count[own[start]])
    value = length.astype(np.uint64)
    for step in range(n_words):
        more = step < length
        value[more] = mix(value[more] * np.uint64(0x9E3779B97F4A7C15) + words[start[more] + step])
    return own[start], value


def _sets(piece, n_words: int, rarity: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct n-grams, rarest first: hashes, where each text's start, and set sizes."""
    text, value = _shingles(piece, n_words)
    rank = value if rarity is None else (rarity[value % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(56)) | (value >> np.uint64(8))
    order = np.lexsort((rank, text))
    text, value = text[order], value[order]
    new = np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1])) if len(text) else np.zeros(0, bool)
    text, value = text[new], value[new]
    cuts = np.searchsorted(text, np.arange(piece.rows + 1))
    return value, cuts, np.diff(cuts)


def _rarity(texts: DataFrame, n_words: int) -> np.ndarray:
    """The rounded logarithm of how often n-grams occur, by counter, over all texts."""
    def count(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch["text"]):
                total += np.bincount((_shingles(piece, n_words)[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = total.reshape(-1, SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([x.tobytes() for x in parts], pa.binary())], names=["slice", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[number] = total.get(number, 0) + np.frombuffer(counts, dtype=np.int64)
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["slice", "counts"])

    rows = texts.mapInArrow(count, "slice long, counts binary").repartition(COUNTERS // SLICE, "slice").mapInArrow(add, "slice long, counts binary")
    total = np.zeros((COUNTERS // SLICE, SLICE), dtype=np.int64)
    for number, counts in rows.collect():
        total[number] = np.frombuffer(counts, dtype=np.int64)
    return np.round(4 * np.log2(total.ravel() + 1)).astype(np.uint8)


def tree_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all sets with a Jaccard similarity of ``percent`` or more into their components."""
    order = np.argsort([int(s.min()) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    tokens = np.concatenate([sets[i] for i in order])
    row = np.repeat(np.arange(len(sets)), size)
    _, token, held = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = held > 1
    number = np.cumsum(shared) - 1
    use = shared[token]
    exact = _bitmaps(len(sets), row[use], number[token[use]], int(shared.sum()))
    width = 1 << max(8, int(4 * size.max() - 1).bit_length())
    bits = _bitmaps(len(sets), row, (tokens % np.uint64(width)).astype(np.int64), width)
    spare = size - np.bitwise_count(bits).sum(axis=1)
    levels = [(bits, size, size, spare)]
    while len(levels[-1][0]) > 1:
        bits, low, high, spare = levels[-1]
        cut = np.arange(0, len(bits), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut), np.maximum.reduceat(spare, cut)))

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = _overlap(exact, a, b)
        return 100 * both >= percent * (size[a] + size[b] - both)

    line = np.arange(1, len(sets))
    a, b = np.concatenate([line - 1, np.zeros_like(line)]), np.concatenate([line, line])
    first = similar(a, b)
    found = [np.stack([a[first], b[first]])]
    a = b = np.zeros(1, dtype=np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        group = label(len(sets), *np.concatenate(found, axis=1))
        cut = np.arange(0, len(sets), FANOUT**depth)
        least, most = np.minimum.reduceat(group, cut), np.maximum.reduceat(group, cut)
        bits, low, high, spare = levels[depth]
        one = (least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b])
        fits = ~one & (100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b]))
        a, b = a[fits], b[fits]
        overlap = _overlap(bits, a, b) + np.minimum(spare[a], spare[b])
        fits = (100 + percent) * overlap >= percent * (low[a] + low[b])
        a, b = a[fits], b[fits]
        if depth:
            child = np.arange(FANOUT)
            a, b = (np.repeat(a * FANOUT, FANOUT**2) + np.tile(np.repeat(child, FANOUT), len(a)), np.repeat(b * FANOUT, FANOUT**2) + np.tile(child, len(b) * FANOUT))
            inside = (a < len(levels[depth - 1][0])) & (b < len(levels[depth - 1][0])) & (a <= b)
            a, b = a[inside], b[inside]
    a, b = a[a < b], b[a < b]
    near = similar(a, b)
    a, b = np.concatenate([*found, np.stack([a[near], b[near]])], axis=1)
    return order[a], order[b]


def _bitmaps(rows: int, row: np.ndarray, bit: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((rows, width // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(out, (row, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))
    return out


def _overlap(bits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    step = max(1, 4_000_000 // bits.shape[1])
    return np.concatenate([np.zeros(0, np.int64)] + [np.bitwise_count(bits[a[i:i + step]] & bits[b[i:i + step]]).sum(axis=1, dtype=np.int64) for i in range(0, len(a), step)])


def _join_pieces(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each piece; rows: piece, node and tokens."""
    def join(batches):
        piece, nodes, sets = None, [], []

        def links():
            a, b = tree_links(sets, percent) if len(sets) > 1 else (np.zeros(0, int), np.zeros(0, int))
            group = label(len(sets), a, b)
            far = np.flatnonzero(group != np.arange(len(sets)))
            node = np.array(nodes)
            return pa.RecordBatch.from_arrays([pa.array(node[far]), pa.array(node[group[far]])], names=["a", "b"])

        for batch in batches:
            for key, node, tokens in zip(*(batch[c].to_pylist() for c in ("piece", "node", "tokens")), strict=True):
                if key != piece and nodes:
                    yield links()
                    nodes, sets = [], []
                piece = key
                nodes.append(node)
                sets.append(np.frombuffer(tokens, dtype=np.uint64))
        if nodes:
            yield links()

    return rows.repartition("piece").sortWithinPartitions("piece").mapInArrow(join, "a long, b long")


def join(docs: DataFrame, id_col: str, text_col: str = "text", n_words: int = 5, percent: int = 80) -> DataFrame:
    """id, n_shingles and component for every row of ``docs``.

    Words stand between white space, with A-Z in lower case. Texts link when their
    sets of n-grams have a Jaccard similarity of ``percent`` or more, and
    component is the smallest id reached. Texts without words, and rows without an
    id, link with nothing. Rows that share an id count as one document.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "similar")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rarity = spark.sparkContext.broadcast(_rarity(texts.select("text"), n_words))

    def describe(batches):
        for batch in batches:
            for piece in pieces(batch["text"]):
                value, cuts, size = _sets(piece, n_words, rarity.value)
                with_end = np.append(value, np.uint64(0))
                spread, check = (np.cumsum(np.insert(x, 0, np.uint64(0))) for x in (mix(value + np.uint64(1)), value))
                prefix = np.where(size > 0, np.minimum(2 * (size - (percent * size + 99) // 100) + 1, size), 0)
                at = np.repeat(cuts[:-1] - np.append(0, np.cumsum(prefix)[:-1]), prefix) + np.arange(prefix.sum())
                keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(prefix)), pa.int32()), pa.array(with_end[at].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(piece.first, piece.rows), pa.array(size), pa.array((spread[cuts[1:]] - spread[cuts[:-1]]).view(np.int64)),
                     pa.array((check[cuts[1:]] - check[cuts[:-1]]).view(np.int64)), keys], names=["id", "n", "d1", "d2", "keys"])

    shown = kept(texts.mapInArrow(describe, "id long, n long, d1 long, d2 long, keys array<long>"), "shown")
    rows = kept(shown.drop("keys"), "sets")
    some = rows.where("n > 0 and id is not null")
    classes = kept(some.groupBy("d1", "d2", "n").agg(F.min("id").alias("node")), "classes")
    same = some.select("id", "d1", "d2", "n").join(classes, ["d1", "d2", "n"]).select(F.col("id").alias("a"), F.col("node").alias("b"))

    shown = shown.where("n > 0 and id is not null")
    once = shown.groupBy("d1", "d2", "n").agg(F.min("id").alias("node"), F.first("keys").alias("keys")).select("node", "n", "keys")
    shared = kept(_shared(once, shown.agg(F.sum(F.size("keys"))).first()[0] or 0), "shared")
    discard(spark, f"{folder}/shown")  # by far the largest table, and no longer needed
    enough = (shared.groupBy("node", "size").count()
              .where(F.col("count") >= _prefix(F.ceil(F.col("size") * percent / 100), percent)).select("node"))
    keyed = kept(shared.join(enough, "node", "left_semi"), "keyed")
    # Sizes of linked sets differ by a band at most, so each set joins its own band and the next.
    band = F.floor(F.log(F.col("size")) / (math.log(100 / percent) * (1 + 1e-9) if percent < 100 else 1e-9))
    banded = keyed.withColumn("band", F.explode(F.array(band, band + 1)))
    close = kept(_promising(banded.withColumn("key", F.xxhash64("token", "band")).drop("band"), percent), "close")
    groups = (close.where(F.col("place") < _prefix(F.col("size"), percent)).groupBy("key")
              .agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"), F.min("node").alias("least"))
              .where("n > 1").groupBy("n", "who", "least").agg(F.min("key").alias("key")))
    members = kept(close.where(F.col("place") < _prefix(F.col("size"), percent)).join(groups, "key").select("key", "node", "n", "least"), "members")
    family = components(members.select(F.col("node").alias("a"), F.col("least").alias("b")))
    size = family.groupBy("component").count()
    owned = (members.join(family.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(size, "component", "left"))
    small = F.coalesce("count", F.lit(0)) < PIECE_SETS
    part = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("n") / PIECE_SETS))
    piece = F.when(small, F.struct(F.lit(0).alias("kind"), F.col("component").alias("of"), F.lit(0).cast("long").alias("part")))
    dealt = kept(owned.select(piece.otherwise(F.struct(F.lit(1).alias("kind"), F.col("key").alias("of"), part.alias("part"))).alias("piece"), "node").distinct(), "pieces")

    def tokens_of(nodes: DataFrame) -> DataFrame:
        """Sets of the given nodes, from their texts; a bitmap of bounded size drops most other texts first."""
        place = F.pmod(F.xxhash64("node"), F.lit(PLACES))
        bits = np.zeros((PLACES // 32768, 4096), dtype=np.uint8)
        for part, held in nodes.groupBy(F.shiftright(place, 15).cast("int").alias("part")).agg(F.bitmap_construct_agg(place % 32768)).collect():
            bits[part] = np.frombuffer(held, dtype=np.uint8)
        maybe = spark.sparkContext.broadcast(bits.ravel())
        some = texts.where("id is not null").withColumn("place", F.pmod(F.xxhash64("id"), F.lit(PLACES)))

        def encode(batches):
            for batch in batches:
                place = batch["place"].to_numpy()
                batch = batch.filter(pa.array((maybe.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
                for piece in pieces(batch["text"]):
                    value, cuts, _ = _sets(piece, n_words)
                    yield pa.RecordBatch.from_arrays([batch["id"].slice(piece.first, piece.rows), pa.array([value[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                                                     names=["node", "tokens"])

        return some.mapInArrow(encode, "node long, tokens binary").where(F.length("tokens") > 0)

    near = kept(_join_pieces(dealt.join(tokens_of(dealt), "node"), percent), "near")
    first = components(near)
    rest = _across(owned.where(~small & (F.col("n") > PIECE_SETS)).select("key", "node", "n"), first)
    rest = kept(rest, "rest")
    if not rest.isEmpty():
        near = near.union(kept(_join_pieces(rest.join(tokens_of(rest), "node"), percent), "across"))
    joined = components(near.union(same))
    return rows.join(joined, "id", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def _prefix(size: Column, percent: int) -> Column:
    """How many of its rarest n-grams a set must show to share one with each linked set."""
    return size - F.ceil(size * percent / 100) + 1


def _shared(sets: DataFrame, n_tokens: int) -> DataFrame:
    """node, size, place and token of all shown n-grams (``keys``) that several sets show.

    N-grams meet in parts by their hash. A task that finds one in several of its sets
    sends only the first of them there, and the others, known to be shared, to any part.
    So a part holds no more of an n-gram than there are batches, however common it is.
    """
    n_parts = np.uint64(1 + n_tokens // PART_TOKENS)
    fields = {"token": np.int64, "node": np.int64, "size": np.int32, "place": np.int32, "known": np.bool_}

    def deal(batches):
        for batch in batches:
            shown = np.diff(batch["keys"].offsets.to_numpy())
            token = batch["keys"].flatten().to_numpy()
            if not len(token):
                continue
            own = np.repeat(np.arange(len(shown)), shown)
            order = np.argsort(token, kind="stable")
            new = np.append(True, np.diff(token[order]) != 0)
            start = np.flatnonzero(new)
            held = np.diff(np.append(start, len(token)))
            turn = np.arange(len(token)) - np.repeat(start, held)
            columns = {"token": token[order], "node": batch["node"].to_numpy()[own][order], "size": batch["n"].to_numpy()[own][order],
                       "place": (np.arange(len(token)) - np.repeat(np.cumsum(shown) - shown, shown))[order], "known": np.repeat(held > 1, held)}
            part = ((mix(token[order].view(np.uint64)) + turn.astype(np.uint64)) % n_parts).astype(np.int64)
            order = np.lexsort((own[order], part))  # what stands together compresses better
            used, first = np.unique(part[order], return_index=True)
            cuts = list(zip(first, np.append(first[1:], len(part)), strict=True))
            packed = {name: columns[name].astype(kind)[order] for name, kind in fields.items()}
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in packed.values())], names=["part", *fields])

    def meet(found: pa.Table) -> pa.Table:
        columns = {name: np.concatenate([np.frombuffer(x, dtype=kind) for x in found[name].to_pylist()]) for name, kind in fields.items()}
        _, number, held = np.unique(columns["token"], return_inverse=True, return_counts=True)
        keep = columns["known"] | (held[number] > 1)
        return pa.table({name: columns[name][keep] for name in ("node", "size", "place", "token")})

    return (sets.mapInArrow(deal, "part long, " + ", ".join(f"{name} binary" for name in fields))
            .groupBy("part").applyInArrow(meet, "node long, size int, place int, token long"))


def _promising(rows: DataFrame, percent: int) -> DataFrame:
    """Rows (node, size, place, token, key) whose key several nodes have, of nodes that have enough such tokens.

    Each set shows nearly twice the prefix that shares one n-gram with any linked
    set, so it shares as many as the prefix of the smallest such set is long.
    """
    groups = rows.groupBy("key").count().where("count > 1").select("key")
    met = rows.join(groups, "key", "left_semi")
    enough = (met.groupBy("node", "size", "token").count().groupBy("node", "size").count()
              .where(F.col("count") >= _prefix(F.ceil(F.col("size") * percent / 100), percent)).select("node"))
    return met.join(enough, "node", "left_semi").select("node", "size", "place", "token", "key")


def _across(groups: DataFrame, linked: DataFrame) -> DataFrame:
    """Pieces that bring together what a split group holds in different components.

    The sets outside the group's largest component meet every set of the group, part by part.
    """
    groups = groups.join(linked.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    most = (groups.groupBy("key", "component").count().groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"))
            .select("key", F.col("most.component").alias("main"), F.col("most.count").alias("held")))
    groups = groups.join(most, "key")
    half = PIECE_SETS // 2
    others, parts = F.ceil((F.col("n") - F.col("held")) / half), F.ceil(F.col("n") / half)
    groups = groups.where("n > held").withColumn("others", others).withColumn("parts", parts)
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    mine = F.pmod(F.xxhash64("node"), F.col("others"))

    def piece(i, j):
        return F.struct(F.lit(2).alias("kind"), F.xxhash64("key", i).alias("of"), j.alias("part")).alias("piece")

    each = groups.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
    odd = groups.where("component != main").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return each.select(piece(F.col("other"), own), "node").union(odd.select(piece(mine, F.col("turn")), "node")).distinct()
