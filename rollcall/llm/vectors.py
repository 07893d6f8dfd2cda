"""Near-duplicate vectors with small-world graphs, one for each shard.

Every shard has a hierarchy of graphs: all its vectors in the lowest, a thinning
sample in those above. A search goes down the hierarchy with a beam of the best
vectors met. Beams widen until a brute-force audit of each shard passes, for its own
vectors and for those of other shards, and for any vector whose beam is full of near ones. Every vector is searched in every shard, its
finds are checked by their cosine in double precision, and the links are united.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm import store
from rollcall.llm.links import components, label
from rollcall.session import new_work_folder

SHARDS = 6
#: Vectors that one shard takes, at most; more rows make more shards.
SHARD_ROWS = 200_000
NEIGHBOURS, BEAM = 12, 48
#: Share of its links that an audited row must find on average, and rows with links in an audit.
RECALL, AUDITED = 0.99, 256
#: Vectors drawn from all shards that every shard's audit asks for.
ASKED = 2048
#: Vectors that a task searches in one graph before it loads the next.
SEARCHED = 50_000
BLOCK = 512


class Graph:
    """Small-world graphs over the rows of ``x``, unit vectors."""

    def __init__(self, x: np.ndarray, seed: int = 0):
        self.x, self.beam = x, BEAM
        draw = np.random.default_rng(seed).random(len(x))
        self.top = np.minimum((-np.log(np.maximum(draw, 1e-12)) / np.log(NEIGHBOURS)).astype(int), 6)
        order = np.argsort(-self.top, kind="stable")
        self.start = int(order[0])
        self.near = [np.full((len(x), NEIGHBOURS * (2 if level == 0 else 1)), -1, dtype=np.int32) for level in range(self.top[self.start] + 1)]
        done = 1
        while done < len(x):
            new = order[done:done + min(BLOCK, done)]
            self._add(new)
            done += len(new)

    def _add(self, new: np.ndarray) -> None:
        """Search all new rows at once, then link them to what they met and to each other."""
        entry = np.full((len(new), 1), self.start)
        among = self.x[new] @ self.x[new].T
        np.fill_diagonal(among, -2)
        for level in range(len(self.near) - 1, -1, -1):
            here = self.top[new] >= level
            met, _ = self._walk(self.x[new], entry, level, self.beam if here.any() else 1)
            entry = met[:, :8]
            if not here.any():
                continue
            k = min(NEIGHBOURS, len(new) - 1)
            peers = np.argpartition(-among, k - 1, axis=1)[:, :k] if k else np.zeros((len(new), 0), dtype=int)
            peers = np.where((self.top[new][peers] >= level) & here[:, None], new[peers], -1)
            own = new[here]
            chosen = self._choose(own, np.concatenate([met, peers], axis=1)[here], NEIGHBOURS)
            self.near[level][own, :NEIGHBOURS] = chosen
            self._link_back(own, chosen, level)

    def _choose(self, rows: np.ndarray, options: np.ndarray, most: int) -> np.ndarray:
        """The nearest options first that are nearer to the row than to those chosen, then the nearest others."""
        sims = np.einsum("ijk,ik->ij", self.x[options], self.x[rows])
        sims[(options < 0) | (options == rows[:, None])] = -3
        order = np.argsort(-sims, axis=1, kind="stable")
        options, sims = np.take_along_axis(options, order, 1), np.take_along_axis(sims, order, 1)
        repeated = (options[:, :, None] == options[:, None, :]) & (np.arange(options.shape[1])[:, None] > np.arange(options.shape[1]))
        sims[repeated.any(axis=2)] = -3
        between = np.einsum("ijk,ilk->ijl", self.x[options], self.x[options])
        apart, taken = np.zeros(options.shape, dtype=bool), np.full(options.shape, -2.0)
        for j in range(options.shape[1]):
            apart[:, j] = (sims[:, j] > -3) & (sims[:, j] > taken[:, j]) & (apart.sum(axis=1) < most)
            taken = np.where(apart[:, j:j + 1], np.maximum(taken, between[:, j]), taken)
        rank = np.argsort(np.where(sims <= -3, 2, np.where(apart, 0, 1)), axis=1, kind="stable")[:, :most]
        best = np.where(np.take_along_axis(sims, rank, 1) > -3, np.take_along_axis(options, rank, 1), -1)
        return np.pad(best, ((0, 0), (0, most - best.shape[1])), constant_values=-1)

    def _link_back(self, rows: np.ndarray, chosen: np.ndarray, level: int) -> None:
        near = self.near[level]
        end, start = chosen.ravel(), np.repeat(rows, chosen.shape[1])
        end, start = end[end >= 0], start[end >= 0]
        order = np.argsort(end, kind="stable")
        end, start = end[order], start[order]
        ends, first, n = np.unique(end, return_index=True, return_counts=True)
        place = np.arange(len(end)) - np.repeat(first, n)
        for turn in range(0, int(n.max(initial=0)), 64):
            now = (place >= turn) & (place < turn + 64)
            touched = np.flatnonzero(n > turn)
            row_of = np.searchsorted(touched, np.repeat(np.arange(len(ends)), n)[now])
            more = np.full((len(touched), 64), -1)
            more[row_of, place[now] - turn] = start[now]
            for i in range(0, len(touched), BLOCK):
                at = ends[touched[i:i + BLOCK]]
                width = more[i:i + BLOCK][:, :int(np.clip(n[touched[i:i + BLOCK]].max() - turn, 1, 64))]
                near[at] = self._choose(at, np.concatenate([near[at], width], axis=1), near.shape[1])

    def _walk(self, q: np.ndarray, entry: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best rows met for each query and their cosines, best first; -1 fills up."""
        n, near = len(q), self.near[level]
        seen = np.zeros((n, len(self.x) + 1), dtype=bool)
        lines = np.arange(n)[:, None]
        seen[:, -1] = True
        seen[lines, entry] = True
        ids = np.full((n, beam), -1)
        sims = np.full((n, beam), -3.0, dtype=np.float32)
        width = min(beam, entry.shape[1])
        ids[:, :width] = entry[:, :width]
        sims[:, :width] = np.where(ids[:, :width] >= 0, np.einsum("ijk,ik->ij", self.x[ids[:, :width]], q), -3)
        waits = ids >= 0
        live = np.arange(n)
        while len(live):
            line = np.arange(len(live))[:, None]
            pick = np.argsort(np.where(waits[live], -sims[live], 9), axis=1, kind="stable")[:, :4]
            open_ = waits[live[:, None], pick]
            waits[live[:, None], pick] = False
            new = np.where(open_[:, :, None], near[ids[live[:, None], pick]], -1).reshape(len(live), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[live[:, None], new]] = -1
            seen[live[:, None], new] = True
            cos = np.where(new >= 0, np.einsum("ijk,ik->ij", self.x[new], q[live]), -3).astype(np.float32)
            all_ids, all_sims = np.concatenate([ids[live], new], axis=1), np.concatenate([sims[live], cos], axis=1)
            all_wait = np.concatenate([waits[live], new >= 0], axis=1)
            best = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            ids[live], sims[live], waits[live] = all_ids[line, best], all_sims[line, best], all_wait[line, best]
            live = live[waits[live].any(axis=1)]
        return ids, sims

    def search(self, q: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) pairs with a cosine of about ``least`` or more; full beams double."""
        found = []
        block = max(8, min(BLOCK, 200_000_000 // (len(self.x) + 1)))
        for start in range(0, len(q), block):
            left, beam = np.arange(start, min(start + block, len(q))), self.beam
            while len(left):
                entry = np.full((len(left), 1), self.start)
                for level in range(len(self.near) - 1, 0, -1):
                    entry = self._walk(q[left], entry, level, 4)[0]
                ids, sims = self._walk(q[left], entry, 0, beam)
                full = (sims[:, -1] >= least) & (beam < len(self.x))
                hit = (sims >= least) & ~full[:, None]
                found.append(np.stack([np.repeat(left, hit.sum(axis=1)), ids[hit]]))
                left, beam = left[full], beam * 4
        return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, int), np.zeros(0, int))


def _unit(vectors: pa.Array, dim: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(graph: Graph, exact: np.ndarray, q: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of unit vectors ``q`` to rows of the graph, checked in double precision."""
    query, row = graph.search(q.astype(np.float32), least - 1e-5)
    sure = np.concatenate([np.zeros(0, bool)] + [np.einsum("ij,ij->i", q[query[i:i + 100_000]], exact[row[i:i + 100_000]]) >= least for i in range(0, len(query), 100_000)])
    return query[sure], row[sure]


def _audited(graph: Graph, exact: np.ndarray, least: float, others: np.ndarray) -> None:
    """Widen the beam until sampled vectors find nearly all links to the shard that brute force does.

    Vectors of other shards (``others``) and rows of this one must each find them. A row's
    link with itself doesn't count, and vectors with few links count as much as those with
    many. Rows are drawn until AUDITED of them have links, or all are drawn.
    """
    def linked(q: np.ndarray) -> np.ndarray:
        return sum((q @ exact[i:i + 20_000].T >= least).sum(axis=1) for i in range(0, len(exact), 20_000))

    links = linked(others)
    far = np.flatnonzero(links)[:AUDITED]
    audits = [(others[far], np.full(len(far), -1), links[far])]
    order = np.random.default_rng(1).permutation(len(exact))
    sample, links = order[:0], np.zeros(0, dtype=np.int64)
    for start in range(0, len(order), AUDITED):
        if len(sample) >= AUDITED:
            break
        drawn = order[start:start + AUDITED]
        n = linked(exact[drawn]) - 1
        sample, links = np.concatenate([sample, drawn[n > 0]]), np.concatenate([links, n[n > 0]])
    audits.append((exact[sample], sample, links))
    for asked, own, links in audits:
        while len(asked) and graph.beam < len(exact):
            query, row = _linked(graph, exact, asked, least)
            found = np.bincount(query[row != own[query]], minlength=len(asked))
            if (found / links).mean() >= RECALL:
                break
            graph.beam *= 2


def _blocks(batches):
    """Batches put together until they hold SEARCHED rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= SEARCHED:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicates(vectors: DataFrame, id_col: str, vector_col: str, least: float = 0.9) -> DataFrame:
    """id, n_links and component for every row of ``vectors``; ids are whole numbers.

    Rows link when their cosine is ``least`` or more. n_links counts the other rows
    linked directly, equal vectors included, and component is the smallest id
    reached. Vectors that are null, empty or zero or hold null or non-finite
    parts link with nothing; vectors of different lengths don't link. Rows that
    repeat an id count one by one.
    """
    spark, folder = vectors.sparkSession, new_work_folder(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("v", F.when(usable, F.transform("v", lambda x: x + 0.0)))
    rows.where("v is not null").groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct").withColumn("dim", F.size("v"))
    edges, counts = [], []
    for dim, n in [tuple(r) for r in distinct.groupBy("dim").count().collect()]:
        own = distinct.where(F.col("dim") == dim).select("first", "copies", "v")
        shards = max(SHARDS, -(-n // SHARD_ROWS))

        shard = F.pmod(F.xxhash64("first"), F.lit(shards))
        drawn = own.select(shard.alias("shard"), "v").orderBy(F.xxhash64("v"), "first").limit(ASKED).toArrow()
        shard_of, asked = drawn["shard"].to_numpy(), _unit(drawn["v"].combine_chunks(), dim)

        def build(key, rows):
            rows = rows.sort_by("first").combine_chunks()
            exact = _unit(rows["v"].combine_chunks(), len(rows["v"][0]))
            graph = Graph(exact.astype(np.float32))
            _audited(graph, exact, least, asked[shard_of != key[0].as_py()])
            own, row = _linked(graph, exact, exact, least)
            buffer = io.BytesIO()
            np.savez(buffer, exact=exact, first=rows["first"].to_numpy(), copies=rows["copies"].to_numpy(), group=label(len(exact), own, row),
                     start=graph.start, beam=graph.beam, **{f"near{i}": x for i, x in enumerate(graph.near)})
            path = f"{folder}/graphs/{uuid.uuid4().hex}"
            store.write(path, buffer.getvalue())
            return pa.table({"path": [path]})

        paths = [r["path"] for r in own.groupBy(shard.alias("shard")).applyInArrow(build, "path string").collect()]

        def search(batches, paths=paths):
            for batch in _blocks(batches):
                if not batch.num_rows:
                    continue
                q, first = _unit(batch["v"].combine_chunks(), len(batch["v"][0])), batch["first"].to_numpy()
                total = batch["copies"].to_numpy() - 1
                a, b = [first], [first]
                for path in paths:
                    saved = np.load(io.BytesIO(store.read(path)))
                    graph = Graph.__new__(Graph)
                    exact = saved["exact"]
                    graph.x, graph.start, graph.beam = exact.astype(np.float32), int(saved["start"]), int(saved["beam"])
                    graph.near = [saved[f"near{i}"] for i in range(sum(k.startswith("near") for k in saved.files))]
                    query, row = _linked(graph, exact, q, least)
                    other = first[query] != saved["first"][row]
                    query, row = query[other], row[other]
                    total = total + np.bincount(query, saved["copies"][row], len(q)).astype(np.int64)
                    pair = np.unique(np.stack([query, saved["group"][row]]), axis=1)
                    a.append(first[pair[0]])
                    b.append(saved["first"][pair[1]])
                    in_group = np.unique(row[saved["group"][row] != row])
                    a.append(saved["first"][in_group])
                    b.append(saved["first"][saved["group"][in_group]])
                a, b = np.concatenate(a), np.concatenate(b)
                n = np.full(len(a), -1)
                n[:len(first)] = total
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], names=["a", "b", "n"])

        own.repartition(shards, "first").mapInArrow(search, "a long, b long, n long").write.parquet(f"{folder}/found-{dim}")
        found = spark.read.parquet(f"{folder}/found-{dim}")
        edges.append(found.where("n < 0").select("a", "b"))
        counts.append(found.where("n >= 0").select(F.col("a").alias("first"), "n"))
    empty = spark.createDataFrame([], "a long, b long")
    joined = components(_union([empty, *edges]))
    counted = _union([empty.toDF("first", "n"), *counts])
    classes = (distinct.select("v", "first").join(counted, "first", "left")
               .join(joined.select(F.col("id").alias("first"), "component"), "first", "left")
               .select("v", "n", F.coalesce("component", "first").alias("component")))
    return rows.join(classes, "v", "left").select("id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out
