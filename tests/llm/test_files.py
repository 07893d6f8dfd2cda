"""Web archives and vectors, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import jobs, vectors, warc
from rollcall.llm.links import components
from rollcall.session import new_work_folder


def test_pages_come_back_from_the_archives(spark):
    long = "<p>ž</p>" * 40
    pages = spark.createDataFrame([(1, "http://b.example.org/x?q=1#top", long), (2, None, long), (3, "https://user@B.example.org:80/x", "<p>"), (4, "a b", "<p>"), (5, "http://b.example.org/x", None)],
                                  "page_id long, url string, html string")
    folder = new_work_folder(spark, "archives")
    warc.write(pages, folder, "page_id")
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    assert keys.first()[0] == "org,example,b)/x?q=1 " + "1".zfill(20)
    found = {r.page: (r.record_type, r.refers_to, bytes(r.payload).decode()) for r in warc.lookup(keys.union(spark.createDataFrame([("zz",)], "key string")), folder).collect()}
    assert found == {1: ("response", None, long), 2: ("revisit", 1, ""), 3: ("response", None, "<p>"), 4: ("response", None, "<p>"), 5: ("response", None, "")}


def test_archived_pages_equal_plain_counting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    long, other = "<p>one</p>" * 15, "<p>two</p>" * 20
    rows = [(1, "http://a.org/", long), (1, "http://a.org/", long), (1, "http://a.org/", other), (2, "http://a.org/", long), (3, None, other), (3, None, other),
            (4, "http://b.org/\r\nx y", "<p>"), (5, "", "<p>"), (6, "http://c.org/", None), (7, "http://c.org/", "x" * 99), (8, "http://c.org/", "x" * 99),
            *[(9, "http://same.org/", f"{i % 2}" * 300) for i in range(20)]]
    spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("key", F.lit("clash")).repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    want = Counter()
    for page, _, html in rows:
        first = min(p for p, _, h in rows if h == html)
        revisit = len(html or "") >= 100 and page != first
        want[page, len(html or ""), hashlib.sha256((html or "").encode()).hexdigest(), "revisit" if revisit else "response", first if revisit else None] += 1
    assert Counter(tuple(r) for r in jobs.archive_pages(spark, str(tmp_path)).collect()) == want
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/empty/pages.parquet")
    assert jobs.archive_pages(spark, f"{tmp_path}/empty").count() == 0


def test_records_have_the_required_fields(spark):
    folder = new_work_folder(spark, "archives")
    warc.write(spark.createDataFrame([(1, "http://a.org/", "<p>" * 50), (2, None, "<p>" * 50)], "page_id long, url string, html string").coalesce(1), folder, "page_id")
    text = b"".join(gzip.decompress(x.read_bytes()) for x in Path(folder.removeprefix("file:"), "archives").iterdir())
    assert text.count(b"WARC/1.1\r\n") == 2 and text.endswith(b"\r\n\r\n")
    for name, count in {"WARC-Type": 2, "WARC-Record-ID": 2, "WARC-Date": 2, "WARC-Target-URI": 2, "WARC-Profile": 1, "WARC-Refers-To-Target-URI": 1}.items():
        assert text.count(f"\r\n{name}: ".encode()) == count
    assert text.count(b"HTTP/1.1 200 OK") == 2 and text.count(b"<p>") == 50


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 16))
    x = np.concatenate([centres, centres[:40] + 0.02 * rng.normal(size=(40, 16)), centres[:1] + 0.02 * rng.normal(size=(90, 16)), centres[:20]]).astype(np.float32)
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0] * 15 + [None]), (904, [float("nan")] * 16), (905, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, v array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.id: (r.n_links, r.component) for r in vectors.near_duplicates(df, "vec_id", "v").collect()}
    assert len(found) == len(x) + 6 and all(found[i] == (0, i) for i, _ in odd)
    assert sum(found[i][0] for i in range(len(x))) >= 0.95 * (near.sum() - len(x))
    assert all(found[i][0] <= near[i].sum() - 1 for i in range(len(x)))
    assert {found[i][1] for i in range(190, 280)} == {0}


@pytest.mark.parametrize("in_another_shard", [False, True])
def test_audit_sees_missing_links_of_small_groups(in_another_shard):
    rng = np.random.default_rng(0)
    pairs = rng.normal(size=(50, 64))
    x = np.concatenate([np.ones((200, 64)) + 0.01 * rng.normal(size=(200, 64)), pairs, pairs + 0.01 * rng.normal(size=(50, 64)), rng.normal(size=(300, 64))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x, others = (np.delete(x, slice(250, 300), axis=0), x[250:300]) if in_another_shard else (x, x[:0])

    class Narrow:
        """Finds only a row itself and the large group until its beam is wide."""

        beam = 48

        def search(self, q, least):
            query, row = np.nonzero(q @ x.T.astype(np.float32) >= least)
            near = (row < 200) | (q[query] == x[row].astype(np.float32)).all(axis=1) | (self.beam >= 192)
            return query[near], row[near]

    graph = Narrow()
    vectors._audited(graph, x, 0.9, others)
    assert graph.beam == 192


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (7, 7), (None, 3), (98, 99), (98, 99)]
    found = components(spark.createDataFrame(chain, "a long, b long").repartition(8))
    assert {r.id: r.component for r in found.where("id != component").collect()} == {**{i: 1 for i in range(2, 61)}, 99: 98, 100: 98}
