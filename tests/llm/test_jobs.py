"""The corpus jobs' returned columns against plain versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from rollcall.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, empty, repeated and long texts, made-up credentials and benchmark passages."""
    rnd = random.Random(11)
    items = [(f"q{i}", " ".join(rnd.choice(["Ab", "c", "dé", "7"]) for _ in range(n))) for i, n in enumerate([0, 1, 4, 10, 12, 12, 25])] + [("q9", None)]
    parts = [*(t for _, t in items if t), "token = 'abc123' x", 'API_KEY": "zzz"', "Password:hunter2hunter", "AKIA" + "B7" * 9, "AKIA12", "0a" * 12, "secret: " + "0f" * 15, "plain words, here.", "ž\n"]
    texts = [None, "", " \t\n", "x", "x", *(" ".join(rnd.choice(parts) for _ in range(rnd.choice([1, 3, 8]))) for _ in range(120)), " ".join(rnd.choice(parts) for _ in range(3000))]
    sources = [None, "b", "a", "ž", "c", "B"]
    rows = [(i, t, "en", sources[min(int(rnd.expovariate(0.7)), 5)], len(t or "")) for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], DOCS).write.parquet(f"{path}/none/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{path}/none/benchmark.parquet")
    return path, rows, items


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secrets(spark, folder):
    path, rows, _ = folder
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 0, 20), "hex": ("[0-9a-f]+", 0, 0, 24)}
    want = {}
    for i, text, *_ in rows:
        spans = sorted((m.start(), n, kind, m.end()) for n, (kind, (rule, flags, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(rule, text or "", flags) if len(m[group]) >= least)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        want[i] = (*(sum(s[2] == kind for s in spans) for kind in kinds), sha(joined), joined)
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans) for r in jobs.find_secrets(spark, path).collect()}
    assert found == want and any(w[0] and w[1] and w[2] for w in want.values())


def test_benchmark_text(spark, folder):
    path, rows, items = folder

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    want = {}
    for i, text, *_ in rows:
        w, hit, met = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    met |= found
        want[i] = (len(w), len(hit), len(met), sha(",".join(sorted(met))), bool(hit))
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.find_benchmark_text(spark, path).collect()}
    assert found == want


def test_source_mix(spark, folder):
    path, rows, _ = folder
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is None, s or ""))
    total = {s: sum(size[r[0]] for r in rows if r[3] == s) for s in sources}
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sources)}
    full, target = set(), {}
    while True:
        left = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        open_ = [s for s in sources if s not in full]
        target = {s: 2 * total[s] if s in full else left * weight[s] / sum(weight[x] for x in open_) for s in sources}
        above = {s for s in open_ if target[s] > 2 * total[s]}
        if not above:
            break
        full |= above
    source = {r[0]: r[3] for r in rows}
    found = jobs.mix_sources(spark, path).collect()
    assert sorted(r.doc_id for r in found) == sorted(source)
    taken = dict.fromkeys(sources, 0)
    for r in found:
        s = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[s]) and r.target == pytest.approx(target[s])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[s] += r.taken
    largest = {s: max(size[i] for i in source if source[i] == s) for s in sources}
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sources)


def test_empty_tables_give_empty_results(spark, folder):
    path = f"{folder[0]}/none"
    for job in (jobs.find_secrets, jobs.find_benchmark_text, jobs.mix_sources, jobs.link_similar_texts, jobs.remove_repeated_text):
        assert job(spark, path).count() == 0
