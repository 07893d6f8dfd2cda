"""Phrase counts and scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from rollcall.llm import phrases

SCHEMA = "lang string, text string, phrase string, a long"


def plain(rows, least, covered=50, top=2000):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= least:
            longer = [b for (other, q), b in f.items() if other == lang and b >= least and len(q) == 3 > len(p) and p in (q[:2], q[1:])]
            if not any(100 * b >= covered * a for b in longer):
                score, _, left, right = min((1000000 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
                found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score) for lang, all_ in found.items()
            for i, (score, a, p, left, right) in enumerate(sorted(all_)[:top])}


def made_up(n=120, seed=2):
    rnd = random.Random(seed)
    words = ["new", "York", "city", "of", "the", "ärger", "x-1", "über", "'", "a", "b", "cc"]
    return [(rnd.choice(["en", None, "de", "und"]), "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ". ", ",", "\n", " \r"]) for _ in range(rnd.randrange(60)))) for _ in range(n)]


def check(spark, rows, **kwargs):
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(4)
    found = phrases.collocations(df, **kwargs).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    want = plain(rows, **({"least": 10} | kwargs))
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_phrases_equal_plain_counts(spark):
    odd = [("en", None), (None, ""), ("de", " \t\n..,"), ("xx", "one"), ("long", "New york City, " * 30000)]
    check(spark, made_up() + odd)
    check(spark, made_up(seed=4) + odd, least=3, top=7)


def test_full_tries_burst_and_leave_the_task(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BURST_RUNS", 20)
    monkeypatch.setattr(phrases, "SPILL_RUNS", 150)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 200)
    counters, rows = phrases.Counter("en", 3), [("en", text) for _, text in made_up(60)]
    batches = [b for text in rows for b in counters.add(pa.array([text[1]]))]
    assert len(batches) > 3  # several runs, sorted by phrase
    batches += list(counters.spill())
    total = Counter()
    part_of = {}
    for b in batches:
        for part, names, counts in zip(b["part"].to_pylist(), b["phrases"].to_pylist(), b["counts"].to_pylist(), strict=True):
            names = names.split("\n")
            assert names == sorted(names, key=str.encode) and {part_of.setdefault(n, part) for n in names} == {part}
            total.update(dict(zip(names, counts, strict=True)))
    want = Counter()
    for _, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", text.replace("Y", "y")):
            words = re.findall("[^ \t]+", piece)
            want[""] += len(words)
            want.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert total == want


def test_phrases_leave_in_small_batches(monkeypatch):
    monkeypatch.setattr(phrases, "WRITE_PHRASES", 30)
    counter = phrases.Counter("en", 50)
    assert not list(counter.add(pa.array([text for _, text in made_up(60)])))
    batches = list(counter.spill())
    assert max(sum(map(len, b["counts"].to_pylist())) for b in batches if len(b) > 1) <= 30
    parts = Counter((p, n.count(" ")) for b in batches for p, names in zip(b["part"].to_pylist(), b["phrases"].to_pylist(), strict=True) for n in [names.split("\n")[0]] if n)
    assert len(parts) > 50 and set(parts.values()) == {1}  # still one row for each partition and length


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 3_000_000_019
    df = spark.createDataFrame([(n, n + 7, 2 * n + 1)], "a long, l long, r long")
    assert df.selectExpr(phrases.score_of("a", "l", "r") + " as s").first().s == 1000000 * n * n // ((n + 7) * (2 * n + 1))


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
