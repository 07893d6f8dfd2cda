"""Vector codes against a plain version that measures every entry."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from rollcall.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain(rows, n_parts, n_entries=16, rounds=6):
    """Codes by the definition, one part at a time."""
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(4096 * x) for x in v] for _, v, _ in kept]
    width = len(whole[0]) // n_parts
    parts = [[v[p * width:(p + 1) * width] for v in whole] for p in range(n_parts)]
    books = [[list(x) for x in own[:n_entries]] for own in parts]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for book, own in zip(books, parts, strict=True):
            groups = {}
            for x in own:
                groups.setdefault(nearest(book, x)[1], []).append(x)
            for i, xs in groups.items():
                book[i] = [sum(c) // len(xs) for c in zip(*xs, strict=True)]
    found = {}
    for n, (i, _, label) in enumerate(kept):
        best = [nearest(book, own[n]) for book, own in zip(books, parts, strict=True)]
        found[i] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label)
    by_label = {}
    for _, error, label in found.values():
        by_label[label] = by_label.get(label, 0) + error
    text = ",".join(str(c) for book in books for e in book for c in e)
    return {i: (c, e, by_label[label]) for i, (c, e, label) in found.items()}, hashlib.sha256(text.encode()).hexdigest()


def unusual(dims):
    return [(1000, None, 1), (1001, [float("nan")] * dims, 1), (1002, [float("inf")] + [0.0] * (dims - 1), None), (1003, [None] + [0.0] * (dims - 1), 2),
            (1004, [0.0] * dims, None), (1005, [0.0] * dims, None), (1006, [-0.00001] * dims, 2), (1007, [], 1)]


@pytest.mark.parametrize(("dims", "n_parts", "spread", "memo"), [(16, 8, 0.3, 1 << 17), (64, 8, 0.1, 40), (12, 2, 3.0, 1 << 17), (70, 2, 0.2, 1 << 17)])
def test_codes_equal_plain_version(spark, monkeypatch, dims, n_parts, spread, memo):
    monkeypatch.setattr(codes, "MEMO_CELLS", memo)
    rnd = random.Random(dims)
    centres = [[rnd.gauss(0, spread) for _ in range(dims)] for _ in range(9)]
    rows = [(i, [x + rnd.gauss(0, spread / 5) for x in rnd.choice(centres)], rnd.choice([None, 1, 2])) for i in range(300)]
    df = spark.createDataFrame([(*r, "clash") for r in rows + unusual(dims)], SCHEMA).repartition(5)
    exact = [(r.vec_id, r.embedding, r.label) for r in df.collect()]  # as 32-bit numbers
    want, digest = plain(exact, n_parts)
    found = codes.compress(df, "vec_id", "embedding", "label", n_parts=n_parts).collect()
    assert len(found) == len(want)
    assert {r.id: (r.code, r.error, r.label_error) for r in found} == want
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_few_repeated_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0] * 8, 1, ""), (1, [1.0] * 8, 1, ""), (2, [2.0] * 8, None, ""), (3, [2.0] * 16, None, "")], SCHEMA)
    assert sorted((r.id, r.code, r.error) for r in codes.compress(few, "vec_id", "embedding", "label").collect()) == [(1, "00" * 8, 0), (1, "00" * 8, 0), (2, "02" * 8, 0)]
    assert codes.compress(few.limit(0), "vec_id", "embedding", "label").count() == 0
