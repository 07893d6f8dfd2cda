"""Text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import decontaminate, language, mixing, quality, repeats, secrets, similar, toxicity
from rollcall.session import new_work_folder

ODD = [(None, "no id at all"), (1, None), (2, ""), (3, " \n\t"), (4, "ž"), (4, "ž")]
SCHEMA = "doc_id long, text string, lang string, source string, id string"


def docs(spark, texts, first=10):
    rows = ODD + [(first + i, text) for i, text in enumerate(texts)]
    return spark.createDataFrame([(i, t, "xx" if n % 2 else None, f"s{n % 3}" if n % 5 else None, "clash") for n, (i, t) in enumerate(rows)], SCHEMA)


def near_copies(n=150, seed=3):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [[rnd.choice(words) for _ in range(rnd.choice([12, 40, 90]))] for _ in range(10)]
    out = []
    for _ in range(n):
        own = list(rnd.choice(base[:3] if rnd.random() < 0.6 else base))
        for _ in range(rnd.choice([0, 1, 1, 2, 4])):
            own[rnd.randrange(len(own))] = rnd.choice(words)
        out.append(" ".join(own))
    return out


@pytest.mark.parametrize(("piece", "percent"), [(1024, 80), (16, 90)])
def test_similar_texts_equal_brute_force(spark, monkeypatch, piece, percent):
    monkeypatch.setattr(similar, "PIECE_SETS", piece)
    df = docs(spark, near_copies())
    sets = {r.doc_id: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (r.text or "").lower().split()) else set() for r in df.collect()}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if None not in (a, b) and a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= (component[a], component[b]) != (low, low)
            component[a] = component[b] = low
    found = similar.join(df, "doc_id", n_words=3, percent=percent).collect()
    assert len(found) == df.count()
    assert {r.id: (r.n_shingles, r.component) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.mark.parametrize("part", [400_000, 3000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, part):
    passages = [" ".join(x.split()[:30]) for x in near_copies(12, seed=5)]
    rnd = random.Random(1)
    texts = [" ".join(rnd.choice([*passages, f"own{i} text{i} here{i}"]) for _ in range(4)) for i in range(40)] + ["é" * 130, "é" * 130, "a" * 300]
    line = "this line stands in every one of them and brings few anchors"
    texts += [f"{rnd.getrandbits(160):x} {line} {rnd.choice(('', 'to the same end as many others, by far '))}{rnd.getrandbits(160):x}" for _ in range(3000)]
    df = docs(spark, texts).repartition(8)
    seen, want = set(), {}
    for i, text in sorted({(r.doc_id, r.text or "") for r in df.collect() if r.doc_id is not None}):
        data = text.encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(string)
        want[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    monkeypatch.setattr(repeats, "SORTED_BYTES", part)
    found = repeats.remove(df, "doc_id").collect()
    assert len(found) == df.count()
    assert {r.id: bytes(r.kept) for r in found if r.id is not None} == want


def test_stretches_carry_bytes_only_where_these_must_be_sorted():
    rnd = random.Random(2)
    texts = ["", f"{rnd.getrandbits(900):x}", "short", f"{rnd.getrandbits(900):x}" * 2, None]
    batch = pa.RecordBatch.from_pydict({"id": [5, 6, 7, 8, 9], "text": texts})
    none, every = np.zeros(repeats.PLACES // 8, dtype=np.uint8), np.full(repeats.PLACES // 8, 255, dtype=np.uint8)

    def found(repeated, mixed):
        return [row for part in repeats._stretches(batch, 100, repeated, mixed) for row in part.to_pylist()]

    rows = found(every, every)
    assert {r["id"] for r in rows} == {6, 8} and {r["again"] for r in rows} == {True, False}
    assert all(r["body"] == (None if r["again"] else texts[r["id"] - 5][r["start"]:r["end"]].encode()) for r in rows)
    assert found(every, none) == [r | {"body": None} for r in rows]
    assert found(none, every) == [r for r in rows if r["again"]]


def test_sorted_stretches_may_share_no_string():
    rnd = random.Random(4)
    bodies = [rnd.randbytes(130) for _ in range(3)]
    rows = [(1, False, i, 7, body) for i, body in enumerate(bodies)]
    assert repeats._sorted_strings(rows, 100).num_rows == 0
    rows.append((1, False, 3, 0, b"x" + bodies[1][5:]))
    assert repeats._sorted_strings(rows, 100).to_pylist() == [{"gram": 1, "string": None, "id": 3, "start": 1, "end": 126}]


def test_language_samples_are_drawn_without_shuffling_texts(spark, tmp_path):
    rows = [*ODD, *((i, f"text {i}") for i in range(10, 40))]
    table = spark.createDataFrame([(i, t, None if i == 12 else "ab"[n % 2]) for n, (i, t) in enumerate(rows)], "doc_id long, text string, lang string")
    table.write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = language._sample(spark.read.parquet(f"{tmp_path}/docs"), "doc_id", "text", "lang", 5)
        taken = [tuple(r) for r in found.collect()]
        whole = language._sample(spark.read.parquet(f"{tmp_path}/docs"), "doc_id", "text", "lang", 100)
        assert sorted(map(tuple, whole.collect())) == sorted((r.lang, r.text) for r in table.collect() if r.lang and r.text and r.doc_id is not None)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert Counter(lang for lang, _ in taken) == {"a": 5, "b": 5}
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_benchmark_phrases_equal_brute_force(spark):
    items = spark.createDataFrame([(1, "One two three four five six seven eight nine ten, eleven!"), (2, "short item"), (2, "short item"), (None, "w1 w2"), (3, None), (4, "...")], "item_id long, text string")
    texts = ["x ONE two three four five-six seven eight nine ten eleven y", "a short  item here, short item", "one two three", "w1 w2 w3 " * 3, "two three four five six seven eight nine ten eleven"]
    found = {r.doc_id: r for r in decontaminate.search(docs(spark, texts), items, "item_id", rewrite=True).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(10, 15)] == [(13, 11, [1]), (6, 4, [2]), (3, 0, []), (9, 6, []), (10, 10, [1])]
    assert found[10].text == "x  y" and found[11].text == "a  here, " and found[12].text == "one two three"
    assert (found[1].n_words, found[1].text, found[4].id) == (0, None, "clash")


@pytest.mark.parametrize("part", [8_000_000, 300])
def test_benchmark_in_parts_equals_brute_force(spark, monkeypatch, part):
    rnd = random.Random(9)
    monkeypatch.setattr(decontaminate, "PART_CHARS", part)
    items = [(i % 30, " ".join(rnd.choice("abcde") for _ in range(rnd.choice([0, 4, 9, 14, 30])))) for i in range(40)]
    texts = [" ".join(rnd.choice([t for _, t in items] + ["a B c", "x, y"]) for _ in range(rnd.choice([1, 3, 6]))) for _ in range(60)]
    df = docs(spark, texts)
    windows = [(i, w[k:k + 10]) for i, t in items if (w := t.split()) for k in range(max(1, len(w) - 9))]
    want = []
    for r in df.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").lower())
        hit, met = set(), set()
        for item, w in windows:
            for k in range(len(words) - len(w) + 1):
                if words[k:k + len(w)] == w:
                    hit |= set(range(k, k + len(w)))
                    met.add(item)
        want.append((r.doc_id, len(words), len(hit), sorted(met)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontaminate.search(df, table, "item_id").collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    empty = decontaminate.search(df, table.where("false"), "item_id").agg(F.sum("n_words"), F.sum("n_hit")).first()
    assert tuple(empty) == (sum(n for _, n, _, _ in want), 0)
    assert decontaminate.search(df.where("false"), table, "item_id").count() == 0


def test_secrets_keep_their_places_and_are_scanned_once(spark):
    # Credentials made up for the test.
    texts = ["é token: 'abcdef' and secret: token:abcdefgh", "AKIA" + "A1" * 9 + " " + "0a" * 12, "password=12345", "API-KEY=zzzzzz api_key = zzzzzz"]
    df, ledger = docs(spark, texts), new_work_folder(spark, "ledger")
    found = secrets.scan(df, "doc_id", ledger).join(df.select(F.col("doc_id").alias("id"), "text").distinct(), "id")
    spans = {r.id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in found.collect()}
    assert spans[10] == [("assign", "token: 'abcdef")]
    assert spans[11] == [("access", "AKIA" + "A1" * 9), ("hex", "0a" * 12)]
    assert spans[12] == [] and spans[13] == [("assign", "api_key = zzzzzz")]
    scanned = spark.read.parquet(ledger).count()
    assert secrets.scan(df.union(df), "doc_id", ledger).count() == 2 * df.count()
    assert spark.read.parquet(ledger).count() == scanned == len({r.text or "" for r in df.collect()})
    redacted = found.where("id = 10").select(secrets.redact(F.col("text"), F.col("spans"))).first()[0]
    assert redacted == "é [secret]' and secret: token:abcdefgh"


def test_no_part_of_a_private_key_is_left(spark):
    # Keys made up for the test.
    lines = ["Zq7+/" * 12 + "Zq7x"] * 3 + ["Zq7=="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,Zq7", ""]
    texts = ["\n".join(["before", head, *lines, end, "after it"]), "\r\n".join(["before", head, *fields, *lines, end, "after it"]),
             "\n".join(["before", head, *fields, *lines, "after it"]), "\n".join(["before", head, *lines]),
             "\\n".join(['before "' + head, *lines, end + '" after it']), "\\n".join(['before "' + head, *lines]) + '" after it',
             "\n".join(["before", head, *lines[:2], "between them", head, *lines, end, "after it"]), f"before {head} after it",
             "\n".join(["before", head, *lines * 20_000, end, "after it"]), " ".join(["before", head, *lines, "after it"])]
    df = docs(spark, texts)
    cut = {r.doc_id: r.text for r in df.select("doc_id", secrets.redact(F.col("text"), secrets.find(F.col("text"))).alias("text")).collect()}
    assert all("Zq7" not in cut[10 + i] and "PRIVATE" not in cut[10 + i] for i in range(len(texts)))
    assert [" ".join(cut[10 + i].replace('"', "").split()) for i in range(len(texts))] == [
        "before [secret] after it", "before [secret] after it", "before [secret] after it", "before [secret]", "before [secret] after it",
        "before [secret] after it", "before [secret] between them [secret] after it", "before [secret] after it", "before [secret] after it", "before [secret] after it"]


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rnd = random.Random(2)
    df = docs(spark, [" ".join(["w"] * rnd.randint(1, 30)) for _ in range(400)])
    mixed = mixing.mix(df, "doc_id", group_docs=20)
    rows = mixed.collect()
    assert len(rows) == df.count() and all(r.copies in (0, 1, 2) for r in rows)
    sources = {}
    for r in rows:
        sources.setdefault((r.source, r.source_size, r.target), []).append(r.size * r.copies)
    assert sum(t for _, _, t in sources) == pytest.approx(1.5 * sum(n for _, n, _ in sources))
    assert all(t <= 2 * n and abs(sum(taken) - t) <= 30 for (_, n, t), taken in sources.items())
    assert sorted(map(str, mixing.mix(df, "doc_id", group_docs=20).collect())) == sorted(map(str, rows))


def test_language_needs_letters_and_learns_from_bytes(spark):
    # Two invented languages.
    texts = [("ab ba aab bab " * 4, "one"), ("cd dc ccd dcd " * 4, "two")] * 20
    df = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)] + [(100, None, None), (101, "12 .", "one"), (102, "dcd", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(df, language.fit(df, "doc_id"), "doc_id").collect()}
    assert [found[i][0] for i in (0, 1, 100, 101, 102)] == ["one", "two", "und", "und", "two"] and found[100][1] == 0
    empty = df.where("false")
    assert language.fit(empty, "doc_id") is None and language.identify(empty, None, "doc_id").count() == 0


def test_perplexity_rejects_noise(spark):
    rnd = random.Random(4)
    clean = [" ".join(rnd.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(60)) + "." for _ in range(100)]
    df = docs(spark, [*clean, "#$% @@ 99!! " * 30])
    model = quality.fit(df, df.where("doc_id between 10 and 99").select(F.col("doc_id").alias("id")), "doc_id")
    kept = {r.doc_id for r in quality.keep_good(df, model).collect()}
    assert set(range(10, 110)) <= kept and 110 not in kept and 1 not in kept


def test_one_odd_trusted_text_does_not_move_the_limits(spark):
    # The odd text is made up for the test.
    rnd = random.Random(8)
    clean = [" ".join(rnd.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(60)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*clean, "qz7 XK%% jw~ " * 20, "#$% @@ 99!! " * 20])], "doc_id long, text string, lang string")
    model = quality.fit(df, df.where("doc_id <= 60").select(F.col("doc_id").alias("id")), "doc_id")
    kept = {r.doc_id for r in quality.keep_good(df, model).collect()}
    assert len(kept) >= 57 and not {60, 61} & kept


def test_quality_counts_every_context_of_trusted_text(spark):
    # Invented codes.
    rnd = random.Random(2)
    texts = ["".join(rnd.choice("01aB é") for _ in range(200)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = quality.fit(df, df.where("doc_id < 40").select(F.col("doc_id").alias("id")), "doc_id")
    want, found = Counter(), Counter()
    for text in texts[:40]:
        data = b"\n" * 4 + text.encode()
        want.update((data[at - 4:at], int(quality.KIND[data[at]])) for at in range(4, len(data)))
    for r in spark.read.parquet(model.counts).collect():
        for x in r.followers:
            found[(r.context & 0xFFFFFFFF).to_bytes(4, "big"), x % quality.KINDS] += x // quality.KINDS
    assert found == want


def test_kneser_ney_shares_add_up():
    import numpy as np
    counts = np.random.default_rng(0).poisson(0.7, (5, 5, 5))
    assert np.allclose(np.exp2(-quality.kneser_ney(counts)).sum(axis=-1), 1)


def test_toxic_sentence_is_found(spark):
    # An invented insult marks the toxic documents.
    rnd = random.Random(6)
    plain = [". ".join(" ".join(rnd.choice("abcdefgh") * 3 for _ in range(6)) for _ in range(5)) for _ in range(200)]
    texts = [t + ". you grumblor." if i % 4 == 0 else t for i, t in enumerate(plain)]
    df = docs(spark, texts)
    labels = spark.createDataFrame([(10 + i, int(i % 4 == 0)) for i in range(150)] + [(None, 1)], "id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(df, toxicity.fit(df, labels, "doc_id"), "doc_id").collect()}
    assert all((found[10 + i].score >= 0.3) == (i % 4 == 0) for i in range(200))
    span = found[10 + 160].offending[0]
    assert re.fullmatch(r" you grumblor\.", texts[160][span.start:span.end]) and found[1].score == 0
