"""Each stage of the corpus preparation, on documents made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.helpers import bag

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, own string"
WORDS = [f"word{i}" for i in range(500)]


def text(seed, n=60):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), "own") for i, t, s in rows], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, text(100, 12)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_documents_of_usual_text_stay_with_their_columns(spark, folder):
    rows = [(i, text(i), "a") for i in range(80)] + [(80, text(3), None), (None, text(4), "a"), (90, "#$% @@ 99!! " * 30, "a"), (91, "", "a"), (92, None, "a")]
    spark.createDataFrame([(i, 1) for i in range(80)] + [(90, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.keep_good_text(spark, table(spark, rows), folder)
    assert kept.columns == table(spark, rows).columns
    found = bag(tuple(r) for r in kept.collect())
    given = bag(tuple(r) for r in table(spark, rows).collect() if r.doc_id not in (90, 91, 92))
    assert found <= given and sum(found.values()) >= 80


def test_one_document_of_each_group_of_near_copies_stays(spark, folder):
    near = text(1).replace(" ", "  ", 3).upper()
    rows = [(5, text(1), "a"), (3, near, "a"), (9, text(1), None), (4, text(2), "a"), (4, text(2), "a"), (4, text(3), "a"), (7, None, "a"), (8, "", "a"), (None, text(4), "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), folder)
    assert kept.columns == table(spark, rows).columns
    assert bag((r.doc_id, r.text) for r in kept.collect()) == bag([(3, near), (4, text(2)), (4, text(3)), (7, None), (8, ""), (None, text(4))])


def test_benchmark_text_and_secrets_go_and_the_rest_stays(spark, folder):
    # The credential is made up for the test.
    secret = "password = abcdef123456"
    rows = [(1, f"before {text(100, 12)} after", "a"), (2, f"{text(5)} {secret} end", "a"), (3, text(6), None), (4, None, "a"), (4, None, "a")]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_benchmark_text(spark, table(spark, rows), folder).collect()}
    assert cut[1].text.split() == ["before", "after"] and cut[1].n_chars == len(cut[1].text)
    assert [cut[i].text for i in (2, 3, 4)] == [rows[i][1] for i in (1, 2, 3)]
    redacted = corpus_pipeline.redact_secrets(spark, table(spark, rows), folder).collect()
    assert len(redacted) == len(rows)
    found = {r.doc_id: r.text for r in redacted}
    assert "abcdef123456" not in found[2] and found[2].startswith(text(5)) and found[2].endswith(" end")
    assert [found[i] for i in (1, 3, 4)] == [rows[0][1], rows[2][1], None]


def test_the_mix_takes_whole_documents_with_their_columns(spark, folder):
    rows = [(i, text(i, 20), "abc"[i % 3]) for i in range(30)]
    mixed = corpus_pipeline.mix_sources(spark, table(spark, rows), folder)
    assert mixed.columns == [*table(spark, rows).columns, "copies"]
    taken = {r.doc_id: (r.text, r.copies) for r in mixed.collect()}
    assert taken and all(t == rows[i][1] and c in (1, 2) for i, (t, c) in taken.items())


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[1:]])
def test_stages_take_empty_tables(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).isEmpty()
