"""Column functions against a plain-Python statement of the same rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.functions import columns as C

# Made-up description fragments: dashes, outcome words in several cases, spaces.
PIECES = ["Balsavimas", " – ", "–", " - ", ". ", "dėl A", "Pritarta", "Nepritarta", "pritarta",
          "PRITARTA BENDRU SUTARIMU", "klausimų grupė", "Klausimų Grupė", " ", ""]
texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=6).map("".join))
choices = st.one_of(st.none(), st.sampled_from(["Už", "Prieš", "Susilaikė", "", "Už ",
                                                "Nedalyvavo", "Ŭž"]))


def subject(d):
    if d is None:
        return None
    parts = d.split("–")
    return parts[1] if len(parts) > 1 else ""


def outcome(d):
    if d is not None and "Nepritarta" in d:
        return "Nepritarta"
    if d is not None and "Pritarta" in d:
        return "Pritarta"
    return "Kita"


def score(c):
    return {"Už": 1, "Susilaikė": 0, "Prieš": -1}.get(c, -2)


def consensus(h):
    return h is not None and "pritarta bendru sutarimu" in h.lower()


def question(title, nr):
    if title is None:
        return None
    if "klausimų grupė" in title.lower() and nr is not None:
        return f"{title} {nr}"
    return title


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, choices, texts, st.one_of(st.none(), st.text(max_size=4))),
                min_size=1, max_size=20))
def test_column_functions(spark, rows):
    df = spark.createDataFrame(rows, "d STRING, c STRING, h STRING, nr STRING")
    got = df.select(C.vote_subject("d"), C.vote_outcome("d"), C.choice_score(C.blank_to_null("c")),
                    C.choice_label(C.blank_to_null("c")), C.is_consensus("h"),
                    C.question_label("h", "nr"), C.full_name("d", "c")).collect()
    for (d, c, h, nr), r in zip(rows, got):
        assert r[0] == subject(d)
        assert r[1] == outcome(d)
        assert r[2] == score(None if c == "" else c)
        assert r[3] == ("Nebalsavo" if c in (None, "") else c)
        assert r[4] == consensus(h)
        assert r[5] == question(h, nr)
        assert r[6] == (None if d is None or c is None else f"{d} {c}")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["12", "", "007", "-3", "1.0", " 4", "x", "+5"])),
                min_size=1, max_size=10))
def test_whole_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(C.whole_number("v")).collect()]
    want = [int(v) if v is not None and v.lstrip("+-").isdigit() and v.strip() == v else None
            for v in values]
    assert got == want
