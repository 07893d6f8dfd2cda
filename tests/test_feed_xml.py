"""Feed documents of every shape, written by hand.

All documents, names and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.sources import feed as FD
from rollcall.sources import xml as X
from rollcall.sources.names import normalize_names

T0 = dt.datetime(2027, 1, 4, 1, 0, 0)

TERMS = ('<SeimoInformacija><SeimoKadencija kadencijos_id="8" pavadinimas="A &amp; B" '
         'data_nuo="2016-11-14" data_iki="2020-11-13"/><SeimoKadencija kadencijos_id="9" '
         'pavadinimas="Devinta" data_nuo="2020-11-13" data_iki=""/></SeimoInformacija>')
ONE_TERM = '<SeimoInformacija><SeimoKadencija kadencijos_id="007" data_nuo="2000-01-01"/></SeimoInformacija>'
SESSIONS = ('<SeimoInformacija><SeimoKadencija kadencijos_id="7"/>'
            '<SeimoKadencija kadencijos_id="8"><SeimoSesija sesijos_id="80"/><SeimoSesija sesijos_id="81"/></SeimoKadencija>'
            '<SeimoKadencija kadencijos_id="9"><SeimoSesija sesijos_id="90"/></SeimoKadencija></SeimoInformacija>')
MEMBERS = ('<SeimoInformacija><SeimoKadencija>'
           '<SeimoNarys asmens_id="1" vardas="Ona " pavardė="Alfa" lytis="M" biografijos_nuoroda="https://example.org/1?a=1&amp;b=2"/>'
           '<SeimoNarys asmens_id="2" vardas="Šarūnas" pavardė="D\'Beta" lytis="V"/>'
           '</SeimoKadencija></SeimoInformacija>')
SITTINGS = ('<SeimoInformacija><SeimoSesija><SeimoPosėdis posėdžio_id="900" pradžia="2020-11-13 10:00"/>'
            '<SeimoPosėdis posėdžio_id="901" pradžia=""/></SeimoSesija></SeimoInformacija>')
PROCEEDINGS = (
    '<posedziai><posedis><posedzio-eiga>'
    '<darbotvarkes-klausimas><nr>1-2</nr><pavadinimas>Klausimų grupė</pavadinimas><stadija>Priėmimas</stadija>'
    '<balsavimai><balsavimas bals_id="2"><nuo>2020-11-13 10:05:00</nuo><iki>2020-11-13 10:06:00</iki>'
    '<aprasas>Balsavimas – dėl B – Nepritarta</aprasas><antraste>Balsavimas</antraste></balsavimas></balsavimai>'
    '</darbotvarkes-klausimas>'
    '<darbotvarkes-klausimas><nr>3</nr><pavadinimas>Pertrauka</pavadinimas><balsavimai/></darbotvarkes-klausimas>'
    '<darbotvarkes-klausimas><nr>4</nr><pavadinimas>Two groups</pavadinimas>'
    '<balsavimai><balsavimas bals_id="5"><antraste>PRITARTA BENDRU SUTARIMU</antraste></balsavimas></balsavimai>'
    '<balsavimai><balsavimas bals_id="2"/><balsavimas bals_id="6"/></balsavimai></darbotvarkes-klausimas>'
    '</posedzio-eiga></posedis></posedziai>')
EMPTY_PROCEEDINGS = '<posedziai><posedis><posedzio-eiga/></posedis></posedziai>'
RESULT_2 = ('<SeimoInformacija><SeimoNariųBalsavimas>'
            '<BendriBalsavimoRezultatai balsavimo_laikas="2020-11-13 10:05:00" balsavo="2" viso="2" už="0" prieš="1" susilaikė="1"/>'
            '<IndividualusBalsavimoRezultatas asmens_id="1" vardas="Ona" pavardė="Alfa" frakcija="A" kaip_balsavo="Prieš"/>'
            '<IndividualusBalsavimoRezultatas asmens_id="3" vardas="Zita" pavardė="Gama" frakcija="" kaip_balsavo=""/>'
            '</SeimoNariųBalsavimas></SeimoInformacija>')
RESULT_5 = ('<SeimoInformacija><SeimoNariųBalsavimas>'
            '<BendriBalsavimoRezultatai balsavimo_laikas="2020-11-13 10:07:00" balsavo="0" viso="" už="0" prieš="0" susilaikė="0"/>'
            '</SeimoNariųBalsavimas></SeimoInformacija>')
RESULT_6 = ('<SeimoInformacija><SeimoNariųBalsavimas>'
            '<BendriBalsavimoRezultatai balsavimo_laikas="2020-11-13 10:08:00" balsavo="1" viso="1" už="1" prieš="0" susilaikė="0"/>'
            '<IndividualusBalsavimoRezultatas asmens_id="1" vardas="Ona" pavardė="Alfa" frakcija="A" kaip_balsavo="Už "/>'
            '</SeimoNariųBalsavimas></SeimoInformacija>')
ERROR_PAGE = "<html><body><h1>503 Service Unavailable</h1></body></html>"


def feed(spark, rows):
    """Rows of (doc_id, endpoint, key, minutes after T0, status, body)."""
    data = [(i, e, k, T0 + dt.timedelta(minutes=m), s, b) for i, e, k, m, s, b in rows]
    return spark.createDataFrame(
        data, "doc_id BIGINT, endpoint STRING, request_key STRING, fetched_at TIMESTAMP_NTZ, "
              "http_status INT, body STRING")


@pytest.fixture(scope="module")
def docs(spark):
    return feed(spark, [
        (1, "terms", None, 0, 200, TERMS),
        (2, "sessions", None, 1, 200, SESSIONS),
        (3, "members", "8", 2, 200, MEMBERS),
        (4, "members", "9", 3, 200, MEMBERS[:60]),
        (5, "sittings", "80", 4, 200, SITTINGS),
        (6, "proceedings", "900", 5, 200, PROCEEDINGS),
        (7, "proceedings", "901", 6, 200, EMPTY_PROCEEDINGS),
        (8, "vote_results", "2", 7, 503, ERROR_PAGE),
        (9, "vote_results", "2", 8, 200, RESULT_2),
        (10, "vote_results", "5", 9, 200, RESULT_5),
        (11, "vote_results", "6", 10, 200, RESULT_6),
        (12, "vote_results", "6", 11, 200, RESULT_6[:80]),
        (13, "sessions", None, 12, 200, SESSIONS),
        (14, "members", "10", 13, 200, ""),
        (15, "members", "11", 14, 200, ERROR_PAGE),
    ])


@pytest.fixture(scope="module")
def landed(docs):
    return FD.land_feed_documents(docs).cache()


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_status_of_every_fetch(docs):
    got = {r.doc_id: (r.status, r.is_repeat) for r in FD.validate_feed_documents(docs).collect()}
    assert got[4] == ("malformed", False)
    assert got[8] == ("http_error", False)
    assert got[12] == ("malformed", False)
    assert got[14] == ("empty", False)
    assert got[15] == ("ok", False)
    assert got[13] == ("ok", True)
    assert got[2] == ("ok", False)


def test_landing_takes_latest_usable_fetch(landed):
    ids = {r.doc_id for r in landed.collect()}
    assert 9 in ids and 8 not in ids
    assert 11 in ids and 12 not in ids
    assert {2, 13} & ids == {13}
    assert 4 not in ids and 14 not in ids


def test_terms_keep_blank_and_decode_entities(spark):
    d = feed(spark, [(1, "terms", None, 0, 200, TERMS), (2, "terms", None, 1, 200, ONE_TERM)])
    got = rows(X.extract_terms(d), "term_id", "term_name", "start_date", "end_date")
    assert got == sorted([("8", "A & B", "2016-11-14", "2020-11-13"),
                          ("9", "Devinta", "2020-11-13", ""),
                          ("007", None, "2000-01-01", None)], key=repr)


def test_sessions_skip_terms_without_sessions(landed):
    assert rows(X.extract_sessions(landed), "term_id", "session_id") == [
        ("8", "80"), ("8", "81"), ("9", "90")]


def test_members_keep_spaces(landed):
    got = rows(X.extract_members(landed), "term_id", "member_id", "first_name", "last_name",
               "gender", "bio_url")
    assert got == [("8", "1", "Ona ", "Alfa", "M", "https://example.org/1?a=1&b=2"),
                   ("8", "2", "Šarūnas", "D'Beta", "V", None)]


def test_sittings_blank_start_is_null(landed):
    got = rows(X.extract_sittings(landed), "session_id", "sitting_id", "start_time")
    assert got == sorted([("80", "900", dt.datetime(2020, 11, 13, 10, 0)), ("80", "901", None)],
                         key=repr)


def test_agenda_votes_positions(landed):
    got = rows(X.extract_agenda_votes(landed), "sitting_id", "item_pos", "group_pos", "vote_pos",
               "vote_id", "stage")
    assert got == [("900", 0, 0, 0, "2", "Priėmimas"), ("900", 2, 0, 0, "5", None),
                   ("900", 2, 1, 0, "2", None), ("900", 2, 1, 1, "6", None)]


def test_vote_results_lists(landed):
    res = {r.vote_id: r for r in X.extract_vote_results(landed).collect()}
    assert res["5"].ballots == [] and res["5"].n_total is None and res["5"].n_voted == 0
    assert [b.choice for b in res["2"].ballots] == ["Prieš", ""]
    assert res["6"].ballots[0].choice == "Už "
    assert res["2"].vote_time == dt.datetime(2020, 11, 13, 10, 5)
    child = rows(X.split_child_table(X.extract_vote_results(landed)), "vote_id", "list_idx",
                 "member_id", "faction")
    assert child == [("2", 0, "1", "A"), ("2", 1, "3", ""), ("6", 0, "1", "A")]


def test_join_flags_labels_and_row_ids(landed):
    agenda = X.extract_agenda_votes(landed)
    joined = X.join_vote_results(agenda, X.extract_vote_results(landed))
    assert joined.count() == 4
    closed = {(r.item_pos, r.group_pos, r.vote_pos): (r.is_consensus, r.is_closed)
              for r in X.flag_closed(joined).collect()}
    assert closed[(2, 0, 0)] == (True, False)
    assert closed[(0, 0, 0)] == (False, False)
    labels = {r.item_pos: r.question for r in X.label_question(agenda).collect()}
    assert labels == {0: "Klausimų grupė 1-2", 2: "Two groups"}
    ids = X.assign_row_ids(joined).select("vote_id", "row_id").collect()
    assert len({r.row_id for r in ids}) == 4
    again = X.assign_row_ids(joined.repartition(3)).select("vote_id", "row_id").collect()
    assert sorted(map(tuple, ids)) == sorted(map(tuple, again))


def test_missing_result_fails(spark):
    d = feed(spark, [(1, "proceedings", "900", 0, 200, PROCEEDINGS)])
    joined = X.join_vote_results(X.extract_agenda_votes(d), X.extract_vote_results(d))
    with pytest.raises(Exception, match="no landed result"):
        joined.collect()


def test_quarantine_of_member_documents(docs):
    got = rows(FD.quarantine_malformed(docs), "term_id", "doc_id", "reason")
    assert got == [("10", 14, "empty"), ("11", 15, "no_members"), ("9", 4, "malformed")]


def test_normalized_names_are_ascii(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`_už` INT, `_prieš` INT, `_susilaikė` INT")
    assert normalize_names(df).columns == ["uz", "pries", "susilaike"]
    clash = spark.createDataFrame([(1, 2)], "`_už` INT, `uz` INT")
    with pytest.raises(ValueError):
        normalize_names(clash)


def _brute_force_changes(fetches):
    """Expected result changes, computed in plain Python with the standard XML parser."""
    import xml.etree.ElementTree as ET

    versions = {}
    for _, endpoint, key, minutes, status, body in fetches:
        if endpoint != "vote_results" or status != 200 or not body.strip():
            continue
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        vote = root.find("SeimoNariųBalsavimas")
        tally_el = vote.find("BendriBalsavimoRezultatai")
        tally = tuple(sorted(tally_el.attrib.items()))
        ballots = tuple(tuple(sorted(b.attrib.items()))
                        for b in vote.findall("IndividualusBalsavimoRezultatas"))
        versions.setdefault(key, []).append((T0 + dt.timedelta(minutes=minutes), tally, ballots))
    out = []
    for key, seen in versions.items():
        contents = {(t, b) for _, t, b in seen}
        if len(contents) > 1:
            times = [f for f, _, _ in seen]
            out.append((key, len(seen), len(contents), len({t for _, t, _ in seen}) > 1,
                        min(times), max(times)))
    return sorted(out)


def test_vote_result_changes_equal_brute_force(spark):
    changed_ballot = RESULT_6.replace('kaip_balsavo="Už "', 'kaip_balsavo="Prieš"')
    changed_tally = RESULT_2.replace('prieš="1" susilaikė="1"', 'prieš="2" susilaikė="0"')
    fetches = [
        (1, "vote_results", "2", 0, 200, RESULT_2),
        (2, "vote_results", "2", 1, 503, ERROR_PAGE),
        (3, "vote_results", "2", 2, 200, RESULT_2),
        (4, "vote_results", "5", 3, 200, RESULT_5),
        (5, "vote_results", "5", 4, 200, RESULT_5),
        (6, "vote_results", "6", 5, 200, RESULT_6),
        (7, "vote_results", "6", 6, 200, changed_ballot),
        (8, "vote_results", "6", 7, 200, RESULT_6[:90]),
        (9, "vote_results", "7", 8, 200, RESULT_2),
        (10, "vote_results", "7", 9, 200, changed_tally),
        (11, "vote_results", "7", 10, 200, RESULT_2),
        (12, "vote_results", "7", 11, 200, "  "),
        (13, "proceedings", "7", 12, 200, PROCEEDINGS),
    ]
    got = sorted(tuple(r) for r in X.vote_result_changes(feed(spark, fetches)).collect())
    want = _brute_force_changes(fetches)
    assert [w[0] for w in want] == ["6", "7"]
    assert got == want


def test_latest_fetch_per_key(spark):
    d = feed(spark, [
        (1, "members", "8", 0, 200, MEMBERS),
        (2, "members", "8", 5, 200, MEMBERS),
        (3, "members", "8", 5, 503, ERROR_PAGE),
        (4, "members", "9", 1, 200, MEMBERS),
        (5, "members", "9", 0, 200, MEMBERS),
        (6, "sittings", "9", 9, 200, SITTINGS),
    ])
    got = rows(FD.latest_fetch(d, "members"), "request_key", "doc_id", "http_status")
    assert got == [("8", 3, 503), ("9", 4, 200)]


def test_well_formed_documents_of_every_shape(spark):
    from rollcall.sources.feed import well_formed
    bodies = {"<!DOCTYPE html><html><p>x</p></html>": True, "<!-- a --><a/>": True, "<a/><!-- b -->": True, '<a b="x>y"/>': True,
              " <?xml version='1.0' encoding='windows-1257'?><a>ė</a>\n": True,
              "<a>1</a><a>2</a>": False, "<a>..</a> <b></a>": False, "<a><b></a>": False, "text": False, "": False}
    df = spark.createDataFrame(list(bodies.items()), "body string, want boolean")
    assert df.filter(well_formed("body") != F.col("want")).collect() == []


def test_times_do_not_shift_with_the_session_zone(spark):
    from rollcall.functions.columns import feed_timestamp
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Vilnius")
    try:
        df = spark.createDataFrame([("2024-03-31 03:30:00",), ("2024-13-01 00:00:00",), ("",), (None,)], "t string")
        got = [r[0] for r in df.select(feed_timestamp("t", "yyyy-MM-dd HH:mm:ss").cast("string")).collect()]
        assert got == ["2024-03-31 03:30:00", None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_sittings_after_the_cutoff_are_new(spark):
    from rollcall.plans.loads import filter_new_sittings
    df = spark.createDataFrame([("a", "2024-01-01 10:00:00"), ("b", "2024-01-01 10:00:01"), ("c", None)], "sitting_id string, t string")
    df = df.select("sitting_id", F.col("t").cast("timestamp_ntz").alias("start_time"))
    assert [r.sitting_id for r in filter_new_sittings(df, "2024-01-01 10:00:00").collect()] == ["b"]


def test_checking_bodies_holds_one_text_at_a_time():
    bodies = pa.array(["<a>" + "ž" * 50_000 + "</a>", "<a>", None, " <a/>"] * 200)
    tracemalloc.start()
    found = [FD._well_formed.func(body.as_py()) for body in bodies]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [True, False, False, True] * 200
    assert peak < 2_000_000 < bodies.nbytes


def test_bodies_are_checked_in_small_batches(spark, capsys):
    df = spark.createDataFrame([("<a/>",)], "body string")
    df.select(FD.document_status(F.lit(200), "body")).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
