"""Extracting rows from landed feed documents with ``from_xml``.

Each extractor takes landed documents ``(doc_id, endpoint, request_key,
fetched_at, body)`` and parses the bodies of one endpoint in the JVM with an
explicit schema.  Repeatable children are declared as arrays, so a single child
parses as a list of one; ``posexplode`` keeps each child's 0-based position in
document order.  Attribute names carry the ``_`` prefix ``from_xml`` gives them.

Surrounding spaces are kept (``ignoreSurroundingSpaces=false``): the feed's
trailing spaces in names are data that the reports must see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import columns as C

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}

# Time formats of the feed: vote result times and sitting starts.
RESULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SITTING_TIME_FORMAT = "yyyy-MM-dd HH:mm"

TERMS_SCHEMA = ("SeimoKadencija ARRAY<STRUCT<_kadencijos_id: STRING, _pavadinimas: STRING, "
                "_data_nuo: STRING, _data_iki: STRING>>")
SESSIONS_SCHEMA = ("SeimoKadencija ARRAY<STRUCT<_kadencijos_id: STRING, "
                   "SeimoSesija: ARRAY<STRUCT<_sesijos_id: STRING>>>>")
MEMBERS_SCHEMA = ("SeimoKadencija ARRAY<STRUCT<SeimoNarys: ARRAY<STRUCT<_asmens_id: STRING, "
                  "_vardas: STRING, `_pavardė`: STRING, _lytis: STRING, "
                  "_biografijos_nuoroda: STRING>>>>")
SITTINGS_SCHEMA = ("SeimoSesija ARRAY<STRUCT<`SeimoPosėdis`: ARRAY<STRUCT<"
                   "`_posėdžio_id`: STRING, `_pradžia`: STRING>>>>")
PROCEEDINGS_SCHEMA = (
    "posedis STRUCT<`posedzio-eiga`: STRUCT<`darbotvarkes-klausimas`: ARRAY<STRUCT<"
    "nr: STRING, pavadinimas: STRING, stadija: STRING, "
    "balsavimai: ARRAY<STRUCT<balsavimas: ARRAY<STRUCT<"
    "_bals_id: STRING, nuo: STRING, iki: STRING, aprasas: STRING, antraste: STRING>>>>>>>>")
RESULTS_SCHEMA = (
    "`SeimoNariųBalsavimas` STRUCT<"
    "BendriBalsavimoRezultatai: STRUCT<_balsavimo_laikas: STRING, _balsavo: STRING, "
    "_viso: STRING, `_už`: STRING, `_prieš`: STRING, `_susilaikė`: STRING>, "
    "IndividualusBalsavimoRezultatas: ARRAY<STRUCT<_asmens_id: STRING, _vardas: STRING, "
    "`_pavardė`: STRING, _frakcija: STRING, _kaip_balsavo: STRING>>>")

BALLOT_TYPE = ("array<struct<member_id:string,first_name:string,last_name:string,"
               "faction:string,choice:string>>")

AGENDA_KEY = ("sitting_id", "item_pos", "group_pos", "vote_pos")


def parse(docs: DataFrame, endpoint: str, schema: str, *keep: str) -> DataFrame:
    """Documents of ``endpoint`` parsed into a struct column ``x``."""
    return (docs.filter(F.col("endpoint") == endpoint)
            .select(*keep, F.from_xml("body", schema, XML_OPTIONS).alias("x")))


def xml_records(docs: DataFrame, endpoint: str, schema: str, path: str, *keep: str) -> DataFrame:
    """One row per element at ``path`` (a repeatable child declared as an array).

    ``path`` names the array inside the parsed document, for example
    ``SeimoKadencija``; each element comes back as the struct column ``r``,
    beside the ``keep`` columns of its document.  A missing or empty list
    gives no rows.
    """
    return (parse(docs, endpoint, schema, *keep)
            .select(*[F.col(k) for k in keep], F.explode(f"x.{path}").alias("r")))


def extract_terms(docs: DataFrame) -> DataFrame:
    """One row per term element of the term lists; dates stay text."""
    t = xml_records(docs, "terms", TERMS_SCHEMA, "SeimoKadencija").withColumnRenamed("r", "t")
    return t.select(F.col("t._kadencijos_id").alias("term_id"),
                    F.col("t._pavadinimas").alias("term_name"),
                    F.col("t._data_nuo").alias("start_date"),
                    F.col("t._data_iki").alias("end_date"))


def extract_sessions(docs: DataFrame) -> DataFrame:
    """One row per session element, with the id of its enclosing term."""
    t = parse(docs, "sessions", SESSIONS_SCHEMA).select(F.explode("x.SeimoKadencija").alias("t"))
    s = t.select(F.col("t._kadencijos_id").alias("term_id"),
                 F.explode("t.SeimoSesija").alias("s"))
    return s.select("term_id", F.col("s._sesijos_id").alias("session_id"))


def extract_members(docs: DataFrame) -> DataFrame:
    """One row per member element; the term id is the request key."""
    t = (parse(docs, "members", MEMBERS_SCHEMA, F.col("request_key").alias("term_id"))
         .select("term_id", F.explode("x.SeimoKadencija").alias("t")))
    m = t.select("term_id", F.explode("t.SeimoNarys").alias("m"))
    return m.select("term_id",
                    F.col("m._asmens_id").alias("member_id"),
                    F.col("m._vardas").alias("first_name"),
                    F.col("m.`_pavardė`").alias("last_name"),
                    F.col("m._lytis").alias("gender"),
                    F.col("m._biografijos_nuoroda").alias("bio_url"))


def extract_sittings(docs: DataFrame) -> DataFrame:
    """One row per sitting element; the session id is the request key."""
    s = (parse(docs, "sittings", SITTINGS_SCHEMA, F.col("request_key").alias("session_id"))
         .select("session_id", F.explode("x.SeimoSesija").alias("s")))
    p = s.select("session_id", F.explode("s.`SeimoPosėdis`").alias("p"))
    return p.select("session_id",
                    F.col("p.`_posėdžio_id`").alias("sitting_id"),
                    C.feed_timestamp(F.col("p.`_pradžia`"), SITTING_TIME_FORMAT).alias("start_time"))


def extract_agenda_votes(docs: DataFrame) -> DataFrame:
    """One row per vote under each agenda item of the sitting proceedings."""
    items = (parse(docs, "proceedings", PROCEEDINGS_SCHEMA, F.col("request_key").alias("sitting_id"))
             .select("sitting_id",
                     F.posexplode("x.posedis.`posedzio-eiga`.`darbotvarkes-klausimas`")
                     .alias("item_pos", "item")))
    groups = items.select("sitting_id", "item_pos", "item",
                          F.posexplode("item.balsavimai").alias("group_pos", "g"))
    votes = groups.select("sitting_id", "item_pos", "group_pos", "item",
                          F.posexplode("g.balsavimas").alias("vote_pos", "v"))
    return votes.select(
        "sitting_id", "item_pos", "group_pos", "vote_pos",
        F.col("item.nr").alias("nr"),
        F.col("item.pavadinimas").alias("title"),
        F.col("item.stadija").alias("stage"),
        F.col("v._bals_id").alias("vote_id"),
        F.col("v.nuo").alias("started_at"),
        F.col("v.iki").alias("ended_at"),
        F.col("v.aprasas").alias("description"),
        F.col("v.antraste").alias("heading"))


def extract_vote_results(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per result document: tally and the ballots in document order.

    ``keep`` names document columns (such as ``fetched_at``) carried to the end.
    """
    r = parse(docs, "vote_results", RESULTS_SCHEMA, F.col("request_key").alias("vote_id"), *keep)
    tally = F.col("x.`SeimoNariųBalsavimas`.BendriBalsavimoRezultatai")
    listed = F.transform(
        F.col("x.`SeimoNariųBalsavimas`.IndividualusBalsavimoRezultatas"),
        lambda b: F.struct(b["_asmens_id"].alias("member_id"),
                           b["_vardas"].alias("first_name"),
                           b["_pavardė"].alias("last_name"),
                           b["_frakcija"].alias("faction"),
                           b["_kaip_balsavo"].alias("choice")))
    return r.select(
        "vote_id",
        C.feed_timestamp(tally["_balsavimo_laikas"], RESULT_TIME_FORMAT).alias("vote_time"),
        C.whole_number(tally["_balsavo"]).alias("n_voted"),
        C.whole_number(tally["_viso"]).alias("n_total"),
        C.whole_number(tally["_už"]).alias("n_for"),
        C.whole_number(tally["_prieš"]).alias("n_against"),
        C.whole_number(tally["_susilaikė"]).alias("n_abstained"),
        F.coalesce(listed, F.array().cast(BALLOT_TYPE)).alias("ballots"),
        *keep)


def vote_result_changes(feed: DataFrame) -> DataFrame:
    """Votes whose usable result documents were fetched with different contents.

    Loads take the latest usable fetch of a result, and a stream emits the
    first one that completes its vote, so a result that changed between fetches
    must be noticed.  Each usable fetch is parsed and reduced to digests of its
    tally and of its whole content (tally and ordered ballots); fetches are
    counted per (vote, tally, content), then per (vote, tally), then per vote,
    each by partial aggregation over numeric buffers, so a vote fetched very
    often never gathers in one task.  Only votes with more
    than one content version are returned; ``tally_changed`` tells whether the
    tally itself differs, not only the ballot lists.
    """
    from rollcall.sources.feed import document_status

    usable = feed.filter((F.col("endpoint") == "vote_results") & (document_status() == "ok"))
    parsed = extract_vote_results(usable, "fetched_at")
    tally = F.struct("vote_time", "n_voted", "n_total", "n_for", "n_against", "n_abstained")
    digests = parsed.select("vote_id", "fetched_at",
                            F.sha2(F.to_json(tally), 256).alias("_tally"),
                            F.sha2(F.to_json(F.struct(tally.alias("t"), "ballots")), 256)
                            .alias("_content"))
    versions = (digests.groupBy("vote_id", "_tally", "_content")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")))
    tallies = (versions.groupBy("vote_id", "_tally")
               .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions"),
                    F.min("_first").alias("_first"), F.max("_last").alias("_last")))
    return (tallies.groupBy("vote_id")
            .agg(F.sum("_n").alias("n_fetches"),
                 F.sum("_versions").alias("n_versions"),
                 (F.count(F.lit(1)) > 1).alias("tally_changed"),
                 F.min("_first").alias("first_fetched_at"),
                 F.max("_last").alias("last_fetched_at"))
            .filter(F.col("n_versions") > 1))


def split_child_table(results: DataFrame) -> DataFrame:
    """One row per ballot of each result, with its 0-based list position."""
    b = results.select("vote_id", F.posexplode("ballots").alias("list_idx", "b"))
    return b.select("vote_id", "list_idx", "b.member_id", "b.first_name", "b.last_name",
                    "b.faction", "b.choice")


def result_summary(results: DataFrame) -> DataFrame:
    """Tally and ballot count per vote, without the ballot lists."""
    return results.select("vote_id", "vote_time", "n_voted", "n_total", "n_for", "n_against",
                          "n_abstained", F.size("ballots").cast("int").alias("n_ballots"))


def require_match(matched: Column, what: Column) -> Column:
    """A filter condition that fails the job where ``matched`` is false."""
    return F.when(~matched, F.raise_error(F.concat(F.lit("no landed result for vote "),
                                                   F.coalesce(what, F.lit("NULL")))))\
        .otherwise(F.lit(True))


def join_vote_results(agenda: DataFrame, results: DataFrame) -> DataFrame:
    """Tally and ballot count of each agenda vote; a vote without a result fails."""
    summary = result_summary(results).withColumnRenamed("vote_id", "_result_vote_id")
    j = agenda.join(summary, agenda["vote_id"] == summary["_result_vote_id"], "left")
    return (j.filter(require_match(F.col("_result_vote_id").isNotNull(), F.col("vote_id")))
            .select(*AGENDA_KEY, "vote_id", "heading", "vote_time", "n_voted", "n_total",
                    "n_for", "n_against", "n_abstained", "n_ballots"))


def label_question(agenda: DataFrame) -> DataFrame:
    """The question label of each agenda item."""
    items = agenda.select("sitting_id", "item_pos", "nr", "title").distinct()
    return items.withColumn("question", C.question_label("title", "nr"))


def flag_consensus(agenda: DataFrame) -> DataFrame:
    return agenda.select(*AGENDA_KEY, "vote_id", "heading",
                         C.is_consensus("heading").alias("is_consensus"))


def flag_closed(joined: DataFrame) -> DataFrame:
    consensus = C.is_consensus("heading")
    return joined.select(*AGENDA_KEY, "vote_id", "n_voted",
                         consensus.alias("is_consensus"),
                         C.is_closed(consensus, "n_voted").alias("is_closed"))


def occurrence(df: DataFrame) -> Column:
    """0-based occurrence of the vote id within its sitting, in document order."""
    w = Window.partitionBy("sitting_id", "vote_id").orderBy("item_pos", "group_pos", "vote_pos")
    return F.row_number().over(w) - 1


def assign_row_ids(df: DataFrame) -> DataFrame:
    """Adds a ``row_id`` that depends only on sitting, vote id and occurrence."""
    return (df.withColumn("_occurrence", occurrence(df))
            .withColumn("row_id", C.stable_id("sitting_id", "vote_id", "_occurrence"))
            .drop("_occurrence"))


def ballot_row_id(parent_id: Column | str, list_idx: Column | str) -> Column:
    return C.stable_id(parent_id, list_idx)
