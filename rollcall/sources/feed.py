"""Fetched feed documents: validation, quarantine and landing.

The feed table holds one row per fetch: ``doc_id``, ``endpoint``,
``request_key`` (NULL for the root lists), ``fetched_at``, ``http_status``
and the XML ``body``.  A fetch is *usable* when its status is 200 and its body
is a well-formed XML document.  Spark's XML reader accepts text after the root
element, so this check alone uses the standard library's parser, on few documents at a time.

Bodies are compared through their SHA-256 digest, and the aggregates that
find repeats and latest fetches shuffle a few narrow columns per document
rather than the documents themselves wherever the body is not needed.
"""

from __future__ import annotations

from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

FEED_COLUMNS = ("doc_id", "endpoint", "request_key", "fetched_at", "http_status", "body")

_BLANK = r"^\s*$"


def _parses(text: str | None) -> bool:
    try:
        expat.ParserCreate().Parse((text or "").lstrip(), True)
    except expat.ExpatError:
        return False
    return True


# A plain function gets documents about a hundred at a time. Arrow batches hold thousands, whatever their size.
_well_formed = F.udf(_parses, BooleanType(), useArrow=False)


def well_formed(body: Column | str) -> Column:
    """True when the text is one well-formed XML document, white space before it aside."""
    return _well_formed(F.col(body) if isinstance(body, str) else body)


def document_status(http_status: Column | str = "http_status",
                    body: Column | str = "body") -> Column:
    """'http_error', 'empty', 'malformed' or 'ok', the first that applies."""
    s = F.col(http_status) if isinstance(http_status, str) else http_status
    b = F.col(body) if isinstance(body, str) else body
    return (F.when(s != 200, F.lit("http_error"))
            .when(F.coalesce(b, F.lit("")).rlike(_BLANK), F.lit("empty"))
            .when(~well_formed(b), F.lit("malformed"))
            .otherwise(F.lit("ok")))


def body_digest(body: Column | str = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.sha2(b, 256)


def _pick(by_first: bool):
    """Aggregate giving the doc_id of the earliest (or latest) fetch of a group."""
    order = F.struct("fetched_at", "doc_id")
    pick = F.min_by if by_first else F.max_by
    return pick("doc_id", order).alias("_picked")


def validate_feed_documents(feed: DataFrame) -> DataFrame:
    """Status and repeat flag of every fetched document.

    A repeat is an earlier fetch of the same endpoint and key (NULL keys equal)
    with a byte-identical body.  The earliest fetch of each group is found by a
    partial aggregate and matched back on the unique ``doc_id``, so a group of
    many identical fetches never gathers in one task.
    """
    narrow = feed.select("doc_id", "endpoint", "request_key", "fetched_at",
                         document_status().alias("status"),
                         body_digest().alias("_digest"))
    firsts = (narrow.groupBy("endpoint", "request_key", "_digest")
              .agg(_pick(by_first=True)).select(F.col("_picked").alias("doc_id"),
                                                     F.lit(True).alias("_first")))
    return (narrow.join(firsts, "doc_id", "left")
            .select("doc_id", "endpoint", "request_key", "status",
                    F.col("_first").isNull().alias("is_repeat")))


def land_feed_documents(feed: DataFrame) -> DataFrame:
    """The fetches that loads parse.

    Keyed documents: the usable fetch with the latest ``fetched_at`` (then the
    larger ``doc_id``) per endpoint and key.  Root lists (NULL key): the same,
    per endpoint and distinct body, so every distinct list is kept once.  The
    choice is a partial aggregate over narrow columns; the documents themselves
    are then selected by their unique ``doc_id``.
    """
    chosen = chosen_documents(checked_documents(feed).drop("body"))
    return (feed.join(chosen, "doc_id", "left_semi")
            .select("doc_id", "endpoint", "request_key", "fetched_at", "body"))


def checked_documents(feed: DataFrame) -> DataFrame:
    """Documents with their status, the digest of root lists, and the bodies of usable ones."""
    usable = F.col("status") == "ok"
    return feed.withColumn("status", document_status()).select(
        "doc_id", "endpoint", "request_key", "fetched_at", "status",
        F.when(usable & F.col("request_key").isNull(), body_digest()).alias("list_digest"),
        F.when(usable, F.col("body")).alias("body"))


def chosen_documents(checked: DataFrame) -> DataFrame:
    """Ids of the latest usable document for each key, and for each distinct root list."""
    return (checked.filter(F.col("status") == "ok").groupBy("endpoint", "request_key", "list_digest")
            .agg(_pick(by_first=False)).select(F.col("_picked").alias("doc_id")))


def latest_fetch(feed: DataFrame, endpoint: str) -> DataFrame:
    """The latest fetch per key of ``endpoint``, usable or not.

    The latest ``doc_id`` of each key is a partial aggregate over two narrow
    columns, so a key fetched very often never gathers in one task; the
    documents are then selected by their unique ``doc_id``.
    """
    rows = feed.filter(F.col("endpoint") == endpoint)
    chosen = (rows.select("doc_id", "request_key", "fetched_at")
              .groupBy("request_key").agg(_pick(by_first=False))
              .select(F.col("_picked").alias("doc_id")))
    return rows.join(chosen, "doc_id", "left_semi")


def quarantine_malformed(feed: DataFrame) -> DataFrame:
    """Member documents (latest fetch per term) that cannot be loaded, with the reason.

    Besides the general statuses, a well-formed document without any term
    element (for example an error page served with status 200) is rejected as
    'no_members'.
    """
    from rollcall.sources.xml import MEMBERS_SCHEMA, XML_OPTIONS

    latest = latest_fetch(feed, "members")
    status = document_status()
    has_term = F.coalesce(
        F.size(F.from_xml("body", MEMBERS_SCHEMA, XML_OPTIONS)["SeimoKadencija"]) > 0,
        F.lit(False))
    reason = F.when(status != "ok", status).when(~has_term, F.lit("no_members"))
    return (latest.select(F.col("request_key").alias("term_id"), "doc_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
