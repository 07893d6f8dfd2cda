"""Column expressions used by the models and reports.

Every function returns a native ``Column`` so that it stays inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions import vocabulary as V

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def entity_link(prefix: str, key: Column | str) -> Column:
    """A page link: the prefix followed by the key, without URL encoding."""
    return F.concat(F.lit(prefix), _col(key))


def blank_to_null(c: Column | str) -> Column:
    """Exactly '' becomes NULL; white space is kept."""
    return F.nullif(_col(c), F.lit(""))


def choice_label(choice: Column | str) -> Column:
    """A missing choice is labelled as not voting."""
    return F.coalesce(_col(choice), F.lit(V.CHOICE_NOT_VOTED))


def vote_subject(description: Column | str) -> Column:
    """Second field of the description split at the en dash, untrimmed.

    No en dash gives '' and a NULL description gives NULL.
    """
    return F.split_part(_col(description), F.lit(V.SUBJECT_SEPARATOR), F.lit(2))


def choice_score(choice: Column | str) -> Column:
    """1 for, 0 abstained, -1 against, -2 for anything else (NULL included)."""
    c = _col(choice)
    expr = None
    for value, score in V.CHOICE_SCORES.items():
        expr = (F.when(c == value, F.lit(score)) if expr is None
                else expr.when(c == value, F.lit(score)))
    return expr.otherwise(F.lit(V.OTHER_SCORE)).cast("int")


def vote_outcome(description: Column | str) -> Column:
    """Rejected wins over approved; anything else, NULL included, is other."""
    d = _col(description)
    return (F.when(d.contains(V.OUTCOME_REJECTED), F.lit(V.OUTCOME_REJECTED))
            .when(d.contains(V.OUTCOME_APPROVED), F.lit(V.OUTCOME_APPROVED))
            .otherwise(F.lit(V.OUTCOME_OTHER)))


def whole_number(c: Column | str) -> Column:
    """Text read as an INT: '' , NULL and anything but a whole number give NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def strict_date(c: Column | str, what: str) -> Column:
    """Text in the form YYYY-MM-DD read as a DATE; any other text fails the job."""
    c = _col(c)
    parsed = F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    ok = c.rlike(ISO_DATE) & parsed.isNotNull()
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(ok, parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"not a valid {what}: '"), c, F.lit("'"))).cast("date")))


def feed_timestamp(c: Column | str, pattern: str) -> Column:
    """Feed text read as a timestamp without zone; blank or unreadable gives NULL.

    The text must have the pattern's shape, such as ``yyyy-MM-dd HH:mm``. It never
    passes through the session's time zone, so no hour is shifted or lost.
    """
    shaped = _col(c).rlike("^" + re.sub("[A-Za-z]", "[0-9]", pattern) + "$")
    text = _col(c) if pattern.endswith("ss") else F.concat(_col(c), F.lit(":00"))
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def day_start(d: Column | str) -> Column:
    """Midnight at the start of a date, as a timestamp without zone."""
    return _col(d).cast("timestamp_ntz")


def interval_end(end_date: Column | str, as_of: str) -> Column:
    """An open interval (NULL end) closes on the day after ``as_of``."""
    return F.coalesce(_col(end_date), F.date_add(F.lit(as_of).cast("date"), 1))


def lower_contains(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test; NULL columns never match."""
    return F.coalesce(F.lower(_col(c)).contains(F.lower(F.lit(text))), F.lit(False))


def is_consensus(heading: Column | str) -> Column:
    """True when the lower-cased heading holds the consensus phrase; NULL gives false."""
    return F.coalesce(F.lower(_col(heading)).contains(V.CONSENSUS_PHRASE), F.lit(False))


def is_closed(consensus: Column | str, n_voted: Column | str) -> Column:
    """A non-consensus vote in which nobody's vote was recorded; NULL gives false."""
    return F.coalesce(~_col(consensus) & (_col(n_voted) == 0), F.lit(False))


def question_label(title: Column | str, nr: Column | str) -> Column:
    """The agenda title, with a space and the item number for question groups."""
    t, n = _col(title), _col(nr)
    group = F.lower(t).contains(V.QUESTION_GROUP_PHRASE) & n.isNotNull()
    return F.when(group, F.concat(t, F.lit(" "), n)).otherwise(t)


def stable_id(*cols: Column | str) -> Column:
    """A text id that depends only on the given values (SHA-256 of their JSON)."""
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols])), 256)
