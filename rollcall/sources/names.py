"""SQL-safe ASCII column names for feed elements and attributes.

Feed names carry Lithuanian letters (``už``, ``prieš``, ``pavardė``) and the
``_`` prefix ``from_xml`` puts on attributes.  A name is normalised by dropping
that prefix, folding each letter to its base letter (``ž`` to ``z``, ``ė`` to
``e``), lower-casing and replacing anything else that is not a letter or digit
with ``_``.  No letter is lost, and two names that fold to the same result
raise instead of silently colliding.  Only the schema is renamed; no row data
passes through Python.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame


def ascii_name(name: str) -> str:
    """The folded, lower-case ASCII form of one feed name."""
    stripped = name.lstrip("_@")
    folded = unicodedata.normalize("NFKD", stripped)
    base = "".join(ch for ch in folded if not unicodedata.combining(ch))
    out = re.sub(r"[^0-9a-z]+", "_", base.lower()).strip("_")
    if not out:
        raise ValueError(f"feed name {name!r} has no letters or digits")
    if out[0].isdigit():
        out = f"c_{out}"
    return out


def normalize_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """``df`` with every top-level column given its ASCII name.

    ``renames`` maps a normalised name to a preferred one (for example
    ``{"kaip_balsavo": "choice"}``).  Raises when two columns end up with one name.
    """
    renames = renames or {}
    new = [renames.get(ascii_name(c), ascii_name(c)) for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both normalise to {name!r}")
        seen[name] = old
    return df.toDF(*new)
