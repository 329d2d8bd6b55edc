"""Case-insensitive substring search with SQL wildcards.

A search text ``s`` matches a value when the value contains ``s`` after both
are lower-cased by simple (one-to-one) case mapping.  ``%`` and ``_`` in ``s``
stay wildcards; a backslash is an ordinary character.  A null value never
matches, and an empty search means no filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters whose default lower-casing is not the simple mapping: dotted
# capital I lower-cases to two characters, and capital sigma depends on its
# position in a word.
_SIMPLE_FOLD_FROM = "İΣ"
_SIMPLE_FOLD_TO = "iσ"


def simple_lower(col: Column) -> Column:
    return F.lower(F.translate(col, _SIMPLE_FOLD_FROM, _SIMPLE_FOLD_TO))


def simple_lower_text(s: str) -> str:
    return s.translate(str.maketrans(_SIMPLE_FOLD_FROM, _SIMPLE_FOLD_TO)).lower()


def like_pattern(s: str) -> str:
    """The LIKE pattern for a contained, lower-cased search text."""
    return "%" + simple_lower_text(s).replace("\\", "\\\\") + "%"


def matches(col: Column, s: str | None) -> Column | None:
    """Predicate for one text filter, or None when the filter is empty."""
    if not s:
        return None
    return F.coalesce(simple_lower(col).like(like_pattern(s)), F.lit(False))


def matches_any(cols: list[Column], s: str | None) -> Column | None:
    if not s:
        return None
    pred = None
    for c in cols:
        m = matches(c, s)
        pred = m if pred is None else (pred | m)
    return pred


def all_of(preds: list[Column | None]) -> Column | None:
    out = None
    for p in preds:
        if p is not None:
            out = p if out is None else (out & p)
    return out


def has_visible_text(col: Column) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.coalesce(col.rlike(r"(?U)\S"), F.lit(False))
