"""Column expressions for message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space: Unicode white space plus the ASCII separators
# U+001C..U+001F, which most runtimes also treat as space when stripping.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def utf8_text(c: Column | str) -> Column:
    """Bytes (or text) as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.is_valid_utf8(col.cast("string"))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def simple_lower(c: Column) -> Column:
    """Lower-case by Unicode simple case mapping.

    Spark's ``lower`` applies full mapping, which differs from simple mapping
    for capital dotted I (to i plus a combining dot) and for a word-final
    capital sigma; those two are mapped first.
    """
    return F.lower(F.translate(c, "İΣ", "iσ"))


# Cherokee is the one script whose case folding goes to the capital letters:
# small letters U+AB70..U+ABBF fold to U+13A0..U+13EF, U+13F8..U+13FD to U+13F0..U+13F5.
_CHEROKEE_SMALL = "".join(map(chr, range(0xAB70, 0xABC0))) + "".join(map(chr, range(0x13F8, 0x13FE)))
_CHEROKEE_CAPITAL = "".join(map(chr, range(0x13A0, 0x13F0))) + "".join(map(chr, range(0x13F0, 0x13F6)))


def case_fold(c: Column) -> Column:
    """Unicode default case folding, as far as Spark's case mappings reach.

    Folding is upper-casing then lower-casing, with four repairs: dotless i
    folds to itself, capital sharp s folds to ss, sigma folds to the
    non-final form, and Cherokee folds to its capital letters.
    """
    guarded = F.translate(c, "\u0131", "\ue000")
    folded = F.lower(F.translate(F.replace(F.upper(guarded), F.lit("ẞ"), F.lit("SS")), "Σ", "σ"))
    folded = F.translate(F.translate(folded, "\u03c2", "\u03c3"), "\ue000", "\u0131")
    return F.translate(folded, _CHEROKEE_SMALL, _CHEROKEE_CAPITAL)
