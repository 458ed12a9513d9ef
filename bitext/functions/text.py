"""Whitespace, quote and null handling for text columns.

Python's ``\\s`` (what corpus tooling usually means by whitespace) covers 29
code points, Java's ``\\s`` only 6 and Spark's ``trim`` only the space. The
class below spells out the Python set so that Spark regexes agree with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace code points: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000. U+200B is not in it.
_WS_BODY = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS_CLASS = "[" + _WS_BODY + "]"
NON_WS_CLASS = "[^" + _WS_BODY + "]"

QUOTE_MODES = ("none", "enclosing", "all")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Turn each whitespace run into one space, then drop the spaces at both ends."""
    return F.trim(F.regexp_replace(_col(c), WS_CLASS + "+", " "))


def unify_quotes(c: Column | str) -> Column:
    """Map the curly double quotes U+201C and U+201D to U+0022."""
    return F.translate(_col(c), "“”", '""')


def normalize_text(c: Column | str) -> Column:
    """Quote unification and whitespace collapsing; null stays null.

    No case folding or Unicode normalisation, and single curly quotes stay.
    """
    return collapse_whitespace(unify_quotes(c))


def strip_quotes(c: Column | str, mode: str = "none") -> Column:
    """Remove ASCII double quotes.

    ``none`` leaves the text alone, ``enclosing`` removes every U+0022 at the
    very start and the very end, and ``all`` deletes every U+0022.
    """
    if mode not in QUOTE_MODES:
        raise ValueError(f"quote mode must be one of {QUOTE_MODES}, got {mode!r}")
    c = _col(c)
    if mode == "none":
        return c
    if mode == "enclosing":
        return F.regexp_replace(c, r'^"+|"+\z', "")
    return F.translate(c, '"', "")


def stringify(c: Column | str, fill: str | None = None) -> Column:
    """Cast to string; with ``fill`` a missing value becomes that text."""
    c = _col(c).cast("string")
    return c if fill is None else F.coalesce(c, F.lit(fill))


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty or only whitespace."""
    c = _col(c)
    return c.isNull() | ~c.rlike(NON_WS_CLASS)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts once)."""
    return F.char_length(_col(c))
