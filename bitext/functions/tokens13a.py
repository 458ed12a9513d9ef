"""The ``13a`` word tokenisation that BLEU implementations use by default.

Step 1 deletes ``<skipped>`` and hyphen-newline, turns newlines into spaces
and unescapes four HTML entities. Step 2 pads punctuation with spaces by the
four rules of the standard tokenizer, and the text is then split on
whitespace. All of it is ``regexp_replace`` chains, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bitext.functions.text import NON_WS_CLASS

# The 13a rules, applied in this order (pattern, Java replacement):
# symbols in U+0020-0026, 0028-002B, 002F, 003A-0040, 005B-0060, 007B-007E
# get a space on each side; a period or comma after a non-digit, or before
# a non-digit, is split off; a hyphen after a digit is split off.
RULES_13A = (
    (r"([\x{20}-\x{26}\x{28}-\x{2B}\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}])", " $1 "),
    (r"([^0-9])([.,])", "$1 $2 "),
    (r"([.,])([^0-9])", " $1 $2"),
    (r"([0-9])(-)", "$1 $2 "),
)

# Entity unescaping, in this order.
ENTITIES = (("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"))


def _replace_literal(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def tokenize_13a(c: Column | str) -> Column:
    """Array of 13a tokens; case is kept and null gives null."""
    c = F.col(c) if isinstance(c, str) else c
    s = _replace_literal(c, "<skipped>", "")
    s = _replace_literal(s, "-\n", "")
    s = _replace_literal(s, "\n", " ")
    for old, new in ENTITIES:
        s = _replace_literal(s, old, new)
    s = F.concat(F.lit(" "), s, F.lit(" "))
    for pattern, repl in RULES_13A:
        s = F.regexp_replace(s, pattern, repl)
    return F.regexp_extract_all(s, F.lit(NON_WS_CLASS + "+"), 0)


def lower_tokens(tokens: Column) -> Column:
    """Lower-case every token of an array column."""
    return F.transform(tokens, lambda t: F.lower(t))
