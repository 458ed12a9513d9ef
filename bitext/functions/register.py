"""Korean sentence register of a translation: polite, plain or other.

The label is read from the end of the first line that holds any
non-whitespace character, after trailing whitespace, sentence punctuation
and quotes are removed. ``...니다`` or ``...요`` is polite, any other
``...다`` is plain, and everything else (including null or blank text) is
other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bitext.functions.text import NON_WS_CLASS, WS_CLASS

# Characters removed from the end of the line before reading the ending:
# whitespace, . ! ? " ' and the four curly quotes.
_TRAILING = "(?:" + WS_CLASS + "|[.!?\"'“”‘’])+\\z"

LINE_BREAK = r"\r\n|\r|\n"


def first_content_line(c: Column | str) -> Column:
    """The first line with a non-whitespace character, or null."""
    c = F.col(c) if isinstance(c, str) else c
    lines = F.split(c, LINE_BREAK, -1)
    content = F.filter(lines, lambda line: line.rlike(NON_WS_CLASS))
    return F.try_element_at(content, F.lit(1))


def register_label(c: Column | str) -> Column:
    line = first_content_line(c)
    core = F.regexp_replace(line, _TRAILING, "")
    return (
        F.when(line.isNull(), F.lit("other"))
        .when(core.endswith(F.lit("니다")) | core.endswith(F.lit("요")), F.lit("polite"))
        .when(core.endswith(F.lit("다")), F.lit("plain"))
        .otherwise(F.lit("other"))
    )
