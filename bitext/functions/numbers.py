"""Number-and-unit tokens, for checking that a translation kept the figures.

A number is a maximal run of digits with optional ``,ddd`` groups and an
optional ``.digits`` part; thousands commas are dropped. Its unit is the
longest listed unit that follows at once or after one space. No word
boundaries are used, because Korean particles attach directly (``3mm의``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurement units recognised by default (case-sensitive).
DEFAULT_UNITS = ("%", "°C", "bpm", "cm", "kg", "mL", "mg", "mg/dL", "mm", "mmHg")

NUMBER_PATTERN = r"([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)"


def unit_pattern(units=DEFAULT_UNITS) -> str:
    # Longest first, so that an alternation picks mmHg over mm and mg/dL over mg.
    ordered = sorted(set(units), key=lambda u: (-len(u), u))
    return NUMBER_PATTERN + "(?: ?(" + "|".join(re.escape(u) for u in ordered) + "))?"


def number_tokens(c: Column | str, units=DEFAULT_UNITS) -> Column:
    """Sorted array of ``number`` or ``number unit`` tokens; null text gives []."""
    c = F.col(c) if isinstance(c, str) else c
    pattern = F.lit(unit_pattern(units))
    text = F.coalesce(c, F.lit(""))
    nums = F.regexp_extract_all(text, pattern, 1)
    unit = F.regexp_extract_all(text, pattern, 2)
    tokens = F.zip_with(
        nums,
        unit,
        lambda n, u: F.concat(
            F.replace(n, F.lit(","), F.lit("")),
            F.when(u == "", F.lit("")).otherwise(F.concat(F.lit(" "), u)),
        ),
    )
    return F.array_sort(tokens)
