"""Filters and projections over parallel text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.functions.text import code_points, normalize_text, strip_quotes, stringify

MEDICAL = "의학"  # the medical domain label; a containment match also keeps 기초의학


def domain_filter(df: DataFrame, label: str = MEDICAL, column: str = "domain", how: str = "contains") -> DataFrame:
    """Keep rows whose domain contains (or equals, or matches) ``label``.

    A null domain is dropped. ``contains`` reaches the Parquet scan as a
    pushed-down string filter.
    """
    c = F.col(column)
    if how == "contains":
        cond = c.contains(label)
    elif how == "equals":
        cond = c == label
    elif how == "rlike":
        cond = c.rlike(label)
    else:
        raise ValueError(f"unknown domain match {how!r}")
    return df.where(c.isNotNull() & cond)


def pair_projection(source: str, target: str, quote_mode: str = "none") -> list[Column]:
    """``source`` becomes ``input`` and ``target`` becomes ``output``, by name."""
    return [
        strip_quotes(F.col(source), quote_mode).alias("input"),
        strip_quotes(F.col(target), quote_mode).alias("output"),
    ]


def normalize_columns(df: DataFrame, columns=("input", "output"), fill: str | None = None) -> DataFrame:
    """Normalise text columns in one projection; ``fill`` replaces nulls first."""
    return df.withColumns({c: normalize_text(stringify(c, fill)) for c in columns})


def valid_pair(min_exclusive: int = 10, columns=("input", "output")) -> Column:
    """Both sides non-null and strictly longer than ``min_exclusive`` code points."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & (code_points(c) > min_exclusive)
    return cond


def length_filter(df: DataFrame, min_exclusive: int = 10, max_inclusive: int | None = None, columns=("input", "output")) -> DataFrame:
    cond = valid_pair(min_exclusive, columns)
    if max_inclusive is not None:
        for c in columns:
            cond = cond & (code_points(c) <= max_inclusive)
    return df.where(cond)
