"""A join for keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread.
SPREAD = 16


def attach(rows: DataFrame, facts: DataFrame, key: str, by: Column) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each ``key``
    at most; nulls are equal. Each fact stands in ``SPREAD`` places, among which
    ``by`` deals the rows, so that no task gets all rows of a frequent key."""
    places = facts.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = places.select(F.struct(key, "_place").alias("_at"), *(c for c in facts.columns if c != key))
    dealt = rows.withColumn("_from", F.struct(F.col(key), F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")))
    return dealt.join(spread, F.col("_from").eqNullSafe(F.col("_at")), "left").drop("_from", "_at")
