"""Top-k rows per group without sending a whole group to one task.

A plain ``row_number`` window over ``partitionBy(group)`` sorts every row of
a group in one task, which fails when one group holds a third of the data.
Here a first window ranks within (group, salt) slices, keeping k rows per
slice, and a second window ranks those few survivors per group. The result
is exact: a row in a group's top k is in its slice's top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_columns: Sequence[str] | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k per group by ``order_by`` (which must be a total order)."""
    group_by = list(group_by)
    salt_src = [F.col(c) for c in (salt_columns or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
    first = Window.partitionBy(*group_by, "_salt").orderBy(*order_by)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
