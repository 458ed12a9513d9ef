"""Keep the current version of each key.

Both upserts are a ``groupBy`` with ``max(struct(order..., payload...))``.
Unlike a ``row_number`` window, this aggregate combines on the map side, so
a key that holds a third of all rows is reduced inside each task before the
shuffle and never lands whole in one task. Because ``max`` is associative,
commutative and idempotent, merging batches in any order, or merging the
same rows twice, gives the same snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the other columns.

    The remaining columns only break ties between rows equal in ``order``,
    which the tables promise are copies, so the pick is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_latest")).select(
        *[F.col(c) for c in keys], *[F.col(f"_latest.{c}").alias(c) for c in list(order) + rest]
    ).select(*df.columns)


def upsert_corpus(deliveries: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Latest delivered version of each sentence number.

    A back-dated row loses to any later ``delivered_at`` whatever its arrival
    position, and an exact repeat changes nothing.
    """
    rows = deliveries if snapshot is None else snapshot.unionByName(deliveries)
    return latest_per_key(rows, ["sn"], ["delivered_at"])


def upsert_hypotheses(outputs: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current output per (item_id, system): greatest attempt, then latest
    ``generated_at``, then greatest ``hyp_id``. Repeated writes collapse."""
    rows = outputs if current is None else current.unionByName(outputs)
    return latest_per_key(rows, ["item_id", "system"], ["attempt", "generated_at", "hyp_id"])
