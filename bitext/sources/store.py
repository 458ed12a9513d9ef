"""Versioned tables and batch folders on any Hadoop-compatible file system.

Each version of a table is a complete Parquet dataset in a folder named
``v=<n>.<write id>``; each batch of an appended table is a folder named
``batch=<name>.<write id>``. A folder counts only once Spark's output
committer has written its ``_SUCCESS`` marker, so a job that dies halfway
leaves nothing visible. Writers never overwrite or delete table folders: a
merge reads version ``n`` and writes version ``n + 1`` into a new folder,
and a retry of a stopped write goes to a new folder too, while readers skip
the folder the stopped write left behind.

A table that only ever gains or replaces rows is kept as a series of changes:
``append_changes`` adds a batch in proportion to its own size, and readers settle
which row of a key is current with a ``groupBy``. Two writers at once lose
nothing. Only a staging folder that a run created for itself is removed, by that run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bitext.sources.workspace import fresh_dir

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run created itself (staging only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory())


def _committed(spark: SparkSession, table: str, pattern: str) -> dict[str, str]:
    """Committed folders whose names match, by logical name (the part between
    ``=`` and ``.``); when a name was committed twice the first folder wins."""
    fs, _ = _fs(spark, table)
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{table}/{pattern}/{_SUCCESS}")) or []
    out: dict[str, str] = {}
    for name in sorted(str(f.getPath().getParent().getName()) for f in found):
        out.setdefault(name.split("=", 1)[1].split(".", 1)[0], name)
    return out


def _unique(table: str, prefix: str, logical: str) -> str:
    return os.path.join(table, f"{prefix}{logical}.{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a costly step to a new shared folder and read it back, so that all that
    builds on it does not compute it anew."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- versions


def current_version(spark: SparkSession, table: str) -> int | None:
    versions = [int(v) for v in _committed(spark, table, "v=*")]
    return max(versions) if versions else None


def new_version_path(table: str, version: int) -> str:
    return _unique(table, "v=", f"{version:08d}")


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed version, or an empty frame of ``schema``."""
    committed = _committed(spark, table, "v=*")
    if not committed:
        return spark.createDataFrame([], schema)
    latest = committed[max(committed)]
    return spark.read.schema(schema).parquet(os.path.join(table, latest))


def write_version(df: DataFrame, table: str, version: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(new_version_path(table, version))


def write_next(df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version and return its number."""
    v = (current_version(df.sparkSession, table) or 0) + 1
    write_version(df, table, v, partition_by)
    return v


# ---------------------------------------------------------------- batches


def has_batch(spark: SparkSession, table: str, name: str) -> bool:
    """Whether batch ``name`` is committed; no other batch is looked at."""
    return bool(_committed(spark, table, f"batch={name}.*"))


def batch_path(table: str, name: str) -> str:
    """A new folder for batch ``name``; it counts once committed."""
    return _unique(table, "batch=", name)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Union of every committed batch; uncommitted folders are ignored."""
    names = _committed(spark, table, "batch=*").values()
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(table, n) for n in names])


def append_changes(changes: DataFrame, table: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], name: str | None = None) -> None:
    """Append the current rows among ``changes`` to a table as one batch.

    ``merge`` keeps the current row of each key and must not depend on order or
    repeats. A batch whose ``name`` is already committed is not added again.
    """
    name = name or uuid.uuid4().hex
    if not has_batch(changes.sparkSession, table, name):
        merge(changes).select(*schema.fieldNames()).write.parquet(batch_path(table, name))
