"""Batch generation with a caller's model over a DataFrame.

The model is a picklable factory: calling it on a worker returns
``generate(prompts, seeds, config) -> list[str]``. The factory runs once per
Python worker: the worker keeps the model between tasks until another one,
told apart by its pickled content, is asked for. Rows reach the model in
Arrow batches, and the caller chooses the partition
count (parallel model replicas) and the batch size.

A retried task would generate again, so callers must write the replies
before anything reads them; the jobs in ``bitext.plans.translation`` do.
Each row's seed is ``xxhash64(job_seed, key)``, so a reply does not depend on
batching, partitioning or which attempt produced it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitext.functions.text import WS_CLASS
from bitext.sources.shipping import ship_by_value, worker_state


@dataclass(frozen=True)
class GenerationConfig:
    """Sampling settings passed unchanged to the model."""

    max_new_tokens: int = 1024
    no_repeat_ngram_size: int = 3
    repetition_penalty: float = 1.2
    temperature: float = 0.2
    top_p: float = 0.9
    do_sample: bool = True
    stop_at: tuple = field(default=("end_of_sequence", "end_of_turn"))

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_CONFIG = GenerationConfig()


def _worker_model(factory, content: str) -> Callable:
    """The worker's model, built anew only when the factory's content changed."""
    held = worker_state("model", dict)
    if held.get("content") != content:
        held.clear()  # frees the old model before the new one is loaded
        held.update(model=factory(), content=content)
    return held["model"]


def row_seed(job_seed: int, key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(job_seed), key)


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "^" + WS_CLASS + "+|" + WS_CLASS + "+\\z", "")


def generate(
    df: DataFrame,
    key: str | None,
    prompt: str,
    seed: str,
    factory,
    config: GenerationConfig = DEFAULT_CONFIG,
    batch_size: int = 16,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a ``reply`` for every row that has a prompt (one model call
    per row); the other columns pass through.

    Model calls dwarf a shuffle, so rows are dealt over all cores, or over
    ``partitions``: by ``key``, or evenly without one. A model that returns a
    different number of replies than prompts fails the task.
    """
    ship_by_value("bitext", type(factory).__module__.split(".")[0])
    content = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()
    rows = df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism, *([key] if key else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = batch.slice(start, batch_size)
                prompts, seeds = chunk.column(prompt).to_pylist(), chunk.column(seed).to_pylist()
                asked = [i for i, p in enumerate(prompts) if p is not None]
                replies: list[str | None] = [None] * len(chunk)
                if asked:
                    found = _worker_model(factory, content)([prompts[i] for i in asked], [seeds[i] for i in asked], config)
                    if len(found) != len(asked):
                        raise ValueError(f"model returned {len(found)} replies for {len(asked)} prompts")
                    for i, reply in zip(asked, found):
                        replies[i] = reply
                yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(replies, pa.string())], names=[*chunk.schema.names, "reply"])

    return rows.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("reply", T.StringType())]))
