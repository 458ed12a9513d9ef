"""Spark DataFrame library for English-Korean parallel text.

It loads and cleans bilingual corpora, renders prompts, tokenises them into
fixed-length training examples, runs a caller's model over a table in
batches, and scores and audits the outputs with distributed BLEU and METEOR.

Subpackages:

- ``functions``: Column -> Column expressions (normalising, 13a tokens, ...).
- ``sources``: declared schemas, table readers, CSV I/O, versioned tables.
- ``operators``: DataFrame -> DataFrame building blocks (upserts, metrics,
  tokenising, batch inference).
- ``plans``: the jobs a data team runs, each as a function of paths.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
