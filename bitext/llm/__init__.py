"""Operators for preparing large text corpora as language-model training data.

Each module holds one operator, the job that applies it to a folder of tables,
and nothing that the rest of the library depends on.
"""
