"""Operators that prepare a text corpus for training language models.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, each returns one row per input row, with the input columns plus its result
columns. A result column overwrites an input column of the same name, and extra input columns do
not affect the result. Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
