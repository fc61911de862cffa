"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, lit, lower, regexp_extract_all, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, even if it was projected
    as a separate column, which makes processing a long text quadratic.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def large_literal(elements: pa.Array) -> Column:
    """Wrap a large constant array in a scalar subquery. Select it as a column before use.

    Spark prints a plain literal in full whenever it renders the query plan, which can cost hundreds
    of megabytes. As a scalar subquery, the value becomes a literal only when tasks are created.
    """
    table = pa.table({"value": pa.ListArray.from_arrays([0, len(elements)], elements)})
    return SparkSession.active().createDataFrame(table).scalar()


def normalized_words(text: Column) -> Column:
    """Tokenize the text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
