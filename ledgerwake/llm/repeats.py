"""Detection of duplicate text fragments across a corpus without pairwise comparison.

An *occurrence* is a row with a fragment's key, its ``DOCUMENT_KEY`` and its ``start`` position.
Keys can be heavily skewed, as a fragment may appear in a third of all documents. Both functions
aggregate map-side to one row per key, then join it back in a way that lets adaptive query execution
split skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgerwake.llm.corpus import DOCUMENT_KEY
from ledgerwake.operators.joins import lookup_join
from ledgerwake.session import materialize


def repeated(occurrences: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the occurrences whose key appears more than once."""
    duplicate_keys = occurrences.groupBy(*key).count().filter("count > 1").select(*key)
    return lookup_join(occurrences, duplicate_keys, key, "left_semi")


def after_first(occurrences: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all occurrences except the first for each key."""
    materialized = materialize(occurrences, "repeats")
    position = struct(*DOCUMENT_KEY, "start")
    first_positions = materialized.groupBy(*key).agg(F.min(position).alias("earliest"))
    return (
        lookup_join(materialized, first_positions, key, "inner")
        .filter(position != col("earliest"))
        .drop("earliest")
    )
