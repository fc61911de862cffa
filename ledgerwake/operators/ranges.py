"""Range partitioning of tables by id or time, so that a batch touches only a few partitions.

A table's ranges are defined by a SQL expression that evaluates to numbers, dates or short strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from ledgerwake.functions.times import DAY_MS

# Tens of megabytes per range. Source ids are sequential, so ranges are densely populated.
IDS_PER_RANGE = 2**20
# For feeds with many millions of changes per day, prefer an hour or less.
RANGE_MS = DAY_MS


def id_range_expr(key: str) -> str:
    return f"{key} div {IDS_PER_RANGE}"


def time_range_expr(millis: str, range_ms: int = RANGE_MS) -> str:
    return f"({millis}) div {range_ms}"


def range_name(ranged_by: str) -> Column:
    """Return a row's range partition name, or ``'none'`` if the expression is null."""
    return expr(f"coalesce(string({ranged_by}), 'none')")


def collect_range_names(df: DataFrame, *ranged_by: str) -> set[str]:
    """Collect the distinct range partition names of ``df`` across all the given expressions."""
    names = df.select(explode(array(*map(range_name, ranged_by))))
    return {name for (name,) in names.distinct().collect()}
