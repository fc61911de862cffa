"""Deduplication to the latest or earliest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "position"
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Null keys form one group.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before
    the shuffle and streaming DataFrames are supported. The remaining columns break ties.
    """
    return _select_row_per_key(df, keys, order_col, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "position"
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. See ``latest_per_key``."""
    return _select_row_per_key(df, keys, order_col, F.min)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(order_col, *value_cols)).alias("_row")
    )
    return deduplicated.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns]
    )
