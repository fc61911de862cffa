"""Joins that tolerate key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rand, struct, xxhash64

from ledgerwake.functions.times import epoch_ms
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.ordered import (
    previous_non_null,
    sample_rows,
    prefix_scan,
    assign_slice,
)
from ledgerwake.session import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation by the same key on either side, or
    after the join, silently disables this. The extra join key prevents such partitioning reuse.
    There is no broadcast hint; Spark broadcasts automatically if ``lookup_df`` is small enough.
    """
    key_hash = F.hash(*keys)
    left = df.withColumn("_route", key_hash)
    right = lookup_df.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def as_of_join(
    df: DataFrame, states: DataFrame, key: str, at: str, name: str
) -> DataFrame:
    """Add a column ``name`` with the state of each row's ``key`` as of its timestamp ``at``.

    ``states`` has the columns ``key``, ``since_ms``, ``position`` (the tiebreaker within a
    millisecond) and a non-null ``state``. Both sides are unioned into one timeline per key and
    states are forward-filled, so rows are never paired with non-matching versions. The timeline is
    materialized first, so that sampling for hot keys does not recompute either side.
    """
    # ``lot`` is a salt that spreads rows with equal timestamps across slices. It is null for
    # states, so they sort first.
    probe_rows = df.select(
        col(key).alias("key"),
        _fill_missing_time(epoch_ms(at)).alias("since_ms"),
        xxhash64(*df.columns).alias("lot"),
        struct("*").alias("row"),
    )
    timeline = materialize(
        union_all([probe_rows, states.filter("key is not null")]), "timeline"
    )
    sample = sample_rows(timeline).withColumn("lot", xxhash64(rand(0)))
    sliced = timeline.withColumn(
        "slice", assign_slice(sample, ["since_ms", "lot"], ["key"])
    )
    order_cols = ["since_ms", "lot", "position"]
    forward_filled = prefix_scan(
        sliced, ["key"], order_cols, "slice", answer=previous_non_null("state")
    )
    return forward_filled.filter("lot is not null").select(
        "row.*", col("answer").alias(name)
    )


def _fill_missing_time(millis: Column) -> Column:
    """Replace a null timestamp with the minimum long, so it sorts first and matches no state."""
    return coalesce(millis, lit(-(2**63)))
