"""Approximate aggregations using bounded-size sketches, built map-side before the shuffle."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    try_subtract,
)

from ledgerwake.functions.times import epoch_ms
from ledgerwake.plans.events import union_raw_tables
from ledgerwake.schema import RawLogs

# 2**14 HyperLogLog registers: 16 KB per daily sketch, with a standard error below 1 percent.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Pre-merge the per-task top-k sketches in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def daily_account_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of account IDs per ``transaction_ts`` date."""
    return (
        events.dropna(subset=["account_id", "transaction_ts"])
        .groupBy(col("transaction_ts").cast("date").alias("activity_date"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("account_id", _SKETCH_BITS).alias("accounts"),
        )
    )


def active_accounts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct accounts over rolling windows ending on each day with activity."""
    day_offsets = explode(sequence(lit(0), lit(max(window_days) - 1)))
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(accounts) filter (where age < {days}))"
        ).alias(f"accounts_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn("age", day_offsets)
        .groupBy(date_add("activity_date", "age").alias("activity_date"))
        .agg(expr("sum(event_count) filter (where age = 0) as event_count"), *estimates)
        .filter("event_count is not null")
    )


def estimate_active_accounts(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct active accounts in an inclusive date range."""
    sketches_in_range = sketches.filter(
        col("activity_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("accounts"))
    ).first()[0]


def arrival_lag(raw: RawLogs) -> DataFrame:
    """Estimate percentiles of change-to-ingestion lag per table and ingestion date."""
    quantiles = percentile_approx("lag_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        union_raw_tables(raw)
        .filter("source_ts_ms is not null")
        .withColumn("lag_ms", try_subtract(epoch_ms("ingested_at"), "source_ts_ms"))
        .groupBy("table_name", col("ingested_at").cast("date").alias("arrival_date"))
        .agg(
            count("*").alias("event_count"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p95_ms"),
            quantiles[2].alias("p99_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find values in at least ``min_support`` of a column's non-null rows, with estimated counts.

    Values below half that frequency are never returned; those in between may be. A single pass
    builds frequent-item sketches with a frequency error of less than ``min_support / 4``.
    """
    max_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    unpivoted = df.select([col(name).cast("string") for name in columns]).unpivot(
        [], list(columns), "key_name", "key_value"
    )
    partial_sketches = (
        unpivoted.filter("key_value is not null")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {max_tracked}) as summary"),
            count("*").alias("events"),
        )
    )
    merged = partial_sketches.groupBy("key_name").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {top_k}) as top"
        ),
        F.sum("events").alias("total_events"),
    )
    candidates = merged.select(
        "key_name", inline("top").alias("key_value", "estimated_events"), "total_events"
    )
    return candidates.filter(
        col("estimated_events") >= 0.75 * min_support * col("total_events")
    )
