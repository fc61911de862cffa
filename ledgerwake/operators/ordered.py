"""Skew-tolerant window calculations that spread each hot key across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which fails when one account holds
a third of the table. ``prefix_scan`` splits such keys into contiguous slices instead:

1. Compute the measures within each slice. This is the only shuffle of full rows.
2. Compute each slice's carry from the other slices, using one small summary row per slice.
3. Join the carries back without reshuffling the slices, and combine them with the local results.

A non-skewed key is a single slice with no carry. ``assign_slice`` detects hot keys in a sample and
uses sampled rows as boundaries, so slices stay balanced even when a key's rows arrive in a burst or
share a timestamp. The sample affects only balance: the result always equals that of a plain window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lag,
    lead,
    lit,
    rand,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from ledgerwake.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS

# A key large enough to fill one task is sampled about 32 times, so it is reliably detected as hot.
_SAMPLES_PER_TASK = 32
_MAX_SAMPLES = 1 << 15
_HOT_KEY_MIN_SAMPLES = 4


class SliceSummary(NamedTuple):
    """A slice's first and last input values, and the local result at its last row."""

    first: Column
    last: Column
    result: Column


@dataclass(frozen=True)
class Measure:
    """A window calculation over ``column``, defined within a slice and across a key's slices."""

    column: Column
    within: Callable[[Column, WindowSpec], Column]
    across: Callable[[SliceSummary, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending ``order``.

    ``order`` must be unique within a key. For each key, the ``slice_by`` column must be either all
    null, or non-null and non-decreasing in ``order``.
    """
    sliced = rows.withColumn("_cell", struct(*keys, slice_by))
    slice_window = Window.partitionBy("_cell").orderBy(*order)
    key_window = Window.partitionBy(*[col("_cell")[key] for key in keys]).orderBy(
        slice_by
    )
    local_cols = {}
    summary_cols = {}
    carry_cols = {}
    result_cols = {}
    for name, measure in measures.items():
        local_cols[name] = measure.within(measure.column, slice_window)
        first = F.first(measure.column).over(_cumulative_window(slice_window))
        summary = SliceSummary(first, measure.column, local_cols[name])
        summary_cols |= {
            f"_{field}_{name}": column for field, column in summary._asdict().items()
        }
        summary_refs = SliceSummary(
            *[col(f"_{field}_{name}") for field in SliceSummary._fields]
        )
        carry_cols[f"_inherited_{name}"] = measure.across(summary_refs, key_window)
        result_cols[name] = measure.combine(col(name), col(f"_inherited_{name}"))

    hot_key_rows = sliced.filter(col(slice_by).isNotNull())
    is_last_row = lead(slice_by).over(slice_window).isNull()
    summary_df = hot_key_rows.withColumns(
        {**summary_cols, "_closes": is_last_row}
    ).filter("_closes")
    carry_df = summary_df.withColumns(carry_cols).select("_cell", *carry_cols)
    joined = sliced.withColumns(local_cols).join(carry_df, "_cell", "left")
    return joined.withColumns(result_cols).drop("_cell", *carry_cols)


def sample_rows(rows: DataFrame) -> DataFrame:
    """Sample rows for ``assign_slice``. Sample size scales with parallelism, not data volume."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, spark.sparkContext.defaultParallelism)
    row_count = rows.agg(F.count("*")).scalar()
    return rows.filter(
        rand(0) * row_count < min(_SAMPLES_PER_TASK * num_tasks, _MAX_SAMPLES)
    )


def assign_slice(
    sample: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
) -> Column:
    """Return a row's slice index: the number of sampled boundaries at or before it in ``order``.

    If ``keys`` is given, only keys that are frequent in ``sample`` are sliced; the rest get null.
    """
    boundary = struct(*[col(name).alias(f"c{i}") for i, name in enumerate(order)])
    key_hash = F.hash(*keys) if keys else lit(0)
    candidates_df = sample.select(key_hash.alias("key"), boundary.alias("cut"))
    candidates = candidates_df.select(
        "key", to_json("cut", MICROSECOND_TIMESTAMP_OPTIONS)
    ).collect()
    key_counts = Counter(row.key for row in candidates)
    hot_keys = {
        hashed
        for hashed, count in key_counts.items()
        if count >= _HOT_KEY_MIN_SAMPLES or not keys
    }
    json_boundaries = [text for hashed, text in candidates if hashed in hot_keys]
    slice_index = _count_boundaries_up_to(
        json_boundaries, candidates_df.schema["cut"].dataType, order
    )
    return when(key_hash.isin(sorted(hot_keys)), slice_index) if keys else slice_index


def _count_boundaries_up_to(
    json_boundaries: list[str], boundary_type: DataType, order: Sequence[str]
) -> Column:
    json_array = lit(f"[{','.join(json_boundaries)}]")
    boundaries = sort_array(
        from_json(json_array, ArrayType(boundary_type), MICROSECOND_TIMESTAMP_OPTIONS)
    )

    def advance(offset: Column, step: Column) -> Column:
        # Compare column by column, because struct comparison inside a lambda is many times slower.
        at_or_before = lit(True)
        for i, name in reversed(list(enumerate(order))):
            boundary = get(boundaries[f"c{i}"], offset + step - 1)
            value = col(name)
            at_or_before = (boundary < value) | ((boundary == value) & at_or_before)
        return when(at_or_before, offset + step).otherwise(offset)

    # Binary search: steps halve from the largest power of two not exceeding the boundary count.
    steps = [
        1 << bit for bit in reversed(range(len(json_boundaries).bit_length() or 1))
    ]
    return aggregate(F.expr(f"array({', '.join(map(str, steps))})"), lit(0), advance)


def row_number() -> Measure:
    """Return a measure for the 1-based row number, as a 64-bit integer."""
    return running_sum("1")


def running_sum(expr: str) -> Measure:
    """Return a measure for the cumulative sum of a non-null ``expr``, including the current row."""
    return Measure(
        F.expr(expr),
        lambda column, window: F.sum(column).over(_cumulative_window(window)),
        lambda summary, window: F.sum(summary.result).over(_before(window)),
        _add_carry,
    )


def previous_non_null(expr: str) -> Measure:
    """Return a measure for the last non-null value of ``expr`` before the current row."""

    def last_non_null(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_before(window))

    return Measure(
        F.expr(expr),
        last_non_null,
        lambda summary, window: last_non_null(
            coalesce(summary.last, summary.result), window
        ),
        coalesce,
    )


def next_value(expr: str) -> Measure:
    """Return a measure for the ``lead`` of a non-null ``expr``; it is null for a key's last row."""
    return Measure(
        F.expr(expr),
        lambda column, window: lead(column).over(window),
        lambda summary, window: lead(summary.first).over(window),
        coalesce,
    )


def run_number(expr: str) -> Measure:
    """Return a measure that counts runs of consecutive equal non-null values up to each row."""

    def within(column: Column, window: WindowSpec) -> Column:
        is_run_start = column.isNotNull() & ~column.eqNullSafe(lag(column).over(window))
        return F.sum(is_run_start.cast("int")).over(_cumulative_window(window))

    def across(summary: SliceSummary, window: WindowSpec) -> Column:
        # Avoid double-counting a run that continues from the previous slice.
        continues_run = summary.first.isNotNull() & summary.first.eqNullSafe(
            lag(summary.last).over(window)
        )
        return (
            F.sum(summary.result - continues_run.cast("int")).over(
                _cumulative_window(window)
            )
            - summary.result
        )

    return Measure(F.expr(expr), within, across, _add_carry)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_carry(local: Column, carry: Column) -> Column:
    return local + coalesce(carry, lit(0))
