"""Snapshot-based SCD Type 2 history: one row per key and interval ``[valid_from, valid_to)``.

``current`` must have one row per non-null key, with its change timestamp in ``last_updated_at``.
The functions return only the versions that a snapshot closes or opens, to merge into the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    greatest,
    inline,
    lit,
    md5,
    struct,
    when,
)

from ledgerwake.functions.times import epoch_ms
from ledgerwake.operators.latest import latest_per_key


def version_id(key: str, valid_from: str) -> Column:
    """Return a stable surrogate key: the MD5 of ``key`` and ``valid_from`` in epoch milliseconds."""
    return md5(
        concat(col(key).cast("string"), lit("|"), epoch_ms(valid_from).cast("string"))
    )


def open_versions(current: DataFrame, key: str, recorded_at: Column) -> DataFrame:
    """Convert each current row to an open version that is valid from ``last_updated_at``."""
    return current.withColumns(
        {
            "scd_id": version_id(key, "last_updated_at"),
            "updated_at": col("last_updated_at"),
            "valid_from": col("last_updated_at"),
            "valid_to": lit(None).cast("timestamp_ntz"),
            "recorded_at": recorded_at,
        }
    )


def compare_with_history(current: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Add each current row's ``open_version`` and its ``change_kind``: new, changed or unchanged.

    Changes are detected by timestamp only. A later timestamp is a change even if no attribute
    differs; an earlier, equal or null timestamp is not, even if one does.
    """
    open_history = history.filter("valid_to is null").select(
        key, struct("*").alias("open_version")
    )
    change_kind = expr("""case when open_version is null then 'new'
                when open_version.valid_from < last_updated_at then 'changed'
                else 'unchanged' end""")
    return current.join(open_history, key, "left").withColumn(
        "change_kind", change_kind
    )


def build_snapshot_changes(
    comparison: DataFrame, key: str, recorded_at: Column
) -> DataFrame:
    """Return the versions to close and open, given the result of ``compare_with_history``."""
    changes = comparison.filter("change_kind != 'unchanged'").drop("change_kind")
    opened = open_versions(changes, key, recorded_at)
    return _explode_versions(
        opened,
        closed=col("open_version").withField("valid_to", col("valid_from")),
        opened=struct(*opened.schema["open_version"].dataType.names),
    )


def build_initial_versions(current: DataFrame) -> DataFrame:
    """Convert each current row to version 1 of a history that also tracks deletes."""
    return current.withColumns(
        {
            "version_no": lit(1),
            "valid_from": col("last_updated_at"),
            "valid_to": lit(None).cast("timestamp_ntz"),
            "closed_by": lit(None).cast("string"),
        }
    ).drop("last_updated_at")


def build_changes_with_deletes(
    current: DataFrame, history: DataFrame, key: str, run_at: Column
) -> DataFrame:
    """Return the versions to close and open, treating keys missing from ``current`` as deleted.

    A deleted key's version is closed at ``run_at``. If the key reappears, its next version starts
    no earlier than that, so versions never overlap.
    """
    incoming = build_initial_versions(current).select(key, struct("*").alias("offered"))
    latest = latest_per_key(history, [key], "version_no").select(
        key, struct("*").alias("last")
    )

    is_open = expr("last is not null and last.valid_to is null")
    in_snapshot = expr("offered is not null")
    is_changed = is_open & expr("last.valid_from < offered.valid_from")
    closed = (
        col("last")
        .withField(
            "valid_to", when(in_snapshot, col("offered.valid_from")).otherwise(run_at)
        )
        .withField("closed_by", when(in_snapshot, "change").otherwise("delete"))
    )
    opened = (
        col("offered")
        .withField("version_no", expr("coalesce(last.version_no, 0) + 1"))
        .withField("valid_from", greatest("offered.valid_from", "last.valid_to"))
    )
    return _explode_versions(
        incoming.join(latest, key, "full"),
        closed=when(is_changed | (is_open & ~in_snapshot), closed),
        opened=when(is_changed | (in_snapshot & ~is_open), opened),
    )


def _explode_versions(df: DataFrame, closed: Column, opened: Column) -> DataFrame:
    """Explode the ``closed`` and ``opened`` structs into rows in a single pass, skipping nulls."""
    return df.select(inline(array_compact(array(closed, opened))))
