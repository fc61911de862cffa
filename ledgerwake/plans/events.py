"""Parse raw tables into the typed change events used by all downstream models.

A raw table can be parsed in two ways:

* ``staged_events`` is lenient and feeds staging and the marts. It ignores deletes and keeps
  events without a key or a change time.
* ``keyed_events`` and ``change_events`` are strict and feed histories and audits. They keep
  deletes and drop events without a known op, a key or a change time.

JSON parsing dominates the cost of every model, so callers specify only the fields they need.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgerwake.functions.json_text import parse_object
from ledgerwake.functions.numbers import to_integer
from ledgerwake.functions.times import from_epoch_ms, timestamp_literal, to_epoch_ms
from ledgerwake.functions.wire import to_staging_value
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.latest import earliest_per_key, latest_per_key
from ledgerwake.operators.ordered import Measure, sample_rows, prefix_scan, assign_slice
from ledgerwake.schema import RawLogs, SourceTable

IS_STAGED = "op != 'd'"
IS_DATED_CHANGE = "op in ('r', 'c', 'u', 'd') and source_ts_ms is not null"


def position() -> Column:
    """Return an event's sort key: change time, then offset, partition and ingestion time.

    Events without a change time sort last and are treated as the latest.
    """
    return expr(
        "struct(source_ts_ms is null as undated, source_ts_ms, msg_offset, msg_partition, "
        "ingested_at)"
    )


def change_digest() -> Column:
    """Return a SHA-256 hash of the op, change time and JSON images, stable across redeliveries."""
    string_cols = ("op", "after_json", "before_json")
    lengths = [f"coalesce(octet_length({name}), -1)" for name in string_cols]
    hash_inputs = ", ".join(["source_ts_ms", *lengths, *string_cols])
    return expr(f"unhex(sha2(concat_ws('|', {hash_inputs}), 256))")


def filter_by_ingestion_time(
    raw: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return raw rows ingested in the interval ``[since, before)``; both bounds are optional."""
    if since:
        raw = raw.filter(col("ingested_at") >= timestamp_literal(since))
    if before:
        raw = raw.filter(col("ingested_at") < timestamp_literal(before))
    return raw


def filter_changed_before(raw: DataFrame, before: datetime) -> DataFrame:
    """Return raw rows with a change time earlier than ``before``, regardless of ingestion time."""
    return raw.filter(col("source_ts_ms") < to_epoch_ms(before))


def union_raw_tables(raw: RawLogs) -> DataFrame:
    """Union the raw tables, adding ``table_name`` to identify each row's source."""
    return union_all(
        raw[table].withColumn("table_name", lit(table.name)) for table in raw
    )


def cast_image_fields(
    table: SourceTable, image: str, fields: Sequence[str]
) -> list[Column]:
    """Cast the given fields of a parsed row image to their staging types."""
    return [to_staging_value(table.field(name), image).alias(name) for name in fields]


def staged_events(
    raw: DataFrame, table: SourceTable, fields: Sequence[str]
) -> DataFrame:
    """Return typed ``fields``, ``changed_at`` and ``position``, excluding deletes and null ops."""
    parsed = raw.filter(IS_STAGED).withColumn(
        "after", parse_object("after_json", fields)
    )
    return parsed.select(
        *cast_image_fields(table, "after", fields),
        from_epoch_ms("source_ts_ms").alias("changed_at"),
        position().alias("position"),
    )


def with_row_key(
    raw: DataFrame,
    table: SourceTable,
    fields: Sequence[str] = (),
    with_before: bool = False,
) -> DataFrame:
    """Add the primary key, read from the before image for deletes and the after image otherwise.

    Also adds an ``after`` struct and, if ``with_before`` is set, a ``before`` struct. Both hold the
    key and ``fields`` as strings.
    """
    json_fields = [table.key, *fields]
    before_text = "before_json" if with_before else "if(op = 'd', before_json, null)"
    keyed = (
        raw.withColumn("after", parse_object("after_json", json_fields))
        .withColumn("before", parse_object(before_text, json_fields))
        .withColumn(table.key, to_integer(f"if(op = 'd', before, after).{table.key}"))
    )
    return keyed if with_before else keyed.drop("before")


def keyed_events(
    raw: DataFrame,
    table: SourceTable,
    fields: Sequence[str] = (),
    with_before: bool = False,
) -> DataFrame:
    """Return raw rows with a known op, a change time and a key, including duplicates.

    The result has the columns from ``with_row_key``, plus the typed ``fields`` of the after image,
    ``changed_at``, ``position`` and ``digest``.
    """
    keyed = with_row_key(raw.filter(IS_DATED_CHANGE), table, fields, with_before)
    return keyed.filter(f"{table.key} is not null").select(
        "*",
        *cast_image_fields(table, "after", fields),
        from_epoch_ms("source_ts_ms").alias("changed_at"),
        position().alias("position"),
        change_digest().alias("digest"),
    )


def deduplicate_events(
    events: DataFrame, key: str, *extra_cols: str | Column
) -> DataFrame:
    """Deduplicate keyed events, keeping the first delivery of each change.

    Returns the key, ``op``, ``position``, ``source_ts_ms``, ``changed_at`` and ``extra_cols``.
    Comparing digests avoids shuffling the full row images.
    """
    projected = events.select(key, "digest", "op", "position", *extra_cols)
    timestamp_cols = {
        "source_ts_ms": col("position.source_ts_ms"),
        "changed_at": from_epoch_ms("position.source_ts_ms"),
    }
    return (
        earliest_per_key(projected, [key, "digest"])
        .drop("digest")
        .withColumns(timestamp_cols)
    )


def change_events(
    raw: DataFrame, table: SourceTable, fields: Sequence[str] = ()
) -> DataFrame:
    """Return the table's deduplicated changes with the typed ``fields`` of their after images."""
    return deduplicate_events(keyed_events(raw, table, fields), table.key, *fields)


def get_live_rows(events: DataFrame, key: str) -> DataFrame:
    """Return the latest event per key, excluding keys whose latest event is a delete."""
    return latest_per_key(events, [key]).filter("op != 'd'")


def sample_events(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Sample keyed events for ``scan_timeline``; only the sampled rows are parsed."""
    return keyed_events(sample_rows(raw), table)


def scan_timeline(
    events: DataFrame, keys: Sequence[str], sample: DataFrame, **measures: Measure
) -> DataFrame:
    """Compute measures over each key's ordered events, splitting hot keys found in ``sample``."""
    slice_id = assign_slice(
        sample, ["position.source_ts_ms", "position.msg_offset"], keys
    )
    sliced = events.withColumn("_slice", slice_id)
    return prefix_scan(sliced, keys, ["position"], "_slice", **measures).drop("_slice")
