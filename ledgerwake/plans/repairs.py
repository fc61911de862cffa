"""Recover lost CDC events by replaying repaired rejects and reconciling against the source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sha2,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerwake.banking import TABLES
from ledgerwake.functions.json_text import canonical_json, to_json_row
from ledgerwake.functions.times import timestamp_literal, to_epoch_ms
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.joins import lookup_join
from ledgerwake.plans.audits import values_match
from ledgerwake.plans.capture import row_image
from ledgerwake.plans.envelopes import decode_lines, decode_messages, with_row_id
from ledgerwake.plans.events import (
    union_raw_tables,
    deduplicate_events,
    keyed_events,
    get_live_rows,
)
from ledgerwake.schema import CORRECTION_OFFSET, RAW_COLUMNS, RawLogs, SourceTable


def union_reject_locations(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the locations (``place``) of rejected messages and lines; messages keep ``msg_ts``."""
    locations = [
        messages.selectExpr(
            "topic as origin", "msg_partition", "msg_offset as item_no", "msg_ts"
        ),
        lines.selectExpr("file_path as origin", "line_no as item_no"),
    ]
    return union_all(locations).select(_reject_location(), "msg_ts")


def apply_latest_repairs(rejects: DataFrame, repairs: DataFrame) -> DataFrame:
    """Join each reject to its latest repair and decode it the same way as the original payload.

    ``event`` is a hash of the decoded record that ignores JSON formatting. It is null if there is
    no valid record.
    """
    latest_repairs = repairs.groupBy(_reject_location()).agg(
        F.max(struct("repair_id", "new_text")).alias("offer")
    )
    joined = rejects.join(latest_repairs, "place", "left").select(
        "place", "msg_ts", "offer.*"
    )
    messages = joined.filter("place.msg_partition is not null").selectExpr(
        "*",
        "place.origin as topic",
        "place.msg_partition",
        "place.item_no as msg_offset",
        "binary(new_text) as msg_value",
    )
    lines = joined.filter("place.msg_partition is null").selectExpr(
        "*", "place.origin as file_path", "new_text as line_text"
    )
    decoded = [
        decode_messages(messages).withColumn("is_record", col("reason").isNull()),
        decode_lines(lines).withColumn("is_record", col("outcome") == "loaded"),
    ]
    event_hash = when(col("is_record"), _event_hash()).alias("event")
    output_columns = [
        "place",
        "repair_id",
        event_hash,
        "table_name",
        *RAW_COLUMNS,
        "file_path",
    ]
    return with_row_id(union_all(decoded).select(output_columns))


def with_outcome(records: DataFrame, raw: RawLogs) -> DataFrame:
    """Add each reject's ``outcome``. Only the first repair of an event not in ``raw`` is loaded."""
    first_repairs = records.groupBy("event").agg(
        F.min("repair_id").alias("first_repair")
    )
    outcome = expr(
        """case when repair_id is null then 'unrepaired' when event is null then 'still_broken'
                when stored_copies > 0 or repair_id > first_repair then 'repeat'
                else 'loaded' end as outcome"""
    )
    joined = lookup_join(with_stored_copy_count(records, raw), first_repairs, ["event"])
    return joined.select(*records.columns, outcome)


def with_stored_copy_count(records: DataFrame, raw: RawLogs) -> DataFrame:
    """Add ``stored_copies``, the number of raw rows with the same ``event`` hash; null if none.

    Comparing row images is expensive, so prefilter on table, op and change timestamp, which needs
    no parsing. Then filter on key, since a snapshot or bulk write gives many rows one timestamp.
    """
    valid_records = records.filter("event is not null")
    metadata_columns = ["table_name", "op", "source_ts_ms"]
    metadata_matches = _semi_join_on_hash(
        union_raw_tables(raw), valid_records, *metadata_columns
    )
    key_matches = _semi_join_on_hash(
        metadata_matches, valid_records, *metadata_columns, _normalized_key()
    )
    # Explode a single-element array to block predicate pushdown. Otherwise Catalyst would inline
    # the hash into the join's null check, push it down to the scan and hash every raw row.
    event_hashes = key_matches.select(explode(array(_event_hash())).alias("event"))
    copy_counts = event_hashes.groupBy("event").agg(count("*").alias("stored_copies"))
    return lookup_join(records, copy_counts, ["event"])


def corrections(
    source: DataFrame, raw: DataFrame, table: SourceTable, at: datetime
) -> DataFrame:
    """Build a raw event, with ``row_id`` and ``reason``, per key where log and source differ."""
    key, attributes = table.key, table.attributes
    events = deduplicate_events(
        keyed_events(raw, table, attributes), key, *attributes, "after_json"
    )
    log_state = get_live_rows(events, key).select(
        key, struct(*attributes, "after_json").alias("mart")
    )
    image = row_image(table).alias("image")
    source_state = source.select(key, struct(*attributes, image).alias("source"))
    attributes_match = array_min(
        array(*[values_match(table.field(name)) for name in attributes])
    )
    reason = (
        when(col("mart").isNull(), "missing")
        .when(col("source").isNull(), "vanished")
        .when(~attributes_match, "different")
    )
    comparison = source_state.join(log_state, key, "full").withColumn("reason", reason)
    return comparison.filter("reason is not null").select(
        lit(table.name).alias("table_name"),
        col(key).alias("row_id"),
        "reason",
        expr("if(source is null, 'd', 'r') as op"),
        lit(to_epoch_ms(at)).cast("bigint").alias("source_ts_ms"),
        col("source.image").alias("after_json"),
        expr("if(source is null, mart.after_json, null) as before_json"),
        lit(CORRECTION_OFFSET).alias("msg_offset"),
        lit(None).cast("int").alias("msg_partition"),
        timestamp_literal(at).alias("ingested_at"),
        lit(None).cast("string").alias("file_path"),
    )


def _reject_location() -> Column:
    return struct("origin", "msg_partition", "item_no").alias("place")


def _semi_join_on_hash(
    rows: DataFrame, lookup: DataFrame, *join_keys: Column | str
) -> DataFrame:
    """Left semi join ``rows`` to ``lookup`` on a hash of ``join_keys``. The match is null-safe."""
    key_hash = xxhash64(*join_keys).alias("digest")
    lookup_hashes = lookup.select(key_hash).distinct()
    return lookup_join(
        rows.select("*", key_hash), lookup_hashes, ["digest"], "left_semi"
    ).drop("digest")


def _normalized_key() -> Column:
    """Extract the row image's key as a double. Unlike ``row_id``, 100, 100.0 and 1e2 all match."""
    image = try_parse_json(coalesce("after_json", "before_json"))
    keys = {
        table.name: try_variant_get(image, f"$.{table.key}", "double")
        for table in TABLES
    }
    return coalesce(
        *[when(col("table_name") == name, key) for name, key in keys.items()]
    )


def _event_hash() -> Column:
    images = [
        canonical_json(image).alias(image) for image in ("after_json", "before_json")
    ]
    return sha2(to_json_row("table_name", "op", "source_ts_ms", *images), 256)
