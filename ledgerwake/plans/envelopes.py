"""Encode and decode change records for ingestion: topic messages to landing lines to raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    is_valid_utf8,
    lit,
    replace,
    substring_index,
    when,
)

from ledgerwake.banking import TABLES, TOPICS
from ledgerwake.functions.json_text import (
    is_json,
    build_json_object,
    to_json_value,
    extract_member_json,
    parse_members,
    parse_object,
)
from ledgerwake.functions.numbers import to_integer
from ledgerwake.functions.times import format_instant, parse_instant
from ledgerwake.schema import RAW_COLUMNS, SourceTable
from ledgerwake.sources.landing import table_from_path

# Messages that are skipped by design rather than rejected as malformed.
IS_EXPECTED_SKIP = "reason in ('foreign_topic', 'tombstone')"

# Top-level JSON fields of a line in a landing file.
LINE_MEMBERS = (
    "op",
    "after",
    "before",
    "source_ts_ms",
    "ingested_at",
    "partition",
    "offset",
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, adding ``table_name``, the raw columns and a skip or rejection ``reason``.

    The envelope is the value's ``payload`` field if present, and otherwise the value itself.
    ``reason`` is null for a valid message, even if its envelope is empty.
    """
    parsed = (
        messages.withColumn("text", col("msg_value").cast("string"))
        .withColumn("value", parse_members("text"))
        .withColumn("payload_text", extract_member_json("text", "value", "payload"))
        .withColumn("payload", parse_members("payload_text"))
        .withColumn("envelope", coalesce("payload", "value"))
    )
    is_tombstone = expr(
        r"text is null or text = '' or text rlike r'^[ \t\r\n]*null[ \t\r\n]*\z'"
    )
    reason = (
        when(~col("topic").isin(*TOPICS), "foreign_topic")
        .when(~is_valid_utf8("text"), "bad_encoding")
        .when(
            col("value").isNull(),
            when(is_tombstone, "tombstone")
            .when(is_json("text"), "not_object")
            .otherwise("bad_json"),
        )
        .when(
            expr("map_contains_key(value, 'payload') and payload is null"),
            "bad_payload",
        )
    )
    envelope_text = "coalesce(payload_text, text)"
    return parsed.select(
        *messages.columns,
        reason.alias("reason"),
        substring_index("topic", ".", -1).alias("table_name"),
        expr("envelope['op'] as op"),
        extract_member_json(envelope_text, "envelope", "after").alias("after_json"),
        extract_member_json(envelope_text, "envelope", "before").alias("before_json"),
        to_integer("envelope['ts_ms']").alias("source_ts_ms"),
        col("msg_ts").alias("ingested_at"),
    )


def raw_rows(messages: DataFrame, table: SourceTable) -> DataFrame:
    """Convert one table's valid messages directly to raw rows, bypassing landing files."""
    decoded = decode_messages(messages.filter(col("topic") == table.topic))
    return decoded.filter("reason is null").select(*RAW_COLUMNS)


def encode_landing_line() -> Column:
    """Serialize the raw columns as one JSON line of a landing file.

    Literal newlines are only whitespace in JSON, so replacing them with spaces is safe.
    """
    return build_json_object(
        op=to_json_value(col("op")),
        after=replace(col("after_json"), lit("\n"), lit(" ")),
        before=replace(col("before_json"), lit("\n"), lit(" ")),
        source_ts_ms=col("source_ts_ms"),
        ingested_at=concat(lit('"'), format_instant("ingested_at"), lit('"')),
        partition=col("msg_partition"),
        offset=col("msg_offset"),
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode landing lines, adding ``table_name``, the raw columns and the load ``outcome``.

    Any JSON object is ``loaded``, whatever its fields. Other lines are ``blank`` or ``rejected``.
    """
    outcome = expr(r"""case when record is not null then 'loaded'
                 when line_text rlike r'(?U)^\s*\z' then 'blank' else 'rejected' end""")
    return lines.withColumn("record", parse_object("line_text", LINE_MEMBERS)).select(
        *lines.columns,
        outcome.alias("outcome"),
        table_from_path("file_path").alias("table_name"),
        to_integer("record.offset").alias("msg_offset"),
        to_integer("record.partition", "int").alias("msg_partition"),
        "record.op",
        extract_member_json("line_text", "record", "after").alias("after_json"),
        extract_member_json("line_text", "record", "before").alias("before_json"),
        to_integer("record.source_ts_ms").alias("source_ts_ms"),
        parse_instant("record.ingested_at").alias("ingested_at"),
    )


def with_row_id(records: DataFrame) -> DataFrame:
    """Add ``row_id``: the primary key of ``table_name`` from the after image, falling back to the
    before image.
    """
    keys = [table.key for table in TABLES]

    def extract_key(image: str) -> Column:
        key_cases = " ".join(
            f"when '{table.name}' then {image}.{table.key}" for table in TABLES
        )
        return to_integer(f"case table_name {key_cases} end")

    return (
        records.withColumn("_after", parse_object("after_json", keys))
        .withColumn("row_id", extract_key("_after"))
        .withColumn(
            "_before", parse_object("if(row_id is null, before_json, null)", keys)
        )
        .withColumn("row_id", coalesce("row_id", extract_key("_before")))
        .drop("_after", "_before")
    )
