"""Stream CDC topics into the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, when

from ledgerwake.banking import TABLE_NAMES, TOPICS
from ledgerwake.functions.json_text import MICROSECOND_TIMESTAMP_OPTIONS, to_json_row
from ledgerwake.plans.envelopes import (
    decode_lines,
    decode_messages,
    encode_landing_line,
)
from ledgerwake.sources.files import FileSystem
from ledgerwake.sources.landing import LandingZone, date_from_path, table_from_path
from ledgerwake.streaming.runner import StreamingJob

# A few hundred megabytes per file. Small files slow down every downstream listing and load.
RECORDS_PER_FILE = 1_000_000

# Dead-letter partition for malformed messages, which loads never read.
REJECTED_FOLDER = "_rejected"
REJECT_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, reason string, msg_key binary, "
    "msg_value binary, msg_ts timestamp_ntz"
)
REJECT_COLUMNS = tuple(column.split()[0] for column in REJECT_SCHEMA.split(","))


def land(
    messages: DataFrame,
    zone: LandingZone,
    progress: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> StreamingJob:
    """Write each CDC message once as a JSON line, partitioned by table and UTC ingestion date.

    Tombstones and unknown topics are skipped. Malformed messages are dead-lettered with their
    original bytes. The query is stateless, needs no shuffle, and writes every micro-batch in full
    regardless of its size.
    """
    _validate_checkpoint_owner(zone, progress)
    decoded_df = decode_messages(messages.filter(col("topic").isin(*TOPICS)))
    is_valid = col("reason").isNull()
    lines_df = decoded_df.filter("not reason <=> 'tombstone'").select(
        when(is_valid, encode_landing_line())
        .otherwise(to_json_row(*REJECT_COLUMNS))
        .alias("value"),
        when(is_valid, col("table_name"))
        .otherwise(REJECTED_FOLDER)
        .alias("table_name"),
        col("ingested_at").cast("date").alias("dt"),
    )
    writer = (
        lines_df.writeStream.format("text")
        .partitionBy("table_name", "dt")
        .option("path", zone.root)
        .option("maxRecordsPerFile", records_per_file)
        .option("checkpointLocation", progress)
    )
    return StreamingJob(zone.spark, writer, lambda: read_landed_records(zone))


def _validate_checkpoint_owner(zone: LandingZone, progress: str) -> None:
    """Raise if the zone already has streaming output but the checkpoint is missing.

    Spark's file sink silently skips batch IDs it has already committed, even from another query.
    """
    has_checkpoint = FileSystem(zone.spark, progress).exists(f"{progress}/metadata")
    if zone.is_streamed() and not has_checkpoint:
        raise FileExistsError(
            f"a stream has landed in {zone.root} before, but {progress} holds no progress; "
            "use that stream's progress folder or a new landing folder"
        )


def read_landed_records(zone: LandingZone) -> DataFrame:
    """Read the landing zone's records with their ``table_name``, ``dt`` and ``file_path``."""
    lines_df = zone.read_lines().filter(table_from_path("file_path").isin(*TABLE_NAMES))
    return (
        decode_lines(lines_df)
        .filter("outcome = 'loaded'")
        .withColumn("dt", date_from_path("file_path"))
    )


def read_rejected_messages(zone: LandingZone) -> DataFrame:
    """Read the messages dead-lettered by ``land`` so they can be repaired and republished."""
    lines_df = zone.read_lines().filter(table_from_path("file_path") == REJECTED_FOLDER)
    return lines_df.select(
        inline(
            array(from_json("line_text", REJECT_SCHEMA, MICROSECOND_TIMESTAMP_OPTIONS))
        )
    )
