"""Ingestion from the source database through topics and landing files to the raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    inline,
    lit,
    size,
)

from ledgerwake.banking import TABLE_NAMES, TABLES
from ledgerwake.functions.json_text import parse_members
from ledgerwake.functions.numbers import to_double, to_integer
from ledgerwake.jobs import capture, load, quality
from ledgerwake.operators.frames import create_literal_df, union_all
from ledgerwake.plans.envelopes import with_row_id
from ledgerwake.plans.events import union_raw_tables
from ledgerwake.queries import dates
from ledgerwake.session import scratch_folder
from ledgerwake.sources import topics
from ledgerwake.sources.exports import Export
from ledgerwake.sources.landing import LandingZone, date_from_path, table_from_path
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming.landing import land
from ledgerwake.streaming.replay import Replay

_RECORD_COLUMNS = (
    "op",
    "row_id",
    "after_json",
    "before_json",
    "source_ts_ms",
    "ingested_at",
)


def initial_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source row as a snapshot message; return each with selected image fields."""
    sources = Export(spark, data_dir).sources()
    topics_dir = scratch_folder(spark, "topics")
    capture.publish_snapshot(sources, dates.SOURCE_EXPORTED_AT, topics_dir)
    return _read_published_messages(spark, topics_dir).select(
        "topic",
        to_integer(_image_field_sql("after", *[table.key for table in TABLES])).alias(
            "row_id"
        ),
        "msg_key",
        "msg_value",
        size("after").alias("field_count"),
        expr("size(filter(map_values(after), value -> value is null)) as null_count"),
        _balance_or_amount("after").alias("money"),
        to_integer("after['date_of_birth']", "int").alias("birth_days"),
        to_integer("coalesce(after['updated_at'], after['transaction_ts'])").alias(
            "row_time_us"
        ),
    )


def change_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CDC events for the write requests; return their before/after states and amounts."""
    export = Export(spark, data_dir)
    topics_dir = scratch_folder(spark, "topics")
    capture.publish_changes(export.sources(), export.write_requests(), topics_dir)
    state_fields = ("email", "account_status", "status")
    messages = _read_published_messages(spark, topics_dir).withColumn(
        "key", parse_members("msg_key")
    )
    return messages.select(
        col("msg_offset").alias("request_id"),
        "topic",
        to_integer("map_values(key)[0]").alias("row_id"),
        "op",
        "ts_ms",
        expr(_image_field_sql("before", *state_fields)).alias("before_state"),
        expr(_image_field_sql("after", *state_fields)).alias("after_state"),
        _balance_or_amount("before").alias("before_money"),
        _balance_or_amount("after").alias("after_money"),
        "msg_value",
    )


def _read_published_messages(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Read stored messages as strings and add their parsed envelope fields."""
    envelope_schema = (
        "op string, ts_ms bigint, before map<string, string>, after map<string, string>"
    )
    messages = topics.read_stored_messages(spark, topics_dir).selectExpr(
        "topic",
        "msg_offset",
        "string(msg_key) as msg_key",
        "string(msg_value) as msg_value",
    )
    return messages.select("*", inline(array(from_json("msg_value", envelope_schema))))


def _image_field_sql(image: str, *field_per_table: str) -> str:
    cases = (
        f"when '{t.topic}' then {image}['{name}']"
        for t, name in zip(TABLES, field_per_table)
    )
    return f"case topic {' '.join(cases)} end"


def _balance_or_amount(image: str) -> Column:
    return to_double(f"coalesce({image}['balance'], {image}['amount'])")


def landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CDC topics as JSON Lines files and read the landed records back."""
    messages = Export(spark, data_dir).message_stream()
    job = land(messages, LandingZone.scratch(spark), scratch_folder(spark, "progress"))
    job.drain()
    return with_row_id(job.result()).select(
        "table_name", "msg_partition", "msg_offset", "dt", *_RECORD_COLUMNS
    )


def bounded_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topics in files of at most 500 records; count files and records per partition."""
    messages = Export(spark, data_dir).message_stream()
    zone = LandingZone.scratch(spark)
    land(
        messages, zone, scratch_folder(spark, "progress"), records_per_file=500
    ).drain()
    return (
        zone.read_lines()
        .groupBy("file_path")
        .count()
        .groupBy(
            table_from_path("file_path").alias("table_name"),
            date_from_path("file_path").alias("dt"),
        )
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("files"),
            F.max("count").alias("largest_file"),
        )
        .filter(col("table_name").isin(*TABLE_NAMES))
    )


def landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed offsets after an initial run and after restarts with and without new messages."""
    replay = Replay.cut_at(
        Export(spark, data_dir).messages(), "msg_ts", [dates.LANDING_OUTAGE]
    )
    job = land(
        replay.stream, LandingZone.scratch(spark), scratch_folder(spark, "progress")
    )

    def run(run_no: int) -> DataFrame:
        job.drain()
        # Files are listed eagerly, so later runs don't add rows to this DataFrame.
        return job.result().withColumn("run_no", lit(run_no))

    runs = [run(run_no) for run_no in replay.arrivals()]
    runs.append(run(len(runs) + 1))
    return (
        union_all(runs)
        .groupBy("run_no", "table_name", "msg_partition")
        .agg(
            count("*").alias("records"),
            count_distinct("msg_offset").alias("distinct_offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List skipped messages with the reason; malformed ones are stored with their raw bytes."""
    skipped = quality.store_skipped_messages(
        Warehouse.scratch(spark), Export(spark, data_dir).messages()
    )
    return skipped.read().select(
        "topic", "msg_partition", "msg_offset", "reason", "value_bytes"
    )


def bronze_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newer landing partitions, then late-arriving older ones, then rerun with no new files."""
    landing_lines = Export(spark, data_dir).landing_lines()
    warehouse = Warehouse.scratch(spark)
    zone = LandingZone.scratch(spark)
    is_on_time = (
        date_from_path("file_path") >= dates.FIRST_ON_TIME_UPLOAD_DAY
    ).eqNullSafe(True)
    load.load_new_files(warehouse, zone.restore(landing_lines.filter(is_on_time)))
    load.load_new_files(warehouse, zone.restore(landing_lines.filter(~is_on_time)))
    load.load_new_files(warehouse, zone)
    return with_row_id(union_raw_tables(warehouse.raw_logs())).select(
        "table_name", "file_path", "msg_partition", "msg_offset", *_RECORD_COLUMNS
    )


def bronze_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one date's partitions to the raw tables, retry the load, and count the rows."""
    export = Export(spark, data_dir)
    warehouse = export.seed_raw_tables(Warehouse.scratch(spark))
    zone = LandingZone.scratch(spark).restore(export.landing_lines())

    def read_rows_to_count(count_column: str) -> DataFrame:
        tables = {table: warehouse.raw(table).read() for table in TABLES}
        return union_raw_tables(tables).selectExpr("table_name", f"1 as {count_column}")

    rows_before = read_rows_to_count("rows_before")
    for _ in range(2):
        load.load_new_files(warehouse, zone, TABLES, dates.BACKFILL_DAY)
    file_stats = load.load_report(warehouse).selectExpr(
        "table_name", "1 as files", "rows_loaded", "errors_seen as rows_rejected"
    )
    table_name_rows = [{"table_name": name} for name in TABLE_NAMES]
    all_tables = create_literal_df(spark, table_name_rows, "table_name string")
    count_columns = (
        "files",
        "rows_before",
        "rows_loaded",
        "rows_rejected",
        "rows_after",
    )
    return (
        union_all(
            [all_tables, rows_before, file_stats, read_rows_to_count("rows_after")]
        )
        .groupBy("table_name")
        .agg(*[expr(f"coalesce(sum({name}), 0) as {name}") for name in count_columns])
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files and return a per-file load report."""
    return load.load_report(_load_warehouse(spark, data_dir)).drop("landing_root")


def skip_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files and return the rejected lines."""
    return load.rejected_lines(_load_warehouse(spark, data_dir)).drop("line_no")


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    landing_lines = Export(spark, data_dir).landing_lines()
    load.load_new_files(warehouse, LandingZone.scratch(spark).restore(landing_lines))
    return warehouse
