"""Table maintenance: deduplication, compaction, PII erasure and repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerwake.banking import CUSTOMERS
from ledgerwake.functions.json_text import parse_members, parse_object
from ledgerwake.jobs import load, repairs
from ledgerwake.jobs import upkeep as jobs
from ledgerwake.jobs.history import Snapshot
from ledgerwake.jobs.marts import rebuild_dim_customers
from ledgerwake.operators.frames import union_all
from ledgerwake.plans import change_log
from ledgerwake.plans.events import filter_by_ingestion_time
from ledgerwake.plans.repairs import (
    corrections,
    union_reject_locations,
    with_stored_copy_count,
)
from ledgerwake.plans.staging import get_current_state
from ledgerwake.queries.dates import RUN_CUTOFFS, SOURCE_EXPORTED_AT, THIRD_WEEK_START
from ledgerwake.session import run_concurrently
from ledgerwake.sources.exports import Export
from ledgerwake.sources.landing import LandingZone
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming.landing import land, read_rejected_messages
from ledgerwake.streaming.replay import Replay, run_replay
from ledgerwake.streaming.tables import maintain_history


def clean_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated change log of all three tables, with a sequence number per key.

    The before and after images are stored but not returned.
    """
    log = jobs.store_change_log(
        Warehouse.scratch(spark), Export(spark, data_dir).raw_logs()
    )
    return log.read().drop("after_json", "before_json")


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop superseded events from the first two weeks and return the remaining raw rows."""
    warehouse = Export(spark, data_dir).seed_raw_tables(Warehouse.scratch(spark))
    jobs.compact_raw_tables(warehouse, keep_since=THIRD_WEEK_START)
    return change_log.build_combined_log(warehouse.raw_logs()).select(
        "table_name",
        "msg_partition",
        "msg_offset",
        "ingested_at",
        "row_id",
        "op",
        "source_ts_ms",
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers and report the values remaining in the raw customer images."""
    warehouse = Export(spark, data_dir).seed_raw_tables(Warehouse.scratch(spark))
    erased = jobs.erase_deleted_customers(warehouse)
    non_null_count_sql = " + ".join(
        f"coalesce(array_size(array_compact(map_values({image}))), 0)"
        for image in ("after", "before")
    )
    return (
        change_log.mark_erased(warehouse.raw_log(CUSTOMERS), erased.read())
        .withColumn("after", parse_members("after_json"))
        .withColumn("before", parse_members("before_json"))
        .selectExpr(
            "msg_partition",
            "msg_offset",
            "ingested_at",
            "op",
            "source_ts_ms",
            "customer_id",
            "erased",
            "after_json",
            "before_json",
            "after['email'] as after_email",
            "before['email'] as before_email",
            f"{non_null_count_sql} as filled_members",
        )
    )


def history_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, both history tables and the change log after an erasure."""
    raw = Export(spark, data_dir).raw_log(CUSTOMERS)
    warehouse = Warehouse.scratch(spark)
    warehouse.raw(CUSTOMERS).append(raw.selectExpr("*", "string(null) as file_path"))
    replay = Replay.evenly(raw, "ingested_at")
    history_job = maintain_history(warehouse, replay.stream, CUSTOMERS)
    dimension, snapshots, log, _ = run_concurrently(
        spark,
        lambda: rebuild_dim_customers(warehouse, get_current_state(raw, CUSTOMERS)),
        lambda: [
            Snapshot(
                warehouse,
                CUSTOMERS,
                filter_by_ingestion_time(raw, before=cutoff),
                cutoff,
            ).record()
            for cutoff in RUN_CUTOFFS
        ],
        lambda: jobs.store_change_log(warehouse, {CUSTOMERS: raw}),
        lambda: run_replay(history_job, replay),
    )
    erased = jobs.erase_deleted_customers(warehouse).read()

    image = parse_object("if(op = 'd', before_json, after_json)", CUSTOMERS.attributes)
    changes = (
        log.read()
        .withColumn("image", image)
        .selectExpr("*", "row_id customer_id", "image.*")
    )
    relations = {
        "dim_customers": (dimension.read(), "last_updated_at"),
        "customers_snapshot": (snapshots[-1].read(), "valid_from"),
        "stream_customer_history": (history_job.result(), "valid_from"),
        "clean_change_log": (changes, "changed_at"),
    }
    versions = union_all(
        df.withColumns({"relation_name": lit(name), "version_at": col(time_column)})
        for name, (df, time_column) in relations.items()
    )
    return change_log.with_erased_flag(versions, erased).select(
        *("relation_name", "customer_id", "seq", "version_at", "erased"),
        *(
            "first_name",
            "last_name",
            "full_name",
            "email",
            "phone",
            "city",
            "state",
            "country",
        ),
    )


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all data, replay the proposed repairs twice, and report each reject's outcome."""
    export = Export(spark, data_dir)
    warehouse = export.seed_raw_tables(Warehouse.scratch(spark))
    stream_zone = LandingZone.scratch(spark)
    upload_zone = LandingZone.scratch(spark)

    def land_and_load() -> None:
        land(
            export.message_stream(), stream_zone, warehouse.progress("landing")
        ).drain()
        load.load_new_files(warehouse, stream_zone)

    run_concurrently(
        spark, land_and_load, lambda: upload_zone.restore(export.landing_lines())
    )
    load.load_new_files(warehouse, upload_zone)
    rejects = union_reject_locations(
        read_rejected_messages(stream_zone), load.rejected_lines(warehouse)
    )
    for _ in range(2):
        outcomes = repairs.replay_rejects(warehouse, rejects, export.reject_repairs())
    return with_stored_copy_count(outcomes, warehouse.raw_logs()).select(
        "place.*",
        "repair_id",
        "outcome",
        "op",
        "row_id",
        "source_ts_ms",
        "stored_copies",
    )


def resnapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with the source; return each correction event and whether it fixed its mismatch."""
    export = Export(spark, data_dir)
    warehouse = export.seed_raw_tables(Warehouse.scratch(spark))
    for _ in range(2):
        appended = repairs.resnapshot(warehouse, export.sources(), SOURCE_EXPORTED_AT)
    unresolved = union_all(
        corrections(source_df, warehouse.raw_log(table), table, SOURCE_EXPORTED_AT)
        for table, source_df in export.sources().items()
    ).selectExpr("table_name", "row_id", "false as healed")
    events = appended.join(unresolved, ["table_name", "row_id"], "left").fillna(
        {"healed": True}
    )
    output_columns = [
        "reason",
        "op",
        "source_ts_ms",
        "after_json",
        "before_json",
        "healed",
    ]
    return events.select("table_name", "row_id", *output_columns)
