"""Load each landing file into the raw tables exactly once.

A load reads its files once and writes all lines to one new folder, partitioned by destination.
Publishing the load report, which lists the loaded files, commits the load. The partitions are then
attached to their tables. A run interrupted before the commit has no visible effect; a run
interrupted after it is completed by the next run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerwake.banking import TABLES
from ledgerwake.plans.envelopes import decode_lines
from ledgerwake.schema import RAW_COLUMNS, SourceTable
from ledgerwake.session import run_concurrently
from ledgerwake.sources.files import escape_glob
from ledgerwake.sources.landing import (
    LandingZone,
    date_from_path,
    chunked,
    table_from_path,
)
from ledgerwake.sources.warehouse import STORED_RAW_SCHEMA, Warehouse

REPORT_SCHEMA = (
    "landing_root string, file_path string, table_name string, dt date, rows_parsed bigint, "
    "rows_loaded bigint, errors_seen bigint, first_error string, status string"
)
REJECTED_LINE_SCHEMA = "file_path string, line_no bigint, line_text string"


def load_new_files(
    warehouse: Warehouse,
    zone: LandingZone,
    tables: Sequence[SourceTable] = TABLES,
    day: date | None = None,
    files_per_load: int = 100_000,
) -> int:
    """Append new landing files to the raw tables and return the number of files loaded.

    With ``day``, only that date's folders are read. Without it, late-arriving files under earlier
    dates are included. Only folders changed since the last load are listed, or only new batches for
    a streaming zone. A backlog is processed in chunks of ``files_per_load``.
    """
    _attach_last_load(warehouse)
    table_names = [table.name for table in tables]
    checkpoint = warehouse.state("landing_stamps")
    current_stamps = zone.stamps(table_names, day)
    prev_stamps = dict.fromkeys(current_stamps, -1) | checkpoint.version().marks
    changed = {
        path: prev_stamps[path]
        for path in current_stamps
        if prev_stamps[path] != current_stamps[path]
    }
    file_count = 0
    for files_df in zone.list_files(changed, files_per_load):
        candidates_df = files_df.filter(table_from_path("file_path").isin(table_names))
        candidates_df = (
            candidates_df.filter(date_from_path("file_path") == day)
            if day
            else candidates_df
        )
        loaded_df = load_report(warehouse).filter(col("landing_root") == zone.root)
        new_files = candidates_df.join(
            loaded_df, "file_path", "left_anti"
        ).toLocalIterator()
        for paths in chunked((row.stored_path for row in new_files), files_per_load):
            _load_files(warehouse, zone, paths)
            _attach_last_load(warehouse)
            file_count += len(paths)
    # Streaming batches span tables and dates, so only an unfiltered load can mark them processed.
    if changed and not (zone.is_streamed() and (day or set(tables) != set(TABLES))):
        checkpoint.mark(current_stamps)
    return file_count


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return the results of all loads, one row per file."""
    return warehouse.bronze("load_report").read(REPORT_SCHEMA)


def rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return non-blank lines that were not JSON objects, with their file paths and line numbers."""
    return warehouse.bronze("rejected_lines").read(REJECTED_LINE_SCHEMA)


def _load_files(warehouse: Warehouse, zone: LandingZone, paths: Sequence[str]) -> None:
    folder = warehouse.new_folder("loads")
    routed_df = decode_lines(zone.read_lines(paths)).selectExpr(
        *RAW_COLUMNS,
        "file_path",
        "line_order",
        "if(outcome = 'rejected', line_text, null) as line_text",
        "if(outcome = 'loaded', concat(table_name, '_raw'), outcome) as destination",
    )
    routed_df.write.partitionBy("destination").parquet(f"{folder}/lines")
    lines_df = warehouse.spark.read.schema(routed_df.schema).parquet(
        escape_glob(f"{folder}/lines")
    )
    run_concurrently(
        warehouse.spark,
        lambda: _build_load_report(lines_df, zone).write.parquet(f"{folder}/report"),
        lambda: _number_rejected_lines(lines_df).write.parquet(f"{folder}/rejected"),
    )
    warehouse.bronze("load_report").attach(f"{folder}/report", REPORT_SCHEMA)


def _number_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Number rejected lines by position in their file block, offset by earlier blocks' lines."""
    positions_df = lines_df.select(
        "file_path", "line_order.*", "destination", "line_text"
    )
    blocks_df = positions_df.groupBy("file_path", "block").agg(
        F.min("line").alias("first"), count("*").alias("size")
    )
    preceding_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - col("size")
    offsets_df = blocks_df.withColumn("offset", preceding_lines - col("first") + 1)
    rejected_df = positions_df.filter("destination = 'rejected'").join(
        offsets_df, ["file_path", "block"]
    )
    return rejected_df.selectExpr("file_path", "line + offset as line_no", "line_text")


def _build_load_report(lines_df: DataFrame, zone: LandingZone) -> DataFrame:
    file_stats_df = lines_df.groupBy("file_path").agg(
        expr("count_if(destination != 'blank') as rows_parsed"),
        expr("count_if(destination = 'rejected') as errors_seen"),
        expr(
            "min_by(line_text, line_order) filter (where line_text is not null) as first_error"
        ),
    )
    return file_stats_df.select(
        lit(zone.root).alias("landing_root"),
        "file_path",
        table_from_path("file_path").alias("table_name"),
        date_from_path("file_path").alias("dt"),
        "rows_parsed",
        expr("rows_parsed - errors_seen as rows_loaded"),
        "errors_seen",
        "first_error",
        expr(
            """case errors_seen when 0 then 'LOADED' when rows_parsed then 'LOAD_FAILED'
                    else 'PARTIALLY_LOADED' end as status"""
        ),
    )


def _attach_last_load(warehouse: Warehouse) -> None:
    report_version = warehouse.bronze("load_report").version()
    if not report_version.number:
        return
    folder = report_version.parts[-1].folder.removesuffix("/report")
    marks = {"load": report_version.number}
    raw_targets = {
        f"lines/destination={table.name}_raw": warehouse.raw(table) for table in TABLES
    }
    for subfolder, target in (
        raw_targets | {"rejected": warehouse.bronze("rejected_lines")}
    ).items():
        if not target.has_reached(marks):
            schema = (
                STORED_RAW_SCHEMA if subfolder in raw_targets else REJECTED_LINE_SCHEMA
            )
            target.attach(f"{folder}/{subfolder}", schema, marks)
