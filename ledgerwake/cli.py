"""Command-line interface with one subcommand per job, for use by a scheduler.

The exit status is 1 when a quality check fails a refresh or blocks a release, and 2 when an
argument is invalid.
"""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TABLE_NAMES, TABLES, TRANSACTIONS
from ledgerwake.jobs import (
    capture,
    history,
    load,
    marts,
    repairs,
    runs,
    source_writes,
    upkeep,
)
from ledgerwake.jobs.publishing import publish_catalog
from ledgerwake.jobs.quality import QualityError
from ledgerwake.plans import audits, profiling, sketches
from ledgerwake.plans.envelopes import raw_rows
from ledgerwake.plans.events import filter_by_ingestion_time
from ledgerwake.plans.marts import Marts
from ledgerwake.plans.repairs import union_reject_locations
from ledgerwake.queries.catalog import all_queries
from ledgerwake.schema import RawLogs, SourceTable
from ledgerwake.session import session_builder
from ledgerwake.sources import database, topics
from ledgerwake.sources.exports import Export
from ledgerwake.sources.files import FileSystem
from ledgerwake.sources.landing import LandingZone
from ledgerwake.sources.warehouse import LAYERS, Warehouse, publish_view
from ledgerwake.streaming import tables, totals, watches
from ledgerwake.streaming.landing import RECORDS_PER_FILE, land, read_rejected_messages
from ledgerwake.streaming.runner import StreamingJob

# Streaming job factories. Each takes a warehouse and a message stream.
STREAMING_JOBS: dict[str, Callable[[Warehouse, DataFrame], StreamingJob]] = {
    "current-accounts": lambda w, m: tables.maintain_current_rows(
        w, raw_rows(m, ACCOUNTS), ACCOUNTS
    ),
    "fact": tables.live_fact,
    "customer-history": lambda w, m: tables.maintain_history(
        w, raw_rows(m, CUSTOMERS), CUSTOMERS
    ),
    "dedup": lambda w, m: tables.append_deduplicated_changes(
        w, raw_rows(m, TRANSACTIONS), TRANSACTIONS
    ),
    "change-volume": totals.change_volume,
    "daily-totals": lambda w, m: totals.daily_totals(w, raw_rows(m, TRANSACTIONS)),
    "posting-pairs": lambda w, m: watches.posting_pairs(
        w, raw_rows(m, ACCOUNTS), raw_rows(m, TRANSACTIONS)
    ),
    "bursts": lambda w, m: watches.account_bursts(w, raw_rows(m, TRANSACTIONS)),
    "pending-timeouts": lambda w, m: watches.pending_timeouts(
        w, raw_rows(m, TRANSACTIONS)
    ),
}

AUDITS: dict[str, Callable[[RawLogs], DataFrame]] = {
    "offset-gaps": audits.offset_gaps,
    "chain-breaks": lambda raw: audits.chain_breaks(raw[ACCOUNTS], ACCOUNTS),
    "balances": audits.balance_reconciliation,
    "schema-drift": profiling.schema_drift,
    "arrival-lag": sketches.arrival_lag,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand, in the given session or a new one, and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(spark or session_builder().getOrCreate(), args)
    except (FileNotFoundError, FileExistsError) as error:
        print(f"ledgerwake: error: {error}", file=sys.stderr)
        return 2
    except QualityError as error:
        print(f"quality check failed: {error}", file=sys.stderr)
        return 1
    return 0


def _snapshot_source(spark: SparkSession, args: Namespace) -> None:
    """Publish every source row as a snapshot message."""
    capture.publish_snapshot(
        _read_sources(spark, args), args.at, args.topics, args.name
    )


def _resnapshot(spark: SparkSession, args: Namespace) -> None:
    """Append a correction event for each key whose raw table state differs from the source."""
    events_df = repairs.resnapshot(
        _open_warehouse(spark, args), _read_sources(spark, args), args.at
    )
    events_df.groupBy("table_name", "reason").count().show()


def _replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Replay rejected messages and lines using the repaired records in an export."""
    warehouse = _open_warehouse(spark, args)
    zone = LandingZone(spark, _require_existing_path(spark, args.landing))
    rejects_df = union_reject_locations(
        read_rejected_messages(zone), load.rejected_lines(warehouse)
    )
    repairs_df = Export(spark, args.export).reject_repairs()
    repairs.replay_rejects(warehouse, rejects_df, repairs_df).groupBy(
        "outcome"
    ).count().show()


def _insert(spark: SparkSession, args: Namespace) -> None:
    """Apply an export's insert requests to the warehouse's source table replicas."""
    requests_df = Export(spark, args.export).write_requests()
    results_df = source_writes.validate_and_insert(
        _open_warehouse(spark, args), requests_df
    )
    results_df.groupBy("verdict").count().show()


def _update_and_delete(spark: SparkSession, args: Namespace) -> None:
    """Apply an export's update and delete requests to the source table replicas."""
    requests_df = Export(spark, args.export).write_requests()
    results_df = source_writes.validate_and_apply_changes(
        _open_warehouse(spark, args), requests_df
    )
    results_df.groupBy("verdict").count().show()


def _post_transactions(spark: SparkSession, args: Namespace) -> None:
    """Apply an export's postings to the accounts and transactions replicas."""
    postings_df = Export(spark, args.export).postings()
    posted_df = source_writes.post_balances(_open_warehouse(spark, args), postings_df)
    print(f"the batch has booked {posted_df.count()} postings")


def _run_step(spark: SparkSession, args: Namespace) -> None:
    """Run a single refresh step."""
    runs.run_step(_open_warehouse(spark, args), args.name, args.model)


def _test_marts(spark: SparkSession, args: Namespace) -> None:
    """Test the published marts without building them."""
    report_df = runs.run_step(
        _open_warehouse(spark, args), "tests", raise_on_failure=not args.no_fail
    )
    report_df.show(truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Point the catalog's bronze, silver and gold views at the current warehouse state."""
    print(*publish_catalog(_open_warehouse(spark, args)), sep="\n")


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Publish change events for an export's write requests."""
    export = Export(spark, args.export)
    capture.publish_changes(export.sources(), export.write_requests(), args.topics)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write change messages to landing files."""
    zone = LandingZone(spark, args.landing)
    _start_stream(
        land(
            _read_message_stream(spark, args),
            zone,
            args.progress,
            args.records_per_file,
        ),
        args,
    )


def _show_rejects(spark: SparkSession, args: Namespace) -> None:
    """Show the malformed messages quarantined by the landing job."""
    _write_or_show(
        read_rejected_messages(
            LandingZone(spark, _require_existing_path(spark, args.landing))
        ),
        args,
    )


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Seed a warehouse's raw tables or source table replicas from an export."""
    export = Export(spark, args.export)
    seed = export.seed_source_tables if args.source_tables else export.seed_raw_tables
    seed(Warehouse(spark, args.warehouse))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append new landing files to the raw tables."""
    selected_tables = [table for table in TABLES if args.table in (None, table.name)]
    for zone in _open_landing_zones(spark, args):
        file_count = load.load_new_files(
            Warehouse(spark, args.warehouse), zone, selected_tables, args.date
        )
        print(f"loaded {file_count} files from {zone.root}")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load new files, update the marts and test them."""
    runs.refresh(
        (
            Warehouse(spark, args.warehouse)
            if args.landing
            else _open_warehouse(spark, args)
        ),
        _open_landing_zones(spark, args),
        full_refresh=args.full_refresh,
        lookback=(
            None
            if args.lookback_hours is None
            else timedelta(hours=args.lookback_hours)
        ),
        strict_casts=args.strict_casts,
        raise_on_failure=not args.no_fail,
    ).show(truncate=False)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Land and load the backlog, then rebuild and test the marts."""
    runs.catch_up(
        Warehouse(spark, args.warehouse),
        _read_message_stream(spark, args),
        _open_landing_zones(spark, args),
        raise_on_failure=not args.no_fail,
    ).show(truncate=False)


def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Update the SCD Type 2 tables for customers and accounts."""
    warehouse = _open_warehouse(spark, args)
    print(*history.advance_histories(warehouse, warehouse.raw_logs()), sep="\n")


def _release(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and test all models, then take snapshots if the quality gate passes."""
    steps = runs.release(_open_warehouse(spark, args), args.gate)
    print(*steps, sep="\n")
    if any(step.outcome == "skipped" for step in steps):
        raise QualityError("the release stopped before its snapshots")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a live table from the CDC topics."""
    job = STREAMING_JOBS[args.name](
        _open_warehouse(spark, args), _read_message_stream(spark, args)
    )
    _start_stream(job, args)


def _repair_account_owners(spark: SparkSession, args: Namespace) -> None:
    """Backfill existing fact rows with their account's current owner."""
    warehouse = _open_warehouse(spark, args)
    print(
        f"repaired {marts.repair_owners(warehouse, warehouse.raw_log(ACCOUNTS)).count()} rows"
    )


def _merge_replica(spark: SparkSession, args: Namespace) -> None:
    """Merge newly ingested raw rows into the month-partitioned transactions replica."""
    warehouse = _open_warehouse(spark, args)
    marts.merge_transactions_replica(
        warehouse,
        filter_by_ingestion_time(warehouse.raw_log(TRANSACTIONS), since=args.since),
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Run an audit on the warehouse's raw tables."""
    _write_or_show(AUDITS[args.name](_open_warehouse(spark, args).raw_logs()), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Drop duplicate and superseded events from the raw tables."""
    upkeep.compact_raw_tables(_open_warehouse(spark, args), args.keep_since)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase deleted customers' PII from the raw table and all downstream tables."""
    erased_customers = upkeep.erase_deleted_customers(_open_warehouse(spark, args))
    print(f"erased {erased_customers.read().count()} customers")


def _list_unused_files(spark: SparkSession, args: Namespace) -> None:
    """List warehouse files and directories that no current table references."""
    for path in _open_warehouse(spark, args).unused_paths():
        print(path)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query the warehouse's tables and staging views by name."""
    warehouse = _open_warehouse(spark, args)
    marts.publish_staging(warehouse.raw_logs())
    for layer in LAYERS:
        for name, table in warehouse.tables(layer).items():
            publish_view(layer, name, table.read())
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report on an export."""
    _write_or_show(all_queries()[args.name](spark, args.export), args)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise if it is missing so that a typo is not read as empty input."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, _require_existing_path(spark, args.warehouse))


def _read_sources(spark: SparkSession, args: Namespace) -> dict[SourceTable, DataFrame]:
    if args.jdbc_url:
        return {
            table: database.read_source(spark, args.jdbc_url, table) for table in TABLES
        }
    return Export(spark, args.export).sources()


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.brokers:
        return topics.read_kafka_stream(spark, args.brokers)
    return topics.read_parquet_stream(spark, _require_existing_path(spark, args.topics))


def _open_landing_zones(spark: SparkSession, args: Namespace) -> list[LandingZone]:
    return [
        LandingZone(spark, _require_existing_path(spark, root)) for root in args.landing
    ]


def _start_stream(job: StreamingJob, args: Namespace) -> None:
    if args.every:
        job.follow(args.every)
    else:
        job.drain()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse, export, source, zones, messages, trigger, quality, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    export.add_argument("--export", required=True, help="a folder of exported tables")
    zones.add_argument(
        "--landing", action="append", default=[], help="a landing folder"
    )
    input_group = messages.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--topics", help="a folder of stored messages")
    input_group.add_argument("--brokers", help="Kafka bootstrap servers")
    trigger.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    quality.add_argument(
        "--no-fail", action="store_true", help="exit with 0 despite failed tests"
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="the rows to print otherwise"
    )
    input_group = source.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--export", help="a folder of exported tables")
    input_group.add_argument("--jdbc-url", help="the source database")
    source.add_argument(
        "--at", type=datetime.fromisoformat, help="the snapshot's time in UTC"
    )
    source.set_defaults(at=datetime.now(UTC))

    subparser = add_command("snapshot-source", _snapshot_source, source)
    subparser.add_argument(
        "--topics", required=True, help="the folder to store messages in"
    )
    subparser.add_argument(
        "--name", default="initial", help="a name is published only once"
    )

    subparser = add_command("capture", _capture, export)
    subparser.add_argument(
        "--topics", required=True, help="the folder to store messages in"
    )

    subparser = add_command("land", _land, messages, trigger)
    subparser.add_argument("--landing", required=True, help="the landing folder")
    subparser.add_argument(
        "--progress", required=True, help="the stream's checkpoint folder"
    )
    subparser.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)

    add_command("rejects", _show_rejects, output).add_argument(
        "--landing", required=True
    )
    subparser = add_command("seed", _seed, warehouse, export)
    subparser.add_argument(
        "--source-tables", action="store_true", help="instead of the raw tables"
    )

    subparser = add_command("load", _load, warehouse, zones)
    subparser.add_argument("--table", choices=TABLE_NAMES, help="load only this table")
    subparser.add_argument(
        "--date", type=date.fromisoformat, help="load only this date's folders"
    )

    subparser = add_command("refresh", _refresh, warehouse, zones, quality)
    subparser.add_argument(
        "--full-refresh", action="store_true", help="rebuild the fact"
    )
    subparser.add_argument(
        "--strict-casts", action="store_true", help="stop at unreadable values"
    )
    subparser.add_argument(
        "--lookback-hours", type=float, help="also merge events behind the mark"
    )

    subparser = add_command("step", _run_step, warehouse)
    subparser.add_argument("name", choices=runs.STEPS)
    subparser.add_argument(
        "--model", choices=Marts._fields, help="of the marts, build only this one"
    )

    add_command("test", _test_marts, warehouse, quality)
    add_command("publish", _publish, warehouse)
    add_command("replay", _replay_rejects, warehouse, export).add_argument(
        "--landing", required=True
    )
    add_command("resnapshot", _resnapshot, warehouse, source)
    add_command("insert", _insert, warehouse, export)
    add_command("change", _update_and_delete, warehouse, export)
    add_command("post", _post_transactions, warehouse, export)
    add_command("catch-up", _catch_up, warehouse, messages, zones, quality)
    add_command("history", _update_history, warehouse)

    subparser = add_command("release", _release, warehouse)
    subparser.add_argument("--gate", choices=runs.QUALITY_GATE_MODES, default="strict")

    add_command("stream", _stream, warehouse, messages, trigger).add_argument(
        "name", choices=STREAMING_JOBS
    )

    add_command("repair-owners", _repair_account_owners, warehouse)

    subparser = add_command("mirror", _merge_replica, warehouse)
    subparser.add_argument(
        "--since", type=datetime.fromisoformat, help="skip earlier arrivals"
    )

    add_command("audit", _audit, warehouse, output).add_argument("name", choices=AUDITS)

    subparser = add_command("compact", _compact, warehouse)
    subparser.add_argument("--keep-since", type=datetime.fromisoformat, required=True)

    add_command("erase", _erase, warehouse)
    add_command("unused", _list_unused_files, warehouse)
    add_command("sql", _sql, warehouse, output).add_argument("statement")
    add_command("query", _query, export, output).add_argument(
        "name", choices=all_queries()
    )
    return parser
