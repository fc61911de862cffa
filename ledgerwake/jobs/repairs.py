"""Append corrective events to the raw tables to compensate for malformed or missing events.

A run first appends its results to a journal table, then appends the events to each raw table with
the run number as a high-water mark. The next run can then finish an interrupted one idempotently.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwake.banking import TABLES
from ledgerwake.functions.times import to_epoch_ms
from ledgerwake.operators.frames import union_all
from ledgerwake.plans import repairs as plans
from ledgerwake.schema import RAW_COLUMNS, SourceTable
from ledgerwake.session import materialize, run_concurrently
from ledgerwake.sources.tables import Table
from ledgerwake.sources.warehouse import Warehouse

_IS_RESOLVED = "outcome in ('loaded', 'repeat')"


def replay_rejects(
    warehouse: Warehouse, rejects_df: DataFrame, repairs_df: DataFrame
) -> DataFrame:
    """Repair and load rejects from ``union_reject_locations``, skipping already loaded events.

    Rejects that are unrepaired or still malformed stay in ``open_rejects`` and are retried by the
    next replay. Returns every reject with its ``outcome``, including those from earlier replays.
    """
    journal = warehouse.bronze("settled_rejects")
    open_rejects = warehouse.bronze("open_rejects")
    apply_pending = partial(
        _apply_last_run, warehouse, journal, "replay", "outcome = 'loaded'"
    )
    if journal.exists():
        apply_pending()
        rejects_df = rejects_df.join(journal.read(), "place", "left_anti")
    repaired_df = materialize(
        plans.apply_latest_repairs(rejects_df, repairs_df), "repairs"
    )
    outcomes_df = materialize(
        plans.with_outcome(repaired_df, warehouse.raw_logs()), "repairs"
    )
    journal.append(_with_next_run_number(outcomes_df.filter(_IS_RESOLVED), journal))
    apply_pending()
    open_rejects.replace(
        outcomes_df.filter(f"not {_IS_RESOLVED}").select(
            "place", "repair_id", "outcome"
        )
    )
    return union_all([journal.read(), open_rejects.read()])


def resnapshot(
    warehouse: Warehouse,
    sources: Mapping[SourceTable, DataFrame],
    snapshot_at: datetime,
) -> DataFrame:
    """Append a corrective event for every key that differs between a raw table and its source.

    ``snapshot_at`` is when the sources were read, so later changes take precedence. A snapshot no
    newer than the previous one appends nothing. Returns the corrective events for that timestamp.
    """
    journal = warehouse.bronze("corrections")
    snapshot_ms = to_epoch_ms(snapshot_at)
    apply_pending = partial(_apply_last_run, warehouse, journal, "resnapshot", "true")
    if journal.exists():
        apply_pending()
    if not journal.has_reached({"snapshot time": snapshot_ms}):
        corrections_df = union_all(
            plans.corrections(source_df, warehouse.raw_log(table), table, snapshot_at)
            for table, source_df in sources.items()
        )
        journal.append(
            _with_next_run_number(corrections_df, journal),
            {"snapshot time": snapshot_ms},
        )
        apply_pending()
    return journal.read().filter(col("source_ts_ms") == snapshot_ms)


def _with_next_run_number(df: DataFrame, journal: Table) -> DataFrame:
    return df.withColumn("run_no", lit(journal.version().number + 1))


def _apply_last_run(
    warehouse: Warehouse, journal: Table, mark: str, event_filter: str
) -> None:
    run_no = journal.version().number
    events_df = journal.read().filter(col("run_no") == run_no).filter(event_filter)

    def append_events(table: SourceTable) -> None:
        if not warehouse.raw(table).has_reached({mark: run_no}):
            table_df = events_df.filter(col("table_name") == table.name)
            warehouse.raw(table).append(
                table_df.select(*RAW_COLUMNS, "file_path"), {mark: run_no}
            )

    run_concurrently(
        warehouse.spark, *[partial(append_events, table) for table in TABLES]
    )
