"""Update the stored SCD Type 2 tables. An interrupted run leaves the existing history intact.

Open versions are partitioned by ID range and stored separately from closed versions. A snapshot
reads only open versions, rewrites the partitions that changed, and appends newly closed versions.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from ledgerwake.banking import ACCOUNTS, CUSTOMERS
from ledgerwake.functions.times import timestamp_literal
from ledgerwake.operators import scd2
from ledgerwake.operators.frames import held
from ledgerwake.operators.merge import MergeRule, merge_upsert
from ledgerwake.operators.ranges import id_range_expr, range_name, collect_range_names
from ledgerwake.plans.histories import compute_daily_balances
from ledgerwake.plans.schedule import RunCalendar, build_scheduled_history
from ledgerwake.plans.staging import get_current_state, get_live_state
from ledgerwake.schema import RawLogs, SourceTable
from ledgerwake.session import run_concurrently
from ledgerwake.sources.tables import Table, schema_ddl
from ledgerwake.sources.warehouse import GOLD, Warehouse, publish_view

TRACKED_TABLES = (CUSTOMERS, ACCOUNTS)
CLOSED = "closed"


@dataclass(frozen=True)
class SnapshotRun:
    """Key counts for one snapshot run and version counts for the resulting history table."""

    snapshot_name: str
    staged_keys: int
    new_keys: int
    changed_keys: int
    total_versions: int
    open_versions: int


class Snapshot:
    """Compare a table's staged state with its history. Nothing is written until ``record`` runs.

    Intermediate states between snapshots are not captured, and a deleted row's version stays open.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: SourceTable,
        raw: DataFrame,
        run_at: datetime | None = None,
    ):
        self._key = table.key
        self._recorded_at = timestamp_literal(run_at or datetime.now(UTC))
        self.history = warehouse.gold(snapshot_name(table))
        current_df = get_current_state(raw, table).filter(f"{table.key} is not null")
        self._schema = schema_ddl(
            scd2.open_versions(current_df, table.key, self._recorded_at)
        )
        self.compared = scd2.compare_with_history(
            current_df, self.open_versions(), table.key
        )
        self.found: Counter[str] = Counter()

    def open_versions(self) -> DataFrame:
        return self.history.read(self._schema, self.history.version().ranges - {CLOSED})

    def record(self) -> Table:
        """Write newly closed and opened versions, creating the history table if needed.

        Populates ``found`` with the number of keys per change kind.
        """
        key = self._key
        with held(self.compared, eager=False):
            counts_df = self.compared.groupBy(
                "change_kind", range_name(id_range_expr(key))
            ).count()
            changed_ranges = set()
            for change_kind, id_range, key_count in counts_df.collect():
                self.found[change_kind] += key_count
                if change_kind != "unchanged":
                    changed_ranges.add(id_range)
            if changed_ranges or not self.history.exists():
                changes_df = scd2.build_snapshot_changes(
                    self.compared, key, self._recorded_at
                )
                unchanged_df = self.history.read(self._schema, changed_ranges).join(
                    changes_df, key, "left_anti"
                )
                self.history.write_ranges(
                    unchanged_df.union(changes_df),
                    _history_partition_expr(key),
                    changed_ranges,
                )
        return self.history


def _history_partition_expr(
    key: str, closed_condition: str = "valid_to is not null"
) -> str:
    return f"if({closed_condition}, '{CLOSED}', string({id_range_expr(key)}))"


def snapshot_name(table: SourceTable) -> str:
    """Return the name of the source table's history table in the gold layer."""
    return f"{table.name}_snapshot"


def advance_histories(
    warehouse: Warehouse, raw: RawLogs, run_at: datetime | None = None
) -> list[SnapshotRun]:
    """Run the scheduled snapshot of customers and accounts. No prior refresh is required."""

    def run_snapshot(table: SourceTable) -> SnapshotRun:
        snapshot = Snapshot(warehouse, table, raw[table], run_at)
        name = snapshot_name(table)
        history_df = publish_view(GOLD, name, snapshot.record().read())
        key_counts = snapshot.found
        # Unfiltered counts are read from the Parquet footers.
        version_counts = run_concurrently(
            warehouse.spark, history_df.count, snapshot.open_versions().count
        )
        return SnapshotRun(
            name,
            key_counts.total(),
            key_counts["new"],
            key_counts["changed"],
            *version_counts,
        )

    return run_concurrently(
        warehouse.spark, *[partial(run_snapshot, table) for table in TRACKED_TABLES]
    )


def take_snapshot_with_deletes(
    warehouse: Warehouse, table: SourceTable, raw: DataFrame, run_at: datetime
) -> Table:
    """Update a separate history table that closes a deleted row's version at ``run_at``.

    Versions closed by a delete stay in the open partitions, since the key may be reinserted.
    """
    history = warehouse.gold(f"{snapshot_name(table)}_hard_deletes")
    key = table.key
    current_df = get_live_state(raw, table)
    partition_expr = _history_partition_expr(key, "closed_by <=> 'change'")
    if not history.exists():
        return history.write_ranges(
            scd2.build_initial_versions(current_df), partition_expr
        )
    latest_df = history.read(ranges=history.version().ranges - {CLOSED})
    with held(
        scd2.build_changes_with_deletes(
            current_df, latest_df, key, timestamp_literal(run_at)
        ),
        False,
    ) as changes_df:
        if changed_ranges := collect_range_names(changes_df, id_range_expr(key)):
            rule = MergeRule([key, "version_no"], partition_expr)
            merged_df = merge_upsert(
                history.read(ranges=changed_ranges), changes_df, rule
            )
            history.write_ranges(merged_df, partition_expr, changed_ranges)
    return history


def backfill_history(
    warehouse: Warehouse, table: SourceTable, raw: DataFrame, job_runs_df: DataFrame
) -> Table:
    """Rebuild a lost history table from its snapshot schedule so later snapshots can extend it."""
    history_df = build_scheduled_history(
        raw, table, RunCalendar(job_runs_df, "snapshot")
    )
    return warehouse.gold(snapshot_name(table)).write_ranges(
        history_df, _history_partition_expr(table.key)
    )


def store_daily_balances(
    warehouse: Warehouse, raw: DataFrame, start_date: date, end_date: date
) -> Table:
    """Write or overwrite closing balances for an inclusive date range, preserving other dates."""
    dates = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    balances_df = compute_daily_balances(raw, start_date, end_date)
    target = warehouse.gold("daily_account_balances")
    return target.write_ranges(
        balances_df, "balance_date", replacing=set(map(str, dates))
    )
