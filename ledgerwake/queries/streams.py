"""The final results of the streaming jobs.

The export is replayed in arrival order in three batches, stopping and restarting after each.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.jobs.marts import rebuild_dim_accounts
from ledgerwake.plans.staging import get_current_state
from ledgerwake.schema import SourceTable
from ledgerwake.sources.exports import Export
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming import tables, totals, watches
from ledgerwake.streaming.replay import Replay, run_replay


def stream_current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current-state accounts table, applying deletes."""
    replay = _raw_replay(spark, data_dir, ACCOUNTS)
    return run_replay(
        tables.maintain_current_rows(Warehouse.scratch(spark), replay.stream, ACCOUNTS),
        replay,
    )


def stream_fct_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the raw tables, then upsert directly from the CDC topic."""
    warehouse = Export(spark, data_dir).seed_raw_tables(Warehouse.scratch(spark))
    rebuild_dim_accounts(
        warehouse, get_current_state(warehouse.raw_log(ACCOUNTS), ACCOUNTS)
    )
    replay = _message_replay(spark, data_dir)
    return run_replay(tables.live_fact(warehouse, replay.stream), replay)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full SCD Type 2 customer history, splitting versions on late-arriving events."""
    replay = _raw_replay(spark, data_dir, CUSTOMERS)
    return run_replay(
        tables.maintain_history(Warehouse.scratch(spark), replay.stream, CUSTOMERS),
        replay,
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream so that each change appears exactly once."""
    replay = _raw_replay(spark, data_dir, TRANSACTIONS)
    return run_replay(
        tables.append_deduplicated_changes(
            Warehouse.scratch(spark), replay.stream, TRANSACTIONS
        ),
        replay,
    )


def stream_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CDC insert, update and delete counts and lag per table and 30-minute window."""
    replay = _message_replay(spark, data_dir)
    return run_replay(
        totals.change_volume(Warehouse.scratch(spark), replay.stream), replay
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transaction totals, retracting old values on updates and deletes."""
    replay = _raw_replay(spark, data_dir, TRANSACTIONS)
    return run_replay(
        totals.daily_totals(Warehouse.scratch(spark), replay.stream), replay
    )


def stream_posting_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match balance updates to their transactions across two streams."""
    accounts = _raw_replay(spark, data_dir, ACCOUNTS)
    transactions = _raw_replay(spark, data_dir, TRANSACTIONS)
    job = watches.posting_pairs(
        Warehouse.scratch(spark), accounts.stream, transactions.stream
    )
    return run_replay(job, accounts, transactions)


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more new transactions per account, each within minutes of the last."""
    replay = _raw_replay(spark, data_dir, TRANSACTIONS)
    return run_replay(
        watches.account_bursts(Warehouse.scratch(spark), replay.stream), replay
    )


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that stayed pending for more than two days."""
    replay = _raw_replay(spark, data_dir, TRANSACTIONS)
    return run_replay(
        watches.pending_timeouts(Warehouse.scratch(spark), replay.stream), replay
    )


def _raw_replay(spark: SparkSession, data_dir: str, table: SourceTable) -> Replay:
    return Replay.evenly(Export(spark, data_dir).raw_log(table), "ingested_at")


def _message_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.evenly(Export(spark, data_dir).messages(), "msg_ts")
