"""History and time travel queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.functions.times import timestamp_literal
from ledgerwake.jobs import history as jobs
from ledgerwake.operators import scd2
from ledgerwake.plans import histories, marts, time_travel
from ledgerwake.plans.events import filter_by_ingestion_time, change_events
from ledgerwake.plans.staging import get_current_state
from ledgerwake.queries import dates
from ledgerwake.schema import SourceTable
from ledgerwake.sources.exports import Export
from ledgerwake.sources.warehouse import Warehouse


def customers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer SCD2 history after three weekly snapshots."""
    return _run_weekly_snapshots(spark, data_dir, CUSTOMERS)


def accounts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account SCD2 history after three weekly snapshots."""
    return _run_weekly_snapshots(spark, data_dir, ACCOUNTS)


def _run_weekly_snapshots(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    raw = Export(spark, data_dir).raw_log(table)
    warehouse = Warehouse.scratch(spark)
    for cutoff in dates.RUN_CUTOFFS:
        history = jobs.Snapshot(
            warehouse, table, filter_by_ingestion_time(raw, before=cutoff), cutoff
        ).record()
    return history.read().drop("recorded_at")


def snapshot_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a customer snapshot against one taken after two weeks.

    A row flagged as changed with identical attributes would create a redundant SCD2 version.
    """
    raw = Export(spark, data_dir).raw_log(CUSTOMERS)
    key = CUSTOMERS.key
    previous = get_current_state(
        filter_by_ingestion_time(raw, before=dates.THIRD_WEEK_START), CUSTOMERS
    )
    history = scd2.open_versions(
        previous, key, timestamp_literal(dates.THIRD_WEEK_START)
    )
    current = get_current_state(raw, CUSTOMERS).filter(f"{key} is not null")
    attributes_match = " and ".join(
        f"{name} <=> open_version.{name}" for name in CUSTOMERS.attributes
    )
    return scd2.compare_with_history(current, history, key).selectExpr(
        key,
        "change_kind",
        "open_version.valid_from",
        "last_updated_at",
        f"if(open_version is null, null, not ({attributes_match})) as attributes_differ",
    )


def accounts_snapshot_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history after three snapshots that close deleted accounts' versions."""
    raw = Export(spark, data_dir).raw_log(ACCOUNTS)
    warehouse = Warehouse.scratch(spark)
    for run_at in (dates.SECOND_WEEK_START, dates.THIRD_WEEK_START, dates.RAW_END):
        ingested = filter_by_ingestion_time(raw, before=run_at)
        history = jobs.take_snapshot_with_deletes(warehouse, ACCOUNTS, ingested, run_at)
    return history.read()


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the account history exactly as scheduled hourly snapshots would have recorded it."""
    export = Export(spark, data_dir)
    history = jobs.backfill_history(
        Warehouse.scratch(spark), ACCOUNTS, export.raw_log(ACCOUNTS), export.job_runs()
    )
    return history.read().drop("last_updated_at", "scd_id", "updated_at")


def accounts_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account history from every event, including versions that snapshots miss."""
    history = histories.build_full_history(
        Export(spark, data_dir).raw_log(ACCOUNTS), ACCOUNTS
    )
    return (
        Warehouse.scratch(spark).gold("accounts_full_history").replace(history).read()
    )


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each customer's city, state and country."""
    raw = Export(spark, data_dir).raw_log(CUSTOMERS)
    history = histories.build_tracked_history(
        raw, CUSTOMERS, ["city", "state", "country"]
    )
    return (
        Warehouse.scratch(spark)
        .gold("customer_location_history")
        .replace(history)
        .read()
    )


def accounts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point-in-time account state as known then and as known now, flagging restatements."""
    raw = Export(spark, data_dir).raw_log(ACCOUNTS)
    return time_travel.restate_accounts(raw, dates.STATEMENT_AS_OF)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's net insert, update or delete for week two; store the full images."""
    raw = Export(spark, data_dir).raw_log(ACCOUNTS)
    changes = time_travel.net_changes(
        raw, ACCOUNTS, dates.SECOND_WEEK_START, dates.THIRD_WEEK_START
    )
    stored = (
        Warehouse.scratch(spark).gold("accounts_net_changes").replace(changes).read()
    )
    output_columns = [
        f"{side}.{name} as {side}_{name}"
        for name in ("customer_id", "account_status", "balance")
        for side in ("old", "new")
    ]
    return stored.selectExpr("account_id", "net_op", *output_columns, "event_count")


def fct_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with point-in-time owner, status and country, plus the current owner."""
    raw = Export(spark, data_dir).raw_logs()
    account_owners = get_current_state(raw[ACCOUNTS], ACCOUNTS, ["customer_id"])
    fields = ["account_id", "transaction_ts", "amount"]
    return time_travel.enrich_point_in_time(
        marts.fct_transactions(raw[TRANSACTIONS], account_owners, fields), raw
    )


def daily_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's closing balance for every captured day, stored in daily partitions."""
    return jobs.store_daily_balances(
        Warehouse.scratch(spark),
        Export(spark, data_dir).raw_log(ACCOUNTS),
        dates.CAPTURE_START.date(),
        dates.LAST_RAW_DAY,
    ).read()


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods in which an account's balance was negative."""
    return histories.overdraft_episodes(Export(spark, data_dir).raw_log(ACCOUNTS))


def pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and time to resolution of each pending transaction."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    fields = ["account_id", "transaction_type", "amount", "status"]
    return histories.settlements(change_events(raw, TRANSACTIONS, fields))
