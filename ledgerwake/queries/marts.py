"""Staging views and the star schema, built by full refresh or incrementally."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.jobs import marts as jobs
from ledgerwake.plans import marts, staging
from ledgerwake.plans.events import filter_by_ingestion_time
from ledgerwake.queries.dates import BATCH_PERIODS, THIRD_WEEK_START
from ledgerwake.session import materialize
from ledgerwake.sources.exports import Export
from ledgerwake.sources.warehouse import SILVER, Warehouse, publish_view

LOOKBACK = timedelta(hours=24)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest row image of each customer as the view ``stg_customers``."""
    raw = Export(spark, data_dir).raw_log(CUSTOMERS)
    return publish_view(
        SILVER, "stg_customers", staging.get_current_state(raw, CUSTOMERS)
    )


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest row image of each account as the view ``stg_accounts``."""
    raw = Export(spark, data_dir).raw_log(ACCOUNTS)
    return publish_view(
        SILVER, "stg_accounts", staging.get_current_state(raw, ACCOUNTS)
    )


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all typed transaction events as the view ``stg_transactions``."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    return publish_view(SILVER, "stg_transactions", staging.stg_transactions(raw))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after a full refresh overwrites an earlier build."""
    raw = Export(spark, data_dir).raw_log(CUSTOMERS)
    warehouse = Warehouse.scratch(spark)
    for cutoff in (THIRD_WEEK_START, None):
        current = staging.get_current_state(
            filter_by_ingestion_time(raw, before=cutoff), CUSTOMERS
        )
        dimension = jobs.rebuild_dim_customers(warehouse, current)
    return dimension.read()


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after a full refresh overwrites an earlier build."""
    raw = Export(spark, data_dir).raw_log(ACCOUNTS)
    warehouse = Warehouse.scratch(spark)
    for cutoff in (THIRD_WEEK_START, None):
        current = staging.get_current_state(
            filter_by_ingestion_time(raw, before=cutoff), ACCOUNTS
        )
        dimension = jobs.rebuild_dim_accounts(warehouse, current)
    return dimension.read()


def dim_customers_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after merging three weekly batches and replaying the second."""
    raw = Export(spark, data_dir).raw_log(CUSTOMERS)
    warehouse = Warehouse.scratch(spark)
    for batch_no in (1, 2, 3, 2):
        batch = filter_by_ingestion_time(raw, *BATCH_PERIODS[batch_no - 1])
        dimension = jobs.merge_dim_customers(warehouse, batch, batch_no)
    return dimension.read().drop("position")


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction fact table after its initial build."""
    return jobs.rebuild_fact(
        Warehouse.scratch(spark), *_load_fact_inputs(spark, data_dir)
    ).read()


def fct_transactions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from two weeks of events, then merge those above its high-water mark."""
    warehouse = Warehouse.scratch(spark)
    jobs.merge_fact(warehouse, *_load_fact_inputs(spark, data_dir, THIRD_WEEK_START))
    return jobs.merge_fact(warehouse, *_load_fact_inputs(spark, data_dir)).read()


def fct_transactions_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both fact merges with a 24-hour lookback; ``last_run`` is the run that wrote each row."""
    warehouse = Warehouse.scratch(spark)
    jobs.merge_fact(
        warehouse,
        *_load_fact_inputs(spark, data_dir, THIRD_WEEK_START),
        LOOKBACK,
        run_no=1
    )
    fact = jobs.merge_fact(
        warehouse, *_load_fact_inputs(spark, data_dir), LOOKBACK, run_no=2
    )
    return fact.read()


def fct_owner_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows whose customer is backfilled or reassigned from current accounts.

    The fact table is built from the first two weeks of events.
    """
    warehouse = Warehouse.scratch(spark)
    jobs.rebuild_fact(warehouse, *_load_fact_inputs(spark, data_dir, THIRD_WEEK_START))
    return jobs.repair_owners(
        warehouse, Export(spark, data_dir).raw_log(ACCOUNTS)
    ).selectExpr(
        "transaction_id",
        "account_id",
        "old_customer_id",
        "customer_id as new_customer_id",
        "if(old_customer_id is null, 'filled', 'reassigned') as reason",
    )


def merge_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge actions (insert, update or skip) for events after the first two weeks."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    fact = marts.get_latest_transactions(
        filter_by_ingestion_time(raw, before=THIRD_WEEK_START), ["status", "amount"]
    )
    target = materialize(fact.drop("position"), "fact")
    return marts.preview_merge(
        target, filter_by_ingestion_time(raw, since=THIRD_WEEK_START)
    )


def transactions_mirror_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-partitioned transactions replica after merging three weekly batches."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    warehouse = Warehouse.scratch(spark)
    for period in BATCH_PERIODS:
        replica = jobs.merge_transactions_replica(
            warehouse, filter_by_ingestion_time(raw, *period)
        )
    return replica.read()


def _load_fact_inputs(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the raw transaction events and the account owners as of ``cutoff``."""
    export = Export(spark, data_dir)
    accounts = filter_by_ingestion_time(export.raw_log(ACCOUNTS), before=cutoff)
    owners = staging.get_current_state(accounts, ACCOUNTS, ["customer_id"])
    return filter_by_ingestion_time(export.raw_log(TRANSACTIONS), before=cutoff), owners
