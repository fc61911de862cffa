"""Build and maintain the stored star schema."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.functions.times import truncate_to_month
from ledgerwake.operators.incremental import superseding
from ledgerwake.operators.latest import latest_per_key
from ledgerwake.operators.merge import DELETED, MergeRule
from ledgerwake.operators.ranges import id_range_expr, collect_range_names
from ledgerwake.plans import marts
from ledgerwake.plans.events import keyed_events, staged_events
from ledgerwake.plans.staging import get_current_state, build_staging_models
from ledgerwake.schema import RawLogs
from ledgerwake.session import run_concurrently
from ledgerwake.sources.tables import HighWaterMarks, Table
from ledgerwake.sources.warehouse import GOLD, SILVER, Warehouse, publish_view

_HIGH_WATER_MARK_KEY = "high water"


def publish_staging(raw: RawLogs) -> dict[str, DataFrame]:
    """Publish the three staging views and return them by name."""
    return {
        name: publish_view(SILVER, name, df)
        for name, df in build_staging_models(raw).items()
    }


def build_marts(
    warehouse: Warehouse,
    raw: RawLogs,
    full_refresh: bool = False,
    lookback: timedelta | None = None,
) -> marts.Marts:
    """Publish staging, rebuild both dimensions, and merge or fully refresh the fact table."""
    staging = publish_staging(raw)

    def build_accounts_and_fact() -> tuple[DataFrame, DataFrame]:
        accounts_df = rebuild_dim_accounts(warehouse, staging["stg_accounts"]).read()
        if full_refresh:
            return (
                accounts_df,
                rebuild_fact(warehouse, raw[TRANSACTIONS], accounts_df).read(),
            )
        return (
            accounts_df,
            merge_fact(warehouse, raw[TRANSACTIONS], accounts_df, lookback).read(),
        )

    customers_df, accounts_and_fact = run_concurrently(
        warehouse.spark,
        lambda: rebuild_dim_customers(warehouse, staging["stg_customers"]).read(),
        build_accounts_and_fact,
    )
    models = marts.Marts(customers_df, *accounts_and_fact)
    for name, df in models.by_name().items():
        publish_view(GOLD, name, df)
    return models


def build_model(warehouse: Warehouse, raw: RawLogs, model: str) -> Table:
    """Update a single star schema table from the current staging data."""
    accounts_df = get_current_state(raw[ACCOUNTS], ACCOUNTS)
    match model:
        case "dim_customers":
            return rebuild_dim_customers(
                warehouse, get_current_state(raw[CUSTOMERS], CUSTOMERS)
            )
        case "dim_accounts":
            return rebuild_dim_accounts(warehouse, accounts_df)
        case "fct_transactions":
            return merge_fact(warehouse, raw[TRANSACTIONS], accounts_df)
    raise ValueError(f"model must be one of {marts.Marts._fields}, not {model!r}")


def read_marts(warehouse: Warehouse) -> marts.Marts:
    """Read the latest published star schema tables."""
    return marts.Marts(*[warehouse.gold(name).read() for name in marts.Marts._fields])


def rebuild_dim_customers(warehouse: Warehouse, stg_customers_df: DataFrame) -> Table:
    """Overwrite the customer dimension."""
    return warehouse.gold("dim_customers").replace(
        marts.with_full_name(stg_customers_df)
    )


def rebuild_dim_accounts(warehouse: Warehouse, stg_accounts_df: DataFrame) -> Table:
    """Overwrite the account dimension."""
    return warehouse.gold("dim_accounts").replace(stg_accounts_df)


def rebuild_fact(warehouse: Warehouse, raw: DataFrame, accounts_df: DataFrame) -> Table:
    """Rebuild the fact table from all raw transaction events, ignoring its existing rows."""
    fact_df = marts.fct_transactions(raw, accounts_df)
    fact_table = warehouse.gold("fct_transactions")
    return fact_table.write_ranges(
        fact_df, _fact_merge_rule().ranged_by, marks=_advance_high_water_mark
    )


def merge_fact(
    warehouse: Warehouse,
    raw: DataFrame,
    accounts_df: DataFrame,
    lookback: timedelta | None = None,
    run_no: int | None = None,
) -> Table:
    """Merge events above the fact table's high-water mark. The first run merges all events.

    The mark is committed with the fact rows, and only affected ID ranges are read. It is based on
    change time, so a late-arriving event at or below it is permanently skipped.
    ``lookback`` also includes events within that interval before the mark (inclusive). Events with
    a null ID are then excluded, since every overlapping run would insert them again.
    ``run_no`` is stored as ``last_run`` on the rows written; if used, every run must pass it.
    """
    fact_table = warehouse.gold("fct_transactions")
    high_water_mark = fact_table.version().marks.get(_HIGH_WATER_MARK_KEY)
    if high_water_mark is not None:
        raw = marts.filter_above_high_water_mark(raw, high_water_mark, lookback)
    changes_df = marts.fct_transactions(raw, accounts_df)
    if lookback is not None:
        changes_df = changes_df.filter("transaction_id is not null")
    if run_no is not None:
        changes_df = changes_df.withColumn("last_run", lit(run_no))
    return fact_table.upsert(
        changes_df,
        _fact_merge_rule(),
        partial(_advance_high_water_mark, so_far=high_water_mark),
    )


def _fact_merge_rule() -> MergeRule:
    """Return the fact table's merge rule, which keys rows with a null ID by change time.

    An incoming null-ID row is above the high-water mark, so it matches no existing row and is
    inserted, as in SQL MERGE.
    """
    merge_keys = ["transaction_id", "if(transaction_id is null, ingested_at, null)"]
    return MergeRule(merge_keys, id_range_expr("transaction_id"))


def _advance_high_water_mark(
    written_df: DataFrame, so_far: int | None = None
) -> HighWaterMarks:
    batch_mark = marts.get_high_water_mark(written_df)
    return {
        _HIGH_WATER_MARK_KEY: batch_mark if so_far is None else max(batch_mark, so_far)
    }


def repair_owners(warehouse: Warehouse, raw_accounts_df: DataFrame) -> DataFrame:
    """Update fact rows with their account's current owner and return the repaired rows."""
    fact_table = warehouse.gold("fct_transactions")
    owners_df = get_current_state(raw_accounts_df, ACCOUNTS, ["customer_id"])
    corrected_df = marts.with_corrected_owner(fact_table.read(), owners_df)
    repairs_df = warehouse.silver("owner_repairs").replace(corrected_df).read()
    fact_table.upsert(repairs_df.drop("old_customer_id"), _fact_merge_rule())
    return repairs_df


def merge_dim_customers(
    warehouse: Warehouse, batch_df: DataFrame, batch_no: int
) -> Table:
    """Upsert a raw batch into the incremental customer dimension without reading earlier batches.

    Each row stores its event's ``position``, so late or replayed batches never replace newer data.
    """
    events_df = staged_events(
        batch_df, CUSTOMERS, [CUSTOMERS.key, *CUSTOMERS.attributes]
    )
    latest_df = latest_per_key(events_df, [CUSTOMERS.key])
    changes_df = marts.with_full_name(
        latest_df.withColumnRenamed("changed_at", "last_updated_at")
    )
    return warehouse.gold("dim_customers_incremental").upsert(
        changes_df.withColumn("batch_no", lit(batch_no)),
        MergeRule([CUSTOMERS.key], id_range_expr(CUSTOMERS.key), order="position"),
    )


def merge_transactions_replica(warehouse: Warehouse, batch_df: DataFrame) -> Table:
    """Merge a batch of raw rows into the transactions replica, partitioned by month and ID range.

    Only affected partitions are rewritten. A narrow index table tracks each ID's month and latest
    event, including deletes, so a late-arriving event cannot restore a deleted row.
    """
    key = TRANSACTIONS.key
    replica = warehouse.silver("transactions_mirror")
    events_df = keyed_events(batch_df, TRANSACTIONS, TRANSACTIONS.attributes).select(
        *TRANSACTIONS.columns,
        "changed_at",
        truncate_to_month("transaction_ts").alias("txn_month"),
        expr("op = 'd'").alias(DELETED),
        "position",
    )
    index = warehouse.state("transactions_mirror_index")
    rule = MergeRule([key], f"concat_ws('_', txn_month, {id_range_expr(key)})")
    with superseding(events_df, index, key, remember=["txn_month"]) as changes_df:
        previous_df = changes_df.filter("old is not null").select(key, "old.txn_month")
        updates_df = changes_df.filter(f"old is not null or not {DELETED}").withColumn(
            "txn_month", expr(f"if({DELETED}, old.txn_month, txn_month)")
        )
        replica.upsert(
            updates_df.drop("position", "old"),
            rule,
            leaving=collect_range_names(previous_df, rule.ranged_by),
        )
    return replica
