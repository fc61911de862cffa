"""Write requests against the source tables: defaults, constraints and postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwake.banking import ACCOUNTS, TABLES, TRANSACTIONS
from ledgerwake.functions.times import timestamp_literal
from ledgerwake.jobs import source_writes
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.joins import lookup_join
from ledgerwake.plans import writes
from ledgerwake.queries.dates import LATER_SHIFTS
from ledgerwake.sources.exports import Export
from ledgerwake.sources.warehouse import Warehouse


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find write requests that set an enum column to a value outside its accepted values."""
    requests = Export(spark, data_dir).write_requests()
    return union_all(
        writes.find_value_violations(requests, table)
        for table in (ACCOUNTS, TRANSACTIONS)
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find write requests that exceed a column's maximum length or decimal bounds."""
    requests = Export(spark, data_dir).write_requests()
    return union_all(writes.find_bound_violations(requests, table) for table in TABLES)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to each insert's omitted columns and return the columns that have defaults."""
    requests = Export(spark, data_dir).write_requests()
    with_defaults = union_all(writes.with_defaults(requests, table) for table in TABLES)
    return with_defaults.filter("given is not null").select(
        "request_id",
        "table_name",
        "account_status",
        "balance",
        "currency",
        "status",
        "created_at",
        "opened_at",
        "updated_at",
        "transaction_ts",
        "defaulted",
    )


def constrained_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, enforcing all source constraints; return each request's outcome."""
    export = Export(spark, data_dir)
    warehouse = export.seed_source_tables(Warehouse.scratch(spark))
    return source_writes.validate_and_insert(warehouse, export.write_requests()).drop(
        "verb"
    )


def constrained_update_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates and deletes, enforcing all source constraints; return each one's outcome."""
    export = Export(spark, data_dir)
    warehouse = export.seed_source_tables(Warehouse.scratch(spark))
    return source_writes.validate_and_apply_changes(warehouse, export.write_requests())


def post_balance_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply signed balance deltas in order and return one completed transaction per posting."""
    export = Export(spark, data_dir)
    warehouse = export.seed_source_tables(Warehouse.scratch(spark), [ACCOUNTS])
    transactions = source_writes.post_balances(
        warehouse, export.postings(), check_types=False
    )
    return transactions.drop("transaction_id")


def posting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with their account balances after three posting batches and a retry."""
    export = Export(spark, data_dir)
    warehouse = export.seed_source_tables(
        Warehouse.scratch(spark), [ACCOUNTS, TRANSACTIONS]
    )
    batch_index = sum(
        (col("posted_at") >= timestamp_literal(start)).cast("int")
        for start in LATER_SHIFTS
    )
    for batch in (0, 1, 2, 1):
        source_writes.post_balances(
            warehouse, export.postings().filter(batch_index == batch)
        )
    posting_ids = (
        warehouse.source(source_writes.BOOKED)
        .read()
        .select("transaction_id", "posting_id")
    )
    transactions = warehouse.source_rows(TRANSACTIONS).join(
        posting_ids, "transaction_id", "left"
    )
    closing_balances = warehouse.source_rows(ACCOUNTS).select(
        "account_id", "balance", "updated_at"
    )
    output_columns = [*TRANSACTIONS.columns, "posting_id", "balance", "updated_at"]
    return lookup_join(transactions, closing_balances, ["account_id"]).select(
        output_columns
    )
