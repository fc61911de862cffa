"""Table maintenance. A rewrite that conflicts with a concurrent load fails and can be retried."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgerwake.banking import CUSTOMERS, TABLES
from ledgerwake.plans import change_log
from ledgerwake.schema import RawLogs, SourceTable
from ledgerwake.session import run_concurrently
from ledgerwake.sources.tables import Table
from ledgerwake.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


def store_change_log(warehouse: Warehouse, raw: RawLogs) -> Table:
    """Store the deduplicated, sequenced change log and write unusable rows to a separate table."""
    log_table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver("change_log").replace(
            change_log.build_deduplicated_log(raw)
        ),
        lambda: warehouse.silver("unusable_rows").replace(
            change_log.unusable_rows(raw)
        ),
    )
    return log_table


def compact_raw_tables(warehouse: Warehouse, keep_since: datetime) -> None:
    """Deduplicate the raw tables and drop superseded events that arrived before ``keep_since``.

    Compaction does not affect the marts, but it does change histories built from every event.
    """

    def compact(table: SourceTable) -> None:
        warehouse.raw(table).rewrite(
            lambda df: change_log.compact_raw_log(df, table, keep_since)
        )

    run_concurrently(warehouse.spark, *[partial(compact, table) for table in TABLES])


def erase_deleted_customers(warehouse: Warehouse) -> Table:
    """Redact deleted customers' PII in bronze, silver and gold; return a table of those customers.

    Histories and logs are redacted without adding, merging or removing rows. The raw table
    identifies deleted customers, so it is redacted last and the next run can finish an interrupted
    one.

    Earlier table versions are removed only if this run wrote them. The operator must remove the
    landing files and any versions from other runs; ``Warehouse.unused_paths`` lists those versions.
    """
    deleted_df = change_log.find_deleted_customers(warehouse.raw_log(CUSTOMERS))
    erased_customers = warehouse.silver("erased_customers").replace(deleted_df)

    def redact_table(table: Table, redact_fn: Callable[..., DataFrame]) -> None:
        table.rewrite(
            partial(redact_fn, customers=erased_customers.read())
        ).remove_own_earlier_rows()

    def redact_if_pii(table: Table) -> None:
        columns = set(table.read().columns)
        if {"table_name", "after_json"} <= columns:
            redact_table(table, change_log.without_personal_data)
        elif CUSTOMERS.key in columns and columns.intersection(change_log.PII_COLUMNS):
            redact_table(table, change_log.without_personal_columns)

    tables = [
        table
        for layer in (BRONZE, SILVER, GOLD)
        for table in warehouse.tables(layer).values()
    ]
    run_concurrently(
        warehouse.spark, *[partial(redact_if_pii, table) for table in tables]
    )
    redact_table(warehouse.raw(CUSTOMERS), change_log.without_personal_data)
    return erased_customers
