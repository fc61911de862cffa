"""Pipeline audits from the source database to the marts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TABLES, TRANSACTIONS
from ledgerwake.operators.frames import union_all
from ledgerwake.plans import audits, schedule
from ledgerwake.plans.marts import Marts
from ledgerwake.schema import Kind
from ledgerwake.sources.exports import Export

LOOKBACK_HOURS = (0, 1, 6, 24, 72, 168, 336)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose rows differ between the marts and the source database."""
    export = Export(spark, data_dir)
    return union_all(
        audits.reconcile_with_source(export.source(table), mart, table)
        for table, mart in zip(TABLES, Marts.from_raw(export.raw_logs()), strict=True)
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's balance changes that are not explained by completed transactions."""
    return audits.balance_reconciliation(Export(spark, data_dir).raw_logs())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic offset ranges that are missing from the raw tables."""
    return audits.offset_gaps(Export(spark, data_dir).raw_logs())


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account events whose before image differs from the previous event's after image."""
    return audits.chain_breaks(
        Export(spark, data_dir).raw_log(ACCOUNTS), ACCOUNTS
    ).selectExpr(
        "* except (expected, found)",
        "expected.balance as expected_balance",
        "found.balance as found_balance",
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to customers' personal details, with the change time and old and new values."""
    pii_columns = [
        field.name for field in CUSTOMERS.fields if field.kind in (Kind.TEXT, Kind.DATE)
    ]
    return audits.get_column_changes(
        Export(spark, data_dir).raw_log(CUSTOMERS), CUSTOMERS, pii_columns
    )


def high_water_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that a strict high-water mark misses or leaves stale across refreshes."""
    export = Export(spark, data_dir)
    return schedule.high_water_losses(
        export.raw_log(TRANSACTIONS), _load_refresh_calendar(export)
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events skipped by a strict high-water mark that each lookback window would recover."""
    export = Export(spark, data_dir)
    raw = export.raw_logs()[TRANSACTIONS]
    return schedule.lookback_coverage(
        raw, _load_refresh_calendar(export), LOOKBACK_HOURS
    )


def late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and accounts that arrived after their first child row, with the delay."""
    raw = Export(spark, data_dir).raw_logs()
    return union_all(
        audits.late_parents(raw, table, field.name)
        for table in TABLES
        for field in table.fields
        if field.parent
    )


def deleted_rows_in_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows deleted at the source that remain in the marts because staging ignores deletes."""
    raw = Export(spark, data_dir).raw_logs()
    return union_all(
        audits.find_deleted_keys_in_staging(df, table) for table, df in raw.items()
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that were re-uploaded under a new name and would be loaded twice."""
    return audits.repeated_uploads(Export(spark, data_dir).landing_lines())


def stranded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed landing files and load delays if each run loads only its date partition."""
    export = Export(spark, data_dir)
    return schedule.stranded_files(
        export.landing_lines(), _load_refresh_calendar(export)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's new row count and staleness at every refresh."""
    export = Export(spark, data_dir)
    return schedule.source_freshness(export.raw_logs(), _load_refresh_calendar(export))


def _load_refresh_calendar(export: Export) -> schedule.RunCalendar:
    return schedule.RunCalendar(export.job_runs(), "refresh")
