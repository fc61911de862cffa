"""Run data quality tests on the published marts and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwake.operators import checks
from ledgerwake.operators.frames import union_all
from ledgerwake.plans import profiling
from ledgerwake.plans.envelopes import IS_EXPECTED_SKIP, decode_messages
from ledgerwake.plans.marts import FOREIGN_KEYS, PRIMARY_KEYS, Marts
from ledgerwake.schema import RawLogs
from ledgerwake.sources.tables import Table
from ledgerwake.sources.warehouse import Warehouse


class QualityError(RuntimeError):
    """Raised when a data quality check fails. Already published data is not rolled back."""


def run_key_tests(warehouse: Warehouse, marts: Marts) -> DataFrame:
    """Run all eight primary and foreign key tests, then store and return the report."""
    report_df = checks.run_key_checks(marts.by_name(), PRIMARY_KEYS + FOREIGN_KEYS)
    return warehouse.gold("quality_report").replace(report_df).read()


def require_passed(report_df: DataFrame) -> None:
    """Raise ``QualityError`` listing the report's failed tests, if any."""
    failures = [
        f"{row.model}.{row.column_name} {row.check_name}: {row.failures}"
        for row in report_df.filter("not passed").collect()
    ]
    if failures:
        raise QualityError("; ".join(sorted(failures)))


def store_orphans(warehouse: Warehouse, marts: Marts) -> Table:
    """Store the primary key and unmatched foreign key of each row failing a relationship test."""
    models = marts.by_name()
    primary_key_by_model = {key.model: key.column for key in PRIMARY_KEYS}
    orphans_df = union_all(
        checks.find_orphan_rows(
            models[key.model], models[key.parent], key.column
        ).select(
            lit(key.model).alias("model"),
            lit(key.column).alias("column_name"),
            col(primary_key_by_model[key.model]).alias("row_id"),
            col(key.column).alias("missing_key"),
        )
        for key in FOREIGN_KEYS
    )
    return warehouse.gold("orphans").replace(orphans_df)


def quarantine_unreadable(warehouse: Warehouse, raw: RawLogs) -> Table:
    """Store a copy of the raw rows containing values that staging cannot cast."""
    unreadable_df = union_all(
        profiling.unreadable_rows(df, table) for table, df in raw.items()
    )
    return warehouse.bronze("unreadable_rows").replace(unreadable_df)


def require_readable(warehouse: Warehouse, raw: RawLogs) -> None:
    """Quarantine the rows with unreadable values, and raise ``QualityError`` if there are any."""
    quarantine = quarantine_unreadable(warehouse, raw)
    if row_count := quarantine.read().count():
        raise QualityError(
            f"{row_count} raw rows hold unreadable values; see {quarantine.path}"
        )


def store_skipped_messages(warehouse: Warehouse, messages_df: DataFrame) -> Table:
    """Store the reason for each skipped message, plus the raw key and value if it is malformed."""
    skipped_df = decode_messages(messages_df).filter("reason is not null")
    audit_df = skipped_df.selectExpr(
        "topic",
        "msg_partition",
        "msg_offset",
        "msg_ts",
        "reason",
        "octet_length(msg_value) as value_bytes",
        f"if({IS_EXPECTED_SKIP}, null, msg_key) as msg_key",
        f"if({IS_EXPECTED_SKIP}, null, msg_value) as msg_value",
    )
    return warehouse.bronze("skipped_messages").replace(audit_df)
