"""Key constraint tests on the marts and data quality checks on the raw row images."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import CUSTOMERS, TRANSACTIONS
from ledgerwake.jobs import quality as jobs
from ledgerwake.jobs.marts import build_marts
from ledgerwake.operators.checks import find_duplicate_values
from ledgerwake.operators.frames import union_all
from ledgerwake.plans import profiling
from ledgerwake.plans.events import staged_events
from ledgerwake.plans.staging import get_current_state
from ledgerwake.sources.exports import Export
from ledgerwake.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and report the results of their eight key constraint tests."""
    warehouse = Warehouse.scratch(spark)
    return jobs.run_key_tests(
        warehouse, build_marts(warehouse, Export(spark, data_dir).raw_logs())
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and list accounts without a customer and transactions without an account."""
    warehouse = Warehouse.scratch(spark)
    marts = build_marts(warehouse, Export(spark, data_dir).raw_logs())
    return jobs.store_orphans(warehouse, marts).read()


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs and emails declared unique in the source but duplicated in staging."""
    raw = Export(spark, data_dir).raw_logs()
    checks = {
        ("stg_transactions", "transaction_id"): staged_events(
            raw[TRANSACTIONS], TRANSACTIONS, ["transaction_id"]
        ),
        ("stg_customers", "email"): get_current_state(
            raw[CUSTOMERS], CUSTOMERS, ["email"]
        ),
    }
    return union_all(
        find_duplicate_values(df, column).selectExpr(
            f"'{model}' as model",
            f"'{column}' as column_name",
            "string(value) as key_value",
            "occurrences",
        )
        for (model, column), df in checks.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw events whose after image is missing a required source column."""
    raw = Export(spark, data_dir).raw_logs()
    return union_all(
        profiling.find_missing_required(df, table) for table, df in raw.items()
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with values that staging cannot cast, and list those values."""
    raw = Export(spark, data_dir).raw_logs()
    quarantine = jobs.quarantine_unreadable(Warehouse.scratch(spark), raw)
    return profiling.summarize_unparseable_values(quarantine.read())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in the raw images to detect new columns and encodings."""
    return profiling.schema_drift(Export(spark, data_dir).raw_logs())
