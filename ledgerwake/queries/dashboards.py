"""Exact reports over the star schema."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwake.banking import ACCOUNTS, TRANSACTIONS
from ledgerwake.operators.ordered import sample_rows
from ledgerwake.plans import dashboards
from ledgerwake.plans.marts import Marts, get_latest_transactions
from ledgerwake.plans.staging import get_current_state, stg_transactions
from ledgerwake.queries.dates import CAPTURE_START
from ledgerwake.session import materialize
from ledgerwake.sources.exports import Export


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by currency, month, country and account type, with subtotals."""
    return dashboards.transaction_rollup(_build_marts(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's holdings, activity and dormancy."""
    raw = Export(spark, data_dir).raw_logs()
    accounts = materialize(get_current_state(raw[ACCOUNTS], ACCOUNTS), "accounts")
    return dashboards.customer_summary(
        Marts.from_raw(raw, accounts), active_since=CAPTURE_START
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by dollar spend per customer country and month."""
    return dashboards.top_merchants(_build_marts(spark, data_dir))


def account_running_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines with a running total and trailing 24-hour activity."""
    raw = Export(spark, data_dir).raw_log(TRANSACTIONS)
    fields = ["account_id", "amount", "status", "transaction_ts"]
    sample = stg_transactions(sample_rows(raw))
    return dashboards.compute_running_activity(
        get_latest_transactions(raw, fields), sample
    )


def _build_marts(spark: SparkSession, data_dir: str) -> Marts:
    return Marts.from_raw(Export(spark, data_dir).raw_logs())
