"""Post signed amounts to account balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ledgerwake.banking import TRANSACTION_TYPES
from ledgerwake.functions.numbers import MONEY_TOTAL
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.ordered import (
    row_number,
    running_sum,
    sample_rows,
    prefix_scan,
    assign_slice,
)


def validate_postings(
    postings: DataFrame, accounts: DataFrame, check_types: bool
) -> DataFrame:
    """Deduplicate postings and add ``opening_balance`` and a rejection ``reason``, if any."""
    balances = accounts.selectExpr("account_id", "balance as opening_balance")
    is_valid_type = col("transaction_type").isin(*TRANSACTION_TYPES).eqNullSafe(True)
    reason = (
        when(col("delta").isNull(), "no_delta")
        .when(col("opening_balance").isNull(), "unknown_account")
        .when(~is_valid_type & check_types, "unknown_type")
    )
    return lookup_join(postings.distinct(), balances, ["account_id"]).withColumn(
        "reason", reason
    )


def build_posted_transactions(validated_postings: DataFrame) -> DataFrame:
    """Build one completed transaction per accepted posting, with exact before/after balances."""
    accepted = validated_postings.filter("reason is null")
    keys = ["account_id"]
    order_by = ["posted_at", "posting_id"]
    sliced = accepted.withColumn(
        "slice", assign_slice(sample_rows(accepted), order_by, keys)
    )
    running_totals = prefix_scan(
        sliced, keys, order_by, "slice", net=running_sum("delta")
    )
    return running_totals.selectExpr(
        "posting_id",
        "account_id",
        "transaction_type",
        "delta as amount",
        "merchant",
        "'COMPLETED' as status",
        "posted_at as transaction_ts",
        f"cast(opening_balance + net - delta as {MONEY_TOTAL}) as balance_before",
        f"cast(opening_balance + net as {MONEY_TOTAL}) as balance_after",
    )


def with_transaction_ids(transactions: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive transaction IDs after ``last_id``, ordered by timestamp and posting ID."""
    order_by = ["transaction_ts", "posting_id"]
    sliced = transactions.withColumn(
        "slice", assign_slice(sample_rows(transactions), order_by)
    )
    numbered = prefix_scan(sliced, [], order_by, "slice", number=row_number())
    return numbered.select(
        *transactions.columns, (col("number") + last_id).alias("transaction_id")
    )


def apply_closing_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return accounts with posted transactions, updating ``balance`` and ``updated_at``."""
    totals = transactions.groupBy("account_id").agg(
        F.sum("amount").alias("net"), F.max("transaction_ts").alias("last_posted_at")
    )
    column_updates = {
        "balance": expr(f"cast(balance + net as {MONEY_TOTAL})"),
        "updated_at": col("last_posted_at"),
    }
    return (
        accounts.join(totals, "account_id")
        .withColumns(column_updates)
        .select(accounts.columns)
    )
