"""Star schema marts: the customer and account dimensions and the transaction fact table."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.functions.times import epoch_ms, from_epoch_ms
from ledgerwake.operators.checks import KeyConstraint
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.latest import latest_per_key
from ledgerwake.plans.events import staged_events
from ledgerwake.plans.staging import get_current_state
from ledgerwake.schema import RawLogs

# Default when the fact table has no change timestamps: 1900-01-01 in epoch milliseconds.
INITIAL_HIGH_WATER_MARK_MS = -2_208_988_800_000

PRIMARY_KEYS = (
    KeyConstraint("dim_customers", "customer_id"),
    KeyConstraint("dim_accounts", "account_id"),
    KeyConstraint("fct_transactions", "transaction_id"),
)
FOREIGN_KEYS = (
    KeyConstraint("dim_accounts", "customer_id", parent="dim_customers"),
    KeyConstraint("fct_transactions", "account_id", parent="dim_accounts"),
)


class Marts(NamedTuple):
    """The star schema tables, either read from storage or computed on demand."""

    dim_customers: DataFrame
    dim_accounts: DataFrame
    fct_transactions: DataFrame

    @classmethod
    def from_raw(cls, raw: RawLogs, accounts: DataFrame | None = None) -> "Marts":
        """Build the marts as a full refresh, reusing ``accounts`` if provided."""
        customers = with_full_name(get_current_state(raw[CUSTOMERS], CUSTOMERS))
        if accounts is None:
            accounts = get_current_state(raw[ACCOUNTS], ACCOUNTS)
        return cls(customers, accounts, fct_transactions(raw[TRANSACTIONS], accounts))

    def by_name(self) -> dict[str, DataFrame]:
        return self._asdict()


def with_full_name(customers: DataFrame) -> DataFrame:
    """Add ``full_name`` after ``last_name``; it is null if either name is null."""
    enriched = customers.withColumn(
        "full_name", concat("first_name", lit(" "), "last_name")
    )
    return enriched.select(
        *_insert_column_after(customers.columns, "full_name", after="last_name")
    )


def get_latest_transactions(
    raw: DataFrame, attributes: Sequence[str] = TRANSACTIONS.attributes
) -> DataFrame:
    """Return each transaction's latest staged event, with its ``position`` and change timestamp."""
    events = staged_events(raw, TRANSACTIONS, [TRANSACTIONS.key, *attributes])
    return latest_per_key(events, [TRANSACTIONS.key]).withColumnRenamed(
        "changed_at", "ingested_at"
    )


def with_owner(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's current ``customer_id``; null for an unknown account."""
    enriched = lookup_join(
        transactions, accounts.select("account_id", "customer_id"), ["account_id"]
    )
    return enriched.select(
        *_insert_column_after(transactions.columns, "customer_id", after="account_id")
    )


def fct_transactions(
    raw: DataFrame,
    accounts: DataFrame,
    attributes: Sequence[str] = TRANSACTIONS.attributes,
) -> DataFrame:
    """Build one fact row per transaction in ``raw``, with the account's current owner."""
    return with_owner(
        get_latest_transactions(raw, attributes).drop("position"), accounts
    )


def get_high_water_mark(fact: DataFrame) -> int:
    """Return the fact table's latest change timestamp in epoch milliseconds.

    Returning a scalar lets filters on the raw table use Parquet predicate pushdown.
    """
    return fact.select(
        coalesce(epoch_ms("max(ingested_at)"), lit(INITIAL_HIGH_WATER_MARK_MS))
    ).first()[0]


def filter_above_high_water_mark(
    raw: DataFrame, mark_ms: int, lookback: timedelta | None = None
) -> DataFrame:
    """Keep rows strictly after ``mark_ms``, or at or after ``mark_ms - lookback`` if given."""
    if lookback is None:
        return raw.filter(col("source_ts_ms") > mark_ms)
    return raw.filter(
        col("source_ts_ms") >= mark_ms - lookback // timedelta(milliseconds=1)
    )


def preview_merge(fact: DataFrame, incoming: DataFrame) -> DataFrame:
    """Dry-run a merge of the ``incoming`` raw rows, returning the action for each transaction."""
    events = staged_events(
        incoming, TRANSACTIONS, ["transaction_id", "status", "amount"]
    )
    # The merge skips events with a null change timestamp, so rank them as the oldest here.
    reranked_events = events.withColumn(
        "position", col("position").dropFields("undated")
    )
    latest_events = latest_per_key(
        reranked_events.filter("transaction_id is not null"), ["transaction_id"]
    )
    target = fact.select("transaction_id", struct("status", "amount").alias("old"))
    high_water_mark = from_epoch_ms(str(get_high_water_mark(fact)))
    return (
        latest_events.join(target, "transaction_id", "left")
        .withColumn("mark", high_water_mark)
        .selectExpr(
            "transaction_id",
            """case when changed_at is null or changed_at <= mark then 'skip'
                    when old is null then 'insert' else 'update' end as merge_action""",
            "old is not null as in_target",
            "changed_at",
            "mark",
            "old.status as old_status",
            "status as new_status",
            "old.amount as old_amount",
            "amount as new_amount",
        )
    )


def with_corrected_owner(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return corrected fact rows and ``old_customer_id`` for accounts with a new non-null owner."""
    current_owners = accounts.filter("customer_id is not null").select(
        "account_id", "customer_id"
    )
    target = fact.withColumnRenamed("customer_id", "old_customer_id")
    joined = lookup_join(target, current_owners, ["account_id"], "inner")
    changed_rows = joined.filter("not old_customer_id <=> customer_id")
    return changed_rows.select(*fact.columns, "old_customer_id")


def _insert_column_after(columns: list[str], name: str, after: str) -> list[str]:
    insert_index = columns.index(after) + 1
    return [*columns[:insert_index], name, *columns[insert_index:]]
