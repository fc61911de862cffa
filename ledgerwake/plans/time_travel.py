"""Point-in-time queries over the CDC logs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from ledgerwake.banking import ACCOUNTS, CUSTOMERS
from ledgerwake.functions.times import to_epoch_ms
from ledgerwake.operators.joins import as_of_join
from ledgerwake.operators.latest import earliest_per_key
from ledgerwake.plans.events import (
    filter_by_ingestion_time,
    change_events,
    filter_changed_before,
    deduplicate_events,
    keyed_events,
    get_live_rows,
)
from ledgerwake.schema import RawLogs, SourceTable


def restate_accounts(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Compare actual account state just before ``as_of`` with the state ingested by then."""
    fields = ["customer_id", "account_status", "balance"]

    def get_account_states(df: DataFrame, alias: str) -> DataFrame:
        live = get_live_rows(
            change_events(filter_changed_before(df, as_of), ACCOUNTS, fields),
            "account_id",
        )
        return live.select("account_id", struct(*fields).alias(alias))

    actual = get_account_states(raw, "actual")
    known = get_account_states(filter_by_ingestion_time(raw, before=as_of), "known")
    return actual.join(known, "account_id", "full").selectExpr(
        "account_id",
        "actual is not null as existed",
        *[f"actual.{name}" for name in fields],
        "known is not null as was_known",
        "known.account_status as known_status",
        "known.balance as known_balance",
        """actual is null or known is null or not actual.balance <=> known.balance
           or not actual.account_status <=> known.account_status as restated""",
    )


def net_changes(
    raw: DataFrame, table: SourceTable, start: datetime, end: datetime
) -> DataFrame:
    """Return one net insert, update or delete per key for the period ``[start, end)``.

    ``old`` and ``new`` hold the staged attributes at the start and end, and ``before_json`` and
    ``after_json`` hold the full row images. Keys with no net change are omitted.
    """
    events = deduplicate_events(
        keyed_events(filter_changed_before(raw, end), table, table.attributes),
        table.key,
        struct(*table.attributes).alias("attributes"),
        "after_json",
    )
    in_period = col("source_ts_ms") >= to_epoch_ms(start)
    state = when(col("op") != "d", struct("attributes", "after_json"))

    def get_latest_state(condition: Column) -> Column:
        return max_by(state, when(condition, col("position")))

    boundary_states = events.groupBy(table.key).agg(
        get_latest_state(~in_period).alias("first"),
        get_latest_state(lit(True)).alias("last"),
        count_if(in_period).alias("event_count"),
    )
    return boundary_states.filter(
        "not first.attributes <=> last.attributes"
    ).selectExpr(
        table.key,
        "case when first is null then 'c' when last is null then 'd' else 'u' end as net_op",
        "first.attributes as old",
        "last.attributes as new",
        "first.after_json as before_json",
        "last.after_json as after_json",
        "event_count",
    )


def enrich_point_in_time(fact: DataFrame, raw: RawLogs) -> DataFrame:
    """Enrich transactions with the owner, status, balance and country as of transaction time."""
    transactions = fact.selectExpr(
        "transaction_id",
        "account_id",
        "transaction_ts",
        "amount",
        "customer_id as current_customer_id",
    )
    fields = ["customer_id", "account_status", "balance"]
    accounts = _timeline(raw[ACCOUNTS], ACCOUNTS, fields)
    joined = as_of_join(
        transactions, accounts, "account_id", "transaction_ts", "account"
    )
    with_account = joined.selectExpr(
        *transactions.columns, *[f"account.{name} as {name}_then" for name in fields]
    )
    customers = _timeline(raw[CUSTOMERS], CUSTOMERS, ["country"])
    with_customer = as_of_join(
        with_account, customers, "customer_id_then", "transaction_ts", "customer"
    )
    return with_customer.selectExpr(
        *with_account.columns, "customer.country as country_then"
    )


def _timeline(raw: DataFrame, table: SourceTable, fields: Sequence[str]) -> DataFrame:
    """Build a table's state history for ``as_of_join``. A delete sets all state fields to null.

    Rows from the initial CDC snapshot are backdated to the minimum timestamp.
    """
    state_sql = ", ".join(f"if(op = 'd', null, {name}) as {name}" for name in fields)
    states = change_events(raw, table, fields).selectExpr(
        f"{table.key} as key",
        "op",
        "position",
        "source_ts_ms as since_ms",
        f"struct({state_sql}) as state",
    )
    snapshot_states = earliest_per_key(states, ["key"]).filter("op = 'r'")
    backdated = snapshot_states.withColumn("since_ms", lit(to_epoch_ms(datetime.min)))
    return states.unionByName(backdated).drop("op")
