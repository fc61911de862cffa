"""History tables built from CDC events rather than from snapshots.

Intervals are half-open, [start, end). Zero-length intervals are retained.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
)

from ledgerwake.banking import ACCOUNTS
from ledgerwake.functions.times import epoch_ms
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.latest import earliest_per_key
from ledgerwake.operators.ordered import next_value, row_number, run_number
from ledgerwake.plans.events import (
    scan_timeline,
    change_events,
    filter_changed_before,
    sample_events,
)
from ledgerwake.schema import SourceTable


def build_full_history(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Build SCD Type 2 history with one version per non-delete event, closed by the next event."""
    events = change_events(raw, table, table.attributes)
    sequenced_events = scan_timeline(
        events,
        [table.key],
        sample_events(raw, table),
        seq=row_number(),
        next=next_value("struct(op, changed_at)"),
    )
    return sequenced_events.filter("op != 'd'").selectExpr(
        table.key,
        *table.attributes,
        "seq",
        "changed_at as valid_from",
        "next.changed_at as valid_to",
        "case when next.op = 'd' then 'delete' when next.op != 'd' then 'change' end as closed_by",
    )


def build_tracked_history(
    raw: DataFrame, table: SourceTable, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, closing versions only on deletes or ``tracked_columns`` changes."""
    tracked_expr = f"if(op = 'd', null, struct({', '.join(tracked_columns)}))"
    versioned_events = scan_timeline(
        change_events(raw, table, tracked_columns),
        [table.key],
        sample_events(raw, table),
        run=run_number(tracked_expr),
        next_at=next_value("changed_at"),
    )
    return (
        versioned_events.filter("op != 'd'")
        .groupBy(
            table.key, col("run").cast("int").alias("version_no"), *tracked_columns
        )
        .agg(
            F.min("changed_at").alias("valid_from"),
            expr("if(count(next_at) = count(*), max(next_at), null) as valid_to"),
            count("*").alias("event_count"),
        )
    )


def overdraft_episodes(raw: DataFrame) -> DataFrame:
    """Group each account's consecutive negative-balance events into episodes with an outcome."""
    events = change_events(raw, ACCOUNTS, ["balance"]).filter(
        "op = 'd' or balance is not null"
    )
    sequenced_events = scan_timeline(
        events.withColumn("overdrawn", expr("op != 'd' and balance < 0")),
        ["account_id"],
        sample_events(raw, ACCOUNTS),
        run=run_number("nullif(overdrawn, false)"),
        next=next_value("struct(op, changed_at, overdrawn)"),
    )
    episodes = (
        sequenced_events.filter("overdrawn")
        .groupBy("account_id", col("run").cast("int").alias("episode_no"))
        .agg(
            F.min("changed_at").alias("started_at"),
            expr("max(next.changed_at) filter (where not next.overdrawn) as ended_at"),
            count("*").alias("event_count"),
            F.min("balance").alias("lowest_balance"),
            expr("max(next.op = 'd') filter (where not next.overdrawn) as deleted"),
        )
    )
    outcome = expr(
        "case when deleted then 'deleted' when not deleted then 'recovered' else 'open' end"
    )
    return episodes.withColumn("outcome", outcome).drop("deleted")


def compute_daily_balances(
    raw: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily closing, low and high balances per live account in an inclusive date range.

    Events are pre-aggregated to one row per account and day, with all earlier history assigned to
    the day before ``start_date``, so the date range bounds the size of each window partition.
    """
    baseline_date = start_date - timedelta(days=1)
    end_exclusive = end_date + timedelta(days=1)
    fields = ["customer_id", "account_status", "currency", "balance"]
    events = change_events(
        filter_changed_before(raw, datetime.combine(end_exclusive, time())),
        ACCOUNTS,
        fields,
    )
    daily_activity = events.groupBy(
        "account_id",
        expr(f"greatest(cast(changed_at as date), date'{baseline_date}') as day"),
    ).agg(
        F.max(struct("position", "op", *fields)).alias("closing"),
        F.min("balance").alias("low"),
        F.max("balance").alias("high"),
        count("*").alias("events"),
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    balance_intervals = daily_activity.withColumns(
        {
            "opening": lag(expr("if(closing.op = 'd', null, closing.balance)")).over(
                account_window
            ),
            "until": date_sub(
                coalesce(lead("day").over(account_window), lit(end_exclusive)), 1
            ),
        }
    )
    daily_balances = balance_intervals.filter("closing.op != 'd'").withColumn(
        "balance_date", explode(sequence("day", "until"))
    )
    return daily_balances.filter(col("balance_date") >= start_date).selectExpr(
        "account_id",
        "balance_date",
        "closing.customer_id",
        "closing.account_status",
        "closing.currency",
        "closing.balance as closing_balance",
        "if(balance_date = day, least(low, opening), closing.balance) as low_balance",
        "if(balance_date = day, greatest(high, opening), closing.balance) as high_balance",
        "if(balance_date = day, events, 0) as event_count",
    )


def settlements(events: DataFrame) -> DataFrame:
    """Find the first resolution of each pending transaction from deduplicated events.

    Returns the other fields of the first pending event, ``pending_at``, ``outcome``,
    ``resolved_at`` and ``wait_ms``. A transaction that is still unresolved has the outcome OPEN.
    """
    keys = ["transaction_id"]
    first_pending = earliest_per_key(
        events.filter("op != 'd' and status = 'PENDING'"), keys
    )
    terminal_events = events.filter(
        "op = 'd' or status in ('COMPLETED', 'FAILED')"
    ).selectExpr(
        *keys,
        "position",
        "if(op = 'd', 'DELETED', status) as outcome",
        "changed_at as resolved_at",
    )
    pending_positions = first_pending.selectExpr(*keys, "position as start")
    candidates = lookup_join(terminal_events, pending_positions, keys, "inner").filter(
        "position > start"
    )
    resolutions = earliest_per_key(candidates.drop("start"), keys).drop("position")
    return (
        first_pending.drop("op", "position", "source_ts_ms", "status")
        .withColumnRenamed("changed_at", "pending_at")
        .join(resolutions, keys, "left")
        .fillna({"outcome": "OPEN"})
        .withColumn("wait_ms", epoch_ms("resolved_at") - epoch_ms("pending_at"))
    )
