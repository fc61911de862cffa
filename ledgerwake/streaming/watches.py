"""Streaming jobs that detect patterns across events: posting pairs, bursts and timeouts.

State is kept in Spark's state store, or in range-partitioned tables from which a batch reads only
the partitions its rows fall into. Batch cost therefore does not grow with the age of the stream,
even for very late rows. Writes record the batch's high-water marks, so replays are idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
)

from ledgerwake.banking import TRANSACTIONS
from ledgerwake.functions.numbers import MONEY_TOTAL, sum_money, to_money
from ledgerwake.functions.times import (
    MINUTE_MS,
    epoch_us,
    from_epoch_ms,
    time_bucket_from_ms,
)
from ledgerwake.operators.frames import held, union_all
from ledgerwake.operators.incremental import deduplicate_stream
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.latest import earliest_per_key
from ledgerwake.operators.merge import DELETED, MergeRule
from ledgerwake.operators.ranges import (
    RANGE_MS,
    id_range_expr,
    collect_range_names,
    time_range_expr,
)
from ledgerwake.plans.audits import (
    MATCH_WINDOW_MS,
    get_balance_changes,
    get_completed_inserts,
)
from ledgerwake.plans.events import deduplicate_events, keyed_events
from ledgerwake.plans.histories import settlements
from ledgerwake.session import run_concurrently
from ledgerwake.sources.tables import HighWaterMarks, schema_ddl
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming.runner import (
    StreamingJob,
    idempotent_append_writer,
    foreach_batch_writer,
)

_SETTLEMENT_FIELDS = ("account_id", "amount", "status")
_SESSION_SCHEMA = (
    "account_id bigint, started_ms bigint, ended_ms bigint, transactions bigint, "
    f"volume {MONEY_TOTAL}"
)
_ALERT_SCHEMA = (
    "transaction_id bigint, account_id bigint, amount double, pending_at timestamp_ntz, "
    "due_at timestamp_ntz, outcome string, resolved_at timestamp_ntz"
)


def posting_pairs(
    warehouse: Warehouse, accounts_df: DataFrame, transactions_df: DataFrame
) -> StreamingJob:
    """Match each balance change to bookings of the same amount within ``MATCH_WINDOW_MS``.

    Either side may arrive first, with any delay. A pair is appended by the batch that completes it.
    The join key includes a time bucket, so only events that are close in time are compared and a
    high-volume account is spread across tasks instead of causing skew.
    """
    pairs_table = warehouse.gold("posting_pairs")
    common_cols = ["account_id", "amount", "source_ts_ms"]
    bucket_ms = 2 * MATCH_WINDOW_MS
    balance_changes_df = get_balance_changes(accounts_df).select(
        *common_cols, "balance_after"
    )
    bookings_df = get_completed_inserts(transactions_df).select(
        *common_cols, "transaction_id"
    )

    buckets = [
        time_bucket_from_ms(f"source_ts_ms {sign} {MATCH_WINDOW_MS}", bucket_ms)
        for sign in "-+"
    ]
    bucketed_changes_df = deduplicate_stream(
        balance_changes_df, balance_changes_df.columns
    ).withColumn("cell", explode(array(*buckets)))
    bucketed_bookings_df = (
        deduplicate_stream(bookings_df, bookings_df.columns)
        .withColumn("cell", time_bucket_from_ms("source_ts_ms", bucket_ms))
        .withColumnRenamed("source_ts_ms", "booked_ms")
    )
    matched_df = (
        bucketed_changes_df.join(bucketed_bookings_df, ["account_id", "amount", "cell"])
        .filter(f"abs(source_ts_ms - booked_ms) <= {MATCH_WINDOW_MS}")
        .select(
            "account_id",
            "transaction_id",
            to_money("amount").alias("amount"),
            "balance_after",
            from_epoch_ms("source_ts_ms").alias("moved_at"),
            from_epoch_ms("booked_ms").alias("booked_at"),
        )
    )
    writer = idempotent_append_writer(
        matched_df, warehouse.progress("posting_pairs"), pairs_table
    )
    return StreamingJob(
        warehouse.spark, writer, lambda: pairs_table.read(schema_ddl(matched_df))
    )


def account_bursts(
    warehouse: Warehouse,
    raw: DataFrame,
    gap_ms: int = 5 * MINUTE_MS,
    min_transactions: int = 5,
    range_ms: int = RANGE_MS,
) -> StreamingJob:
    """Detect bursts of new transactions on one account that are less than ``gap_ms`` apart.

    Sessions of every size are stored, because a late transaction can merge two short ones. Each is
    stored in the smallest aligned block of 1, 2, 4 or more time ranges that fully contains it, so
    finding the sessions near a transaction only reads the few blocks around its timestamp.
    """
    if range_ms < gap_ms:
        raise ValueError("range_ms must not be less than gap_ms")
    sessions_table = warehouse.gold("account_sessions")
    inserts_df = (
        keyed_events(raw.filter("op = 'c'"), TRANSACTIONS, ["account_id", "amount"])
        .filter("account_id is not null")
        .select("account_id", "transaction_id", "amount", "source_ts_ms")
    )
    merge_rule = MergeRule(["account_id", "started_ms"], _session_block(range_ms))
    range_exprs = [
        time_range_expr(f"source_ts_ms + {offset_ms}", range_ms)
        for offset_ms in (-gap_ms, 0, gap_ms)
    ]

    def process_batch(batch_df: DataFrame, high_water_marks: HighWaterMarks) -> None:
        with held(batch_df, eager=False):
            candidate_blocks = (
                _blocks_covering_ranges(collect_range_names(batch_df, *range_exprs))
                & sessions_table.version().ranges
            )
            if not sessions_table.has_reached(high_water_marks):
                changes_df = _compute_session_changes(
                    batch_df,
                    sessions_table.read(_SESSION_SCHEMA, candidate_blocks),
                    gap_ms,
                )
                sessions_table.upsert(
                    changes_df, merge_rule, high_water_marks, leaving=candidate_blocks
                )

    def read_bursts() -> DataFrame:
        bursts_df = sessions_table.read(_SESSION_SCHEMA).filter(
            col("transactions") >= min_transactions
        )
        return bursts_df.select(
            "account_id",
            from_epoch_ms("started_ms").alias("started_at"),
            from_epoch_ms("ended_ms").alias("ended_at"),
            "transactions",
            "volume",
        )

    deduplicated_df = deduplicate_stream(inserts_df, inserts_df.columns)
    writer = foreach_batch_writer(
        deduplicated_df, warehouse.progress("account_sessions"), process_batch
    )
    return StreamingJob(warehouse.spark, writer, read_bursts)


def _session_block(range_ms: int) -> str:
    """Return SQL for a session's block, ``<level>_<index>``. Times before 1970 map to range 0."""
    boundary_cols = ("started_ms", "ended_ms")
    first_range, last_range = (
        f"({time_range_expr(f'greatest({column}, 0)', range_ms)})"
        for column in boundary_cols
    )
    level = f"length(trim(leading '0' from bin({first_range} ^ {last_range})))"
    return f"concat_ws('_', {level}, shiftright({first_range}, {level}))"


def _blocks_covering_ranges(ranges: set[str]) -> set[str]:
    return {
        f"{level}_{max(int(name), 0) >> level}"
        for name in ranges
        for level in range(64)
    }


def _compute_session_changes(
    batch_df: DataFrame, sessions_df: DataFrame, gap_ms: int
) -> DataFrame:
    """Return upserts for new or extended sessions, and deletes for sessions merged into others.

    Transactions in one ``gap_ms`` bucket always share a session and are pre-aggregated. An account's
    window partition therefore holds only a few rows per bucket, regardless of its transaction count.
    """
    buckets_df = (
        batch_df.withColumn("amount", to_money("amount"))
        .groupBy(
            "account_id", time_bucket_from_ms("source_ts_ms", gap_ms).alias("cell")
        )
        .agg(
            F.min("source_ts_ms").alias("started_ms"),
            F.max("source_ts_ms").alias("ended_ms"),
            count("*").alias("transactions"),
            sum_money("abs(amount)").alias("volume"),
        )
    )
    time_bounds_df = batch_df.groupBy("account_id").agg(
        (F.min("source_ts_ms") - gap_ms).alias("from_ms"),
        (F.max("source_ts_ms") + gap_ms).alias("until_ms"),
    )
    overlapping_df = lookup_join(
        sessions_df, time_bounds_df, ["account_id"], "inner"
    ).filter("ended_ms > from_ms and started_ms < until_ms")
    intervals_df = union_all([overlapping_df, buckets_df]).withColumn(
        "is_stored", col("cell").isNull()
    )

    account_window = Window.partitionBy("account_id").orderBy(
        "started_ms", desc("is_stored")
    )
    previous_end_ms = F.max("ended_ms").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("started_ms") - previous_end_ms >= gap_ms, lit(True)
    )
    session_window = Window.partitionBy("account_id", "session_no")
    merged_df = (
        intervals_df.withColumn("opens", is_session_start)
        .withColumn("session_no", count_if("opens").over(account_window))
        .select(
            "account_id",
            "started_ms",
            F.max("ended_ms").over(session_window).alias("ended_ms"),
            F.sum("transactions").over(session_window).alias("transactions"),
            F.sum("volume").over(session_window).cast(MONEY_TOTAL).alias("volume"),
            (~col("opens")).alias(DELETED),
            "is_stored",
        )
    )
    return merged_df.filter(f"is_stored or not {DELETED}").drop("is_stored")


def pending_timeouts(
    warehouse: Warehouse,
    raw: DataFrame,
    timeout: timedelta = timedelta(hours=48),
    range_ms: int = RANGE_MS,
) -> StreamingJob:
    """List the transactions that stayed pending for longer than ``timeout``.

    The clock is the latest ingestion time seen so far. A batch recomputes settlements from stored
    events only for the transactions it affects. A transaction that is not yet due has a timer,
    partitioned by due time, which fires in the batch that advances the clock past it.
    """
    key = "transaction_id"
    alerts_table = warehouse.gold("pending_timeouts")
    history_table = warehouse.state("settlement_events")
    timers_table = warehouse.state("settlement_reminders")
    timeout_ms = timeout // timedelta(milliseconds=1)
    id_partition = id_range_expr(key)
    due_partition = time_range_expr("due_ms", range_ms)

    def update_state(events_df: DataFrame) -> None:
        pending_df = events_df.filter("status = 'PENDING'")
        timers_df = pending_df.selectExpr(
            key, f"position.source_ts_ms + {timeout_ms} due_ms"
        ).distinct()
        run_concurrently(
            warehouse.spark,
            lambda: history_table.upsert(
                events_df, MergeRule([key, "digest", "position"], id_partition)
            ),
            lambda: timers_table.upsert(
                timers_df, MergeRule(timers_df.columns, due_partition)
            ),
        )

    def read_due_timers(from_ms: int, until_ms: int) -> DataFrame:
        range_ids = range(int(from_ms / range_ms), int(until_ms / range_ms) + 1)
        ranges = {
            name for name in timers_table.version().ranges if int(name) in range_ids
        }
        return timers_table.read(ranges=ranges).filter(
            col("due_ms").between(from_ms, until_ms)
        )

    def process_batch(batch_df: DataFrame, high_water_marks: HighWaterMarks) -> None:
        max_ingested_us = batch_df.select(epoch_us("max(ingested_at)")).first()[0]
        if max_ingested_us is None or alerts_table.has_reached(high_water_marks):
            return
        previous_clock_us = alerts_table.version().marks.get("clock", max_ingested_us)
        clock_us = max(previous_clock_us, max_ingested_us)
        incoming_df = keyed_events(batch_df, TRANSACTIONS, _SETTLEMENT_FIELDS).select(
            key, "digest", "op", "position", *_SETTLEMENT_FIELDS
        )
        with held(incoming_df):
            update_state(earliest_per_key(incoming_df, [key, "digest"]))
            due_df = read_due_timers(previous_clock_us // 1000, clock_us // 1000)
            affected_keys_df = (
                incoming_df.select(key).union(due_df.select(key)).distinct()
            )
            history_df = lookup_join(
                history_table.read(
                    ranges=collect_range_names(affected_keys_df, id_partition)
                ),
                affected_keys_df,
                [key],
                "semi",
            )
            settlements_df = settlements(
                deduplicate_events(history_df, key, *_SETTLEMENT_FIELDS)
            )
            changes_df = _build_alert_changes(
                settlements_df, 1000 * timeout_ms, clock_us
            )
            alerts_table.upsert(
                changes_df,
                MergeRule([key], id_partition),
                {**high_water_marks, "clock": clock_us},
            )

    writer = foreach_batch_writer(
        raw, warehouse.progress("pending_timeouts"), process_batch
    )
    return StreamingJob(
        warehouse.spark, writer, lambda: alerts_table.read(_ALERT_SCHEMA)
    )


def _build_alert_changes(
    settlements_df: DataFrame, timeout_us: int, clock_us: int
) -> DataFrame:
    """Return an alert upsert for each overdue settlement and a delete for each of the others."""
    due_at = expr(f"timestampadd(microsecond, {timeout_us}, pending_at)")
    is_overdue = (epoch_us("due_at") < clock_us) & expr(
        "outcome = 'OPEN' or resolved_at > due_at"
    )
    return settlements_df.withColumn("due_at", due_at).select(
        "transaction_id",
        "account_id",
        "amount",
        "pending_at",
        "due_at",
        "outcome",
        "resolved_at",
        (~is_overdue.eqNullSafe(True)).alias(DELETED),
    )
