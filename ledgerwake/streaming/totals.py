"""Streaming aggregations that are updated incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, try_subtract, when

from ledgerwake.banking import TRANSACTIONS
from ledgerwake.functions.numbers import MONEY_TOTAL, sum_money, to_money
from ledgerwake.functions.times import (
    MINUTE_MS,
    epoch_ms,
    from_epoch_ms,
    time_bucket_from_ms,
)
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.incremental import superseding
from ledgerwake.operators.merge import MergeRule
from ledgerwake.plans.envelopes import decode_messages
from ledgerwake.plans.events import keyed_events
from ledgerwake.sources.tables import HighWaterMarks, schema_ddl
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming.runner import StreamingJob, foreach_batch_writer

_DAILY_GROUP_KEYS = ("txn_date", "transaction_type", "status")
_DAILY_SCHEMA = (
    "txn_date date, transaction_type string, status string, transactions bigint, "
    f"total_amount {MONEY_TOTAL}"
)


def change_volume(
    warehouse: Warehouse,
    messages: DataFrame,
    window_ms: int = 30 * MINUTE_MS,
    late_after_ms: int = 30 * MINUTE_MS,
) -> StreamingJob:
    """Count inserts, updates, deletes and late messages per table and event-time window."""
    target = warehouse.gold("change_volume")
    volume_df = (
        decode_messages(messages)
        .filter("reason is null and source_ts_ms is not null")
        .withColumn("window_no", time_bucket_from_ms("source_ts_ms", window_ms))
        .withColumn("delay_ms", try_subtract(epoch_ms("msg_ts"), "source_ts_ms"))
        .groupBy(
            "table_name",
            from_epoch_ms(f"window_no * {window_ms}").alias("window_start"),
        )
        .agg(
            count("*").alias("messages"),
            expr("count_if(op in ('c', 'r')) as inserts"),
            expr("count_if(op = 'u') as updates"),
            expr("count_if(op = 'd') as deletes"),
            expr("count_if((op in ('c', 'r', 'u', 'd')) is not true) as others"),
            F.max("delay_ms").alias("max_delay_ms"),
            expr(f"count_if(delay_ms > {late_after_ms}) as late_messages"),
        )
    )

    def process_batch(batch_df: DataFrame, _: HighWaterMarks) -> None:
        target.upsert(
            batch_df, MergeRule(["table_name", "window_start"], "date(window_start)")
        )

    writer = foreach_batch_writer(
        volume_df, warehouse.progress("change_volume"), process_batch
    ).outputMode("update")
    return StreamingJob(
        warehouse.spark, writer, lambda: target.read(schema_ddl(volume_df))
    )


def daily_totals(warehouse: Warehouse, raw: DataFrame) -> StreamingJob:
    """Count and sum the current transactions per day, type and status.

    Each transaction's contribution is stored in a state table so an update or delete can retract it.
    """
    totals_table = warehouse.gold("daily_totals")
    contributions_table = warehouse.state("daily_contributions")
    fields = ["transaction_type", "status", "amount", "transaction_ts"]
    contribution = struct(
        col("transaction_ts").cast("date").alias("txn_date"),
        "transaction_type",
        "status",
        to_money("amount").alias("amount"),
    )
    events_df = keyed_events(raw, TRANSACTIONS, fields).select(
        "transaction_id",
        "position",
        when(col("op") != "d", contribution).alias("share"),
    )

    def build_deltas(
        changes_df: DataFrame, contribution_col: str, sign: str
    ) -> DataFrame:
        return changes_df.filter(f"{contribution_col} is not null").selectExpr(
            *[f"{contribution_col}.{name}" for name in _DAILY_GROUP_KEYS],
            f"{sign}1L as transactions",
            f"{sign}{contribution_col}.amount as total_amount",
        )

    def process_batch(batch_df: DataFrame, high_water_marks: HighWaterMarks) -> None:
        with superseding(
            batch_df, contributions_table, "transaction_id", ["share"]
        ) as changes_df:
            if totals_table.has_reached(high_water_marks):
                return
            deltas = [
                build_deltas(changes_df, "share", "+"),
                build_deltas(changes_df, "old.share", "-"),
            ]
            totals_df = (
                union_all([totals_table.read(_DAILY_SCHEMA), *deltas])
                .groupBy(*_DAILY_GROUP_KEYS)
                .agg(
                    F.sum("transactions").alias("transactions"),
                    sum_money("total_amount").alias("total_amount"),
                )
            )
            totals_table.replace(totals_df.filter("transactions > 0"), high_water_marks)

    writer = foreach_batch_writer(
        events_df, warehouse.progress("daily_totals"), process_batch
    )
    return StreamingJob(
        warehouse.spark, writer, lambda: totals_table.read(_DAILY_SCHEMA)
    )
