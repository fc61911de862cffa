"""Streaming jobs for current-state tables, the fact table, SCD2 history and deduplicated feeds.

Unless noted otherwise, each job takes a stream of raw rows, such as the output of
``envelopes.raw_rows``. Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerwake.banking import TRANSACTIONS
from ledgerwake.functions.times import from_epoch_ms
from ledgerwake.operators.frames import held, union_all
from ledgerwake.operators.incremental import deduplicate_stream
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.latest import earliest_per_key, latest_per_key
from ledgerwake.operators.merge import DELETED, MergeRule
from ledgerwake.operators.ordered import next_value, running_sum, sample_rows
from ledgerwake.operators.ranges import id_range_expr, collect_range_names
from ledgerwake.plans.envelopes import decode_messages
from ledgerwake.plans.events import (
    scan_timeline,
    change_digest,
    keyed_events,
    with_row_key,
)
from ledgerwake.plans.marts import get_latest_transactions, with_owner
from ledgerwake.schema import SourceTable
from ledgerwake.session import run_concurrently
from ledgerwake.sources.tables import HighWaterMarks, schema_ddl
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming.landing import REJECT_COLUMNS
from ledgerwake.streaming.runner import (
    StreamingJob,
    idempotent_append_writer,
    foreach_batch_writer,
)


def maintain_current_rows(
    warehouse: Warehouse, raw_df: DataFrame, table: SourceTable
) -> StreamingJob:
    """Maintain the current state of a source table by applying upserts and deletes.

    The state store holds the latest event per key, including deletes, so a late event cannot
    overwrite a newer row or restore a deleted one. Each micro-batch rewrites only the range
    partitions containing its keys.
    """
    name = f"current_{table.name}"
    target = warehouse.silver(name)
    events_df = keyed_events(raw_df, table, table.attributes).selectExpr(
        table.key,
        *table.attributes,
        "changed_at as last_updated_at",
        f"op = 'd' as {DELETED}",
        "position",
    )
    latest_df = latest_per_key(events_df, [table.key]).drop("position")

    def process_batch(changes_df: DataFrame, _: HighWaterMarks) -> None:
        target.upsert(changes_df, MergeRule([table.key], id_range_expr(table.key)))

    writer = foreach_batch_writer(
        latest_df, warehouse.progress(name), process_batch
    ).outputMode("update")
    return StreamingJob(
        warehouse.spark,
        writer,
        lambda: target.read(schema_ddl(latest_df.drop(DELETED))),
    )


def live_fact(warehouse: Warehouse, messages: DataFrame) -> StreamingJob:
    """Upsert a message stream into the transaction fact table, dead-lettering malformed messages.

    The table is bootstrapped from the warehouse's raw transactions, and owners are looked up in
    the stored ``dim_accounts``. Each row tracks its event position instead of relying on a
    high-water mark, so late transactions are included. Each micro-batch reads and rewrites only
    the range partitions containing its IDs.
    """
    fact_table = warehouse.gold("fct_transactions_live")
    rule = MergeRule(
        [TRANSACTIONS.key], id_range_expr(TRANSACTIONS.key), order="position"
    )
    if not fact_table.exists():
        fact_table.upsert(
            _build_fact_rows(warehouse, warehouse.raw_log(TRANSACTIONS)), rule
        )
    rejects_table = warehouse.bronze("fct_transactions_live_rejects")
    decoded_df = decode_messages(messages.filter(col("topic") == TRANSACTIONS.topic))

    def write_rejects(batch_df: DataFrame, marks: HighWaterMarks) -> None:
        if not rejects_table.has_reached(marks):
            rejects_table.append(
                batch_df.filter("reason != 'tombstone'").select(*REJECT_COLUMNS), marks
            )

    def process_batch(batch_df: DataFrame, marks: HighWaterMarks) -> None:
        with held(batch_df):
            changes_df = _build_fact_rows(warehouse, batch_df.filter("reason is null"))
            run_concurrently(
                batch_df.sparkSession,
                lambda: fact_table.upsert(changes_df, rule),
                lambda: write_rejects(batch_df, marks),
            )

    pruned_df = decoded_df.withColumn(
        "msg_value", expr("if(reason is null, null, msg_value)")
    )
    writer = foreach_batch_writer(
        pruned_df.drop("before_json"), warehouse.progress("live_fact"), process_batch
    )
    return StreamingJob(
        warehouse.spark, writer, lambda: fact_table.read().drop("position")
    )


def _build_fact_rows(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    transactions_df = get_latest_transactions(raw_df).filter(
        "transaction_id is not null"
    )
    return with_owner(transactions_df, warehouse.gold("dim_accounts").read())


def maintain_history(
    warehouse: Warehouse, raw_df: DataFrame, table: SourceTable
) -> StreamingJob:
    """Maintain the table's full SCD2 history; a late event splits the version it falls into.

    The stored timeline has one row per distinct event, including deletes. Each micro-batch
    renumbers a key's timeline only from its earliest new event onward.
    """
    name, key = f"{table.name}_timeline", table.key
    timeline_table = warehouse.gold(name)
    events_df = keyed_events(raw_df, table, table.attributes).select(
        key, *table.attributes, "op", "digest", "position"
    )
    schema = f"{schema_ddl(events_df)}, seq bigint, until_ms bigint"
    rule = MergeRule([key, "seq"], id_range_expr(key))

    def process_batch(batch_df: DataFrame, _: HighWaterMarks) -> None:
        with held(batch_df, eager=False):
            existing_df = timeline_table.read(
                schema, collect_range_names(batch_df, rule.ranged_by)
            )
            with held(
                _get_affected_events(existing_df, batch_df, key), eager=False
            ) as affected_df:
                timeline_table.upsert(_renumber_events(affected_df, key), rule)

    def read_history() -> DataFrame:
        versions_df = timeline_table.read(schema).filter("op != 'd'")
        return versions_df.select(
            key,
            *table.attributes,
            "seq",
            from_epoch_ms("position.source_ts_ms").alias("valid_from"),
            from_epoch_ms("until_ms").alias("valid_to"),
            col("until_ms").isNull().alias("is_current"),
        )

    return StreamingJob(
        warehouse.spark,
        foreach_batch_writer(events_df, warehouse.progress(name), process_batch),
        read_history,
    )


def _get_affected_events(
    timeline_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the deduplicated union of the batch and the stored events it may affect.

    Every row has ``weight`` 1, except each key's last row before its earliest batch event. That
    row's weight is its ``seq``, so the running sum accounts for all earlier rows.
    """
    lower_bounds_df = batch_df.groupBy(key).agg(
        F.min("position.source_ts_ms").alias("from_ms")
    )
    existing_df = (
        lookup_join(timeline_df, lower_bounds_df, [key], "inner")
        .filter("until_ms is null or until_ms >= from_ms")
        .selectExpr(
            *batch_df.columns, "if(position.source_ts_ms < from_ms, seq, 1) as weight"
        )
    )
    combined_df = union_all([existing_df, batch_df.withColumn("weight", lit(1))])
    return earliest_per_key(combined_df, [key, "digest"])


def _renumber_events(affected_df: DataFrame, key: str) -> DataFrame:
    return scan_timeline(
        affected_df,
        [key],
        sample_rows(affected_df),
        seq=running_sum("weight"),
        until_ms=next_value("position.source_ts_ms"),
    ).drop("weight")


def append_deduplicated_changes(
    warehouse: Warehouse, raw_df: DataFrame, table: SourceTable
) -> StreamingJob:
    """Append each change once, dropping arbitrarily late duplicates without reading the feed."""
    name = f"{table.name}_feed"
    feed_table = warehouse.silver(name)
    valid_df = raw_df.dropna(subset=["op", "source_ts_ms"]).withColumn(
        "digest", change_digest()
    )
    changes_df = with_row_key(valid_df, table).select(
        table.key, "op", "source_ts_ms", "after_json", "before_json", "digest"
    )
    writer = idempotent_append_writer(
        deduplicate_stream(changes_df, ["digest"]), warehouse.progress(name), feed_table
    )
    return StreamingJob(
        warehouse.spark,
        writer,
        lambda: feed_table.read(schema_ddl(changes_df)).drop("digest"),
    )
