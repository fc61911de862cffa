"""Audits that find lost, corrupt or unexplained changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    count,
    expr,
    inline,
    lag,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from ledgerwake.banking import ACCOUNTS, TRANSACTIONS
from ledgerwake.functions.numbers import MONEY, sum_money, to_double, to_money
from ledgerwake.functions.times import SECOND_MS, epoch_ms, time_bucket_from_ms
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.latest import earliest_per_key
from ledgerwake.operators.ordered import previous_non_null, row_number
from ledgerwake.plans.events import (
    IS_DATED_CHANGE,
    IS_STAGED,
    union_raw_tables,
    scan_timeline,
    change_digest,
    deduplicate_events,
    keyed_events,
    position,
    sample_events,
    staged_events,
    cast_image_fields,
    with_row_key,
)
from ledgerwake.schema import CORRECTION_OFFSET, Field, Kind, RawLogs, SourceTable

# A balance update and its transaction are written together, so their change times differ by at
# most this much.
MATCH_WINDOW_MS = 5 * SECOND_MS

_OFFSETS_PER_BLOCK = 1 << 14


def offset_gaps(raw: RawLogs) -> DataFrame:
    """Return the ranges of offsets that are missing from each topic partition.

    A topic partition is too large for a single window partition, so the previous offset is computed
    within fixed-size blocks. Only each block's first offset is compared with the previous block.
    """
    partition_cols = ["table_name", "msg_partition"]
    offsets = (
        union_raw_tables(raw)
        .filter(f"msg_offset >= 0 and msg_offset < {CORRECTION_OFFSET}")
        .groupBy(*partition_cols, "msg_offset")
        .agg(F.min("ingested_at").alias("resumed_at"))
        .withColumn("block", expr(f"msg_offset div {_OFFSETS_PER_BLOCK}"))
    )
    block_window = Window.partitionBy(*partition_cols, "block")
    gap_candidates = offsets.withColumns(
        {
            "before": lag("msg_offset").over(block_window.orderBy("msg_offset")),
            "block_end": F.max("msg_offset").over(block_window),
        }
    ).filter("before is null or before < msg_offset - 1")
    start_window = Window.partitionBy(
        *partition_cols, expr("if(before is null, null, block)")
    )
    previous = coalesce(
        "before", lag("block_end", 1, -1).over(start_window.orderBy("block"))
    )
    return (
        gap_candidates.withColumn("before", previous)
        .filter("before < msg_offset - 1")
        .selectExpr(
            *partition_cols,
            "before + 1 as first_missing",
            "msg_offset - 1 as last_missing",
            "msg_offset - 1 - before as missing_count",
            "resumed_at",
        )
    )


def repeated_uploads(archive: DataFrame) -> DataFrame:
    """Return landing files that duplicate an earlier file's content under a different path.

    Loads are tracked by path, so both files would be ingested. Each file's checksum is a sum of the
    hashes of its numbered lines, so no task has to hold a whole file.
    """
    line_hash = sha2(concat_ws("|", "line_no", "line_text"), 256)
    checksum_parts = [
        F.sum(conv(substring("digest", start, 16), 16, 10).cast("decimal(20,0)"))
        for start in (1, 17)
    ]
    files = (
        archive.withColumn("digest", line_hash)
        .groupBy("file_path")
        .agg(
            F.max("landed_at").alias("landed_at"),
            count("*").alias("lines"),
            concat_ws("|", *checksum_parts).alias("content"),
        )
    )
    originals = earliest_per_key(files, ["content"], "landed_at").selectExpr(
        "content", "file_path as original_path", "landed_at as original_landed_at"
    )
    joined = lookup_join(files, originals, ["content"], "inner")
    return joined.filter("file_path != original_path").drop("content")


def find_deleted_keys_in_staging(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Return keys whose latest change is a delete but that remain in staging and the marts."""
    keyed = with_row_key(raw, table).filter(f"{table.key} is not null")
    events = keyed.withColumns({"position": position(), "digest": change_digest()})
    event_struct = "struct(position, op, changed_at)"
    latest = (
        deduplicate_events(events, table.key)
        .groupBy(table.key)
        .agg(
            expr(f"max({event_struct}) filter (where {IS_DATED_CHANGE}) as last"),
            expr(f"max({event_struct}) filter (where {IS_STAGED}) as staged"),
        )
    )
    return latest.filter("last.op = 'd' and staged is not null").selectExpr(
        f"'{table.name}' as table_name",
        f"{table.key} as row_id",
        "staged.changed_at as last_updated_at",
        "last.changed_at as deleted_at",
    )


def late_parents(raw: RawLogs, table: SourceTable, fk: str) -> DataFrame:
    """Return parent keys that are missing or arrived after an event referencing them via ``fk``."""
    parent = table.field(fk).parent

    def first_seen(source: SourceTable, field: str, alias: str) -> DataFrame:
        events = staged_events(raw[source], source, [field]).filter(
            f"{field} is not null"
        )
        return events.groupBy(F.col(field).alias("parent_id")).agg(
            F.min("position.ingested_at").alias(alias)
        )

    refs = first_seen(table, fk, "needed_at")
    parents = first_seen(parent, parent.key, "arrived_at")
    return (
        refs.join(parents, "parent_id", "left")
        .filter("arrived_at is null or arrived_at > needed_at")
        .select(
            lit(parent.name).alias("parent_table"),
            "*",
            (epoch_ms("arrived_at") - epoch_ms("needed_at")).alias("wait_ms"),
        )
    )


def chain_breaks(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Return events inconsistent with their key's previous event, classified by ``break_kind``.

    ``expected`` is the previous event's after image and ``found`` is this event's before image.
    """
    events = deduplicate_events(
        keyed_events(raw, table, table.attributes, with_before=True),
        table.key,
        struct(*table.attributes).alias("image"),
        struct(*cast_image_fields(table, "before", table.attributes)).alias("found"),
    )
    with_prior = scan_timeline(
        events,
        [table.key],
        sample_events(raw, table),
        seq=row_number(),
        prior=previous_non_null("struct(op, image)"),
    )
    return with_prior.selectExpr(
        table.key,
        "seq",
        "op",
        "changed_at",
        """case when op = 'r' then null
                when op = 'c' then if(prior.op != 'd', 'second_insert', null)
                when prior is null then 'no_start'
                when prior.op = 'd' then 'after_delete'
                when not found <=> prior.image then 'mismatch' end as break_kind""",
        "prior.image as expected",
        "found",
    ).filter("break_kind is not null")


def get_column_changes(
    raw: DataFrame, table: SourceTable, columns: Sequence[str]
) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    diff_exprs = ", ".join(
        f"""if(before.{name} <=> after.{name}, null, struct('{name}' as column_name,
               before.{name} as old_value, after.{name} as new_value))"""
        for name in columns
    )
    is_comparable = "op = 'u' and before is not null"
    events = deduplicate_events(
        keyed_events(raw, table, columns, with_before=True),
        table.key,
        expr(
            f"if({is_comparable}, array_compact(array({diff_exprs})), null) as changes"
        ),
    )
    numbered = scan_timeline(
        events, [table.key], sample_events(raw, table), seq=row_number()
    )
    return numbered.select(table.key, "seq", "changed_at", inline("changes"))


def reconcile_with_source(
    source: DataFrame, mart: DataFrame, table: SourceTable
) -> DataFrame:
    """Return keys that exist in only the source or the mart, or whose shared columns differ."""
    shared = sorted((set(source.columns) & set(mart.columns)) - {table.key})

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        keyed = df.filter(f"{table.key} is not null")
        return keyed.select(
            F.col(table.key).alias("row_id"), struct(*shared).alias(alias)
        )

    diff_cols = concat_ws(
        ",", *[when(~values_match(table.field(col)), col) for col in shared]
    )
    return (
        to_keyed_struct(source, "source")
        .join(to_keyed_struct(mart, "mart"), "row_id", "full")
        .withColumn("differing", diff_cols)
        .filter("source is null or mart is null or differing != ''")
        .selectExpr(
            f"'{table.name}' as table_name",
            "row_id",
            """case when mart is null then 'only_in_source' when source is null then 'only_in_mart'
                    else 'different' end as finding""",
            "if(source is null or mart is null, null, differing) as differing_columns",
        )
    )


def values_match(field: Field) -> Column:
    """Check whether ``field`` matches in the ``source`` and ``mart`` structs (null-safe).

    Money values match if they differ by less than half a cent.
    """
    source = f"source.{field.name}"
    mart = f"mart.{field.name}"
    if field.kind is Kind.MONEY:
        within_tolerance = f"abs({source} - try_cast({mart} as decimal(35,18))) < 0.005"
        return expr(
            f"({within_tolerance}) is true or ({source} is null and {mart} is null)"
        )
    return expr(f"{source} <=> {mart}")


def get_balance_changes(raw: DataFrame) -> DataFrame:
    """Return keyed account updates that change the balance, adding ``amount`` and
    ``balance_after``.
    """
    updates = keyed_events(
        raw.filter("op = 'u'"), ACCOUNTS, ["balance"], with_before=True
    )
    delta = to_money("balance") - to_double("before.balance").try_cast(MONEY)
    changes = updates.withColumns(
        {"balance_after": to_money("balance"), "amount": delta}
    )
    return changes.filter("amount != 0")


def get_completed_inserts(raw: DataFrame) -> DataFrame:
    """Return keyed inserts of completed transactions.

    ``amount`` is cast to the same type as in ``get_balance_changes``.
    """
    fields = ["account_id", "amount", "status"]
    inserts = keyed_events(raw.filter("op = 'c'"), TRANSACTIONS, fields)
    typed = inserts.withColumn("amount", to_money("amount").cast("decimal(15,2)"))
    return typed.filter(
        "status = 'COMPLETED' and account_id is not null and amount is not null"
    )


def balance_reconciliation(raw: RawLogs) -> DataFrame:
    """Summarize total and unmatched balance changes per account.

    A change is matched if the account has a completed transaction of the same amount within
    ``MATCH_WINDOW_MS``. To avoid a pairwise range join, time is split into buckets of twice that
    length. Each transaction's match interval covers the end of one bucket and the start of the
    next, so each bucket only needs to store how far it is covered from either end.
    """
    bucket_ms = 2 * MATCH_WINDOW_MS
    join_keys = ["account_id", "amount", "cell"]
    match_bounds = expr(
        f"stack(2, source_ts_ms - {MATCH_WINDOW_MS}, null, null, source_ts_ms + {MATCH_WINDOW_MS})"
    ).alias("from_ms", "until_ms")
    coverage = (
        get_completed_inserts(raw[TRANSACTIONS])
        .select("account_id", "amount", match_bounds)
        .withColumn(
            "cell", time_bucket_from_ms("coalesce(from_ms, until_ms)", bucket_ms)
        )
        .groupBy(*join_keys)
        .agg(
            F.min("from_ms").alias("covered_from"),
            F.max("until_ms").alias("covered_until"),
        )
    )
    balance_changes = deduplicate_events(
        get_balance_changes(raw[ACCOUNTS]), "account_id", "amount"
    )
    bucketed = balance_changes.withColumn(
        "cell", time_bucket_from_ms("source_ts_ms", bucket_ms)
    )
    is_unmatched = (
        "(source_ts_ms >= covered_from or source_ts_ms <= covered_until) is not true"
    )
    return (
        lookup_join(bucketed, coverage, join_keys)
        .groupBy("account_id")
        .agg(
            count("*").alias("moves"),
            sum_money("amount").alias("net_moved"),
            expr(f"count_if({is_unmatched}) as unexplained_moves"),
            sum_money("amount", is_unmatched).alias("unexplained_net"),
        )
    )
