"""Deduplication, compaction and PII erasure for the raw change log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    to_json,
    transform_values,
    when,
)

from ledgerwake.banking import CUSTOMERS
from ledgerwake.functions.json_text import parse_members
from ledgerwake.functions.times import from_epoch_ms, timestamp_literal
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.latest import latest_per_key
from ledgerwake.operators.ordered import row_number, sample_rows
from ledgerwake.plans.envelopes import with_row_id
from ledgerwake.plans.events import (
    IS_DATED_CHANGE,
    scan_timeline,
    change_events,
    position,
    with_row_key,
)
from ledgerwake.schema import RAW_COLUMNS, RawLogs, SourceTable

# Non-PII fields that are retained in an erased customer's row images.
COLUMNS_KEPT_AFTER_ERASURE = ("customer_id", "created_at", "updated_at")
PII_COLUMNS = ("full_name", *CUSTOMERS.attributes)

_IS_USABLE = f"{IS_DATED_CHANGE} and row_id is not null"


def build_combined_log(raw: RawLogs) -> DataFrame:
    """Union all raw tables, adding ``table_name`` and each row's primary key as ``row_id``."""
    return union_all(
        with_row_key(df, table).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            *RAW_COLUMNS,
        )
        for table, df in raw.items()
    )


def build_deduplicated_log(raw: RawLogs) -> DataFrame:
    """Return deduplicated changes with both row images and a per-key sequence number.

    ``copies`` is the number of times the change was delivered.
    """
    dedup_keys = [
        "table_name",
        "row_id",
        "source_ts_ms",
        "op",
        "after_json",
        "before_json",
    ]
    changes = (
        build_combined_log(raw)
        .filter(_IS_USABLE)
        .groupBy(*dedup_keys)
        .agg(F.min(position()).alias("position"), count("*").alias("copies"))
    )
    sampled_log = build_combined_log(
        {table: sample_rows(df) for table, df in raw.items()}
    )
    sample = sampled_log.withColumn("position", position())
    return scan_timeline(
        changes, ["table_name", "row_id"], sample, seq=row_number()
    ).select(
        "table_name",
        "row_id",
        "seq",
        "op",
        from_epoch_ms("position.source_ts_ms").alias("changed_at"),
        "position.msg_partition",
        "position.msg_offset",
        "copies",
        "after_json",
        "before_json",
    )


def unusable_rows(raw: RawLogs) -> DataFrame:
    """Return the raw rows that ``build_deduplicated_log`` rejects, with the ``reason``."""
    reason = expr(f"""case when source_ts_ms is null then 'no_change_time'
                 when {IS_DATED_CHANGE} then 'no_key' else 'unknown_op' end""")
    return (
        build_combined_log(raw)
        .filter(f"({_IS_USABLE}) is not true")
        .withColumn("reason", reason)
    )


def compact_raw_log(raw: DataFrame, table: SourceTable, cutoff: datetime) -> DataFrame:
    """Compact a raw table by dropping duplicates and old events that cannot appear in any mart.

    For rows ingested before ``cutoff``, keep only the latest delete and the latest non-delete event
    per key. Rows without an ingestion time are treated as recent.
    """
    is_old = coalesce(col("ingested_at") < timestamp_literal(cutoff), lit(False))
    recent = raw.filter(~is_old).dropDuplicates(list(RAW_COLUMNS))
    old = with_row_key(raw.filter(is_old).filter("op is not null"), table).select(
        table.key,
        expr("op = 'd' as is_delete"),
        position().alias("position"),
        *raw.columns,
    )
    return recent.unionByName(
        latest_per_key(old, [table.key, "is_delete"]).select(raw.columns)
    )


def find_deleted_customers(raw: DataFrame) -> DataFrame:
    """Return customers whose latest change is a delete, with the deletion time."""
    latest = latest_per_key(change_events(raw, CUSTOMERS), ["customer_id"])
    return latest.filter("op = 'd'").selectExpr(
        "customer_id", "changed_at as deleted_at"
    )


def mark_erased(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each event's ``customer_id`` and an ``erased`` flag for IDs found in ``customers``.

    ``events`` must be raw customer rows, or have a ``table_name`` and optionally a ``row_id``.
    """
    table_name = (
        col("table_name") if "table_name" in events.columns else lit(CUSTOMERS.name)
    )
    existing_id = col("row_id") if "row_id" in events.columns else lit(None)
    keyed = with_row_id(
        events.withColumns({"table_name": table_name, "_known": existing_id})
    )
    customer_id = when(
        col("table_name") == CUSTOMERS.name, coalesce("_known", "row_id")
    )
    flagged = with_erased_flag(keyed.withColumn("customer_id", customer_id), customers)
    return flagged.select(*events.columns, "customer_id", "erased")


def with_erased_flag(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that is true if the row's ``customer_id`` is in ``customers``."""
    erased_ids = customers.selectExpr("customer_id", "true as erased")
    return lookup_join(rows, erased_ids, ["customer_id"]).fillna({"erased": False})


def without_personal_columns(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Set the PII columns of a typed table to null for the given ``customers``."""
    pii_cols = [name for name in rows.columns if name in PII_COLUMNS]
    redacted_cols = {name: when(~col("erased"), col(name)) for name in pii_cols}
    return (
        with_erased_flag(rows, customers)
        .withColumns(redacted_cols)
        .select(rows.columns)
    )


def without_personal_data(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Redact the row images of the given ``customers``, including fields not in the schema."""

    def redact_field(name: Column, value: Column) -> Column:
        return when(name.isin(*COLUMNS_KEPT_AFTER_ERASURE), value)

    df = mark_erased(raw, customers)
    for image in ("after_json", "before_json"):
        redacted = to_json(transform_values("members", redact_field))
        df = df.withColumn(
            "members", parse_members(f"if(erased, {image}, null)", "variant")
        )
        df = df.withColumn(image, when(col("erased"), redacted).otherwise(col(image)))
    return df.select(raw.columns)
