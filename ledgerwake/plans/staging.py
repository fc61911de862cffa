"""Staging: typed views of the raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerwake.banking import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerwake.functions.json_text import parse_object
from ledgerwake.functions.times import from_epoch_ms
from ledgerwake.functions.wire import to_staging_value
from ledgerwake.operators.latest import latest_per_key
from ledgerwake.plans.events import (
    IS_STAGED,
    change_events,
    get_live_rows,
    position,
    staged_events,
)
from ledgerwake.schema import RawLogs, SourceTable


def get_current_state(
    raw: DataFrame, table: SourceTable, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row image per key, with its change timestamp as ``last_updated_at``.

    Deletes are ignored, so a deleted row retains its last image. Events with a missing or invalid
    key are grouped under a null key. ``attributes`` selects a subset of the staged columns.
    """
    fields = [table.key, *(table.attributes if attributes is None else attributes)]
    latest_events = latest_per_key(staged_events(raw, table, fields), [table.key])
    return latest_events.drop("position").withColumnRenamed(
        "changed_at", "last_updated_at"
    )


def get_live_state(raw: DataFrame, table: SourceTable) -> DataFrame:
    """Like ``get_current_state``, but apply deletes and skip events without a key or timestamp."""
    live_rows = get_live_rows(change_events(raw, table, table.attributes), table.key)
    return live_rows.select(
        table.key, *table.attributes, col("changed_at").alias("last_updated_at")
    )


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Return all typed transaction events, including duplicates and updates.

    Despite its name, ``ingested_at`` is the event's change timestamp here and in the fact table.
    """
    events = staged_events(raw, TRANSACTIONS, TRANSACTIONS.columns)
    return events.drop("position").withColumnRenamed("changed_at", "ingested_at")


def build_staging_models(raw: RawLogs) -> dict[str, DataFrame]:
    """Build the three staging views, keyed by name."""
    return {
        "stg_customers": get_current_state(raw[CUSTOMERS], CUSTOMERS),
        "stg_accounts": get_current_state(raw[ACCOUNTS], ACCOUNTS),
        "stg_transactions": stg_transactions(raw[TRANSACTIONS]),
    }


def staging_view_sql(table: SourceTable, raw_relation: str) -> str:
    """Render the table's staging model as Spark SQL for use in a persistent view."""
    column_exprs = {
        name: to_staging_value(table.field(name), "after") for name in table.attributes
    }
    column_exprs["changed_at"] = from_epoch_ms("source_ts_ms")
    fields_sql = ", ".join(
        f"{_column_to_sql(expr)} as {name}" for name, expr in column_exprs.items()
    )
    image = parse_object("after_json", [table.key, *table.attributes])
    events_sql = f"""
        select {_column_to_sql(to_staging_value(table.fields[0], "after"))} as {table.key},
            struct({_column_to_sql(position())} as position, {fields_sql}) as event
        from {raw_relation}
        lateral view {_column_to_sql(image)} image as after
        where {IS_STAGED}"""
    timestamp_alias = "ingested_at"
    if table != TRANSACTIONS:
        events_sql = f"select {table.key}, max(event) as event from ({events_sql}) group by {table.key}"
        timestamp_alias = "last_updated_at"
    select_list = ", ".join(f"event.{name} as {name}" for name in table.attributes)
    return f"select {table.key}, {select_list}, event.changed_at as {timestamp_alias} from ({events_sql})"


def _column_to_sql(expression: Column) -> str:
    """Return the SQL text of a Column that was created from a SQL expression."""
    return repr(expression).removeprefix("Column<'").removesuffix("'>")
