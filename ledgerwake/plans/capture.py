"""Change data capture (CDC): convert source rows and write requests to change messages.

Messages use the schema expected by ``sources.topics.store``. Deletes do not emit tombstones.
"""

from collections.abc import Collection, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_keys,
    to_json,
    transform,
    when,
    zip_with,
)

from ledgerwake.functions.json_text import (
    build_json_object,
    to_json_row,
    to_json_value,
    parse_members,
    parse_object,
)
from ledgerwake.functions.numbers import to_integer
from ledgerwake.functions.times import epoch_ms, timestamp_literal
from ledgerwake.functions.wire import to_wire
from ledgerwake.operators.frames import union_all
from ledgerwake.operators.ordered import (
    previous_non_null,
    sample_rows,
    prefix_scan,
    assign_slice,
)
from ledgerwake.schema import SourceTable
from ledgerwake.session import materialize


def build_snapshot_messages(
    df: DataFrame, table: SourceTable, snapshot_at: datetime
) -> DataFrame:
    """Build one snapshot message (op ``r``) for each row of a source table."""
    changes = df.select(
        lit(table.topic).alias("topic"),
        to_json_row(table.key).alias("msg_key"),
        timestamp_literal(snapshot_at).alias("msg_ts"),
        col(table.key).alias("sequence"),
        lit("r").alias("op"),
        lit(None).alias("before"),
        row_image(table).alias("after"),
    )
    return _wrap_in_envelope(changes)


def row_image(table: SourceTable) -> Column:
    """Serialize a source row as the JSON row image used in change messages."""
    return to_json_row(*[to_wire(field).alias(field.name) for field in table.fields])


def build_change_messages(
    sources: Mapping[SourceTable, DataFrame], requests: DataFrame
) -> DataFrame:
    """Build the messages, with full row images, that applying the requests in order would emit.

    An insert applies only if its key is absent, and an update or delete only if it is present.
    Values pass through unchanged. Rather than replaying writes sequentially, this derives a key's
    existence from its last insert or delete, and a column's value from the last write that set it.
    """
    max_fields = max(len(table.fields) for table in sources)
    requested = materialize(_parse_write_requests(requests, sources), "writes")
    existing = (
        _existing_rows_as_inserts(df, requested, table) for table, df in sources.items()
    )
    writes = union_all([requested, materialize(union_all(existing), "written-rows")])
    keys = ["topic", "row_id"]
    order_by = ["request_id"]
    sliced = writes.withColumn(
        "slice", assign_slice(sample_rows(requested), order_by, keys)
    )
    last_verb = previous_non_null("nullif(verb, 'update')")
    with_last_verb = prefix_scan(sliced, keys, order_by, "slice", last_verb=last_verb)
    valid_writes = with_last_verb.filter(
        "(verb = 'insert') != (last_verb <=> 'insert')"
    )
    fill_measures = {
        f"old_{n}": previous_non_null(f"get(cells, {n})") for n in range(max_fields)
    }
    forward_filled = prefix_scan(valid_writes, keys, order_by, "slice", **fill_measures)

    names = _column_names(sources)
    old_values = array(*fill_measures)
    new_values = zip_with("cells", old_values, lambda new, old: coalesce(new, old))
    changes = forward_filled.filter("request_id is not null").select(
        "topic",
        _build_json_image(
            F.slice(names, 1, 1), array(col("row_id").cast("string"))
        ).alias("msg_key"),
        col("requested_at").alias("msg_ts"),
        col("request_id").alias("sequence"),
        expr(
            "case verb when 'insert' then 'c' when 'update' then 'u' else 'd' end as op"
        ),
        when(col("verb") != "insert", _build_json_image(names, old_values)).alias(
            "before"
        ),
        when(col("verb") != "delete", _build_json_image(names, new_values)).alias(
            "after"
        ),
    )
    return _wrap_in_envelope(changes)


def _column_names(tables: Iterable[SourceTable]) -> Column:
    """Return an array of column names for the table that matches each row's ``topic``."""
    return coalesce(
        *[when(col("topic") == t.topic, lit(list(t.columns))) for t in tables]
    )


def _parse_write_requests(
    requests: DataFrame, tables: Collection[SourceTable]
) -> DataFrame:
    """Parse write requests, keeping those with a supported verb, a known table and a valid key.

    ``cells`` holds the JSON-encoded value of each column, or null if the write does not set it.
    """

    def get_json_value(name: Column) -> Column:
        is_set = (col("verb") == "insert") | array_contains(map_keys("given"), name)
        return when(is_set, coalesce(to_json(col("given")[name]), lit("null")))

    topic = coalesce(*[when(col("table_name") == t.name, t.topic) for t in tables])
    key_cases = " ".join(
        f"when '{table.name}' then keys.{table.key}" for table in tables
    )
    values = transform(_column_names(tables), get_json_value).alias("cells")
    return (
        requests.filter("verb in ('insert', 'update', 'delete')")
        .withColumn("keys", parse_object("row_json", [table.key for table in tables]))
        .withColumns(
            {"topic": topic, "row_id": to_integer(f"case table_name {key_cases} end")}
        )
        .filter("row_id is not null")
        .withColumn("given", parse_members("row_json", "variant"))
        .select("topic", "row_id", "request_id", "requested_at", "verb", values)
    )


def _existing_rows_as_inserts(
    df: DataFrame, writes: DataFrame, table: SourceTable
) -> DataFrame:
    """Return a synthetic insert, with no request ID, for each existing row targeted by a write."""
    table_writes = writes.filter(col("topic") == table.topic)
    affected_keys = table_writes.select(col("row_id").alias(table.key)).distinct()
    return df.join(affected_keys, table.key, "left_semi").select(
        lit(table.topic).alias("topic"),
        col(table.key).alias("row_id"),
        lit("insert").alias("verb"),
        array(
            *[
                coalesce(to_json_value(to_wire(field)), lit("null"))
                for field in table.fields
            ]
        ).alias("cells"),
    )


def _build_json_image(names: Column, values: Column) -> Column:
    """Build a JSON object from arrays of names and JSON-encoded values, dropping unnamed values."""
    members = zip_with(names, values, lambda k, v: concat(lit('"'), k, lit('":'), v))
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _wrap_in_envelope(changes: DataFrame) -> DataFrame:
    envelope = build_json_object(
        op=to_json_value(col("op")),
        before=col("before"),
        after=col("after"),
        ts_ms=epoch_ms("msg_ts"),
    )
    return changes.select(
        "topic", "msg_key", envelope.alias("msg_value"), "msg_ts", "sequence"
    )
