"""Incremental change detection and deduplication, at a cost independent of history size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, struct

from ledgerwake.operators.frames import held
from ledgerwake.operators.latest import latest_per_key
from ledgerwake.operators.merge import MergeRule
from ledgerwake.operators.ranges import id_range_expr, collect_range_names
from ledgerwake.sources.tables import Table, schema_ddl

_NUM_BUCKETS = 256


@contextmanager
def superseding(
    events: DataFrame, state: Table, key: str, remember: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield each key's latest event, unless ``state`` already has that ``position`` or a later one.

    The ``old`` struct holds the ``remember`` columns of the superseded event, if any. Only the
    range partitions of ``state`` that the batch touches are read. The state is upserted after the
    ``with`` block succeeds, so a retry receives the same rows.
    """
    state_cols = [key, "position", *remember]
    rule = MergeRule([key], id_range_expr(key))
    with held(latest_per_key(events, [key]), eager=False) as latest_df:
        state_df = state.read(
            schema_ddl(latest_df.select(state_cols)),
            collect_range_names(latest_df, rule.ranged_by),
        )
        joined = latest_df.join(
            state_df.select(key, struct("*").alias("old")), key, "left"
        )
        changes = joined.filter("old is null or position > old.position")
        with held(changes, eager=False):
            yield changes
            state.upsert(changes.select(state_cols), rule)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys`` over its entire history, with no watermark.

    Seen keys are kept in Spark's state store, at one lookup per row. Rows are first deduplicated
    with a salt based on the input partition, so a heavily duplicated row doesn't overload one task.
    """
    salted = stream.withColumn("_lot", spark_partition_id() % _NUM_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_lot"]).drop("_lot").dropDuplicates(list(keys))
    )
