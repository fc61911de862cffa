"""Forecasting of hourly change event volume per table."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    hour,
    lit,
    to_date,
    try_divide,
    weekday,
    when,
)

from ledgerwake.functions.times import (
    HOUR_MS,
    from_epoch_ms,
    timestamp_literal,
    time_bucket_from_ms,
    to_epoch_ms,
)
from ledgerwake.operators.frames import union_all
from ledgerwake.plans.events import change_events
from ledgerwake.schema import RawLogs


def count_hourly_changes(
    raw_logs: RawLogs, start: datetime, end: datetime
) -> DataFrame:
    """Count distinct inserts, updates and deletes per table and hour, zero-filling empty hours."""
    start_ms = to_epoch_ms(start)
    end_ms = to_epoch_ms(end)
    in_period = f"op != 'r' and source_ts_ms >= {start_ms} and source_ts_ms < {end_ms}"
    table_counts = []
    for table, log_df in raw_logs.items():
        changes = change_events(log_df.filter(in_period), table).select(
            time_bucket_from_ms("source_ts_ms", HOUR_MS).alias("hour"),
            lit(1).alias("events"),
        )
        hours = log_df.sparkSession.range(
            start_ms // HOUR_MS, end_ms // HOUR_MS, numPartitions=1
        )
        zero_counts = hours.selectExpr("id as hour", "0 as events")
        table_counts.append(
            changes.union(zero_counts).withColumn("table_name", lit(table.name))
        )
    return (
        union_all(table_counts)
        .groupBy("table_name", from_epoch_ms(f"hour * {HOUR_MS}").alias("hour_start"))
        .agg(F.sum("events").alias("actual_events"))
    )


def forecast(hourly_counts: DataFrame, learn_until: datetime) -> DataFrame:
    """Return hours from ``learn_until`` onwards with ``expected_events``, fitted on earlier hours.

    The forecast is the weekday's mean hourly count times an hour-of-day seasonal factor (that
    hour's mean over the overall mean). This needs 31 parameters per table instead of 168, so two
    weeks of training data are enough. Window partitions contain only one row per hour.
    """
    is_training = col("hour_start") < timestamp_literal(learn_until)
    mean = avg(when(is_training, col("actual_events")))
    overall_mean = mean.over(Window.partitionBy("table_name"))
    hour_mean = mean.over(Window.partitionBy("table_name", hour("hour_start")))
    weekday_mean = mean.over(
        Window.partitionBy("table_name", weekday(to_date("hour_start")))
    )
    hour_factor = coalesce(try_divide(hour_mean, overall_mean), lit(1.0))
    expected = coalesce(weekday_mean, overall_mean, lit(0.0)) * hour_factor
    by_table = hourly_counts.repartition("table_name")
    return by_table.withColumn("expected_events", expected).filter(~is_training)
