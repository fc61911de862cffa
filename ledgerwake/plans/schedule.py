"""Replay scheduled job runs to measure freshness, find skipped data and rebuild snapshot history.

All runs are replayed together: each event is assigned to the first run after its ingestion, so
events are scanned once or twice regardless of the number of runs. Window partitions hold one row
per run, and the run calendar does not grow with data volume.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    try_subtract,
)

from ledgerwake.banking import TABLE_NAMES, TRANSACTIONS
from ledgerwake.functions.json_text import parse_object
from ledgerwake.functions.times import HOUR_MS, epoch_ms, from_epoch_ms, time_bucket
from ledgerwake.operators.joins import lookup_join
from ledgerwake.operators.latest import latest_per_key
from ledgerwake.operators.scd2 import open_versions
from ledgerwake.plans.events import IS_STAGED, union_raw_tables, staged_events
from ledgerwake.schema import RawLogs, SourceTable
from ledgerwake.sources.landing import date_from_path, table_from_path

# Broadcast threshold for a run calendar, whose size is estimated as run count plus hours spanned.
MAX_BROADCAST_ROWS = 500_000


class RunCalendar:
    """The start times of a job's successful runs."""

    def __init__(self, job_runs: DataFrame, job_name: str):
        self.runs = job_runs.filter(col("job_name") == job_name).filter("succeeded")
        self.times = self.runs.select("job_name", "started_at").distinct()

    def with_next_run(self, rows: DataFrame, at: str) -> DataFrame:
        """Add the ``started_at`` of the first run after ``at``, dropping rows with no later run.

        Intervals between runs are exploded into hourly buckets to make the range join an equi-join.
        """
        first_hour = lit(self._extent.first_hour)
        job_window = Window.partitionBy("job_name").orderBy("started_at")
        hour_buckets = sequence(
            coalesce(time_bucket("_since", HOUR_MS), first_hour),
            time_bucket("started_at", HOUR_MS),
        )
        run_intervals = self.times.withColumn(
            "_since", lag("started_at").over(job_window)
        )
        bucketed_rows = rows.withColumn(
            "_hour", greatest(time_bucket(at, HOUR_MS), first_hour)
        )
        return (
            self.join(
                bucketed_rows,
                run_intervals.withColumn("_hour", explode(hour_buckets)),
                "_hour",
            )
            .filter(f"{at} < started_at and (_since is null or {at} >= _since)")
            .drop("_hour", "_since")
        )

    def join(self, rows: DataFrame, run_lookup: DataFrame, key: str) -> DataFrame:
        """Inner join to ``run_lookup``, which must have at most one row per run and hour bucket."""
        run_count, first_hour, last_hour = self._extent
        if run_count + last_hour - first_hour <= MAX_BROADCAST_ROWS:
            return rows.join(broadcast(run_lookup), key)
        return lookup_join(rows, run_lookup, [key], "inner")

    @cached_property
    def _extent(self) -> Row:
        run_stats = self.runs.select(
            count("*").alias("runs"),
            time_bucket("min(started_at)", HOUR_MS).alias("first_hour"),
            time_bucket("max(started_at)", HOUR_MS).alias("last_hour"),
        )
        return run_stats.fillna(0).first()


def source_freshness(raw: RawLogs, calendar: RunCalendar) -> DataFrame:
    """Compute total rows, new rows and staleness of the latest change for each run and table."""
    ingestion_stats = (
        calendar.with_next_run(union_raw_tables(raw), "ingested_at")
        .groupBy("table_name", "started_at")
        .agg(count("*").alias("new_rows"), F.max("source_ts_ms").alias("newest_ms"))
    )
    table_names = lit([table.name for table in raw])
    run_table_pairs = calendar.times.select(
        "started_at", explode(table_names).alias("table_name")
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("started_at")
    return (
        run_table_pairs.join(ingestion_stats, ["table_name", "started_at"], "left")
        .fillna({"new_rows": 0})
        .withColumn("newest_ms", F.max("newest_ms").over(cumulative_window))
        .select(
            "started_at",
            "table_name",
            F.sum("new_rows").over(cumulative_window).alias("total_rows"),
            "new_rows",
            from_epoch_ms("newest_ms").alias("newest_change"),
            try_subtract(epoch_ms("started_at"), "newest_ms").alias("staleness_ms"),
        )
    )


def high_water_losses(raw: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Find transactions with events skipped by the fact table's strict high-water mark filter."""
    timestamped_rows = raw.filter(IS_STAGED).filter("source_ts_ms is not null")
    events = staged_events(timestamped_rows, TRANSACTIONS, ["transaction_id"]).select(
        "transaction_id", "position.source_ts_ms", "position.ingested_at"
    )
    run_events = calendar.with_next_run(
        events.filter("transaction_id is not null"), "ingested_at"
    )
    effect = expr(
        """case when merged_events = 0 then 'missing'
                when newest_skipped_ms > newest_merged_ms then 'stale' else 'harmless' end"""
    )
    return (
        calendar.join(
            run_events,
            _compute_high_water_marks(timestamped_rows, calendar),
            "started_at",
        )
        .withColumn("skipped", expr("(source_ts_ms <= mark_ms) is true"))
        .groupBy("transaction_id")
        .agg(
            expr("count_if(skipped) as skipped_events"),
            expr("count_if(not skipped) as merged_events"),
            expr("max(source_ts_ms) filter (where skipped) as newest_skipped_ms"),
            expr("max(source_ts_ms) filter (where not skipped) as newest_merged_ms"),
        )
        .filter("skipped_events > 0")
        .withColumn("effect", effect)
    )


def lookback_coverage(
    raw: DataFrame, calendar: RunCalendar, hours: Sequence[int]
) -> DataFrame:
    """Count the late-arriving events that each candidate lookback in ``hours`` would recover."""
    timestamped_rows = raw.filter(IS_STAGED).filter("source_ts_ms is not null")
    run_events = calendar.with_next_run(timestamped_rows, "ingested_at")
    late_events = (
        calendar.join(
            run_events,
            _compute_high_water_marks(timestamped_rows, calendar),
            "started_at",
        )
        .filter("source_ts_ms <= mark_ms")
        .selectExpr("mark_ms - source_ts_ms as behind_ms")
    )
    candidates_sql = ", ".join(
        f"struct({n} as lookback_hours, count_if(behind_ms <= {n * HOUR_MS}) as recovered_events)"
        for n in hours
    )
    counts = late_events.selectExpr(
        "count(*) as late_events", f"array({candidates_sql}) as candidates"
    )
    return counts.select("late_events", inline("candidates")).selectExpr(
        "lookback_hours",
        "late_events",
        "recovered_events",
        "late_events - recovered_events as lost_events",
    )


def _compute_high_water_marks(
    timestamped_rows: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Compute each run's high-water mark, ``mark_ms``: the max change timestamp of prior runs."""
    job_window = Window.partitionBy("job_name").orderBy("started_at")
    prior_runs_window = job_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        calendar.with_next_run(timestamped_rows, "ingested_at")
        .groupBy("job_name", "started_at")
        .agg(F.max("source_ts_ms").alias("newest_ms"))
        .select(
            "started_at", F.max("newest_ms").over(prior_runs_window).alias("mark_ms")
        )
    )


def stranded_files(archive: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Match each archived landing file to the run that loads it, or flag it as ``stranded``.

    Assumes that each run loads only the partition for its own run date.
    """
    files = (
        archive.filter(table_from_path("file_path").isin(*TABLE_NAMES))
        .withColumn("record", parse_object("line_text", ["op"]))
        .groupBy("file_path")
        .agg(F.max("landed_at").alias("landed_at"), count("record").alias("records"))
        .withColumn("dt", date_from_path("file_path"))
    )
    run_date_window = Window.partitionBy("run_date").orderBy("started_at")
    run_intervals = (
        calendar.runs.groupBy("run_date", "started_at")
        .agg(F.min("run_id").alias("run_id"))
        .withColumn("since", lag("started_at").over(run_date_window))
    )
    join_condition = "dt = run_date and landed_at < started_at and (since is null or landed_at >= since)"
    return files.join(run_intervals, expr(join_condition), "left").selectExpr(
        "file_path",
        "dt",
        "landed_at",
        "records",
        "run_id",
        "(started_at - landed_at) div interval 1 second as wait_seconds",
        "run_id is null as stranded",
    )


def build_scheduled_history(
    raw: DataFrame, table: SourceTable, calendar: RunCalendar
) -> DataFrame:
    """Build the SCD Type 2 history that a snapshot at every run in ``calendar`` would produce."""
    events = staged_events(raw, table, [table.key, *table.attributes])
    valid_events = events.filter(f"{table.key} is not null")
    run_events = calendar.with_next_run(valid_events, "position.ingested_at").drop(
        "job_name"
    )
    latest_per_run = latest_per_key(run_events, [table.key, "started_at"])

    # A run opens a version if its change timestamp is later than those of all prior runs. An event
    # with a null change timestamp always ranks as the latest, so no version follows it.
    key_window = Window.partitionBy(table.key).orderBy("started_at")
    max_prior_position = F.max("position").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    version_events = latest_per_run.withColumn("before", max_prior_position).filter(
        "before is null or (not before.undated and position.source_ts_ms > before.source_ts_ms)"
    )
    snapshot_rows = version_events.selectExpr(
        table.key, *table.attributes, "changed_at as last_updated_at", "started_at"
    )
    versions = open_versions(snapshot_rows, table.key, col("started_at"))
    return versions.withColumn("valid_to", lead("valid_from").over(key_window)).drop(
        "started_at"
    )
