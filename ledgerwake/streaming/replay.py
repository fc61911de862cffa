"""Replay stored rows through a streaming job in their original arrival order.

Use this to backfill a streaming table from history or to test a job before it reads a real topic.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, least, lit

from ledgerwake.functions.times import epoch_us, timestamp_literal
from ledgerwake.session import scratch_folder
from ledgerwake.sources.files import FileSystem
from ledgerwake.sources.tables import schema_ddl
from ledgerwake.sources.topics import read_parquet_stream
from ledgerwake.streaming.runner import StreamingJob

# A period is often written by only a few tasks. Small row groups let all cores read it in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


class Replay:
    """A source whose ``stream`` emits ``rows`` unchanged, one numbered period at a time."""

    def __init__(self, rows: DataFrame, period: Column, num_periods: int):
        spark = rows.sparkSession
        self._periods = num_periods
        self._folder = scratch_folder(spark, "replay")
        self._files = FileSystem(spark, self._folder)
        writer = rows.withColumn("period", period).write.partitionBy("period")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{self._folder}/waiting"
        )
        self.stream = read_parquet_stream(
            spark, f"{self._folder}/arrived", schema_ddl(rows)
        )

    @classmethod
    def cut_at(
        cls, rows: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
    ) -> "Replay":
        """Split rows into periods ending at each cutoff (exclusive), plus one for the remainder."""
        period = sum(
            (
                (col(arrival_col) >= timestamp_literal(cutoff)).cast("int")
                for cutoff in cutoffs
            ),
            lit(0),
        )
        return cls(rows, coalesce(period, lit(0)), len(cutoffs) + 1)

    @classmethod
    def evenly(
        cls, rows: DataFrame, arrival_col: str, num_periods: int = 3
    ) -> "Replay":
        """Split rows into equal-length periods between the earliest and latest arrival times."""
        min_us, max_us = rows.select(
            epoch_us(f"min({arrival_col})"), epoch_us(f"max({arrival_col})")
        ).first()
        period_us = ((max_us or 0) - (min_us or 0)) // num_periods + 1
        period = least(
            floor((epoch_us(arrival_col) - (min_us or 0)) / period_us),
            lit(num_periods - 1),
        )
        return cls(rows, period, num_periods)

    def arrivals(self) -> Iterator[int]:
        """Move each period into the stream's input directory and yield its 1-based number."""
        for period in range(self._periods):
            staging_dir = f"{self._folder}/waiting/period={period}"
            if self._files.exists(staging_dir):
                self._files.move(staging_dir, f"{self._folder}/arrived/{period}")
            yield period + 1


def run_replay(job: StreamingJob, *replays: Replay) -> DataFrame:
    """Run a job over every period of the given replays and return its result.

    The job stops after each period and resumes from its checkpoint for the next.
    """
    for _ in zip(*[replay.arrivals() for replay in replays], strict=True):
        job.drain()
    return job.result()
