"""Run streaming queries and write their micro-batches to tables exactly once."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerwake.session import is_local, preferring
from ledgerwake.sources.files import FileSystem
from ledgerwake.sources.tables import HighWaterMarks, Table


@dataclass(frozen=True)
class StreamingJob:
    """A configured streaming query and a ``result`` callable that reads its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def drain(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._run(availableNow=True)

    def follow(self, trigger_interval: str = "1 minute") -> None:
        """Resume from the checkpoint and keep running at the given trigger interval."""
        self._run(processingTime=trigger_interval)

    def _run(self, **trigger_options: bool | str) -> None:
        with preferring(self.spark, _state_store_settings(self.spark)):
            query = self.writer.trigger(**trigger_options).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, HighWaterMarks], None],
) -> DataStreamWriter:
    """Build a checkpointed writer that calls ``process_batch`` on each micro-batch.

    Spark reruns the last batch after a crash. A non-idempotent write must therefore commit the
    given high-water marks with its rows, and be skipped if the table ``has_reached`` them. A
    stateful query must still fully evaluate a skipped batch, or its state is not saved.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint, so track them per query ID.
        metadata = FileSystem(batch_df.sparkSession, checkpoint_dir).read_text(
            f"{checkpoint_dir}/metadata"
        )
        process_batch(batch_df, {f"stream {json.loads(metadata)['id']}": batch_id})

    return stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def idempotent_append_writer(
    stream_df: DataFrame, checkpoint_dir: str, target: Table
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to ``target`` exactly once."""

    def append_batch(batch_df: DataFrame, marks: HighWaterMarks) -> None:
        if target.has_reached(marks):
            batch_df.write.format("noop").mode("append").save()
        else:
            target.append(batch_df, marks)

    return foreach_batch_writer(stream_df, checkpoint_dir, append_batch)


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep state in RocksDB, off the heap, and match partitions to cores.

    A query's partition count is fixed on its first run, so a minimum applies on clusters, which
    may still be scaling up.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": str(
            num_cores if is_local(spark) else max(num_cores, 200)
        ),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
