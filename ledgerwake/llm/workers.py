"""Helpers for running this package's Python functions on Arrow batches in Spark tasks."""

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024
_ARCHIVE = "ledgerwake-tasks.zip"
_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors and limit the Arrow batch size.

    At Spark's default size, a batch of full documents takes several hundred megabytes once
    deserialized. An explicitly configured batch size is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package = Path(__file__).parents[1]
    with _ship_lock:
        is_shipped = any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it was submitted as an archive and executors have it.
        if package.is_dir() and not is_shipped:
            # The driver serves the archive, so use a directory that lives as long as the application.
            path = Path(SparkFiles.getRootDirectory(), "library", _ARCHIVE)
            path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(path, "w", strict_timestamps=False) as archive:
                for module in package.rglob("*.py"):
                    archive.write(module, module.relative_to(package.parent))
            spark.sparkContext.addPyFile(str(path))


def make_row_udf(
    spark: SparkSession, function: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to each row of a batch."""
    prepare_workers(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = [column.to_pylist() for column in columns]
        return pa.array(list(map(function, *values)), arrow_type)

    return arrow_udf(process_batch, data_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``; the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)
