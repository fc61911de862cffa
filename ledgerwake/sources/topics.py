"""CDC topics, read from Kafka or stored as Parquet files with the same schema."""

import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from ledgerwake.banking import TOPICS
from ledgerwake.functions.times import from_epoch_us
from ledgerwake.schema import MESSAGE_SCHEMA
from ledgerwake.sources.files import FileSystem, escape_glob


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str] = TOPICS,
    max_offsets_per_trigger: int = 50_000_000,
) -> DataFrame:
    """Stream Kafka messages from the earliest offsets. Requires Spark's Kafka connector package."""
    kafka_df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
    return from_kafka_records(kafka_df)


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return kafka_df.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_epoch_us("unix_micros(timestamp)").alias("msg_ts"),
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and future files under a directory."""
    # The file source only accepts a single file as a glob pattern, hence the braces.
    parent, _, name = escape_glob(FileSystem(spark, path).qualify(path)).rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{parent}/{{{name}}}")
    )


def read_stored_messages(spark: SparkSession, topics_dir: str) -> DataFrame:
    """Read all messages stored under ``topics_dir``."""
    reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(escape_glob(topics_dir))


def store(
    messages: DataFrame, topics_dir: str, batch_name: str, num_partitions: int = 64
) -> None:
    """Atomically append a named batch of messages to the stored topics, unless it already exists.

    ``messages`` must have ``topic``, ``msg_key``, ``msg_value``, ``msg_ts`` and a ``sequence``
    number. Messages are hash-partitioned by key. Each offset is the stored end offset plus
    ``sequence``; allowing gaps in the offsets avoids a global sort.
    """
    spark = messages.sparkSession
    fs = FileSystem(spark, topics_dir)
    target_dir = f"{topics_dir}/batch-{quote(batch_name, safe='')}"
    if fs.exists(target_dir):
        return
    base_offset = 0
    if fs.exists(topics_dir):
        base_offset = (
            read_stored_messages(spark, topics_dir)
            .selectExpr("greatest(max(msg_offset) + 1, 0)")
            .first()[0]
        )
    output_df = messages.select(
        "topic",
        pmod(F.hash("msg_key"), lit(num_partitions)).alias("msg_partition"),
        (col("sequence") + base_offset).alias("msg_offset"),
        col("msg_key").cast("binary"),
        col("msg_value").cast("binary"),
        "msg_ts",
        col("topic").alias("topic_name"),
    )
    staging_dir = f"{topics_dir}/_draft-{uuid.uuid4().hex}"
    output_df.write.partitionBy("topic_name").parquet(staging_dir)
    fs.move(staging_dir, target_dir)
