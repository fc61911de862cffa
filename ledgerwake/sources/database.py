"""JDBC reader for source tables in the operational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwake.schema import SourceTable


def read_source(
    spark: SparkSession,
    url: str,
    table: SourceTable,
    connections: int = 32,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a source table over JDBC, partitioned by key range, and cast it to its declared types.

    The JDBC driver JAR must be on the classpath. Each partition is read in a separate
    transaction, so start change data capture before the read.
    """
    jdbc_options = {
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **(properties or {}),
    }
    bounds_query = (
        f"(select min({table.key}) as lo, max({table.key}) as hi from {table.name}) r"
    )
    min_key, max_key = spark.read.jdbc(
        url, bounds_query, properties=jdbc_options
    ).first()
    df = spark.read.jdbc(
        url,
        table.name,
        column=table.key,
        lowerBound=min_key or 0,
        upperBound=max_key or 0,
        numPartitions=connections,
        properties=jdbc_options,
    )
    return df.select(
        *[col(field.name).cast(field.kind.value) for field in table.fields]
    )
