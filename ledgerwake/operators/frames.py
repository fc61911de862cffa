"""Utilities for building and caching DataFrames."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, inline, lit, xxhash64

from ledgerwake.session import preferring

# Let AQE coalesce a cached DataFrame's shuffle partitions. Otherwise a small batch is written as
# one tiny file per partition.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a job report, without a Python worker."""
    records_json = json.dumps(list(records), default=str)
    parsed = from_json(
        lit(records_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def compute_content_id(df: DataFrame) -> str:
    """Compute a batch id from row content alone, so that it is stable across retries."""
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    row_count, digest = df.agg(count("*"), hash_sum).first()
    return f"{row_count}-{int(digest or 0) % 2**64:016x}"


@contextmanager
def held(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block and unpersist it on exit.

    Lineage is preserved, so executor loss only costs recomputation. With ``eager``, the cache is
    populated immediately so joins are planned from its actual size; otherwise on first use.
    """
    with preferring(df.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        df.persist()
    try:
        if eager:
            df.write.format("noop").mode("append").save()
        yield df
    finally:
        df.unpersist()
