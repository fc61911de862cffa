"""Connected components of an undirected graph.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows with the logarithm of a component's size rather than
with its diameter, and the number of edges never increases.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from ledgerwake.operators.joins import lookup_join
from ledgerwake.session import scratch_folder
from ledgerwake.sources.files import FileSystem


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting those root nodes.

    ``edges`` has two columns, one per endpoint. Each iteration is checkpointed to shared scratch
    storage to survive executor loss, and the previous checkpoint is then deleted.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    spark = edges.sparkSession
    checkpoint_dir = scratch_folder(spark, "edges")
    graph = oriented_edges.filter("high != low").distinct()
    for iteration in count():
        graph.write.parquet(f"{checkpoint_dir}/{iteration}")
        if iteration:
            FileSystem(spark, checkpoint_dir).delete(
                f"{checkpoint_dir}/{iteration - 1}"
            )
        graph = spark.read.schema(graph.schema).parquet(f"{checkpoint_dir}/{iteration}")
        if _is_star_forest(graph):
            break
        graph = _small_star(_large_star(graph))
    return graph.selectExpr("high as node", "low as component")


def _large_star(graph: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(graph).withColumnRenamed("high", "low")
    relinked = lookup_join(graph, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) as low"
    )
    return relinked.distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined = lookup_join(graph, _min_neighbours(graph), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = graph.selectExpr(
        "stack(2, high, true, low, false) as (node, has_lower)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("max(has_lower) and count(*) > 1 as unfinished")
    )
    return node_status.filter("unfinished").isEmpty()
