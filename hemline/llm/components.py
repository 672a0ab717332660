"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given (``node``, ``other``) edges.

    Roots themselves are omitted. The edge count never grows, and long chains shrink geometrically. Adjacency lists are
    never collected: each node's minimum neighbor is aggregated first, then joined to the edges with hot keys split.
    """
    endpoints = [
        F.greatest("node", "other").alias("high"),
        F.least("node", "other").alias("low"),
    ]
    edges = checkpoint(edges.select(endpoints).filter("high > low"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(edges.count() / _EDGES_PER_TASK), parallelism)
    high = F.col("high")
    low = F.col("low")
    least = F.col("least")
    # Each step: (endpoint to find the minimum neighbor of, condition for rewiring the edge to it, endpoint to keep).
    steps = [("low", least.isNotNull(), high), ("high", least < low, low)]
    unchanged_steps = 0
    while unchanged_steps < len(steps):
        join_key, rewire, fixed_endpoint = steps[0]
        min_neighbors = (
            edges.groupBy(high.alias(join_key))
            .agg(F.min("low").alias("least"))
            .coalesce(num_partitions)
        )
        rewired = join_lookup(
            edges, min_neighbors, [join_key], F.struct(high, low)
        ).select(
            F.when(rewire, fixed_endpoint).otherwise(high).alias("high"),
            F.coalesce(least, low).alias("low"),
            rewire.alias("moved"),
        )
        edges = checkpoint(
            rewired.groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
            .coalesce(num_partitions)
        )
        unchanged_steps = unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
        steps.reverse()
    return edges.select(high.alias("node"), low.alias("root"))
