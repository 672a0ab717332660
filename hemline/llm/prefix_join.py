"""A sort-merge range join that matches keys to their prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemline.scaling.scratch import checkpoint

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_UPPER_BOUND_SUFFIX = b"\xff"
_PUSH, _PROBE, _POP = 1, 0, -1


def prefix_join(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``probe`` to every ``rule`` whose ``key`` is a prefix of the probe's key. Rule keys must be unique.

    In sorted order, keys sharing a prefix form an interval, and any two such intervals are disjoint or nested. A sweep
    line can therefore track the active rules on a stack: a rule is pushed at the start of its interval and popped at
    the end, and a probe matches every rule on the stack.

    The sweep is split into equal-sized range partitions, even within a hot key. Rules still open at the start of a
    partition are pushed again there, so partitions can be processed independently.
    """
    key = F.encode("key", "UTF-8")
    pushes = rules.select(key.alias("at"), F.lit(_PUSH).alias("step"), "key", "rule")
    pops = rules.select(
        F.concat(key, F.lit(_UPPER_BOUND_SUFFIX)).alias("at"),
        F.lit(_POP).alias("step"),
        "key",
        "rule",
    )
    probe_events = probes.select(key.alias("at"), F.lit(_PROBE).alias("step"), "probe")
    order = [F.col("at"), F.desc("step")]
    merged = pushes.union(pops).unionByName(probe_events, allowMissingColumns=True)
    partitioned = merged.repartitionByRange(*order, F.xxhash64("probe"))
    events = checkpoint(partitioned.withColumn("range", F.spark_partition_id()))
    carryover_pushes = (
        events.filter(F.col("step") != _PROBE)
        .groupBy("key", "rule")
        .agg(F.min("range").alias("opened"), F.max("range").alias("closed"))
        .filter("closed > opened")
        .select(
            key.alias("at"),
            F.lit(_PUSH).alias("step"),
            "rule",
            F.explode(F.sequence(F.col("opened") + 1, "closed")).alias("range"),
        )
    )

    def sweep_window(*columns: str):
        return (
            Window.partitionBy(*columns)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    # The stack height is the running sum of the steps. Each level holds the rule most recently pushed to it.
    levels = F.sequence(
        F.when(F.col("step") == _PUSH, F.col("height")).otherwise(1), "height"
    )
    return (
        events.unionByName(carryover_pushes, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(sweep_window("range")))
        .filter((F.col("step") != _POP) & (F.col("height") > 0))
        .withColumn("level", F.explode(levels))
        .withColumn(
            "rule",
            F.last("rule", ignorenulls=True).over(sweep_window("range", "level")),
        )
        .filter(F.col("step") == _PROBE)
        .select("probe", "rule")
    )
