"""Top-k lists and running totals that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.numeric import sort_key
from hemline.scaling.scratch import checkpoint


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most ``k`` rows per group
    regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_products(
    df: DataFrame, score_col: str, k: int, group_cols: Sequence[str] = ("context",)
) -> DataFrame:
    """Return the top ``k`` products per group by score, breaking ties at six decimals by ascending product code."""
    return top_k_per_group(
        df, group_cols, [sort_key(F.col(score_col)).desc(), "product_code"], k
    )


def aggregate_product_codes(ranked_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`top_k_products` into one rank-ordered ``recommended`` array per context."""
    sorted_products = F.sort_array(F.collect_list(F.struct("rank", "product_code")))
    return ranked_df.groupBy("context").agg(
        sorted_products["product_code"].alias("recommended")
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column | int = 1,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight`` over the group's earlier rows, and ``total``, the sum over the group.

    With the default weight, ``preceding`` is a 0-based row number. ``order_by`` must have no ties and ``group_cols``
    no nulls. The rows are range-partitioned, each partition is summed independently, and only the partition
    subtotals are accumulated across tasks.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {
                "_group": F.struct(*group_cols) if group_cols else F.lit(0),
                "_range": F.spark_partition_id(),
                "_weight": F.lit(weight),
            }
        )
    )
    range_keys = ["_group", "_range"]
    group_window = Window.partitionBy("_group")
    offsets_df = (
        partitioned_df.groupBy(range_keys)
        .agg(F.sum("_weight").alias("_subtotal"))
        .select(
            *range_keys,
            (
                F.sum("_subtotal").over(group_window.orderBy("_range"))
                - F.col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding = (
        F.col("_offset") + F.sum("_weight").over(running_window) - F.col("_weight")
    )
    return partitioned_df.join(offsets_df, range_keys).select(
        *df.columns, preceding.alias("preceding"), "total"
    )
