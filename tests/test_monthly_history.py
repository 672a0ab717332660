"""Tests that the history preceding each month is computed in partitions of bounded size."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from hemline import settings
from hemline.operators.collaborative import MonthlyHistory


def test_partitions_are_sized_by_exploded_row_count(spark, configure):
    configure({settings.TASK_ROWS.key: 100})
    constant_exprs = (
        "'C0_work' AS context",
        "8D AS rating",
        "'fit' AS fit",
        "timestamp'2022-12-15' AS rented_at",
    )
    rentals = spark.range(400).selectExpr(
        "id AS user_id", "string(id) AS product_code", *constant_exprs
    )
    totals = MonthlyHistory(rentals).before(
        [datetime.date(2023, month, 1) for month in range(1, 13)]
    )
    partition_sizes = [
        n for _, n in totals.groupBy(F.spark_partition_id()).sum("n_users").collect()
    ]
    assert sum(partition_sizes) == 400 * 12 and max(partition_sizes) < 400
