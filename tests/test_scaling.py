"""Tests that the skew-handling and scaling utilities match their naive equivalents."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hemline.errors import InvalidInputError
from hemline.scaling.frames import (
    collect_with_limit,
    create_local_df,
    measure_size_bytes,
)
from hemline.scaling.joins import join_lookup, join_all_matches
from hemline.scaling.ordering import top_k_products, with_running_total
from hemline.scaling.overlap import run_concurrently
from hemline.scaling.scratch import checkpoint
from tests.compare import assert_tables_equal


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 400 END AS key"
    )


def test_join_lookup_equals_left_join(spark, skewed, either_size):
    lookup = spark.range(300).selectExpr("id AS key", "id * 2 AS value")
    assert_tables_equal(
        join_lookup(skewed, lookup, ["key"], "id"), skewed.join(lookup, "key", "left")
    )


def test_join_all_matches_equals_left_join_with_skew_on_either_side(
    spark, skewed, either_size
):
    records = [(0, 1), (0, 2), (None, 3), *[(7, 4)] * 500, *[(10, 5)] * 9, (999, 6)]
    matches = create_local_df(spark, records, "key bigint, value bigint")
    assert_tables_equal(
        join_all_matches(skewed, matches, ["key"], "id"),
        skewed.join(matches, "key", "left"),
    )


def test_empty_salt_buckets_do_not_produce_unmatched_rows(spark, as_if_huge):
    left = spark.range(50).selectExpr("id", "id DIV 100 AS key")
    right = spark.range(60).selectExpr("id DIV 100 AS key", "id AS value")
    assert join_all_matches(left, right, ["key"], "id").count() == 50 * 60


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, skewed, as_if_huge, configure
):
    configure({"spark.sql.shuffle.partitions": 16})
    lookup = spark.range(300).selectExpr("id AS key", "id * 2 AS value")
    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.33
    assert get_max_partition_fraction(join_lookup(skewed, lookup, ["key"], "id")) < 0.15


def test_broadcast_depends_on_measured_size(spark, skewed, configure, capsys):
    lookup = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS value")
    assert 10_000 < measure_size_bytes(lookup) < 11_000
    assert "SortMergeJoin" not in get_query_plan(
        join_lookup(skewed, lookup, ["key"], "id"), capsys
    )
    configure({"spark.hemline.broadcastBytes": 10_000})
    assert "SortMergeJoin" in get_query_plan(
        join_lookup(skewed, lookup, ["key"], "id"), capsys
    )


def test_top_k_products_limits_before_shuffle_and_ignores_float_error(spark, capsys):
    records = [
        ("c", "b", 0.1 + 0.2),
        ("c", "a", 0.3),
        ("c", "z", 0.300001),
        ("c", "y", 0.0),
    ]
    scores = create_local_df(
        spark, records, "context string, product_code string, score double"
    )
    top_k_df = top_k_products(scores, "score", 3)
    assert "Partial" in get_query_plan(top_k_df, capsys)
    assert [row.product_code for row in top_k_df.orderBy("rank").collect()] == [
        "z",
        "a",
        "b",
    ]


def test_running_total_numbers_rows_across_partitions(spark, either_size):
    numbered = with_running_total(spark.range(1000), [F.desc("id")]).collect()
    assert sorted(numbered) == [(number, 999 - number, 1000) for number in range(1000)]


def test_running_total_sums_weights_within_groups(spark, either_size):
    df = spark.range(300).selectExpr("id", "id % 2 AS side", "id % 7 AS weight")
    actual = (
        with_running_total(df, ["id"], F.col("weight"), ["side"])
        .orderBy("id")
        .collect()
    )
    for group in (actual[0::2], actual[1::2]):
        sums = list(accumulate((row.weight for row in group), initial=0))
        assert [(row.preceding, row.total) for row in group] == [
            (preceding, sums[-1]) for preceding in sums[:-1]
        ]


def test_collect_with_limit_raises_instead_of_truncating(spark):
    with pytest.raises(InvalidInputError, match="at most 3 occasions"):
        collect_with_limit(spark.range(4), "occasions", 3)


def test_run_concurrently_preserves_order_and_propagates_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(
        spark, spark.range(7).count, lambda: sc.getLocalProperty("owner")
    ) == [7, "caller"]
    with pytest.raises(InvalidInputError):
        run_concurrently(
            spark,
            spark.range(7).count,
            lambda: collect_with_limit(spark.range(4), "occasions", 3),
        )


def test_precomputed_counts_spread_hot_keys_without_scanning_input(
    spark, skewed, as_if_huge, configure
):
    configure({"spark.sql.shuffle.partitions": 16})
    lookup = spark.range(300).selectExpr("id AS key", "id * 2 AS value")
    counts = skewed.groupBy("key").count()
    fail_on_scan_df = skewed.filter("assert_true(id < 0) IS NULL")
    assert join_lookup(fail_on_scan_df, lookup, ["key"], "id", counts).columns == [
        "key",
        "id",
        "value",
    ]
    joined = join_lookup(skewed, lookup, ["key"], "id", counts)
    assert_tables_equal(joined, skewed.join(lookup, "key", "left"))
    assert get_max_partition_fraction(joined) < 0.15


def test_checkpoint_skips_already_materialized_dataframe(spark):
    eager_df = checkpoint(spark.range(10))
    lazy_df = checkpoint(spark.range(10), eager=False)
    assert checkpoint(eager_df) is eager_df and checkpoint(lazy_df) is not lazy_df
    filtered_df = eager_df.filter("id < 3")
    assert (
        checkpoint(filtered_df) is not filtered_df
        and checkpoint(filtered_df).count() == 3
    )


def test_shuffled_lookup_join_sorts_by_single_hash_key(
    spark, skewed, as_if_huge, capsys
):
    lookup = spark.range(300).selectExpr("string(id) AS key", "id * 2 AS value")
    plan = get_query_plan(
        join_lookup(
            skewed.selectExpr("id", "string(key) AS key"), lookup, ["key"], "id"
        ),
        capsys,
    )
    sort_orders = [
        line.split("Sort [")[1] for line in plan.splitlines() if "Sort [" in line
    ]
    assert len(sort_orders) == 2 and all(
        order.startswith("xxhash64(") and order.count(" ASC") == 1
        for order in sort_orders
    )


def test_shuffled_lookup_join_handles_hash_collisions_and_mismatched_key_types(
    spark, as_if_huge, monkeypatch
):
    records = [(0, "a", 1), (1, "b", 1), (2, "a", 2), (3, None, 1), (4, "a", None)]
    df = create_local_df(spark, records, "id bigint, name string, number int")
    lookup_records = [(1, "a", 10), (2, "b", 20), (1, None, 30), (None, "a", 40)]
    lookup = create_local_df(
        spark, lookup_records, "number bigint, name string, value int"
    )
    join_keys = ["name", "number"]
    expected = df.join(lookup, join_keys, "left").orderBy("id").collect()
    assert join_lookup(df, lookup, join_keys, "id").orderBy("id").collect() == expected
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 1)
    assert join_lookup(df, lookup, join_keys, "id").orderBy("id").collect() == expected
