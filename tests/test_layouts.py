"""Tests for month-partitioned tables, bucketed tables and the product pivot."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from hemline import cli, settings
from hemline.errors import MissingSourceError, UnsafeLocationError
from hemline.functions.keys import PAIR_KEYS
from hemline.operators.collaborative import pair_means, product_matrix
from hemline.operators.feature_store import FeatureStore
from hemline.operators.ranker_features import training_rows
from hemline.plans import upkeep
from hemline.plans.scoring import ScoredHistory
from hemline.queries import incremental_sql, ratings, ratings_sql
from hemline.scaling.frames import create_local_df
from hemline.sources.months import (
    MonthPartitionedTable,
    find_new_deliveries,
    delivery_month,
    filter_by_deliveries,
)
from hemline.sources.schemas import RENTALS
from hemline.sources.tables import Tables
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_archive_deduplicates_overlapping_batches(spark, tables, tmp_path, plan_of):
    archive = MonthPartitionedTable(spark, f"{tmp_path}/archive", RENTALS, "rented_at")
    for batch_filter in ("rental_id % 3 = 0", "rental_id % 3 < 2", "true"):
        archive.add(tables.rentals.where(batch_filter))
    assert archive.deliveries() == find_new_deliveries(tables.rentals, "rented_at")
    assert_tables_equal(archive.read(archive.deliveries()), tables.rentals)
    month = archive.deliveries()[1]
    assert_tables_equal(
        archive.read([month]),
        tables.rentals.where(delivery_month("rented_at") == month),
    )
    assert re.search(
        rf"PartitionFilters: .*delivery#\d+ = {month}", plan_of(archive.read([month]))
    )
    with pytest.raises(UnsafeLocationError, match="archive"):
        MonthPartitionedTable(spark, str(tmp_path), RENTALS, "rented_at").add(
            tables.rentals
        )


@pytest.mark.parametrize(
    ("n_months", "last_month", "expected"),
    [
        (1, None, [3]),
        (3, None, [2, 3]),
        (99, None, [0, 1, 2, 3]),
        (3, "2024-02", [1, 2]),
        (2, "2030-01", []),
    ],
)
def test_latest_selects_partitions_by_calendar_month(
    spark, tmp_path, n_months, last_month, expected
):
    partitions = ["2023-11-01", "2023-12-01", "2024-01-01", "2024-03-01", "undated"]
    for partition in partitions:
        (tmp_path / f"delivery={partition}").mkdir()
    archive = MonthPartitionedTable(spark, str(tmp_path), RENTALS, "rented_at")
    assert archive.latest(n_months, last_month) == [
        partitions[index] for index in expected
    ]


def test_recommend_recent_prunes_partitions_outside_window(
    spark, tables, odd_dir, tmp_path
):
    archive = tmp_path / "rental_archive"
    with pytest.raises(MissingSourceError, match="no rentals are archived"):
        upkeep.recommend_from_recent_months(tables, f"{tmp_path}/lists", str(archive))
    upkeep.archive_rentals(tables, str(archive))
    months = ["2024-02-01", "2024-03-01"]
    other_files = [
        path
        for path in archive.rglob("*.parquet")
        if path.parent.name.partition("=")[2] not in months
    ]
    for path in other_files:
        path.write_bytes(b"made unreadable for the test")
    window_args = ["--months", "2", "--last-month", "2024-03"]
    assert (
        cli.main(
            [
                "job",
                "recommend-recent",
                "--input",
                odd_dir,
                "--output",
                str(tmp_path),
                *window_args,
            ]
        )
        == 0
    )

    recent_tables = tables.using(
        rentals=tables.rentals.where(delivery_month("rented_at").isin(months))
    )
    expected = (
        ScoredHistory(recent_tables)
        .hybrid_lists()
        .select(*PAIR_KEYS, "rank", "final_score")
        .toArrow()
    )
    assert other_files and len(expected)
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/recent_lists").select(expected.column_names),
        expected,
    )


def test_monthly_merge_skips_already_merged_partitions(
    spark, tables, odd_dir, tmp_path
):
    archive = tmp_path / "archive"
    means_path = f"{tmp_path}/means"
    upkeep.archive_rentals(tables, str(archive))
    merged = upkeep.merge_months(
        Tables(spark), means_path, "2024-02", str(archive)
    ).report["merged_deliveries"]
    corrupted = [
        path.write_bytes(b"ruined")
        for month in merged
        for path in archive.glob(f"*{month}/*.parquet")
    ]
    result = upkeep.merge_months(Tables(spark), means_path, archive=str(archive))
    assert corrupted and len(result.report["merged_deliveries"]) > len(merged)
    assert_tables_equal(result.rows, run_sql(odd_dir, incremental_sql.MERGED_MEANS))


def test_month_filter_is_pushed_down_on_unpartitioned_table(tables, plan_of):
    months = find_new_deliveries(tables.rentals, "rented_at")
    for subset in (months[::2], months[1:-1], months[-1:]):
        assert find_new_deliveries(tables.rentals, "rented_at", known=subset) == sorted(
            set(months) - set(subset)
        )
        filtered_df = filter_by_deliveries(tables.rentals, "rented_at", subset)
        assert_tables_equal(
            filtered_df, tables.rentals.where(delivery_month("rented_at").isin(subset))
        )
        assert re.search(r"PushedFilters: .*rented_at", plan_of(filtered_df))


def test_bucketed_tables_join_without_shuffle_and_split_hot_key(
    spark, tmp_path, configure, plan_of
):
    configure({settings.HOT_KEY_ROWS.key: 50})
    key_exprs = "'C' AS context", "string(if(id < 8000, 0, id % 50)) AS product_code"
    rentals = spark.range(9000).selectExpr(
        "id AS rental_id", "id AS user_id", *key_exprs, "8D AS rating"
    )
    candidates = pair_means(rentals).where("product_code != '7'")
    FeatureStore.write(rentals, candidates, str(tmp_path))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/rentals/*.parquet")
    ]
    assert len(row_counts) == 4 and sum(row_counts) == 9000 and max(row_counts) < 3200

    # Simulate a new session, which starts with an empty catalog.
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    store = FeatureStore.open(spark, str(tmp_path))
    plan = plan_of(store.training_rows())
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_tables_equal(store.training_rows(), training_rows(rentals, candidates))
    assert_tables_equal(store.candidates(), candidates)


def test_product_pivot_matches_long_format_means(spark, odd_dir):
    wide_pdf = ratings.rating_matrix_by_product(spark, odd_dir).toPandas()
    actual = (
        wide_pdf.melt("context", var_name="product_code")
        .dropna()
        .set_index(PAIR_KEYS)["value"]
    )
    expected = (
        run_sql(odd_dir, ratings_sql.PAIR_MEANS)
        .to_pandas()
        .set_index(PAIR_KEYS)
        .mean_rating
    )
    assert actual.to_dict() == pytest.approx(expected.to_dict())


def test_pivot_groups_products_over_limit_into_others_column(spark):
    rows = [
        ("C", "z.`", 9, 1.0),
        ("C", "b", 3, 2.0),
        ("C", "c", 1, 6.0),
        ("D", "a", 3, 5.0),
    ]
    means = create_local_df(
        spark,
        rows,
        "context string, product_code string, n_ratings long, mean_rating double",
    )
    wide_df = product_matrix(means, max_products=2)
    assert wide_df.columns == ["context", "a", "z.`", "others"]
    assert sorted(wide_df.collect()) == [("C", None, 1.0, 3.0), ("D", 5.0, None, None)]
    assert product_matrix(means.limit(0)).collect() == []
