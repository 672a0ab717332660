"""Tests for dress and occasion sampling and for preparing the train and test sets."""

from __future__ import annotations

import pytest
from hemline.queries import catalog, catalog_sql, reviews, reviews_sql
from hemline.sources.schemas import CATALOG_LABELS
from hemline.sources.sinks import write_csv
from tests.compare import assert_tables_equal, run_sql


def assert_sampled_from_master(prepared_df, data_dir):
    valid_combinations = {
        (dress["product_code"], dress["prod_name"], dress[f"top{rank}"])
        for dress in run_sql(data_dir, catalog_sql.DRESS_MASTER).to_pylist()
        for rank in "123"
        if dress[f"score{rank}"] > 0
    }
    for row in prepared_df.collect():
        assert (row.product_code, row.prod_name, row.rented_for) in valid_combinations
        assert row.excluded == (row.rented_for in ("photoshoot", "formal_affair"))


def test_train_set_matches_cleaned_and_patched_reviews(spark, odd_dir, shuffled_dir):
    prepared_df = reviews.prepare_train_reviews(spark, odd_dir)
    expected = run_sql(
        odd_dir,
        f"""SELECT review_id, c.user_id, p.rating, fit, height_cm, weight_kg, bra_size, cup_size, size_scaled
            FROM ({reviews_sql.CLEAN_RENTAL_REVIEWS}) c JOIN ({reviews_sql.PATCHED_REVIEWS}) p USING (review_id)""",
    )
    assert_tables_equal(prepared_df.select(expected.column_names), expected)
    assert_sampled_from_master(prepared_df, odd_dir)
    assert_tables_equal(reviews.prepare_train_reviews(spark, shuffled_dir), prepared_df)


def test_test_set_uses_exactly_the_sampled_dresses(spark, odd_dir, shuffled_dir):
    prepared_df = reviews.prepare_test_reviews(spark, odd_dir)
    expected = run_sql(odd_dir, reviews_sql.CLEAN_SHOP_REVIEWS).drop_columns("item_id")
    assert_tables_equal(prepared_df.select(expected.column_names), expected)
    assert_sampled_from_master(prepared_df, odd_dir)
    sampled_df = catalog.sample_dress_master(spark, shuffled_dir).filter("sampled")
    assert_tables_equal(
        prepared_df.select("product_code").distinct(), sampled_df.select("product_code")
    )


@pytest.fixture
def csv_reviews(tables, tmp_path):
    """Write both review tables as CSV directories, each with two malformed rows that have too many fields."""
    paths = {
        name: tmp_path / f"{name}.csv" for name in ("rental_reviews", "shop_reviews")
    }
    for name, path in paths.items():
        write_csv(getattr(tables, name), str(path))
        (path / "more.csv").write_text(
            ",".join(getattr(tables, name).columns) + 2 * ("\n" + "1," * 30)
        )
    return {name: str(path) for name, path in paths.items()}
