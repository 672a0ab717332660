"""Tests for out-of-fold features (no label leakage) and the monthly backtest."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from hemline.functions.keys import PAIR_KEYS
from hemline.operators.ranker_features import (
    EXTENDED_FEATURES,
    build_pair_features,
    build_out_of_fold_rows,
)
from hemline.queries import evaluation, rankers, rankers_sql, recommendations_sql
from hemline.queries.shared_sql import HOLDOUT, TRAIN
from hemline.scaling.frames import create_local_df
from hemline.sources.tables import Tables
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def folded(spark, odd_dir):
    return rankers.ranker_training_rows_out_of_fold(spark, odd_dir)


def test_fold_features_are_computed_from_other_folds(
    spark, folded, rows, odd_dir, dir_with
):
    folds = evaluation.kfold_predictions(spark, odd_dir).select("rental_id", "fold")
    assert_tables_equal(folded.select("rental_id", "fold"), folds)
    in_fold = folded.where("fold = 2").toPandas()
    out_of_fold = [
        row for row in rows["rentals"] if row["rental_id"] not in set(in_fold.rental_id)
    ]
    expected = in_fold[PAIR_KEYS].merge(
        run_sql(
            dir_with(rentals=out_of_fold), rankers_sql.CANDIDATE_FEATURES
        ).to_pandas(),
        "left",
    )
    has_history = expected.n_users.notna()
    features = list(EXTENDED_FEATURES)
    assert np.allclose(
        in_fold[has_history][features], expected[has_history][features], rtol=1e-9
    )
    assert not has_history.all() and not in_fold[~has_history][features[:3]].any(
        axis=None
    )
    assert in_fold[features].notna().all(axis=None)


def test_ratings_do_not_leak_into_features_of_same_fold(tables, folded):
    is_in_fold = F.col("rental_id").isin(
        [row.rental_id for row in folded.where("fold = 4").collect()]
    )
    modified_df = tables.rentals.withColumn(
        "rating", F.when(is_in_fold, 0.5).otherwise(F.col("rating"))
    )
    recomputed_df = build_out_of_fold_rows(modified_df, tables.product_vectors)
    assert_tables_equal(
        recomputed_df.where("fold = 4").drop("rating"),
        folded.where("fold = 4").drop("rating"),
    )


def test_unseen_pairs_get_defaults_and_group_style_similarity(spark, either_size):
    schema = "rental_id long, user_id long, product_code string, body_group int, rented_for string, rating double"

    def make_rentals(*records):
        return Tables(
            spark,
            rentals=create_local_df(spark, records, schema).withColumn(
                "fit", F.lit("fit")
            ),
        ).rentals

    vectors = create_local_df(
        spark,
        [("0000000001", [1.0, 0.0]), ("0000000002", [3.0, 4.0])],
        "a string, b array<float>",
    )
    history = make_rentals((1, 1, "1", 0, "work", 8.0), (2, 1, None, None, None, 4.0))
    actual = build_pair_features(
        make_rentals((3, 1, "2", 0, "gala", 0.0)),
        history,
        vectors.toDF("product_code", "embedding"),
    )
    assert actual.collect() == [
        pytest.approx(("C0_gala", "0000000002", 0, 0, 0, 0.6, 0, 6, 6, 0, 0))
    ]


def test_backtest_evaluates_each_month_using_only_earlier_rentals(
    spark, rows, odd_dir, dir_with
):
    actual = evaluation.backtest_hybrid_by_month(spark, odd_dir).collect()
    month_expr = "date_trunc('month', make_timestamp(epoch_us(rented_at)))::DATE"
    from_clause = f"FROM {HOLDOUT} WHERE context IS NOT NULL AND rented_at IS NOT NULL"
    rented = run_sql(
        odd_dir,
        f"SELECT {month_expr} AS month, context, list(product_code) AS codes {from_clause} GROUP BY ALL",
    )
    rented = {
        (row["month"], row["context"]): row["codes"] for row in rented.to_pylist()
    }
    assert sorted(row[:2] for row in actual) == sorted(rented)
    for month in {row.month_start for row in actual}:
        history_dir = dir_with(
            rentals=[
                r
                for r in rows["rentals"]
                if r.get("rented_at") and r["rented_at"].date() < month
            ]
        )
        recommendations = (
            run_sql(history_dir, recommendations_sql.HYBRID_LISTS)
            .sort_by("rank")
            .to_pylist()
        )
        contexts = run_sql(history_dir, f"SELECT context FROM {TRAIN}")[0].to_pylist()
        for row in (row for row in actual if row.month_start == month):
            top_codes = [
                entry["product_code"]
                for entry in recommendations
                if entry["context"] == row.context
            ]
            reciprocal_ranks = np.array(
                [
                    1 / (top_codes.index(code) + 1) if code in top_codes else 0
                    for code in rented[row[:2]]
                ]
            )
            assert row[2:6] == (
                contexts.count(row.context),
                top_codes,
                len(reciprocal_ranks),
                (reciprocal_ranks > 0).sum(),
            )
            assert row[6:] == pytest.approx(
                ((reciprocal_ranks > 0).mean(), reciprocal_ranks.mean())
            )
