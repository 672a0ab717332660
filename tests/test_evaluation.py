"""Tests for cross-validation, shopper cards and the scoring jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.plans import exchange, scoring
from hemline.queries import (
    evaluation,
    evaluation_sql,
    ratings_sql,
    recommendations,
    recommendations_sql,
)
from hemline.queries.shared_sql import IS_RATED_PAIR, TRAIN
from hemline.sources.sinks import write_table
from hemline.sources.wide_matrix import read_product_matrix
from tests.compare import assert_tables_equal, run_sql


def test_kfold_predictions_are_out_of_fold(spark, odd_dir, shuffled_dir, either_size):
    predictions_df = evaluation.kfold_predictions(spark, odd_dir)
    rated = run_sql(
        odd_dir,
        f"SELECT rental_id, context, product_code, rating FROM {TRAIN} WHERE {IS_RATED_PAIR}",
    )
    assert_tables_equal(predictions_df.select(rated.column_names), rated)

    actual = predictions_df.toPandas()
    fold_metrics = evaluation.kfold_rmse(spark, shuffled_dir).collect()
    assert [row.fold for row in fold_metrics] == [1, 2, 3, 4, 5]
    for row in fold_metrics:
        train_means = (
            actual[actual.fold != row.fold]
            .groupby(PAIR_KEYS)
            .rating.mean()
            .rename("expected")
        )
        held_out = actual[actual.fold == row.fold].join(train_means, on=PAIR_KEYS)
        np.testing.assert_allclose(
            held_out.predicted_rating, held_out.expected, atol=1e-12
        )
        assert abs(len(held_out) - len(actual) / 5) < 2 * len(actual) ** 0.5
        assert (row.n_total, row.n_rows, row.n_compared) == (
            len(actual),
            len(held_out),
            held_out.expected.count(),
        )
        assert row.rmse == pytest.approx(
            ((held_out.rating - held_out.expected) ** 2).mean() ** 0.5
        )
        assert row.mean_rmse == pytest.approx(
            np.mean([metrics.rmse for metrics in fold_metrics])
        )


def test_shopper_cards_match_sql_and_flag_one_spot_check(spark, odd_dir, either_size):
    cards_df = recommendations.shopper_cards(spark, odd_dir)
    assert_tables_equal(
        cards_df.drop("spot_check"), run_sql(odd_dir, recommendations_sql.SHOPPER_CARDS)
    )
    assert [
        row.spot_check for row in cards_df.collect() if row.spot_check is not False
    ] == [True]


def test_mean_model_job_reports_spot_check_and_fold_metrics(tables):
    single_context_df = tables.holdout_rentals.where("context = 'C1_work'")
    report = scoring.evaluate_mean_model(
        tables.using(holdout_rentals=single_context_df)
    ).report
    assert [row["product_code"] for row in report["spot_check_list"]] == report[
        "spot_check"
    ]["recommended"]
    assert len(report["spot_check_list"]) == 3 and len(report["folds"]) == 5
    small_input_report = scoring.evaluate_mean_model(
        tables.using(rentals=tables.rentals.where("rental_id < 50"))
    ).report
    assert "too few" in small_input_report["warnings"][0]


def test_mean_model_job_evaluates_precomputed_rating_matrix(
    spark, tables, odd_dir, tmp_path
):
    exchange.export_rating_matrix(tables, str(tmp_path))
    matrix_tables = tables.using(
        mean_ratings=read_product_matrix(spark, str(tmp_path)),
        rentals=tables.rentals.limit(0),
    )
    assert_tables_equal(
        scoring.evaluate_mean_model(matrix_tables).rows,
        run_sql(odd_dir, evaluation_sql.MEAN_MODEL_SUMMARY),
    )


def test_score_job_overwrites_output_and_returns_report(
    spark, tables, odd_dir, tmp_path
):
    write_table(spark.range(5), str(tmp_path))
    report = scoring.build_smoothed_scores(tables, str(tmp_path)).report
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)), run_sql(odd_dir, ratings_sql.SMOOTHED_SCORES)
    )
    assert report["overall_means"]["rating"] == pytest.approx(
        tables.rentals.agg(F.avg("rating")).first()[0]
    )
    assert len(report["best_and_worst_contexts"]) == 20


def test_hybrid_job_accepts_legacy_score_table_and_reports_sixth_shopper(
    spark, tables, odd_dir, tmp_path
):
    scores_df = spark.createDataFrame(run_sql(odd_dir, ratings_sql.SMOOTHED_SCORES))
    legacy_context = F.regexp_replace("context", "^C([0-9]+)_(.)", "cluster_$1_rent_$2")
    legacy_code = F.regexp_replace("product_code", "^0+(.)", "$1")
    legacy_df = scores_df.withColumns(
        {"context": legacy_context, "product_code": legacy_code}
    )
    write_table(
        legacy_df.withColumnRenamed("n_users", "n_reviews"),
        str(tmp_path / "scores.csv"),
    )

    result = scoring.evaluate_dress_hybrid(
        tables.using(smoothed_scores=str(tmp_path / "scores.csv"))
    )
    assert_tables_equal(
        result.rows, run_sql(odd_dir, evaluation_sql.DRESS_LIST_METRICS)
    )
    sixth_shopper = run_sql(
        odd_dir, f"{recommendations_sql.SHOPPER_DRESS_LISTS} ORDER BY rental_id"
    ).to_pylist()[5]
    assert result.report["shopper_list"][0]["rental_id"] == sixth_shopper["rental_id"]
    assert [
        row["product_code"] for row in result.report["shopper_list"]
    ] == sixth_shopper["recommended"]


def test_hybrid_job_falls_back_to_first_shopper_for_small_holdout(tables):
    small_holdout_tables = tables.using(
        holdout_rentals=tables.holdout_rentals.where("rental_id BETWEEN 3 AND 7")
    )
    assert (
        scoring.evaluate_dress_hybrid(small_holdout_tables).report["shopper_list"][0][
            "rental_id"
        ]
        == 3
    )
