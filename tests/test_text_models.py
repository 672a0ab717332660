"""Tests for the sentiment model and the text encoder."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from hemline.operators import encoding, sentiment
from hemline.plans import texts
from hemline.queries import review_texts
from hemline.scaling.frames import create_local_df
from tests.compare import assert_tables_equal


def test_only_unrated_reviews_with_text_are_scored(spark, rows, odd_dir, shuffled_dir):
    filled_df = review_texts.fill_missing_ratings(spark, odd_dir)
    probs_by_text = {}
    for review, row in zip(
        rows["rental_reviews"], filled_df.orderBy("review_id").collect(), strict=True
    ):
        probs = (row.p_negative, row.p_neutral, row.p_positive)
        if review["rating"] is None and (review["review_text"] or "").strip():
            assert row.origin == "predicted" and min(probs) >= 0 and sum(probs) == 1
            assert (
                row.rating_filled
                == row.predicted_rating
                == round(5 * (probs[2] - probs[0] + 1), 2)
            )
            assert probs_by_text.setdefault(review["review_text"], probs) == probs
        else:
            assert row.origin == ("missing" if review["rating"] is None else "given")
            assert (*probs, row.predicted_rating, row.rating_filled) == (
                None,
                None,
                None,
                None,
                review["rating"],
            )
    assert_tables_equal(
        review_texts.fill_missing_ratings(spark, shuffled_dir), filled_df
    )


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_sentiment_predicts_held_out_ratings(spark, data, request):
    scores = review_texts.sentiment_validation_scores(
        spark, request.getfixturevalue(data)
    ).toPandas()
    held_out = scores[scores.held_out]
    assert scores.predicted_rating.notna().equals(scores.held_out)
    assert abs(len(held_out) - len(scores) / 5) < 2 * len(scores) ** 0.5
    assert held_out.rating.corr(held_out.predicted_rating) > 0.7


def test_held_out_reviews_are_excluded_from_training(tables):
    training_ids = set()

    def train_spy(reviews_df):
        training_ids.update(
            row.review_id for row in reviews_df.select("review_id").collect()
        )
        return sentiment.make_batch_sentiment_model(
            lambda: lambda batch: [(0, 1, 0)] * len(batch)
        )

    results = (
        sentiment.validate_sentiment(tables.rental_reviews, train_spy)
        .select("review_id", "held_out")
        .collect()
    )
    assert training_ids == {row.review_id for row in results if not row.held_out}


def test_long_text_is_not_truncated(spark, tables):
    long_texts = [("filler " * 5000 + word,) for word in ("awful", "superb")]
    model = sentiment.learn_sentiment(tables.rental_reviews)
    negative, positive = model(
        create_local_df(spark, long_texts, "review_text string")
    ).collect()
    assert (
        negative.p_negative > positive.p_negative
        and positive.p_positive > negative.p_positive
    )


def test_fill_job_predicts_neutral_and_warns_without_training_data(
    spark, tables, tmp_path
):
    reviews_df = create_local_df(
        spark, [(None, "lovely")], "rating double, review_text string"
    )
    result = texts.fill_missing_ratings(
        tables.using(rental_reviews=reviews_df), str(tmp_path)
    )
    assert result.rows.first().rating_filled == 5.0
    assert result.report["warnings"] == [sentiment.NO_TRAINING_DATA_WARNING]


def test_training_data_is_downsampled_to_max_examples(spark):
    reviews_df = create_local_df(
        spark,
        [(10.0, f"word{n}") for n in range(400)],
        "rating double, review_text string",
    )
    probs = [
        row.p_positive
        for row in sentiment.learn_sentiment(reviews_df, max_examples=50)(
            reviews_df
        ).collect()
    ]
    assert 30 < sum(prob > min(probs) for prob in probs) < 70


def test_fill_job_accepts_custom_model(spark, tables, tmp_path):
    model = sentiment.make_batch_sentiment_model(
        lambda: lambda batch: [(0.1, 0.2, 0.7)] * len(batch)
    )
    result = texts.fill_missing_ratings(tables, str(tmp_path), model)
    output_df = spark.read.parquet(str(tmp_path))
    predicted = [
        row.rating_filled
        for row in output_df.where("origin = 'predicted'")
        .select("rating_filled")
        .collect()
    ]
    assert predicted == [8.0] * result.report["reviews_to_score"]
    assert_tables_equal(
        output_df.select(tables.rental_reviews.columns), tables.rental_reviews
    )


def test_embed_products_handles_single_row_and_empty_input(spark):
    single_row_df = create_local_df(
        spark, [("1", "silk")], "product_code string, style_text string"
    )
    assert np.linalg.norm(
        encoding.embed_products(single_row_df).first().embedding
    ) == pytest.approx(1)
    assert encoding.embed_products(single_row_df.limit(0)).count() == 0
