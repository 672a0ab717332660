"""Tests for the core formulas against hand-computed values on minimal tables."""

from __future__ import annotations

import math

import pytest

from hemline.operators import hybrid, labelling, list_quality
from hemline.plans.scoring import ScoredHistory
from hemline.scaling.frames import create_local_df
from hemline.sources import schemas
from hemline.sources.tables import Tables

PAIRS_SCHEMA = "context string, product_code string"


def assert_rows_equal(actual_df, expected):
    assert sorted(map(tuple, actual_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_smoothing_counts_distinct_raters_and_hybrid_score_weights_three_components(
    spark,
):
    schema = "user_id long, product_code string, body_group int, rented_for string, rating double, fit string"
    rentals = [
        (1, "1", 0, "work", 10.0, "fit"),
        (1, "01", 0, "work", 8.0, "fit"),
        (2, "1", 0, "work", None, "small"),
        (None, "2", 0, "work", 4.0, "large"),
        (3, None, None, None, 2.0, "odd"),
    ]
    vectors_df = create_local_df(
        spark, [("1", [1.0, 0.0]), ("2", [0.0, 4.0])], schemas.PRODUCT_VECTORS.ddl
    )
    history = ScoredHistory(
        Tables(
            spark,
            rentals=create_local_df(spark, rentals, schema),
            product_vectors=vectors_df,
        )
    )
    # The four rated rows have mean rating 6 and mean fit 1/4. The taste vector, (3, 4) / 4, includes the unrated row.
    assert_rows_equal(
        history.hybrid_lists().select(
            "rank", "n_users", *hybrid.SCORE_COMPONENTS, "final_score"
        ),
        [
            (1, 1, (5 * 6 + 9) / 6, (5 / 4 + 1) / 6, 0.6, 3.25 + 0.1125 + 0.12),
            (2, 0, 6, 0.25, 0.8, 3 + 0.075 + 0.16),
        ],
    )


def test_hybrid_lists_compare_scores_at_six_decimals_and_keep_top_ten(spark):
    ratings = {**dict.fromkeys("abcdefghij", 8.0), "y": 8.0000008, "z": 8.0000012}
    schema = f"{PAIRS_SCHEMA}, cf_rating_score double, cf_fit_score double, style_score double"
    candidates_df = create_local_df(
        spark,
        [("c", code, rating, 0.0, 0.0) for code, rating in ratings.items()],
        schema,
    )
    assert [
        row.product_code
        for row in hybrid.hybrid_lists(candidates_df).orderBy("rank").collect()
    ] == [*"zabcdefghi"]


def test_labels_use_cosine_similarity_of_smoothed_tfidf_over_unigrams_and_bigrams(
    spark,
):
    occasions = [("work", 2, "office"), ("gala", 3, "silk gown"), ("beach", 1, "linen")]
    labels_df = labelling.label_products(
        create_local_df(
            spark,
            [("p", "silk the gown x silk"), ("q", "")],
            "product_code string, product_text string",
        ),
        create_local_df(spark, occasions, schemas.OCCASIONS.ddl),
        create_local_df(
            spark, [("the", "catalog"), ("silk", "review")], schemas.STOP_WORDS.ddl
        ),
    )
    # Of five documents, two contain "silk", "gown" and "silk gown", and one contains "gown silk". Product p has "silk" twice.
    shared_idf = 1 + math.log(6 / 3)
    unique_idf = 1 + math.log(6 / 2)
    cosine = (
        (2 + 1 + 1)
        * shared_idf
        / math.sqrt(3)
        / math.sqrt((4 + 1 + 1) * shared_idf**2 + unique_idf**2)
    )
    assert_rows_equal(
        labels_df,
        [
            ("p", "gala", cosine, "beach", 0, "work", 0),
            ("q", "beach", 0, "work", 0, "gala", 0),
        ],
    )


@pytest.fixture
def judged(spark):
    recommendations_df = create_local_df(
        spark,
        [("a", "p", 1), ("a", "q", 2), ("b", "p", 1)],
        f"{PAIRS_SCHEMA}, rank int",
    )
    rentals = [
        ("a", "q", 8.0),
        ("a", "q", 9.0),
        ("a", "p", 7.9),
        ("a", "r", 10.0),
        ("a", None, 10.0),
        ("b", "p", None),
    ]
    return recommendations_df, create_local_df(
        spark,
        [*rentals, ("c", "p", 8.0), (None, "p", 8.0)],
        f"{PAIRS_SCHEMA}, rating double",
    )


def test_precision_divides_by_three_and_recall_by_distinct_relevant_products(judged):
    expected = [("a", 2, 2, 1, 1 / 3, 1 / 2, 0.4), ("c", 1, 0, 0, 0, 0, 0)]
    assert_rows_equal(list_quality.compute_precision_recall(*judged), expected)


def test_rank_metrics_count_every_rental_with_or_without_a_context(judged):
    # Four hits, at ranks 2, 2, 1 and 1.
    assert_rows_equal(
        list_quality.context_rank_metrics(*judged), [(7, 4, 4 / 7, 3 / 7, 4 / 7)]
    )
    assert_rows_equal(list_quality.rank_metrics(*judged), [(8, 4, 4 / 8, 3 / 8, 4 / 8)])
