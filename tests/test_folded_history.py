"""Tests for out-of-fold rental aggregates, derived from one checkpointed row per context-product pair."""

from __future__ import annotations

from hemline.operators import collaborative
from hemline.scaling.scratch import checkpoint


def test_checkpoints_one_row_per_pair_regardless_of_fold_count(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        collaborative,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    pair_exprs = (
        "0 AS body_group",
        "'work' AS rented_for",
        "'C0_work' AS context",
        "'1' AS product_code",
        "'fit' AS fit",
    )
    rentals_df = spark.range(1, 4).selectExpr(
        "int(id) AS fold", "id % 2 AS user_id", "double(id) AS rating", *pair_exprs
    )
    out_of_fold_df = collaborative.FoldedHistory(rentals_df, 3).outside(range(4))
    actual = out_of_fold_df.select(
        "fold", "n_inside", "n_rentals", "rating_sum", "n_users"
    ).collect()
    assert sorted(actual) == [
        (0, 0, 3, 6, 2),
        (1, 1, 2, 5, 2),
        (2, 1, 2, 4, 1),
        (3, 1, 2, 3, 2),
    ]
    assert [df.count() for df in checkpoints] == [1]


def test_aggregating_all_folds_requires_two_shuffles(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        collaborative, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    pair_exprs = (
        "int(id DIV 9) AS body_group",
        "'work' AS rented_for",
        "'C0_work' AS context",
        "'1' AS product_code",
    )
    rental_exprs = (
        "int(1 + id % 2) AS fold",
        "id % 3 AS user_id",
        "nullif(pow(2, id), 4) AS rating",
        "'fit' AS fit",
    )
    history = collaborative.FoldedHistory(
        spark.range(5).selectExpr(*pair_exprs, *rental_exprs), 2
    )
    assert capsys.readouterr().out.count("Exchange") == 2
    actual = (
        history.outside(range(3))
        .select("fold", "n_rentals", "n_ratings", "rating_sum", "n_users")
        .collect()
    )
    assert sorted(actual) == [(0, 5, 4, 27, 2), (1, 2, 2, 10, 2), (2, 3, 2, 17, 2)]
