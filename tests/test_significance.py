"""Tests for paired gains, their confidence intervals, and the jobs that evaluate or use learned style vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hemline import cli
from hemline.errors import MissingSourceError
from hemline.operators import catalog, encoding, hybrid, list_quality
from hemline.operators.significance import compute_paired_gains
from hemline.plans import full_run, styles
from hemline.plans.scoring import ScoredHistory
from hemline.queries import evaluation_sql, recommendations_sql
from hemline.scaling.frames import create_local_df
from hemline.sources.tables import Tables
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def judge(spark):
    """Return a function computing the recall gain of recommending ``new`` over ``old`` on (user, product) pairs."""

    def compute_recall_gain(rentals: list[tuple[int | None, str]]):
        rows = [
            (rental_id, user, "C0_work", code)
            for rental_id, (user, code) in enumerate(rentals)
        ]
        holdout = create_local_df(
            spark,
            rows,
            "rental_id long, user_id long, context string, product_code string",
        )
        schema = "context string, product_code string, rank int"
        old_df, new_df = (
            create_local_df(spark, [("C0_work", code, 1)], schema)
            for code in ("old", "new")
        )
        return (
            compute_paired_gains(holdout, old_df, {"new": new_df})
            .filter("metric = 'recall_at_10'")
            .first()
        )

    return compute_recall_gain


def test_standard_error_matches_customer_level_bootstrap(judge, either_size):
    rng, rentals = random.Random(1), []
    for user in range(400):
        weights = [rng.random() ** 3 for _ in range(3)]
        rentals += [
            (user, code)
            for code in rng.choices(
                ["old", "new", "other"], weights, k=rng.randrange(1, 12)
            )
        ]
    users = [user for user, _ in rentals]
    hit_diffs = np.bincount(
        users, [(code == "new") - (code == "old") for _, code in rentals]
    )
    sampled_users = np.random.default_rng(1).integers(400, size=(20_000, 400))
    result = judge(rentals)
    assert result.gain == pytest.approx(hit_diffs.sum() / len(rentals))
    bootstrap_gains = hit_diffs[sampled_users].sum(axis=1) / np.bincount(users)[
        sampled_users
    ].sum(axis=1)
    assert result.standard_error == pytest.approx(bootstrap_gains.std(), rel=0.03)


def test_gain_driven_by_single_customer_is_undecided(judge):
    other_rentals = [(user, "other") for user in range(1, 200)]
    single_user, anonymous = (
        judge([(user, "new")] * 100 + other_rentals) for user in (0, None)
    )
    assert single_user.gain == anonymous.gain > 0.3
    assert [(row.n_customers, row.verdict) for row in (single_user, anonymous)] == [
        (200, "undecided"),
        (299, "better"),
    ]
    assert judge([(None, "old")] * 100 + other_rentals).verdict == "worse"


def test_single_customer_has_no_confidence_interval(judge):
    result = judge([(7, "new"), (7, "other")])
    assert (result.gain, result.standard_error, result.gain_low, result.verdict) == (
        0.5,
        None,
        None,
        "undecided",
    )


def test_each_encoder_is_evaluated_on_hybrid_recommendations_from_its_vectors(
    spark, medium_dir, tmp_path
):
    tables = Tables(spark, medium_dir)
    encoder_path = f"{tmp_path}/encoder"
    actual = (
        styles.compare_encoders(tables, encoder_path)
        .rows.filter("metric = 'mrr_at_10'")
        .collect()
    )
    vectors_by_encoder = {
        "hashed": encoding.embed_products(catalog.dress_style_texts(tables.articles)),
        "learned": styles.encode_dresses(
            tables, encoder_path, f"{tmp_path}/vectors"
        ).rows,
    }
    expected = {
        "delivered": run_sql(medium_dir, evaluation_sql.HYBRID_METRICS)["mrr_at_10"][
            0
        ].as_py()
    }
    for name, vectors in vectors_by_encoder.items():
        recommendations = ScoredHistory(
            tables.using(product_vectors=vectors)
        ).hybrid_lists()
        expected[name] = (
            list_quality.context_rank_metrics(recommendations, tables.holdout_rentals)
            .first()
            .mrr_at_10
        )
    assert {row.model: row.value for row in actual} == pytest.approx(expected)
    assert len({*expected.values(), actual[0].baseline}) == 4


def test_run_without_input_vectors_uses_learned_vectors_and_resumes(
    spark, dir_with, tmp_path
):
    data_dir = dir_with(product_vectors=None, rentals=None)
    output = f"{tmp_path}/output"
    with pytest.raises(MissingSourceError, match="product_vectors"):
        full_run.run(spark, data_dir, output)
    assert (
        cli.main(["run", "--input", data_dir, "--output", output, "--learn-styles"])
        == 0
    )
    resumed = full_run.run(spark, data_dir, output, learn_styles=True, csv=True)
    assert resumed.report["stages_run"] == ["export"]

    spark.read.parquet(f"{output}/learned_vectors").write.parquet(
        f"{data_dir}/product_vectors.parquet"
    )
    train = spark.read.parquet(f"{output}/clustered_train").filter("NOT excluded")
    rentals = train.selectExpr(
        "user_id",
        "product_code",
        "cluster_id AS body_group",
        "rented_for",
        "rating",
        "fit",
    )
    rentals.write.parquet(f"{data_dir}/rentals.parquet")
    assert_tables_equal(
        resumed.rows, run_sql(data_dir, recommendations_sql.HYBRID_LISTS)
    )
    assert resumed.rows.filter("style_score > 0").count() > 0
