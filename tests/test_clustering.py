"""Tests for k-prototypes and the clustering jobs against a row-level reference implementation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from hemline.errors import InvalidInputError
from hemline.kernels.prototypes import Prototypes
from hemline.operators.body_features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    exact_medians,
)
from hemline.operators.kprototypes import HUANG, WeightedProfiles
from hemline.plans import clustering
from hemline.queries import bodies, bodies_sql, incremental, reviews_sql
from hemline.scaling.frames import create_local_df
from hemline.sources.tables import Tables
from tests.compare import assert_tables_equal, run_sql


class ReferenceClustering:
    def __init__(
        self, train: pd.DataFrame, numeric=NUMERIC_FEATURES, labels=CATEGORICAL_FEATURES
    ):
        self.numeric, self.labels = numeric, labels
        self.train = train[numeric + labels]
        self.scales = train[numeric].std(ddof=0).to_numpy()

    def distances(self, pdf: pd.DataFrame, prototypes: pd.DataFrame) -> np.ndarray:
        scaled_diffs = (
            pdf[self.numeric].to_numpy()[:, None] - prototypes[self.numeric].to_numpy()
        ) / self.scales
        mismatches = (
            pdf[self.labels].to_numpy()[:, None] != prototypes[self.labels].to_numpy()
        )
        return (scaled_diffs**2).sum(axis=2) + 0.5 * mismatches.sum(axis=2)

    def prototypes_of(self, assignments) -> pd.DataFrame:
        aggregations = dict.fromkeys(self.numeric, "mean") | dict.fromkeys(
            self.labels, lambda values: values.mode().min()
        )
        return self.train.groupby(np.asarray(assignments)).agg(aggregations)

    def refine(self, prototypes: pd.DataFrame, iterations: int = 100) -> pd.DataFrame:
        prototypes = prototypes.reset_index(drop=True)
        assignments = None
        for _ in range(iterations):
            previous = assignments
            assignments = self.distances(self.train, prototypes).round(9).argmin(axis=1)
            prototypes.update(self.prototypes_of(assignments))
            if np.array_equal(previous, assignments):
                break
        row_costs = self.distances(self.train, prototypes)[
            np.arange(len(assignments)), assignments
        ]
        k = len(prototypes)
        return prototypes.assign(
            n_rows=np.bincount(assignments, minlength=k),
            cost=np.bincount(assignments, row_costs, k),
        )

    def most_frequent(self) -> pd.DataFrame:
        counts = self.train.value_counts().reset_index().sort_values(list(self.train))
        return counts.sort_values("count", ascending=False, kind="stable").head(10)[
            list(self.train)
        ]

    def best_cost(self, k: int) -> float:
        distinct = self.train.drop_duplicates()
        return min(
            self.refine(distinct.sample(k, random_state=seed)).cost.sum()
            for seed in range(10)
        )


@pytest.fixture(scope="module")
def plain(odd_dir):
    return ReferenceClustering(
        run_sql(
            odd_dir, f"{reviews_sql.CLEAN_RENTAL_REVIEWS} ORDER BY review_id"
        ).to_pandas()
    )


def make_profiles(spark, rows) -> WeightedProfiles:
    return WeightedProfiles(
        create_local_df(spark, rows, "x double, label string, n bigint"),
        ["x"],
        ["label"],
    )


def test_refinement_matches_reference(spark, shuffled_dir, plain, either_size):
    actual = (
        bodies.refine_body_prototypes(spark, shuffled_dir)
        .orderBy("cluster_id")
        .toPandas()
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="cluster_id"),
        plain.refine(plain.most_frequent()),
        rtol=1e-9,
    )


def test_cost_at_max_iterations_uses_last_assignments_and_final_prototypes(
    spark, plain
):
    profiles = WeightedProfiles(
        spark.createDataFrame(plain.train.assign(n=1)),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )
    fit = profiles.refine(profiles.most_frequent(10), max_iterations=2)
    assert fit.costs == pytest.approx(
        plain.refine(plain.most_frequent(), iterations=2).cost.to_numpy()
    )


def test_streaming_assigns_shoppers_to_nearest_refined_prototype(spark, odd_dir, plain):
    shoppers = run_sql(
        odd_dir, f"{reviews_sql.CLEAN_SHOP_REVIEWS} ORDER BY review_id"
    ).to_pandas()
    distances = plain.distances(shoppers, plain.refine(plain.most_frequent()))
    actual = (
        incremental.stream_assign_shoppers(spark, odd_dir)
        .orderBy("review_id")
        .toPandas()
    )
    assert actual.review_id.tolist() == shoppers.review_id.tolist()
    assert actual.cluster_id.tolist() == distances.round(9).argmin(axis=1).tolist()
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1))


def test_sweep_converges_to_low_cost_for_every_k(spark, odd_dir, shuffled_dir, plain):
    sweep_df = bodies.cluster_count_sweep(spark, odd_dir)
    fits = sweep_df.orderBy("k", "cluster_id").toPandas().groupby("k")
    assert fits.size().to_dict() == {k: k for k in range(1, 13)}
    for k, fit in fits:
        fit = fit.drop(columns=["k", "cluster_id"]).reset_index(drop=True)
        pd.testing.assert_frame_equal(
            fit,
            plain.refine(fit[NUMERIC_FEATURES + CATEGORICAL_FEATURES], iterations=1),
            rtol=1e-9,
        )
        assert fit.n_rows.min() > 0
        if k in (2, 5, 10):
            assert fit.cost.sum() <= 1.05 * plain.best_cost(k)
    assert_tables_equal(bodies.cluster_count_sweep(spark, shuffled_dir), sweep_df)


@pytest.mark.parametrize("numeric_band", [False, True])
def test_clustering_jobs_assign_both_splits_using_train_prototypes(
    spark, odd_dir, numeric_band
):
    query = (
        bodies.cluster_bodies_numeric_band
        if numeric_band
        else bodies.cluster_bodies_into_contexts
    )
    assigned = query(spark, odd_dir).toPandas()
    is_excluded = (
        assigned.rented_for.isin(["photoshoot", "formal_affair"]) & numeric_band
    )
    assert assigned.cluster_id.isna().equals(
        is_excluded
    ) and assigned.context.isna().equals(is_excluded)

    assigned = assigned[~is_excluded].astype({"cluster_id": int})
    is_train = assigned.split == "train"
    band = pd.to_numeric(assigned.bra_size, errors="coerce")
    assigned["band"] = band.fillna(band[is_train].median())
    features = (
        ([*NUMERIC_FEATURES, "band"], ["cup_size"])
        if numeric_band
        else (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    )
    reference = ReferenceClustering(assigned[is_train], *features)
    distances = reference.distances(
        assigned, reference.prototypes_of(assigned.cluster_id[is_train])
    )

    assert set(assigned.cluster_id) == set(range(10))
    assert distances.round(9).argmin(axis=1).tolist() == assigned.cluster_id.tolist()
    assert distances[is_train].min(axis=1).sum() <= 1.05 * reference.best_cost(10)
    assert (
        assigned.context
        == "C" + assigned.cluster_id.astype(str) + "_" + assigned.rented_for
    ).all()


def test_clustering_job_imputes_nulls_and_writes_three_outputs(spark, tmp_path):
    header = "product id,quality,height_cm,size_scaled_0_to_10,bra size,cup size,rented for\n"
    train = [
        f"{prefix},1,34,b,work" for prefix in ("1,4,150", "1,4,150", "1,5,", "2,1,190")
    ]
    (tmp_path / "train_set.csv").write_text(header + "\n".join(train))
    (tmp_path / "test_set.csv").write_text(header + "3,2,,,,b,party\n")
    output_paths = [str(tmp_path / name) for name in ("train", "test", "means")]
    result = clustering.cluster_with_categorical_band(
        Tables(spark, str(tmp_path)), *output_paths
    )

    clusters = {(row.height_cm, row.cluster_id) for row in result.rows.collect()}
    assert (
        len(clusters) == 3
        and dict(clusters)[None] == dict(clusters)[150.0] != dict(clusters)[190.0]
    )
    assert sorted(cluster["n_rows"] for cluster in result.report["clusters"]) == [1, 3]
    assert [spark.read.parquet(path).count() for path in output_paths] == [4, 1, 2]


def test_refine_keeps_prototype_of_empty_cluster(spark):
    init = Prototypes(np.array([[0.0], [99.0]]), np.array([["a"], ["z"]], object))
    fit = make_profiles(spark, [(0.0, "b", 1), (2.0, "a", 1)]).refine(init)
    assert fit.clusters() == [(0, 1.0, "a", 2, 2.5), (1, 99.0, "z", 0, 0.0)]


def test_settle_reinitializes_empty_cluster(spark):
    init = Prototypes(np.array([[0.0], [99.0]]), np.array([["a"], ["z"]], object))
    (fit,) = make_profiles(spark, [(0.0, "a", 1), (1.0, "a", 1), (9.0, "a", 1)]).settle(
        [init], seed=1
    )
    clusters = sorted(cluster[1:] for cluster in fit.clusters())
    assert clusters == [
        pytest.approx((0.5, "a", 2, 0.5 / np.var([0, 1, 9]))),
        pytest.approx((9.0, "a", 1, 0.0)),
    ]


def test_initial_prototypes_are_sampled_by_weight_then_by_distance(spark):
    inits = make_profiles(
        spark, [(0.0, "a", 8), (1.0, "a", 1), (3.0, "a", 1)]
    ).spread_out([2] * 1000)
    samples = [tuple(init.centres.ravel()) for init in inits]
    assert [samples.count((0, second)) / 1000 for second in (0, 1, 3)] == pytest.approx(
        [0, 0.08, 0.72], abs=0.04
    )


def test_fit_selects_initialization_with_lowest_converged_cost(spark):
    profiles = make_profiles(spark, [(float(x), "a", 1 + x % 3) for x in range(30)])
    costs = [
        fit.costs.sum()
        for fit in profiles.settle(profiles.spread_out([5] * 10, seed=3), seed=3)
    ]
    assert profiles.fit([5], seed=3)[0].costs.sum() == pytest.approx(min(costs))
    assert min(costs) < 0.99 * max(costs)


def test_outlier_among_high_weight_profiles_gets_its_own_cluster(spark):
    inliers = [(i / 10_000, "a", 1000) for i in range(10_000)]
    (fit,) = make_profiles(spark, [*inliers, (9999.0, "a", 1)]).fit([2])
    assert sorted(fit.sizes) == [1, 10_000_000]


def test_constant_features_and_empty_input(spark):
    (fit,) = make_profiles(spark, [(0.1, "a", 3), (0.1, "b", 7)]).fit([10])
    assert sorted(cluster[1:] for cluster in fit.clusters()) == [
        (0.1, "a", 3, 0.0),
        (0.1, "b", 7, 0.0),
    ]
    with pytest.raises(InvalidInputError, match="no rows"):
        make_profiles(spark, [])


def test_medians_are_exact(spark, either_size):
    rng = np.random.default_rng(3)
    samples = {
        f"f{size}": rng.integers(0, 50, size).astype(float)
        for size in (1, 2, 3, 4, 10, 101, 400)
    }
    counts = [
        (name, *pair)
        for name, values in samples.items()
        for pair in zip(*np.unique_counts(values))
    ]
    actual = exact_medians(
        create_local_df(
            spark,
            [*counts, ("none", None, 5)],
            "feature string, value double, n bigint",
        )
    )
    assert actual == {name: np.median(values) for name, values in samples.items()}


def test_single_train_profile_with_missing_bust_size(spark, dir_with):
    reviews = [
        {"review_id": review_id, "category": "dress", "height": "5' 1\"", "size": "3"}
        for review_id in range(3)
    ]
    data_dir = dir_with(rental_reviews=reviews)
    for query, sql in (
        (bodies.standardize_body_features, bodies_sql.STANDARDIZED_FEATURES),
        (bodies.impute_body_categories, bodies_sql.IMPUTED_LABELS),
        (bodies.assign_nearest_prototype, bodies_sql.NEAREST_PROTOTYPES),
    ):
        assert_tables_equal(query(spark, data_dir), run_sql(data_dir, sql))


def test_initializations_use_distinct_profiles_and_converge_to_reference(
    spark, odd_dir, shuffled_dir, plain
):
    actual_df = bodies.compare_cluster_starts(spark, odd_dir)
    pdf = actual_df.toPandas()
    profiles = set(plain.train.itertuples(index=False, name=None))
    for (_, start_no), clusters in pdf.groupby(["method", "start_no"]):
        init = clusters[[f"start_{name}" for name in plain.train]].set_axis(
            list(plain.train), axis=1
        )
        assert len(profiles & set(init.itertuples(index=False, name=None))) == 10
        if start_no <= 2:
            expected = plain.refine(init)
            pd.testing.assert_frame_equal(
                clusters[list(expected)].reset_index(drop=True), expected
            )
    costs = pdf.groupby(["method", "start_no"]).cost.sum().round(6)
    assert set(costs.groupby("method").idxmin()) == set(
        pdf[pdf.is_best].set_index(["method", "start_no"]).index
    )
    assert len(costs) == 20 and costs.nunique() > 10
    assert_tables_equal(bodies.compare_cluster_starts(spark, shuffled_dir), actual_df)


def test_huang_initialization_samples_features_independently(spark):
    """Half of the rows have x = 9 and half have label 'a', so a quarter of the samples have both, though only one row does."""
    profiles = make_profiles(spark, [(0.0, "a", 1000), (9.0, "b", 1000), (9.0, "a", 1)])
    prototype_counts = Counter(
        (init.centres[0, 0], init.modes[0, 0])
        for init in profiles.by_frequency([1] * 800)
    )
    assert prototype_counts == pytest.approx(
        {(0.0, "a"): 400, (9.0, "b"): 200, (9.0, "a"): 200}, abs=45
    )
    (fit,) = profiles.fit([5], method=HUANG)
    assert sorted(fit.sizes) == [1, 1000, 1000]
