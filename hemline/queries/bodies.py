"""Queries for body features and body clustering."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.operators import body_features, cleaning
from hemline.operators.body_features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    NUMERIC_FEATURES_WITH_BAND,
    with_band,
)
from hemline.operators.kprototypes import (
    NUM_CLUSTERS,
    START_METHODS,
    NUM_STARTS,
    WeightedProfiles,
)
from hemline.plans import clustering, preparation
from hemline.scaling.frames import create_local_df
from hemline.scaling.scratch import create_scratch_paths
from hemline.sources.tables import Tables

_MAX_SWEEP_CLUSTERS = 12
_PROFILE_SCHEMA_TEMPLATE = (
    "{0}height_cm double, {0}size_scaled double, {0}bra_size string, {0}cup_size string"
)
_CONVERGED_SCHEMA = f"{_PROFILE_SCHEMA_TEMPLATE.format('')}, n_rows bigint, cost double"
_CLUSTER_SCHEMA = f"cluster_id int, {_CONVERGED_SCHEMA}"
_START_SCHEMA = f"method string, start_no int, cluster_id int, {_PROFILE_SCHEMA_TEMPLATE.format('start_')}, {_CONVERGED_SCHEMA}, is_best boolean"
_CLUSTERED_COLUMNS = [
    "split",
    "review_id",
    *NUMERIC_FEATURES,
    *CATEGORICAL_FEATURES,
    "product_code",
    "rented_for",
    "cluster_id",
    "context",
]


def _load_body_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train_features, _ = cleaning.prepare_train_bodies(
        Tables(spark, data_dir).rental_reviews
    )
    return train_features


def _load_body_features_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training body features to fit on and the cleaned reviews of both splits to transform."""
    tables = Tables(spark, data_dir)
    train_features, scaler = cleaning.prepare_train_bodies(tables.rental_reviews)
    return train_features, cleaning.clean_splits(
        tables.rental_reviews, tables.shop_reviews, scaler
    )


def body_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians, means and standard deviations used to impute and scale height, size and bra band."""
    return body_features.feature_stats(
        with_band(_load_body_features(spark, data_dir)), NUMERIC_FEATURES_WITH_BAND
    )


def standardize_body_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the body features of train and test reviews using training statistics."""
    train_features, reviews = _load_body_features_and_reviews(spark, data_dir)
    z_scores = body_features.z_scores(
        with_band(train_features), NUMERIC_FEATURES_WITH_BAND
    )
    return with_band(reviews).select(
        "split",
        "review_id",
        z_scores["height_cm"].alias("z_height"),
        z_scores["size_scaled"].alias("z_size"),
        z_scores["band"].alias("z_band"),
        F.col("band").isNull().alias("band_filled"),
        "cup_size",
    )


def impute_body_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unknown bra and cup sizes in train and test reviews with the training set's mode."""
    train_features, reviews = _load_body_features_and_reviews(spark, data_dir)
    return body_features.impute_labels(
        reviews.select("split", "review_id", *CATEGORICAL_FEATURES), train_features
    )


def approx_body_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the body features per split, to compare train and test in a single pass."""
    _, reviews = _load_body_features_and_reviews(spark, data_dir)
    return body_features.estimate_quartiles(
        with_band(reviews), "split", NUMERIC_FEATURES_WITH_BAND
    )


def assign_nearest_prototype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each train and test review to the nearest of the ten most frequent training body profiles."""
    train_features, reviews = _load_body_features_and_reviews(spark, data_dir)
    profiles = WeightedProfiles(train_features, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    model = profiles.model(profiles.most_frequent(NUM_CLUSTERS))
    return model.assign(reviews).select("split", "review_id", "cluster_id", "distance")


def refine_body_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-prototypes to convergence, initialized from the ten most frequent profiles so no random seed is needed."""
    profiles = WeightedProfiles(
        _load_body_features(spark, data_dir), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    return create_local_df(
        spark,
        profiles.refine(profiles.most_frequent(NUM_CLUSTERS)).clusters(),
        _CLUSTER_SCHEMA,
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best prototypes with their cluster sizes and costs for k = 1 to 12, to justify choosing k = 10."""
    profiles = WeightedProfiles(
        _load_body_features(spark, data_dir), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    fits = profiles.fit(range(1, min(_MAX_SWEEP_CLUSTERS, profiles.count) + 1))
    rows = [(len(fit.sizes), *cluster) for fit in fits for cluster in fit.clusters()]
    return create_local_df(spark, rows, f"k int, {_CLUSTER_SCHEMA}")


def compare_cluster_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive the clustering is to initialization.

    Returns the initial and converged prototypes for ten frequency-weighted and ten well-separated initializations.
    """
    train_features = _load_body_features(spark, data_dir)
    rows = []
    if train_features.isEmpty():
        return create_local_df(spark, rows, _START_SCHEMA)
    profiles = WeightedProfiles(train_features, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    starts = [
        start
        for method in START_METHODS
        for start in profiles.draw_starts(method, [NUM_CLUSTERS] * NUM_STARTS)
    ]
    for method, runs in zip(
        START_METHODS, batched(zip(starts, profiles.settle(starts)), NUM_STARTS)
    ):
        costs = [round(float(fit.costs.sum()), 6) for _, fit in runs]
        for run_index, (start, fit) in enumerate(runs):
            is_best = run_index == costs.index(min(costs))
            for centroid, modes, (cluster_id, *converged_values) in zip(
                start.centres.tolist(), start.modes.tolist(), fit.clusters()
            ):
                rows.append(
                    (
                        method,
                        run_index + 1,
                        cluster_id,
                        *centroid,
                        *modes,
                        *converged_values,
                        is_best,
                    )
                )
    return create_local_df(spark, rows, _START_SCHEMA)


def cluster_bodies_into_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: fit ten body clusters, assign train and test rows, and write both splits and the mean-rating model."""
    prepared = preparation.prepared_sets(Tables(spark, data_dir))
    output_paths = create_scratch_paths(
        spark, "clustered_train", "clustered_test", "mean_ratings"
    )
    return clustering.cluster_with_categorical_band(
        prepared, *output_paths
    ).rows.select(_CLUSTERED_COLUMNS)


def cluster_bodies_numeric_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: cluster body profiles with the bra band as a numeric feature, filtering out excluded occasions."""
    prepared = preparation.prepared_sets(Tables(spark, data_dir))
    output_paths = create_scratch_paths(spark, "clustered_train", "clustered_test")
    return clustering.cluster_with_numeric_band(prepared, *output_paths).rows.select(
        _CLUSTERED_COLUMNS
    )
