"""Streaming jobs that clean and cluster shop reviews using parameters fitted on the training reviews.

Each job persists its fitted parameters in its directory before the first batch and reloads them on restart,
so all rows are processed consistently even if the training reviews have since changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.operators import cleaning
from hemline.operators.body_features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from hemline.operators.cleaning import SizeScaler
from hemline.operators.kprototypes import NUM_CLUSTERS, ClusterModel, WeightedProfiles
from hemline.sources import files
from hemline.streaming.base import AppendStreamJob


def _load_or_fit(spark: SparkSession, base_dir: str, fit: Callable[[], dict]) -> dict:
    path = files.join(base_dir, "fitted.json")
    if not files.exists(spark, path):
        files.write_json(spark, path, fit(), replace=False)
    return files.read_json(spark, path)


class ReviewCleaningJob(AppendStreamJob):
    """Write all reviews partitioned by ``status``, with cleaned values for valid rows and raw values for the rest."""

    schema = (
        "review_id bigint, status string, rating double, height_cm double, bra_size string, cup_size string,"
        " size_scaled double, user_id bigint, item_id bigint, fit string, raw_category string,"
        " raw_quality string, raw_height string, raw_bra_size double, raw_cup_size string, raw_size string"
    )
    partition_by = ("status",)
    cleaned_columns = ("rating", "height_cm", "bra_size", "cup_size", "size_scaled")
    raw_columns = ("category", "quality", "height", "bra_size", "cup_size", "size")

    def __init__(self, spark: SparkSession, base_dir: str, rental_reviews: DataFrame):
        super().__init__(spark, base_dir)
        self._scale = SizeScaler(
            **_load_or_fit(
                spark,
                base_dir,
                lambda: asdict(cleaning.fit_size_scaler(rental_reviews)),
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_clean = F.col("status") == cleaning.CLEAN
        return (
            cleaning.parse_shop_reviews(
                stream.withColumn("raw", F.struct(*self.raw_columns))
            )
            .withColumns(
                {
                    "status": cleaning.status(),
                    "size_scaled": self._scale.of(F.col("size_number")),
                }
            )
            .withColumns(
                {name: F.when(is_clean, F.col(name)) for name in self.cleaned_columns}
            )
            .withColumns(
                {
                    f"raw_{name}": F.when(~is_clean, F.col("raw")[name])
                    for name in self.raw_columns
                }
            )
        )


class ClusterAssignmentJob(AppendStreamJob):
    """Assign each valid review to its nearest body cluster and write the result."""

    schema = "review_id bigint, user_id bigint, cluster_id int, distance double"

    def __init__(self, spark: SparkSession, base_dir: str, rental_reviews: DataFrame):
        super().__init__(spark, base_dir)

        def fit() -> dict:
            body_features, scaler = cleaning.prepare_train_bodies(rental_reviews)
            profiles = WeightedProfiles(
                body_features, NUMERIC_FEATURES, CATEGORICAL_FEATURES
            )
            model = profiles.model(
                profiles.refine(profiles.most_frequent(NUM_CLUSTERS)).prototypes
            )
            return {"size_scale": asdict(scaler), "clusters": asdict(model)}

        fitted_params = _load_or_fit(spark, base_dir, fit)
        self._scale = SizeScaler(**fitted_params["size_scale"])
        self._model = ClusterModel(**fitted_params["clusters"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._model.assign(
            cleaning.clean(cleaning.parse_shop_reviews(stream), self._scale)
        )
