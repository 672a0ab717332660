"""Fitted model that assigns body measurements to clusters using imputation, scaling and k-prototypes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.measurements import UNKNOWN
from hemline.operators.body_features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    exact_medians,
    value_counts,
    with_band,
)
from hemline.operators.kprototypes import ClusterModel, Fit, WeightedProfiles
from hemline.scaling.scratch import checkpoint


@dataclass(frozen=True)
class BodyModel:
    stand_ins: dict[str, float | str]
    clusters: ClusterModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric_features: Sequence[str],
        categorical_features: Sequence[str],
        k: int,
        seed: int,
        init_method: str,
    ) -> tuple[BodyModel, Fit]:
        """Fit on ``train``, imputing numeric features with the median (0 if none) and categoricals with 'unknown'."""
        body_counts = with_band(
            checkpoint(
                train.groupBy(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES).agg(
                    F.count("*").alias("n")
                )
            )
        )
        medians = exact_medians(value_counts(body_counts, numeric_features))
        fill_values = {
            **dict.fromkeys(numeric_features, 0.0),
            **medians,
            **dict.fromkeys(categorical_features, UNKNOWN),
        }
        profiles = WeightedProfiles(
            body_counts.fillna(fill_values), numeric_features, categorical_features
        )
        (fit_result,) = profiles.fit([k], seed=seed, method=init_method)
        return cls(fill_values, profiles.model(fit_result.prototypes)), fit_result

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> BodyModel:
        return cls(data["stand_ins"], ClusterModel(**data["clusters"]))

    def place(self, df: DataFrame) -> DataFrame:
        """Assign a ``cluster_id`` to each row without a shuffle, leaving other columns unchanged."""
        wrapped = df.drop("cluster_id").withColumn("given", F.struct("*"))
        return self.clusters.assign(with_band(wrapped).fillna(self.stand_ins)).select(
            "given.*", "cluster_id"
        )
