"""A ranker that predicts rental demand per context and product, rather than ratings.

A context's own counts are unbiased but noisy, especially for rare products. Counts at the occasion, body group and
shop level have lower variance but are biased. The model learns how to blend these estimates, and how much to adjust
them for rating, fit and style.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.errors import MissingSourceError, InvalidInputError
from hemline.functions.draws import in_validation_split
from hemline.functions.keys import PAIR_KEYS
from hemline.operators.collaborative import FoldedHistory, has_pair_keys
from hemline.operators.cross_validation import FOLDS, fold_of
from hemline.operators.ranker_features import build_fold_features
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint
from hemline.settings import SEED
from hemline.sources import files

# Every feature is in units of rentals, so a model fitted on part of the history applies to the full history.
FEATURES = {
    "own_demand": "n_rentals",
    "own_raters": "n_users",
    "occasion_demand": "by_occasion",
    "group_demand": "by_group",
    "shop_demand": "by_shop",
    "joint_demand": "by_occasion * by_group / by_shop",
    "rating_effect": "by_shop * (cf_rating_score - product_avg_rating)",
    "fit_effect": "by_shop * cf_fit_score",
    "style_effect": "by_shop * style_score",
}
# Grouping keys of the coarser levels whose product demand is scaled down to a context's rental count.
_AGGREGATION_LEVELS = {
    "by_occasion": ["rented_for"],
    "by_group": ["body_group"],
    "by_shop": [],
}
_RIDGE_PENALTY = 1e-3
_MODEL_FILE = "demand_model.json"


def build_demand_folds(
    rentals: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> FoldedHistory:
    """Assign every rental to a fold and return the folded history."""
    return FoldedHistory(rentals.withColumn("fold", fold_of(folds, seed)), folds)


def build_demand_features(
    rentals: DataFrame | FoldedHistory,
    vectors: DataFrame,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Build training examples and candidates with their :data:`FEATURES`.

    All rentals, rated or not, are split into folds. An example is a ``fold`` and a pair that is still a candidate when
    that fold is held out. Its features come from the other folds and its label, ``taken``, counts its in-fold rentals,
    which prevents target leakage. Rows in fold 0 are the candidates, with features from all rentals. Input from
    :func:`build_demand_folds` keeps its existing folds.
    """
    return _build_fold_features(
        (
            rentals
            if isinstance(rentals, FoldedHistory)
            else build_demand_folds(rentals, folds, seed)
        ),
        vectors,
    )


def build_demand_candidates(rentals: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build only the candidates of :func:`build_demand_features`. Skips the folds, so a saved model is cheap to apply."""
    return _build_fold_features(
        FoldedHistory(rentals.withColumn("fold", F.lit(0)), folds=0), vectors
    ).drop("fold", "taken")


def _build_fold_features(history: FoldedHistory, vectors: DataFrame) -> DataFrame:
    all_folds = range(history.n_folds + 1)
    context_totals = history.contexts_outside(all_folds)

    def count_rentals(name: str, *keys: str) -> DataFrame:
        return context_totals.groupBy("fold", *keys).agg(
            F.sum("n_paired").cast("double").alias(name)
        )

    # Join the context and aggregation-level counts first, so the much larger pair table needs only one lookup join.
    sizes = count_rentals("size", "context", "body_group", "rented_for").dropna(
        subset="context"
    )
    for name, level_keys in _AGGREGATION_LEVELS.items():
        sizes = sizes.join(
            count_rentals(f"all_{name}", *level_keys), ["fold", *level_keys]
        )
    n_paired = F.sum(F.when(has_pair_keys(), F.col("n_rentals")))
    level_demand = {
        name: n_paired.over(Window.partitionBy("product_code", "fold", *keys))
        for name, keys in _AGGREGATION_LEVELS.items()
    }
    extra_columns = {
        "n_rentals": F.col("n_rentals"),
        "taken": F.col("n_inside"),
        **level_demand,
    }
    df = build_fold_features(
        history, all_folds, F.col("n_ratings") > 0, vectors, **extra_columns
    )
    df = join_lookup(
        df,
        sizes.drop("body_group", "rented_for"),
        ["fold", "context"],
        spread_by="product_code",
    )
    df = df.withColumns(
        {
            name: F.col(name) / F.col(f"all_{name}") * F.col("size")
            for name in _AGGREGATION_LEVELS
        }
    )
    features = [
        F.expr(expression).cast("double").alias(name)
        for name, expression in FEATURES.items()
    ]
    return df.select(*PAIR_KEYS, "fold", "n_rentals", "taken", *features)


@dataclass(frozen=True)
class DemandModel:
    """One coefficient for each of the :data:`FEATURES`. Uses no product or context IDs, so it can rank unseen ones."""

    coefficients: dict[str, float]

    def expected(self) -> Column:
        return sum(
            coefficient * F.col(name) for name, coefficient in self.coefficients.items()
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate's ``n_rentals`` and ``final_score``, which is proportional to its expected rentals."""
        return candidates.select(
            *PAIR_KEYS, "n_rentals", self.expected().alias("final_score")
        )

    def save(self, spark: SparkSession, folder: str) -> str:
        """Atomically overwrite the model in ``folder``, including its feature definitions, and return its path."""
        path = files.join(folder, _MODEL_FILE)
        files.write_json(
            spark, path, {"features": FEATURES, "coefficients": self.coefficients}
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DemandModel:
        """Load the model from ``folder``. Raise if it was fitted with different feature names or definitions."""
        path = files.join(folder, _MODEL_FILE)
        if not files.exists(spark, path):
            raise MissingSourceError(f"no demand model is stored at {folder}")
        stored = files.read_json(spark, path)
        if stored["features"] != FEATURES:
            raise InvalidInputError(
                f"the demand model at {path} expects other features; train it again"
            )
        return cls(stored["coefficients"])


class DemandRanker:
    """A linear model of ``taken``, fitted by weighted least squares in one pass over 80% of the pairs.

    The variance of a count grows with its mean, so each example is weighted by the inverse of a rough expected count.
    Otherwise a few best sellers would dominate the fit. If the label is constant (e.g. all zero), products are ranked
    by their own rental counts.
    """

    def __init__(self, features_df: DataFrame, seed: int = SEED):
        self._weight = 1 / (1 + F.col("own_demand") + F.col("joint_demand"))
        self._rows = checkpoint(
            features_df.withColumn(
                "held_out", in_validation_split(F.struct(PAIR_KEYS), seed)
            )
        )
        self._train = self._rows.filter("fold > 0 AND NOT held_out")
        self.model = DemandModel(dict.fromkeys(FEATURES, 0.0) | {"own_demand": 1.0})
        if self._train.agg(F.max("taken") > F.min("taken")).first()[0]:
            inputs = {
                "features": array_to_vector(F.array(*FEATURES)),
                "weight": self._weight,
            }
            estimator = LinearRegression(
                labelCol="taken",
                weightCol="weight",
                fitIntercept=False,
                regParam=_RIDGE_PENALTY,
            )
            coefficients = (
                estimator.setSolver("normal")
                .fit(self._train.withColumns(inputs))
                .coefficients.toArray()
            )
            # Round to float32 to drop the low-order digits, which depend on floating-point summation order.
            self.model = DemandModel(
                dict(zip(FEATURES, coefficients.astype(np.float32).tolist()))
            )

    def scores(self) -> DataFrame:
        """Apply :meth:`DemandModel.score` to the candidate rows (fold 0) of the input."""
        return self.model.score(self._rows.filter("fold = 0"))

    def validation(self, folds: int = FOLDS) -> DataFrame:
        """Return one row with the weighted RMSE on the held-out 20%, for the model and for an own-count baseline."""

        def weighted_rmse(prediction: Column) -> Column:
            return F.sqrt(
                F.sum(self._weight * F.pow(F.col("taken") - prediction, 2))
                / F.sum(self._weight)
            )

        return self._rows.filter("fold > 0 AND held_out").agg(
            F.count("*").alias("n_validation"),
            weighted_rmse(self.model.expected()).alias("rmse"),
            weighted_rmse(F.col("own_demand") / (folds - 1)).alias("own_count_rmse"),
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the mean absolute contributions to the scores, largest first."""
        magnitudes = (
            self._train.agg(*(F.avg(F.abs(name)) for name in FEATURES))
            .fillna(0.0)
            .first()
        )
        contributions = {
            name: abs(self.model.coefficients[name]) * magnitude
            for name, magnitude in zip(FEATURES, magnitudes)
        }
        total = sum(contributions.values()) or 1.0
        return {
            name: contributions[name] / total
            for name in sorted(contributions, key=contributions.get, reverse=True)
        }
