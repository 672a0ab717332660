"""k-prototypes clustering of rows with numeric and categorical features (Huang, 1998).

The distance to a prototype is the sum of the squared differences in the numeric features, each scaled by its
standard deviation, plus a fixed cost for every categorical mismatch.

Rows are first aggregated into distinct weighted profiles. Each iteration is then a single Spark job over the
profiles that updates all initializations and cluster counts at once. Only per-cluster sums are collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline import settings
from hemline.errors import InvalidInputError
from hemline.functions.draws import draw, random_sort_key
from hemline.functions.numeric import sort_key
from hemline.kernels import prototypes as kernel
from hemline.kernels.prototypes import (
    DISTANCE_DECIMALS,
    MISMATCH_COST,
    ProfileBatch,
    Prototypes,
)
from hemline.scaling.ordering import top_k_per_group, with_running_total
from hemline.scaling.scratch import checkpoint

# Defaults for the number of clusters, the number of initializations, and the iteration limit per run.
NUM_CLUSTERS = 10
NUM_STARTS = 10
MAX_ITERATIONS = 100
# Initialization methods: sample by feature value frequency (Huang) or by distance (k-means++).
HUANG, SPREAD = START_METHODS = ("huang", "spread")

# Convergence tolerance in standard deviations. Smaller centroid shifts are floating-point noise.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ClusterModel:
    """Fitted prototypes and feature scales. All fields are plain lists, so the model is JSON-serializable."""

    numeric: list[str]
    categorical: list[str]
    scales: list[float]
    centres: list[list[float]]
    modes: list[list[str]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``distance`` for the nearest prototype. Needs no shuffle and supports streaming."""
        num_cols = [df[name] for name in self.numeric]
        cat_cols = [df[name] for name in self.categorical]
        distances = {}
        for cluster_id, (centre, modes) in enumerate(zip(self.centres, self.modes)):
            squared_diffs = [
                F.pow((col - mean) / scale, 2)
                for col, mean, scale in zip(num_cols, centre, self.scales)
            ]
            mismatches = [
                F.when(col == mode, 0.0).otherwise(MISMATCH_COST)
                for col, mode in zip(cat_cols, modes)
            ]
            distances[f"_to_{cluster_id}"] = reduce(add, squared_diffs + mismatches)
        sort_keys = F.array(
            *(sort_key(F.col(name), DISTANCE_DECIMALS) for name in distances)
        )
        return (
            df.withColumns(distances)
            .withColumn(
                "cluster_id",
                (F.array_position(sort_keys, F.array_min(sort_keys)) - 1).cast("int"),
            )
            .withColumn("distance", F.get(F.array(*distances), F.col("cluster_id")))
            .drop(*distances)
        )


@dataclass(frozen=True)
class Fit:
    """Prototypes after an iteration, with each cluster's total weight and within-cluster cost."""

    prototypes: Prototypes
    sizes: np.ndarray
    costs: np.ndarray

    def clusters(self) -> list[tuple]:
        """Return one tuple per cluster: its ID, numeric features, categorical features, size and cost."""
        stats = zip(
            self.prototypes.centres.tolist(),
            self.prototypes.modes.tolist(),
            self.sizes,
            self.costs,
        )
        return [
            (i, *centre, *modes, int(size), float(cost))
            for i, (centre, modes, size, cost) in enumerate(stats)
        ]


class WeightedProfiles:
    """The distinct feature combinations of a DataFrame, weighted by the sum of its ``n`` column.

    Requires at least one numeric and one categorical feature, and no nulls.
    """

    def __init__(
        self,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ):
        self._numeric = list(numeric_cols)
        self._categorical = list(categorical_cols)
        self._features = [*numeric_cols, *categorical_cols]
        self._table = checkpoint(
            df.groupBy(self._features).agg(F.sum("n").alias("weight"))
        )

        def weighted_mean(col: Column) -> Column:
            return F.sum(col * F.col("weight")) / F.sum("weight")

        self.count, max_categorical_bytes, *means = self._table.agg(
            F.count("*"),
            F.max(F.octet_length(F.concat(*categorical_cols))),
            *(
                F.when(F.min(name) < F.max(name), weighted_mean(F.col(name)))
                for name in numeric_cols
            ),
        ).first()
        if not self.count:
            raise InvalidInputError("there are no rows to cluster")
        # A constant feature gets a null mean above, hence a null standard deviation here, and is left unscaled.
        squared_diffs = [
            F.pow(F.col(name) - F.lit(mean), 2)
            for name, mean in zip(numeric_cols, means)
        ]
        n_categories, *stddevs = self._table.agg(
            sum(F.approx_count_distinct(name) for name in categorical_cols),
            *(F.sqrt(weighted_mean(col)) for col in squared_diffs),
        ).first()
        self.scales = np.array([stddev or 1.0 for stddev in stddevs])
        # Upper bound on partial aggregate rows per cluster, with headroom for approx_count_distinct error.
        rows_per_cluster = self._table.rdd.getNumPartitions() * (
            len(numeric_cols) + 2 * n_categories
        )
        self._tally_bytes_per_cluster = rows_per_cluster * (
            8 * len(kernel.CLUSTER_STATS_KEYS + kernel.CLUSTER_STATS_SUMS)
            + max_categorical_bytes
        )

    def model(self, prototypes: Prototypes) -> ClusterModel:
        params = (
            self.scales.tolist(),
            prototypes.centres.tolist(),
            prototypes.modes.tolist(),
        )
        return ClusterModel(self._numeric, self._categorical, *params)

    def most_frequent(self, k: int) -> Prototypes:
        """Return the ``k`` highest-weight profiles as a deterministic initialization."""
        top_profiles = self._fetch(
            self._table.orderBy(F.desc("weight"), *self._features).limit(k)
        )
        return ProfileBatch(top_profiles, self.scales).pick(
            np.arange(len(top_profiles))
        )

    def refine(
        self, initial_prototypes: Prototypes, max_iterations: int = MAX_ITERATIONS
    ) -> Fit:
        """Iterate from ``initial_prototypes`` until assignments stop changing. Empty clusters keep their prototype."""
        return self.settle([initial_prototypes], max_iterations=max_iterations)[0]

    def fit(
        self,
        cluster_counts: Iterable[int],
        n_init: int = NUM_STARTS,
        seed: int = settings.SEED,
        method: str = SPREAD,
    ) -> list[Fit]:
        """Return the lowest-cost fit of ``n_init`` runs for each cluster count (capped at the number of profiles)."""
        fits = self.settle(
            self.draw_starts(
                method, [k for k in cluster_counts for _ in range(n_init)], seed
            ),
            seed,
        )
        fits_by_k = [
            fits[offset : offset + n_init] for offset in range(0, len(fits), n_init)
        ]
        return [
            runs[_argmin_with_tolerance(np.array([fit.costs.sum() for fit in runs]))]
            for runs in fits_by_k
        ]

    def draw_starts(
        self, method: str, cluster_counts: Sequence[int], seed: int = settings.SEED
    ) -> list[Prototypes]:
        return {HUANG: self.by_frequency, SPREAD: self.spread_out}[method](
            cluster_counts, seed
        )

    def by_frequency(
        self, cluster_counts: Sequence[int], seed: int = settings.SEED
    ) -> list[Prototypes]:
        """Return an independent Huang initialization for each cluster count.

        Each feature of a target point is sampled independently, in proportion to value frequency. The target is then
        replaced by the nearest profile not yet used in its initialization. That profile is always among its k nearest
        neighbours, so a single pass over the profiles covers all targets of all initializations.
        """
        capped_counts = [min(k, self.count) for k in cluster_counts]
        targets = self._draw_values(sum(capped_counts), seed)
        random_key = random_sort_key(F.struct(*self._features), "ties", seed)
        tiebreakers = self._table.withColumn("lot", random_key)
        find_nearest = partial(
            kernel.nearest_in_partition,
            targets=targets,
            scales=self.scales,
            k=max(capped_counts),
        )
        schema = tiebreakers.withColumns(
            {"target": F.lit(0).cast("long"), "distance": F.lit(0.0)}
        ).schema
        nearest = top_k_per_group(
            tiebreakers.mapInArrow(find_nearest, schema),
            ["target"],
            ["distance", "lot"],
            max(capped_counts),
        )
        nearest = self._fetch(nearest).sort_by(
            [("target", "ascending"), ("rank", "ascending")]
        )
        profiles, tiebreakers = (
            ProfileBatch(nearest.select(self._table.columns), self.scales),
            nearest["lot"].to_pylist(),
        )

        initial_models = []
        candidate_rows = iter(np.arange(len(nearest)).reshape(sum(capped_counts), -1))
        for k in capped_counts:
            selected = {}
            for _ in range(k):
                row = next(
                    row
                    for row in next(candidate_rows)
                    if tiebreakers[row] not in selected
                )
                selected[tiebreakers[row]] = row
            initial_models.append(profiles.pick(list(selected.values())))
        return initial_models

    def _draw_values(self, n_samples: int, seed: int) -> Prototypes:
        """Sample points, drawing each feature independently by inverse transform sampling on cumulative weights."""
        strings_df = self._table.select(
            "weight", *(F.col(name).cast("string") for name in self._features)
        )
        weights_df = (
            strings_df.unpivot("weight", self._features, "feature", "value")
            .groupBy("feature", "value")
            .sum("weight")
        )
        weight = F.col("sum(weight)")

        def is_sampled(sample_id: Column) -> Column:
            position = draw(
                F.col("total"), F.struct(sample_id, "feature"), "value", seed
            )
            return (position - F.col("preceding")).between(0, weight - 1)

        sample_ids = F.explode(
            F.filter(F.sequence(F.lit(0), F.lit(n_samples - 1)), is_sampled)
        )
        sampled_df = with_running_total(
            weights_df, ["value"], weight, ["feature"]
        ).select(sample_ids, "feature", "value")
        values = np.empty((n_samples, len(self._features)), object)
        for sample_id, feature, value in sampled_df.collect():
            values[sample_id, self._features.index(feature)] = value
        return Prototypes(
            values[:, : len(self._numeric)].astype(float),
            values[:, len(self._numeric) :],
        )

    def spread_out(
        self, cluster_counts: Sequence[int], seed: int = settings.SEED
    ) -> list[Prototypes]:
        """Return an independent k-means++ initialization per cluster count. Each pass adds one prototype to each."""
        empty_model = Prototypes(
            np.empty((0, len(self._numeric))),
            np.empty((0, len(self._categorical)), object),
        )
        initial_models = [empty_model] * len(cluster_counts)
        for cluster_id in range(min(max(cluster_counts), self.count)):
            incomplete = {
                model_id: initial_models[model_id]
                for model_id, k in enumerate(cluster_counts)
                if k > cluster_id
            }
            for model_id, sampled in self._draw(
                incomplete, f"prototype {cluster_id}", seed
            ).items():
                initial_models[model_id] = initial_models[model_id].with_cluster(
                    cluster_id, sampled
                )
        return initial_models

    def settle(
        self,
        initial_models: Sequence[Prototypes],
        seed: int | None = None,
        max_iterations: int = MAX_ITERATIONS,
    ) -> list[Fit]:
        """Iterate all models together until each converges or reaches ``max_iterations``.

        If ``seed`` is given, an empty cluster is reinitialized at a newly sampled profile.
        """
        fits: dict[int, Fit] = {}
        active = dict(enumerate(initial_models))
        for iteration in range(max_iterations):
            models = list(active.values())
            fits.update(
                zip(
                    active, _update_prototypes(self._tally(models), models, self.scales)
                )
            )
            updated = {i: fits[i].prototypes for i in active}
            to_reinitialize = {
                i: updated[i]
                for i in updated
                if seed is not None and not fits[i].sizes.all()
            }
            active = {
                i: updated[i]
                for i in updated
                if not _prototypes_equal(updated[i], active[i], self.scales)
            }
            for model_id, sampled in self._draw(
                to_reinitialize, f"restart {iteration}", seed
            ).items():
                active[model_id] = to_reinitialize[model_id].with_cluster(
                    fits[model_id].sizes.argmin(), sampled
                )
            if not active:
                break
        return list(fits.values())

    def _draw(
        self, models: dict[int, Prototypes], salt: str, seed: int
    ) -> dict[int, Prototypes]:
        """Sample one profile per model, with probability proportional to its weight times its distance."""
        if not models:
            return {}
        keyed_df = self._table.withColumn(
            "lot", random_sort_key(F.struct(*self._features), salt, seed)
        )
        schema = keyed_df.withColumns(
            {"model": F.lit(0).cast("long"), "priority": F.lit(0.0)}
        ).schema
        candidates_df = keyed_df.mapInArrow(
            partial(kernel.draw_in_partition, models=models, scales=self.scales), schema
        )
        top_candidate = F.max_by(
            F.struct(*self._table.columns), F.struct("priority", "lot")
        ).alias("winner")
        sampled = self._fetch(
            candidates_df.groupBy("model")
            .agg(top_candidate)
            .select("winner.*", "model")
        )
        profiles = ProfileBatch(sampled.drop_columns("model"), self.scales)
        return {
            model_id: profiles.pick([row])
            for row, model_id in enumerate(sampled["model"].to_pylist())
        }

    @staticmethod
    def _fetch(small_df: DataFrame) -> pa.RecordBatch:
        return small_df.toArrow().combine_chunks().to_batches()[0]

    def _tally(self, models: Sequence[Prototypes]) -> pa.Table:
        """Compute cluster statistics in one pass. Partial sums are shuffled only if they may be too large to collect."""
        compute_stats = partial(
            kernel.tally_partition, models=models, scales=self.scales
        )
        stats_df = self._table.mapInArrow(compute_stats, kernel.CLUSTER_STATS_DDL)
        n_clusters = sum(len(prototypes.centres) for prototypes in models)
        if n_clusters * self._tally_bytes_per_cluster > settings.BROADCAST_BYTES.of(
            self._table.sparkSession
        ):
            stats_df = stats_df.groupBy(kernel.CLUSTER_STATS_KEYS).agg(
                *(F.sum(name).alias(name) for name in kernel.CLUSTER_STATS_SUMS)
            )
            stats_df = top_k_per_group(
                stats_df,
                ["model", "cluster", "feature"],
                [F.desc("weight"), "value"],
                1,
            )
        return kernel.merge_cluster_stats(stats_df.toArrow())


def _argmin_with_tolerance(costs: np.ndarray) -> int:
    """Return the first near-minimal index, so floating-point noise cannot decide between relabelled solutions."""
    return int(np.argmax(costs <= costs.min() * (1 + 1e-9) + _TOLERANCE))


def _update_prototypes(
    cluster_stats: pa.Table, models: Sequence[Prototypes], scales: np.ndarray
) -> list[Fit]:
    """Update each prototype to its cluster's means and modes, breaking ties by the smallest value."""
    sorted_stats = cluster_stats.sort_by(
        [("weight", "descending"), ("value", "ascending")]
    ).to_pandas()
    top_stats = sorted_stats.drop_duplicates(["model", "cluster", "feature"])
    return [
        _recompute_fit(model, stats, scales)
        for model, (_, stats) in zip(models, top_stats.groupby("model"), strict=True)
    ]


def _recompute_fit(
    previous: Prototypes, stats: pd.DataFrame, scales: np.ndarray
) -> Fit:
    """Build a fit from one model's ``stats``: sums for numeric features and modes for categorical ones."""
    numeric = slice(len(scales))
    categorical = slice(len(scales), None)
    # Cluster-by-feature matrices. An empty cluster has no new modes and keeps its previous ones.
    values = np.column_stack([previous.centres, previous.modes])
    weights, offsets, sum_squares = np.zeros((3, *values.shape))
    indices = stats["cluster"].to_numpy(), stats["feature"].to_numpy()
    for matrix, name in (
        (values, "value"),
        (weights, "weight"),
        (offsets, "offset"),
        (sum_squares, "squares"),
    ):
        matrix[indices] = stats[name].to_numpy()

    sizes = weights[:, :1]
    shifts = offsets[:, numeric] / np.maximum(sizes, 1)
    # Derive the sums of squares around the new centres from those around the old ones to avoid a second pass.
    scatter = np.maximum(sum_squares[:, numeric] - sizes * shifts**2, 0) / scales**2
    mismatches = sizes - weights[:, categorical]
    costs = scatter.sum(axis=1) + MISMATCH_COST * mismatches.sum(axis=1)
    return Fit(
        Prototypes(previous.centres + shifts, values[:, categorical]),
        sizes.ravel(),
        costs,
    )


def _prototypes_equal(left: Prototypes, right: Prototypes, scales: np.ndarray) -> bool:
    return bool(
        (left.modes == right.modes).all()
        and (abs(left.centres - right.centres) <= _TOLERANCE * scales).all()
    )
