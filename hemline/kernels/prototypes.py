"""The k-prototypes assignment step, applied to one batch of weighted profiles at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Penalty added to the squared distance for each categorical mismatch: half a standard deviation.
MISMATCH_COST = 0.5
DISTANCE_DECIMALS = 9

# Features are indexed with numeric ones first. A numeric feature has one row per cluster, with a null ``value``,
# holding the members' total weight and the weighted sum and sum of squares of their offsets from the prototype.
# A categorical feature has one row per cluster and value, holding the total weight of the members with that value.
CLUSTER_STATS_KEYS = ["model", "cluster", "feature", "value"]
CLUSTER_STATS_SUMS = ["weight", "offset", "squares"]
CLUSTER_STATS_DDL = "model bigint, cluster bigint, feature bigint, value string, weight double, offset double, squares double"


@dataclass(frozen=True)
class Prototypes:
    """Cluster prototypes, one per row: unscaled ``centres`` for numeric features, ``modes`` for categorical ones."""

    centres: np.ndarray
    modes: np.ndarray

    def with_cluster(self, place: int, new: Prototypes) -> Prototypes:
        """Return a copy with the single prototype ``new`` at index ``place``, appending if that is one past the end."""
        array_pairs = ((self.centres, new.centres), (self.modes, new.modes))
        return Prototypes(
            *(
                np.vstack([old[:place], row, old[place + 1 :]])
                for old, row in array_pairs
            )
        )


class ProfileBatch:
    """A batch of profiles. The input columns must be ordered as numeric features, categorical features, weight."""

    def __init__(self, batch: pa.RecordBatch, scales: np.ndarray):
        self.scales = scales
        self.numbers = np.column_stack(
            [column.to_numpy() for column in batch.columns[: len(scales)]]
        )
        self.weights = batch.columns[-1].to_numpy().astype(np.float64)
        encoded = [
            pc.dictionary_encode(column) for column in batch.columns[len(scales) : -1]
        ]
        self._codes = [column.indices.to_numpy() for column in encoded]
        self._values = [
            column.dictionary.to_numpy(zero_copy_only=False) for column in encoded
        ]

    def pick(self, row_indices: Sequence[int]) -> Prototypes:
        """Return the selected rows as prototypes."""
        modes = [
            values[codes[row_indices]]
            for values, codes in zip(self._values, self._codes)
        ]
        return Prototypes(self.numbers[row_indices], np.column_stack(modes))

    def distances(self, prototypes: Prototypes) -> np.ndarray:
        """Return the distance matrix, with one row per profile and one column per prototype."""
        distances = np.zeros((len(self.weights), len(prototypes.centres)))
        for values, centres, scale in zip(
            self.numbers.T, prototypes.centres.T, self.scales
        ):
            distances += ((values[:, None] - centres) / scale) ** 2
        for categories, codes, modes in zip(
            self._values, self._codes, prototypes.modes.T
        ):
            distances += (MISMATCH_COST * (categories[:, None] != modes))[codes]
        return distances

    def tally(self, models: Sequence[Prototypes]) -> pa.Table:
        """For each model, assign the profiles to their nearest clusters and aggregate per-cluster statistics."""
        blocks = [
            np.broadcast_arrays(model_id, *block)
            for model_id, prototypes in enumerate(models)
            for block in self._tally_features(prototypes)
        ]
        columns = dict(
            zip(
                CLUSTER_STATS_KEYS + CLUSTER_STATS_SUMS,
                map(np.concatenate, zip(*blocks)),
            )
        )
        return pa.table({**columns, "value": pa.array(columns["value"], pa.string())})

    def _tally_features(self, prototypes: Prototypes) -> Iterator[tuple]:
        k = len(prototypes.centres)
        assignments = self.distances(prototypes).round(DISTANCE_DECIMALS).argmin(axis=1)
        for feature, offsets in enumerate(
            (self.numbers - prototypes.centres[assignments]).T
        ):
            sums = (
                np.bincount(assignments, self.weights * offsets**power, k)
                for power in (0, 1, 2)
            )
            yield np.arange(k), feature, None, *sums
        for feature, (values, codes) in enumerate(
            zip(self._values, self._codes), start=len(self.scales)
        ):
            weights = np.bincount(
                assignments * len(values) + codes, self.weights, k * len(values)
            ).reshape(k, -1)
            clusters, value_indices = weights.nonzero()
            yield clusters, feature, values[value_indices], weights[
                clusters, value_indices
            ], 0.0, 0.0


def merge_cluster_stats(stats: pa.Table) -> pa.Table:
    summed = stats.group_by(CLUSTER_STATS_KEYS, use_threads=False).aggregate(
        [(name, "sum") for name in CLUSTER_STATS_SUMS]
    )
    return summed.rename_columns(CLUSTER_STATS_KEYS + CLUSTER_STATS_SUMS)


def tally_partition(
    batches: Iterator[pa.RecordBatch], models: Sequence[Prototypes], scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    running_stats: list[pa.Table] = []
    for batch in batches:
        running_stats = [
            merge_cluster_stats(
                pa.concat_tables(
                    [*running_stats, ProfileBatch(batch, scales).tally(models)]
                )
            )
        ]
    for stats in running_stats:
        yield from stats.to_batches()


def draw_in_partition(
    batches: Iterator[pa.RecordBatch], models: dict[int, Prototypes], scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the profile with the highest ``priority`` for each batch and model.

    The priority is the sampling weight (profile weight times distance to the nearest prototype) divided by an
    exponential variate derived from the random key in ``lot``. Taking the global maximum gives a weighted random
    sample (Efraimidis and Spirakis, 2006) that is independent of partitioning.
    """
    for batch in batches:
        profiles = ProfileBatch(batch.drop_columns("lot"), scales)
        random_keys = batch["lot"].to_numpy().view(np.uint64)
        best_indices, max_priorities = [], []
        for model_id, prototypes in models.items():
            min_distances = (
                profiles.distances(prototypes).min(axis=1)
                if len(prototypes.centres)
                else 1.0
            )
            salted_keys = random_keys * (
                np.random.default_rng(model_id).integers(1 << 64, dtype=np.uint64) | 1
            )
            priorities = (
                profiles.weights
                * min_distances
                / -np.log(((salted_keys >> 12) + 0.5) / (1 << 52))
            )
            best_indices.append(priorities.argmax())
            max_priorities.append(priorities.max())
        yield batch.take(best_indices).append_column(
            "model", pa.array(models.keys())
        ).append_column("priority", max_priorities)


def nearest_in_partition(
    batches: Iterator[pa.RecordBatch], targets: Prototypes, scales: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest profiles for each batch and ``target``, breaking ties by the smallest ``lot``."""
    for batch in batches:
        batch = batch.sort_by("lot")
        distances = (
            ProfileBatch(batch.drop_columns("lot"), scales)
            .distances(targets)
            .round(DISTANCE_DECIMALS)
        )
        row_indices = np.argsort(distances, axis=0, kind="stable")[:k]
        row_indices, target_indices = (
            row_indices.ravel(),
            np.indices(row_indices.shape)[1].ravel(),
        )
        neighbours = batch.take(row_indices).append_column(
            "target", pa.array(target_indices)
        )
        yield neighbours.append_column(
            "distance", pa.array(distances[row_indices, target_indices])
        )
