"""Incremental tables that scheduled runs merge new deliveries into, without reprocessing earlier ones."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.operators.collaborative import filter_rated_rentals
from hemline.operators.patches import PATCH_KEY, usable_patches
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint
from hemline.sources import files
from hemline.sources.merged_table import MergedTable
from hemline.sources.months import (
    MonthPartitionedTable,
    find_new_deliveries,
    delivery_month,
    filter_by_deliveries,
)
from hemline.sources.schemas import Field, Schema

_RECEIPTS = Schema(
    "receipts",
    (Field("rental_id", "bigint"), Field("rented_at", "timestamp")),
    row_id="rental_id",
)


def _aggregate_by_delivery(
    df: DataFrame, time_column: str, agg_expr: Column
) -> dict[str, Any]:
    return dict(sorted(df.groupBy(delivery_month(time_column)).agg(agg_expr).collect()))


def _checksum(*columns: str) -> Column:
    """Return a checksum aggregate that is independent of row order and null for empty input."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38, 0)")).cast("string")


def _split_into_runs(deliveries: list[str], num_runs: int) -> list[list[str]]:
    """Split the deliveries into ``num_runs`` batches of similar size, preserving their order."""
    return [
        deliveries[
            len(deliveries) * i // num_runs : len(deliveries) * (i + 1) // num_runs
        ]
        for i in range(num_runs)
    ]


class MonthlyMeans:
    """Incremental mean-rating model. Stores sums and counts to avoid averaging monthly averages.

    Each merge also writes a receipt: its rental IDs, partitioned by month. Receipts are read only to deduplicate
    late-arriving batches.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir
        self._table = MergedTable(spark, base_dir, self._combine)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(PAIR_KEYS).agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
            F.max("last_rented_at").alias("last_rented_at"),
        )

    def merged_deliveries(self) -> list[str]:
        return self._table.progress().get("deliveries", [])

    def merge(
        self, rentals: DataFrame, deliveries: Collection[str] | None = None
    ) -> list[str]:
        """Merge the given deliveries of ``rentals`` (all by default) and return those not previously merged."""
        merged = self.merged_deliveries()
        pending = sorted(
            set(
                find_new_deliveries(rentals, "rented_at", merged)
                if deliveries is None
                else deliveries
            )
            - set(merged)
        )
        if pending or not self._table.exists():
            self._add(rentals, pending, deliveries=sorted(merged + pending))
        return pending

    def merge_late(self, late_rentals: DataFrame) -> dict[str, int]:
        """Merge late-arriving rentals into already merged months and return the number of ratings added per month.

        Rentals counted by any earlier merge are skipped, so batches may overlap or be replayed. Rows in months that
        are still open are left for the regular merge of those months.
        """
        months = sorted(
            set(find_new_deliveries(filter_rated_rentals(late_rentals), "rented_at"))
            & set(self.merged_deliveries())
        )
        receipt_ids = [
            receipt_id
            for receipt_id, receipt_months in self._progress("receipts").items()
            if set(receipt_months) & set(months)
        ]
        if receipt_ids:
            merged_rentals = reduce(
                DataFrame.union,
                (self._receipt(receipt_id).read(months) for receipt_id in receipt_ids),
            )
            late_rentals = checkpoint(
                filter_rated_rentals(late_rentals).join(
                    merged_rentals, "rental_id", "left_anti"
                )
            )
        return (
            {}
            if filter_by_deliveries(late_rentals, "rented_at", months).isEmpty()
            else self._add(late_rentals, months)
        )

    def backfill(
        self,
        available: list[str],
        read_rentals: Callable[[list[str]], DataFrame],
        num_runs: int = 3,
        last_month: str | None = None,
    ) -> None:
        """Merge the new ``available`` deliveries in several runs, loading each batch with ``read_rentals``.

        ``last_month`` is the last closed month, such as '2024-03'. If given, later and undated rentals are deferred.
        """
        closed_deliveries = {
            delivery
            for delivery in available
            if not last_month or delivery[:7] <= last_month
        }
        for deliveries in _split_into_runs(
            sorted(closed_deliveries - set(self.merged_deliveries())), num_runs
        ):
            self.merge(read_rentals(deliveries), deliveries)

    def late_ratings(self, rentals: DataFrame) -> dict[str, int]:
        """Return the rating count in ``rentals`` minus the merged count, for each merged delivery where they differ."""
        current_counts = _aggregate_by_delivery(
            filter_rated_rentals(rentals), "rented_at", F.count("*")
        )
        deltas = {
            delivery: current_counts.get(delivery, 0) - count
            for delivery, count in self._progress("sizes").items()
        }
        return {delivery: delta for delivery, delta in deltas.items() if delta}

    def _add(
        self, rentals: DataFrame, months: list[str], **progress: list[str]
    ) -> dict[str, int]:
        """Commit the ratings of ``months`` atomically with ``progress`` and return the number added per month."""
        ratings = filter_rated_rentals(
            filter_by_deliveries(rentals, "rented_at", months)
        )
        ratings = checkpoint(
            ratings.select("rental_id", *PAIR_KEYS, "rating", "rented_at")
        )
        receipt_id = uuid.uuid4().hex
        self._receipt(receipt_id).add(ratings)
        added_counts, total_counts = _aggregate_by_delivery(
            ratings, "rented_at", F.count("*")
        ), self._progress("sizes")
        total_counts |= {
            month: total_counts.get(month, 0) + added_counts.get(month, 0)
            for month in months
        }
        changes = ratings.select(
            *PAIR_KEYS,
            F.lit(1).alias("n_ratings"),
            F.col("rating").alias("rating_sum"),
            F.col("rented_at").alias("last_rented_at"),
        )
        receipts = self._progress("receipts") | {receipt_id: list(added_counts)}
        self._table.merge(changes, sizes=total_counts, receipts=receipts, **progress)
        return added_counts

    def _progress(self, key: str) -> dict[str, Any]:
        return self._table.progress().get(key, {})

    def _receipt(self, receipt_id: str) -> MonthPartitionedTable:
        return MonthPartitionedTable(
            self._spark,
            files.join(self._folder, "receipts", receipt_id),
            _RECEIPTS,
            "rented_at",
        )

    def read(self) -> DataFrame:
        mean = F.col("rating_sum") / F.col("n_ratings")
        return self._table.read().select(
            *PAIR_KEYS, "n_ratings", mean.alias("mean_rating"), "last_rented_at"
        )


class PatchedRatings:
    """One row per review with its latest rating.

    A patch supersedes the original, a later patch supersedes an earlier or undated one, and timestamp ties go to
    the highest rating. Because this is a max aggregation, merges are idempotent and independent of delivery order.
    """

    def __init__(self, spark: SparkSession, base_dir: str, reviews: DataFrame):
        """Insert any ``reviews`` that are not yet stored, applying the patches received so far."""
        self._table = MergedTable(
            spark, base_dir, lambda df: self._latest(df, ["review_id", *PATCH_KEY])
        )
        self._patches = MergedTable(
            spark,
            files.join(base_dir, "patches"),
            lambda df: self._latest(df, PATCH_KEY),
        )
        new_reviews = reviews.select("review_id", *PATCH_KEY, "rating")
        if self._table.exists():
            new_reviews = checkpoint(
                new_reviews.join(
                    self._table.read_uncombined(), "review_id", "left_anti"
                )
            )
        if not (self._table.exists() and new_reviews.isEmpty()):
            self._insert(new_reviews)

    def _insert(self, reviews: DataFrame) -> None:
        versions = reviews.withColumns(
            {"patched": F.lit(False), "patched_at": F.lit(None).cast("timestamp")}
        )
        if self._patches.exists():
            patched = join_lookup(
                reviews.drop("rating"),
                self._patches.read(),
                PATCH_KEY,
                spread_by="review_id",
            )
            versions = versions.unionByName(patched.filter("patched"))
        self._table.merge(versions)

    @staticmethod
    def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
        latest_df = df.groupBy(keys).agg(
            F.max(F.struct("patched", "patched_at", "rating")).alias("winner")
        )
        return latest_df.select(
            *keys, "winner.rating", "winner.patched", "winner.patched_at"
        )

    def merge(self, patches: DataFrame, **progress: Any) -> None:
        """Merge one delivery of patches, writing only the reviews whose rating it supersedes.

        The latest patch for each key is also stored, so it can be applied to reviews that arrive later.
        """
        version = F.struct("patched", "patched_at", "rating")
        valid_patches = usable_patches(patches).withColumn("patched", F.lit(True))
        latest_patches = checkpoint(
            valid_patches.groupBy(PATCH_KEY).agg(F.max(version).alias("offer"))
        )
        self._patches.merge(latest_patches.select(*PATCH_KEY, "offer.*"))
        updates = (
            join_lookup(
                self._table.read_uncombined(),
                latest_patches,
                PATCH_KEY,
                spread_by="review_id",
            )
            .filter("offer IS NOT NULL")
            .groupBy("review_id", *PATCH_KEY, "offer")
            .agg(F.every(F.col("offer") > version).alias("wins"))
            .filter("wins")
        )
        self._table.merge(
            updates.select("review_id", *PATCH_KEY, "offer.*"), **progress
        )

    def backfill(self, patches: DataFrame, deliveries: int = 3) -> list[str]:
        """Merge new or changed months of patches in up to ``deliveries`` batches and return those months."""
        source_checksums = _aggregate_by_delivery(
            usable_patches(patches),
            "patched_at",
            _checksum(*PATCH_KEY, "rating", "patched_at"),
        )
        merged_checksums = self._table.progress().get("checksums", {})
        changed_months = [
            month
            for month in source_checksums
            if source_checksums[month] != merged_checksums.get(month)
        ]
        for months in filter(None, _split_into_runs(changed_months, deliveries)):
            merged_checksums |= {month: source_checksums[month] for month in months}
            self.merge(
                filter_by_deliveries(patches, "patched_at", months),
                checksums=merged_checksums,
            )
        return changed_months

    def read(self) -> DataFrame:
        return self._table.read()
