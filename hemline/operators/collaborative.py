"""Collaborative filtering scores: plain and smoothed mean ratings per context and product."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hemline.functions.dates import utc_month
from hemline.functions.keys import PAIR_KEYS
from hemline.functions.measurements import fit_value
from hemline.functions.numeric import sort_key, total
from hemline.scaling.frames import repartition_for_fanout
from hemline.scaling.ordering import top_k_products, top_k_per_group
from hemline.scaling.scratch import checkpoint

# Weight of the prior (the overall mean) in a smoothed score, expressed as a number of users.
SMOOTHING_STRENGTH = 5
BODY_GROUPS = range(10)
MEAN_LIST_LENGTH = 3
MAX_MATRIX_PRODUCTS = 100
_TOTAL_COLUMNS = ("n_rentals", "n_ratings", "rating_sum", "fit_sum", "n_users")


def has_pair_keys() -> Column:
    return F.col("context").isNotNull() & F.col("product_code").isNotNull()


def filter_rated_rentals(rentals: DataFrame) -> DataFrame:
    """Return the rentals with a non-null context, product and rating."""
    return rentals.filter(F.col("rating").isNotNull() & has_pair_keys())


def pair_means(rentals: DataFrame) -> DataFrame:
    """Compute the unsmoothed model: ``n_ratings`` and ``mean_rating`` per context and product."""
    return (
        filter_rated_rentals(rentals)
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )


def top_products_by_mean_rating(
    means: DataFrame, k: int = MEAN_LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` products per context by mean rating."""
    return top_k_products(means, "mean_rating", k)


def group_matrix(rentals: DataFrame, groups: Sequence[int] = BODY_GROUPS) -> DataFrame:
    """Compute mean ratings per product and occasion, with a column ``c<group>`` for each body group."""
    body_group = F.col("body_group")
    return (
        filter_rated_rentals(rentals)
        .filter(body_group.isin(*groups))
        .groupBy("product_code", "rented_for")
        .agg(
            *(
                F.avg(F.when(body_group == group, F.col("rating"))).alias(f"c{group}")
                for group in groups
            )
        )
    )


def product_matrix(
    means: DataFrame, max_products: int = MAX_MATRIX_PRODUCTS
) -> DataFrame:
    """Pivot :func:`pair_means` to one row per context and one column per product, named and sorted by product code.

    Each column grows the query plan, so only the ``max_products`` with the most ratings get one; ties go to the smaller
    code. No ratings are dropped: the last column, ``others``, is the mean rating of all remaining products.
    """
    means = checkpoint(means)
    ranked = (
        means.groupBy("product_code")
        .agg(F.sum("n_ratings").alias("n"))
        .orderBy(F.desc("n"), "product_code")
    )
    codes = sorted(row.product_code for row in ranked.take(max_products))
    # Pivot on an index and rename last, since a code may contain characters that are invalid in a column reference.
    code_index = F.array_position(
        F.lit(codes).cast("array<string>"), F.col("product_code")
    )
    weighted_mean = F.sum(F.col("mean_rating") * F.col("n_ratings")) / F.sum(
        "n_ratings"
    )
    pivoted = (
        means.withColumn("place", code_index)
        .groupBy("context")
        .pivot("place", [*range(1, len(codes) + 1), 0])
        .agg(weighted_mean)
    )
    return pivoted.toDF("context", *codes, "others")


def smoothed_mean(
    mean: Column,
    n_users: Column,
    overall_mean: Column,
    strength: Column | float = SMOOTHING_STRENGTH,
) -> Column:
    """Return the Bayesian average: the fewer the users, the more ``mean`` shrinks towards ``overall_mean``."""
    return (strength * overall_mean + n_users * mean) / (strength + n_users)


class RentalHistory:
    """Rental totals per context and product, from which every model input is derived.

    The rentals are scanned once. Rows without a context or a product are aggregated under a null key, since they
    still count towards overall, product and context statistics. The distinct user count includes the user in
    its shuffle key, which spreads even the hottest pair across all tasks.
    """

    def __init__(self, totals: DataFrame):
        self.totals = totals

    @classmethod
    def of(cls, rentals: DataFrame) -> RentalHistory:
        n_raters = F.count_distinct(
            F.when(F.col("rating").isNotNull(), F.col("user_id"))
        )
        return cls(
            checkpoint(
                rentals.groupBy(PAIR_KEYS).agg(
                    *_sum_aggregates(), n_raters.alias("n_users")
                )
            )
        )

    @cached_property
    def overall(self) -> Row:
        return overall_means(self.totals)

    def smoothed_scores(self, strength: float = SMOOTHING_STRENGTH) -> DataFrame:
        return smoothed_scores(self.totals, self.overall, strength)

    def pair_means(self) -> DataFrame:
        """Return ``mean_rating`` and ``n_users`` for each rated pair."""
        return _filter_rated(self.totals).select(
            *PAIR_KEYS, _mean_per_rating("rating_sum").alias("mean_rating"), "n_users"
        )

    def rating_counts(self) -> DataFrame:
        """Return ``n_ratings`` for each rated pair."""
        return _filter_rated(self.totals).select(*PAIR_KEYS, "n_ratings")

    def rollup(self, key: str) -> DataFrame:
        """Aggregate ``n_rentals`` and ``mean_rating`` per context or per product."""
        return (
            self.totals.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.sum("n_rentals").alias("n_rentals"),
                pooled_mean("rating_sum").alias("mean_rating"),
            )
        )


class MonthlyHistory:
    """Dated rentals aggregated to ``sums`` per pair and ``month``, used to derive the history before any month."""

    def __init__(self, rentals: DataFrame):
        dated = rentals.dropna(subset="rented_at").withColumn(
            "month", utc_month("rented_at")
        )
        keys = [*PAIR_KEYS, "month"]
        # Count each user only in the month they first rated a pair, which makes distinct counts additive.
        first_ratings = (
            dated.dropna(subset=["rating", "user_id"])
            .groupBy(*PAIR_KEYS, "user_id")
            .agg(F.min("month").alias("month"))
        )
        user_counts = first_ratings.select(*keys, F.lit(1).alias("n_users"))
        combined = (
            dated.groupBy(keys)
            .agg(*_sum_aggregates())
            .unionByName(user_counts, allowMissingColumns=True)
        )
        self.sums = checkpoint(
            combined.groupBy(keys).agg(
                *(total(name).alias(name) for name in _TOTAL_COLUMNS)
            )
        )

    def before(self, months: Sequence[datetime.date]) -> DataFrame:
        """Return the totals of all rentals before each of ``months`` (as ``month_start``), partitioned by product.

        A pair's running totals are forward-filled until its next month with rentals. The fill happens after the
        shuffle, so the exploded rows stay within their task.
        """
        pair_window = Window.partitionBy("product_code", "context").orderBy("month")
        cumulative_window = pair_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = repartition_for_fanout(
            self.sums, "product_code", self.sums.count() * len(months) // 2
        ).withColumns(
            {
                "until": F.lead("month").over(pair_window),
                **{
                    name: F.sum(name).over(cumulative_window) for name in _TOTAL_COLUMNS
                },
            }
        )
        filled = running_totals.select("*", explode_later_months(months)).filter(
            "until IS NULL OR month_start <= until"
        )
        return filled.select("month_start", *PAIR_KEYS, *_TOTAL_COLUMNS)


def explode_later_months(months: Sequence[datetime.date]) -> Column:
    """Explode the ``months`` that come after a row's ``month`` into a ``month_start`` column."""
    later_months = F.filter(
        F.lit(list(months)).cast("array<date>"), lambda month: month > F.col("month")
    )
    return F.explode(later_months).alias("month_start")


class FoldedHistory:
    """Per-fold rental totals, used to derive the out-of-fold history for any ``fold`` up to ``folds``.

    Rentals in fold 0 are never held out. Each pair is stored and shuffled as one wide row, with columns per fold.
    """

    KEYS = ("body_group", "rented_for", *PAIR_KEYS)

    def __init__(self, rentals: DataFrame, folds: int):
        self.rentals = rentals
        self.n_folds = folds
        self._folds = range(folds + 1)
        # A user who rated a pair in several folds remains whichever fold is held out, so count them in fold 0.
        user_fold = (
            F.when(F.min("fold") == F.max("fold"), F.min("fold"))
            .otherwise(0)
            .alias("fold")
        )
        raters = (
            rentals.dropna(subset=["rating", "user_id"])
            .groupBy(*self.KEYS, "user_id")
            .agg(user_fold)
        )
        user_counts = raters.drop("user_id").withColumn("n_users", F.lit(1))
        is_rated = F.col("rating").isNotNull()
        measures = {
            "n_rentals": F.lit(1),
            "n_ratings": is_rated.cast("int"),
            "rating_sum": F.col("rating"),
            "fit_sum": F.when(is_rated, fit_value(F.col("fit"))),
        }
        rental_measures = rentals.withColumns(measures).select(
            *self.KEYS, "fold", *measures
        )
        combined = rental_measures.unionByName(user_counts, allowMissingColumns=True)
        fold_sums = (
            F.expr(f"sum(if(fold = {fold}, coalesce({name}, 0), 0)) AS {name}_{fold}")
            for fold in self._folds
            for name in _TOTAL_COLUMNS
        )
        self._pairs = checkpoint(combined.groupBy(*self.KEYS).agg(*fold_sums))

    def whole(self) -> RentalHistory:
        """Return the history across all folds without rescanning the rentals. A null key may have several rows."""
        totals = (F.expr(self._without(0, name)) for name in _TOTAL_COLUMNS)
        return RentalHistory(checkpoint(self._pairs.select(*PAIR_KEYS, *totals)))

    def inside(self) -> DataFrame:
        """Return the in-fold totals of each ``fold``, for the pairs that have rentals in it."""
        fields = [
            [
                f"{fold} AS fold",
                *(f"{name}_{fold} AS {name}" for name in _TOTAL_COLUMNS),
            ]
            for fold in self._folds
        ]
        return (
            self._by_fold(self._pairs, fields).filter("n_rentals > 0").drop("n_users")
        )

    @cached_property
    def contexts(self) -> DataFrame:
        """The :meth:`inside` totals summed over products. ``n_paired`` counts rentals with a context and a product."""
        sums = (
            F.sum(name).alias(name) for name in ("n_ratings", "rating_sum", "fit_sum")
        )
        n_paired = total(F.when(has_pair_keys(), F.col("n_rentals"))).alias("n_paired")
        return checkpoint(
            self.inside()
            .groupBy("body_group", "rented_for", "context", "fold")
            .agg(*sums, n_paired)
        )

    def contexts_outside(self, folds: Sequence[int]) -> DataFrame:
        """Return the rows of :attr:`contexts` that sum to the out-of-fold history for each of ``folds``."""
        return replicate_to_other_folds(self.contexts, folds)

    def outside(self, folds: Sequence[int]) -> DataFrame:
        """Return the out-of-fold totals per pair for each of ``folds``; fold 0 gets the totals of all rentals.

        ``n_inside`` counts the in-fold rentals. The result is partitioned by product. The other folds are summed,
        since subtracting the held-out fold from the grand total would leak it through floating-point rounding.
        """

        def out_of_fold_fields(held_out_fold: int) -> list[str]:
            totals = (self._without(held_out_fold, name) for name in _TOTAL_COLUMNS)
            return [
                f"{held_out_fold} AS fold",
                f"n_rentals_{held_out_fold} AS n_inside",
                *totals,
            ]

        pairs = repartition_for_fanout(
            self._pairs, "product_code", self._pairs.count() * len(folds)
        )
        return self._by_fold(pairs, [out_of_fold_fields(fold) for fold in folds])

    def _without(self, held_out_fold: int, name: str) -> str:
        return (
            " + ".join(
                f"{name}_{fold}"
                for fold in self._folds
                if fold == 0 or fold != held_out_fold
            )
            + f" AS {name}"
        )

    def _by_fold(self, pairs: DataFrame, fields: list[list[str]]) -> DataFrame:
        return pairs.select(
            *self.KEYS,
            F.inline(F.array(*(F.expr(f"struct({', '.join(row)})") for row in fields))),
        )


def replicate_to_other_folds(fold_sums: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Replicate each ``fold``'s sums to each of ``folds`` whose out-of-fold history includes them."""
    replicated = fold_sums.withColumn("left_out", F.explode(F.lit(list(folds)))).filter(
        "fold = 0 OR fold != left_out"
    )
    return replicated.withColumn("fold", F.col("left_out")).drop("left_out")


def _sum_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rentals"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.sum(F.when(F.col("rating").isNotNull(), fit_value(F.col("fit")))).alias(
            "fit_sum"
        ),
    ]


def overall_means(totals: DataFrame) -> Row:
    """Compute the mean ``rating`` and ``fit`` of all rated rentals from a table of pair totals."""
    return totals.agg(
        pooled_mean("rating_sum").alias("rating"), pooled_mean("fit_sum").alias("fit")
    ).first()


def smoothed_scores(
    totals: DataFrame, overall: Row | Column, strength: float = SMOOTHING_STRENGTH
) -> DataFrame:
    """Return ``cf_rating_score``, ``cf_fit_score`` and ``n_users`` per rated pair. ``overall`` may be a struct column."""
    scores = [
        smoothed_mean(
            _mean_per_rating(f"{name}_sum"),
            F.col("n_users"),
            F.lit(overall[name]),
            strength,
        ).alias(f"cf_{name}_score")
        for name in ("rating", "fit")
    ]
    return _filter_rated(totals).select(*PAIR_KEYS, *scores, "n_users")


def _filter_rated(totals: DataFrame) -> DataFrame:
    return totals.filter(has_pair_keys() & (F.col("n_ratings") > 0))


def _mean_per_rating(sum_col: str) -> Column:
    return F.try_divide(sum_col, "n_ratings")


def pooled_mean(sum_col: str) -> Column:
    """Return an aggregate over pair totals that divides the sum of ``sum_col`` by the total number of ratings."""
    return F.try_divide(F.sum(sum_col), F.sum("n_ratings"))


def estimate_smoothed_scores(rentals: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Compute smoothed ratings with HyperLogLog user counts, which avoids shuffling individual users.

    A sketch stores its first few users individually, so sketches for the many long-tail pairs stay small and exact.
    """
    approx_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits))
    overall_mean = rentals.agg(F.avg("rating")).scalar()
    return (
        filter_rated_rentals(rentals)
        .groupBy(PAIR_KEYS)
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            approx_users.alias("n_users_estimate"),
        )
        .withColumn(
            "cf_rating_score",
            smoothed_mean(
                F.col("mean_rating"), F.col("n_users_estimate"), overall_mean
            ),
        )
    )


def top_and_bottom_contexts(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` contexts by mean smoothed rating, with their overall rank."""
    contexts = checkpoint(
        scores.groupBy("context").agg(
            F.avg("cf_rating_score").alias("overall_avg_rating"),
            F.count("*").alias("n_products"),
        )
    )
    rating = sort_key(F.col("overall_avg_rating"))

    def take_first_k(side: str, *order_by: Column) -> DataFrame:
        return contexts.orderBy(*order_by).limit(k).withColumn("side", F.lit(side))

    extremes = take_first_k("best", rating.desc(), F.asc("context")).union(
        take_first_k("worst", rating.asc(), F.desc("context"))
    )
    rank_offset = F.when(
        F.col("side") == "worst", max(contexts.count() - k, 0)
    ).otherwise(0)
    return top_k_per_group(extremes, ["side"], [rating.desc(), "context"], k).select(
        "side", (F.col("rank") + rank_offset).alias("rank"), *contexts.columns
    )
