"""Feature engineering for the learned rankers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.functions.numeric import percent, total
from hemline.operators.collaborative import (
    FoldedHistory,
    RentalHistory,
    has_pair_keys,
    replicate_to_other_folds,
    pooled_mean,
    filter_rated_rentals,
    smoothed_mean,
)
from hemline.operators.cross_validation import FOLDS, fold_of
from hemline.operators.style import (
    ContextStyleProfiles,
    sum_style_profiles,
    build_style_profiles,
    with_profile_score,
)
from hemline.scaling.frames import aggregate_to_rows
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint
from hemline.settings import SEED

BASIC_FEATURES = ("cf_rating_score", "cf_fit_score", "n_users", "style_score")
EXTENDED_FEATURES = (
    *BASIC_FEATURES,
    "product_popularity",
    "context_avg_rating",
    "product_avg_rating",
    "cf_style_interaction",
    "weighted_cf_rating",
)
_ZERO_TOLERANCE = 1e-12


def add_extended_features(candidates: DataFrame, history: RentalHistory) -> DataFrame:
    """Extend the hybrid model's candidates from the four basic features to all nine."""
    product_stats = history.rollup("product_code").toDF(
        "product_code", "product_popularity", "product_avg_rating"
    )
    context_stats = history.rollup("context").select(
        "context", F.col("mean_rating").alias("context_avg_rating")
    )
    return _add_context_features(
        candidates.join(product_stats, "product_code", "left"),
        context_stats,
        F.lit(history.overall.rating),
    )


def _add_context_features(
    pairs: DataFrame,
    context_stats: DataFrame,
    global_mean: Column,
    extra_keys: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Add context features to pairs that have product features. ``extra_keys`` distinguish multiple histories."""
    cf_score = F.col("cf_rating_score")
    mean_cols = ("product_avg_rating", "context_avg_rating")
    return (
        join_lookup(
            pairs, context_stats, [*extra_keys, "context"], spread_by="product_code"
        )
        .fillna({"product_popularity": 0})
        .withColumns(
            {name: F.coalesce(name, global_mean, F.lit(0.0)) for name in mean_cols}
        )
        .withColumn("cf_style_interaction", cf_score * F.col("style_score"))
        .withColumn("weighted_cf_rating", cf_score * F.log1p("n_users"))
        .select(*PAIR_KEYS, *extra_keys, *EXTENDED_FEATURES, *passthrough_cols)
    )


def training_rows(
    rentals: DataFrame, candidates: DataFrame, history: RentalHistory | None = None
) -> DataFrame:
    """Join each rated rental to its pair's features, which include the rental's own rating.

    Passing the rentals' ``history`` avoids an extra pass to detect skewed join keys.
    """
    labelled = filter_rated_rentals(rentals).select(
        "rental_id", "user_id", *PAIR_KEYS, "rating"
    )
    feature_cols = candidates.drop(*PAIR_KEYS).columns
    joined = join_lookup(
        labelled,
        candidates,
        PAIR_KEYS,
        spread_by="rental_id",
        counted_in=history and history.rating_counts(),
    )
    return joined.select(*labelled.columns, *feature_cols).fillna(0, feature_cols)


def build_pair_features(
    requested_pairs: DataFrame, rentals: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute all nine features for each (context, product) pair in ``requested_pairs``, using only ``rentals``.

    Unrated pairs get collaborative scores of 0. A context with no style profile falls back to its body group's.
    """
    history = RentalHistory.of(rentals)
    pairs = (
        requested_pairs.filter(has_pair_keys())
        .select(PAIR_KEYS)
        .distinct()
        .join(history.smoothed_scores(), PAIR_KEYS, "left")
        .fillna(0)
    )
    return add_extended_features(
        ContextStyleProfiles(rentals, requested_pairs, vectors).with_scores(pairs),
        history,
    )


def build_fold_features(
    history: FoldedHistory,
    folds: Sequence[int],
    condition: Column,
    vectors: DataFrame,
    **passthrough_cols: Column,
) -> DataFrame:
    """Compute the :func:`build_pair_features` features for all ``folds`` in one plan, from out-of-fold totals.

    ``condition`` filters the rows of :meth:`FoldedHistory.outside`, and ``passthrough_cols`` are computed before that
    filter. A product's rows stay in one partition throughout, so windows within a product need no shuffle.
    """
    global_means = (
        pooled_mean(f"{name}_sum").alias(f"mean_{name}") for name in ("rating", "fit")
    )
    context_totals = history.contexts_outside(folds)
    context_stats = context_totals.groupBy("fold", "context").agg(
        pooled_mean("rating_sum").alias("context_avg_rating")
    )

    def sum_over_product(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("product_code", "fold"))

    def smoothed_score(name: str) -> Column:
        score = smoothed_mean(
            F.try_divide(f"{name}_sum", "n_ratings"),
            F.col("n_users"),
            F.col(f"mean_{name}"),
        )
        return F.coalesce(score, F.lit(0.0)).alias(f"cf_{name}_score")

    derived_cols = {
        "product_popularity": sum_over_product("n_rentals"),
        "product_avg_rating": F.try_divide(
            sum_over_product("rating_sum"), sum_over_product("n_ratings")
        ),
        **passthrough_cols,
    }
    pairs = (
        history.outside(folds)
        .filter(F.col("product_code").isNotNull())
        .withColumns(derived_cols)
        .filter(condition & has_pair_keys())
        .join(
            F.broadcast(context_totals.groupBy("fold").agg(*global_means)),
            "fold",
            "left",
        )
        .select(
            *PAIR_KEYS,
            "fold",
            smoothed_score("rating"),
            smoothed_score("fit"),
            "n_users",
            "mean_rating",
            *derived_cols,
        )
    )
    fold_scoped_pairs = pairs.withColumns(
        {"name": F.col("context"), "context": _fold_scoped_key("context")}
    )
    scored = with_profile_score(
        fold_scoped_pairs, _build_fold_style_profiles(history, folds, vectors), vectors
    )
    return _add_context_features(
        scored.withColumn("context", F.col("name")),
        context_stats,
        F.col("mean_rating"),
        ["fold"],
        [*passthrough_cols],
    )


def _fold_scoped_key(key_col: str) -> Column:
    """Build a per-fold profile key. Contexts are never bare numbers, so they cannot collide with body groups."""
    return F.expr(f"fold || ':' || {key_col}")


def _build_fold_style_profiles(
    history: FoldedHistory, folds: Sequence[int], vectors: DataFrame
) -> DataFrame:
    """Build out-of-fold context style profiles, falling back to the body group's. Sums each fold's vectors once."""
    partial_key = F.concat_ws(":", "fold", "body_group", "context").alias("owner")
    in_fold_totals, contexts = (
        df.dropna(subset="body_group") for df in (history.inside(), history.contexts)
    )
    rental_counts = in_fold_totals.select(
        partial_key, "product_code", F.col("n_rentals").alias("n")
    ).dropna()
    key_lookup = contexts.select(
        partial_key, "fold", "body_group", "context"
    ).distinct()
    partial_sums = replicate_to_other_folds(
        build_style_profiles(rental_counts, vectors, as_sums=True).join(
            key_lookup, "owner"
        ),
        folds,
    )
    profile_keys = F.posexplode(
        F.array(_fold_scoped_key("context"), _fold_scoped_key("body_group"))
    ).alias("choice", "owner")
    profiles = sum_style_profiles(
        partial_sums.select(profile_keys, "n", "taste").dropna(subset="owner")
    )
    context_folds = (
        contexts.select(
            "body_group", "context", F.explode(F.lit(list(folds))).alias("fold")
        )
        .dropna()
        .distinct()
    )
    candidate_profiles = join_lookup(
        context_folds.select("fold", "context", profile_keys),
        profiles,
        ["owner"],
        spread_by="context",
    )
    preferred_profile = F.min_by("taste", "choice").alias("taste")
    return (
        candidate_profiles.dropna(subset="taste")
        .groupBy(_fold_scoped_key("context").alias("owner"))
        .agg(preferred_profile)
    )


def assign_rating_folds(
    rentals: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> FoldedHistory:
    """Assign rated rentals with a context and product to folds. All others get fold 0 and are never held out."""
    is_labelled = has_pair_keys() & F.col("rating").isNotNull()
    return FoldedHistory(
        rentals.withColumn(
            "fold", F.when(is_labelled, fold_of(folds, seed)).otherwise(0)
        ),
        folds,
    )


def build_out_of_fold_rows(
    rentals: DataFrame | FoldedHistory,
    vectors: DataFrame,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each rated rental with its ``fold`` and features computed from all rentals outside that fold.

    Unlike those of :func:`training_rows`, these features cannot leak the rental's rating. If ``rentals`` comes from
    :func:`assign_rating_folds`, its existing folds are used.
    """
    history = (
        rentals
        if isinstance(rentals, FoldedHistory)
        else assign_rating_folds(rentals, folds, seed)
    )
    n_inside = F.col("n_inside")
    features = build_fold_features(
        history, range(1, history.n_folds + 1), n_inside > 0, vectors, n_inside=n_inside
    )
    labelled = filter_rated_rentals(history.rentals).select(
        "rental_id", "user_id", *PAIR_KEYS, "rating", "fold"
    )
    joined = join_lookup(
        labelled,
        features,
        [*PAIR_KEYS, "fold"],
        spread_by="rental_id",
        counted_in="n_inside",
    )
    return joined.select(*labelled.columns, *EXTENDED_FEATURES)


def with_row_counts(candidates: DataFrame, history: RentalHistory) -> DataFrame:
    """Add ``n``, the number of training rows that share each candidate's features."""
    return candidates.join(
        history.totals.select(*PAIR_KEYS, F.col("n_ratings").alias("n")), PAIR_KEYS
    )


def profile_features(weighted_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each feature's mean, standard deviation and non-zero percentage, weighting rows by ``n``.

    Takes two passes, since deviations are summed around the mean to avoid catastrophic cancellation.
    """
    n = F.col("n")

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value.cast("double")) / F.sum(n)

    def summarize_feature(name: str, mean: float | None) -> Column:
        n_nonzero = total(F.when(F.abs(name) > _ZERO_TOLERANCE, n))
        return F.struct(
            F.lit(name).alias("feature"),
            total(n).alias("n_rows"),
            F.lit(mean).cast("double").alias("mean_value"),
            F.sqrt(weighted_mean(F.pow(F.col(name) - F.lit(mean), 2))).alias(
                "std_value"
            ),
            n_nonzero.alias("n_nonzero"),
            percent(n_nonzero, total(n)).alias("nonzero_pct"),
        )

    means = weighted_df.agg(
        *(weighted_mean(F.col(name)) for name in feature_cols)
    ).first()
    return aggregate_to_rows(weighted_df, map(summarize_feature, feature_cols, means))
