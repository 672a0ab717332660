"""Jobs that build the collaborative models and evaluate their recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.operators import (
    catalog,
    collaborative,
    cross_validation,
    hybrid,
    list_quality,
    ranker_features,
    shoppers,
)
from hemline.operators.collaborative import RentalHistory, has_pair_keys
from hemline.operators.style import with_style_score
from hemline.plans.report import JobResult, Report
from hemline.scaling.scratch import checkpoint
from hemline.settings import SEED
from hemline.sources.schemas import ARTICLES, MEAN_RATINGS, RENTALS, SMOOTHED_SCORES
from hemline.sources.sinks import write_and_materialize
from hemline.sources.tables import Tables


class ScoredHistory:
    """Inputs shared by all rankers: the rental history and its smoothed scores.

    Uses the stored ``smoothed_scores`` table if one is configured, accepting legacy context keys and ``n_reviews``
    as an alias for ``n_users``. Otherwise, computes the scores from the history. Jobs that have already aggregated
    the rentals can pass ``history`` to reuse the result.
    """

    def __init__(self, tables: Tables, history: RentalHistory | None = None):
        self._vectors = tables.product_vectors
        stored_scores = tables.read_stored(SMOOTHED_SCORES)
        self.history = history or RentalHistory.of(tables.rentals)
        self.scores = (
            self.history.smoothed_scores()
            if stored_scores is None
            else stored_scores.filter(has_pair_keys()).fillna(0)
        )

    def candidates(self) -> DataFrame:
        """Return every scored (context, product) pair with its four base features."""
        return with_style_score(self.scores, self.history, self._vectors)

    def extended_candidates(self) -> DataFrame:
        return ranker_features.add_extended_features(self.candidates(), self.history)

    def hybrid_lists(self) -> DataFrame:
        return hybrid.hybrid_lists(self.candidates())

    def dress_lists(self, articles: DataFrame) -> DataFrame:
        """Return hybrid recommendations restricted to catalog dresses."""
        dresses = hybrid.get_rated_dress_candidates(
            self.scores, self._vectors, articles
        )
        return hybrid.hybrid_lists(
            with_style_score(dresses, self.history, self._vectors)
        )


def build_smoothed_scores(
    tables: Tables, output: str, history: RentalHistory | None = None
) -> JobResult:
    """Write the smoothed rating and fit scores per (context, product) pair for use by the ranking jobs."""
    report = Report()
    history = history or RentalHistory.of(tables.rentals)
    report.add("overall_means", history.overall.asDict())
    scores = write_and_materialize(history.smoothed_scores(), output)
    report.add_rows(
        "best_and_worst_contexts",
        collaborative.top_and_bottom_contexts(scores),
        "side",
        "rank",
    )
    return JobResult(scores, report)


def evaluate_mean_model(tables: Tables, seed: int = SEED) -> JobResult:
    """Evaluate the three top-rated products per context on the holdout set and cross-validate the mean ratings.

    Uses the stored ``mean_ratings`` table as the model if one is configured; otherwise computes it from the rentals.
    """
    report = Report()
    rentals = tables.read(
        RENTALS.requiring("product_code", "body_group", "rented_for", "rating")
    )
    product_names = catalog.product_names(
        tables.read(ARTICLES.requiring("product_code", "prod_name"))
    )
    holdout = tables.holdout_rentals
    stored_means = tables.read_stored(MEAN_RATINGS)
    means = checkpoint(
        collaborative.pair_means(rentals)
        if stored_means is None
        else stored_means.dropna()
    )
    recommendations = checkpoint(collaborative.top_products_by_mean_rating(means))

    for shopper in (
        shoppers.build_shopper_cards(holdout, rentals, recommendations, seed)
        .filter("spot_check")
        .collect()
    ):
        report.add("spot_check", shopper.asDict())
        top_products = recommendations.filter(
            F.col("context") == F.lit(shopper.context)
        ).join(product_names, "product_code", "left")
        report.add_rows(
            "spot_check_list",
            top_products.select("rank", "product_code", "prod_name", "mean_rating"),
            "rank",
        )
    if not report.add_rows(
        "folds", cross_validation.fold_errors(rentals, seed=seed), "fold"
    ):
        report.warn("there are too few rated rentals for cross-validation")
    return JobResult(
        list_quality.summarize_mean_model(means, recommendations, holdout), report
    )


def evaluate_dress_hybrid(tables: Tables) -> JobResult:
    """Evaluate hybrid recommendations of catalog dresses on the full holdout set and report one shopper's list."""
    report = Report()
    holdout = tables.holdout_rentals
    articles = tables.articles
    recommendations = checkpoint(ScoredHistory(tables).dress_lists(articles))
    report.add_rows(
        "shopper_list",
        shoppers.get_nth_shopper_recommendations(
            holdout, hybrid.format_recommendations(recommendations, articles)
        ),
        "rank",
    )
    return JobResult(list_quality.rank_metrics(recommendations, holdout), report)
