"""Impute missing ratings from the sentiment of the review text."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions.draws import in_validation_split, uniform
from hemline.functions.numeric import clip
from hemline.functions.text import has_text, append_bigrams, words
from hemline.scaling.frames import create_local_df, spread
from hemline.scaling.scratch import checkpoint
from hemline.settings import SEED

log = logging.getLogger(__name__)

NO_TRAINING_DATA_WARNING = "no review has both a rating and a text, so every text is taken as neutral; supply a sentiment model"
PROBABILITY_COLUMNS = ["p_negative", "p_neutral", "p_positive"]

# Takes a DataFrame with a ``review_text`` column and returns it with the three probability columns added.
SentimentModel = Callable[[DataFrame], DataFrame]

_HASH_BUCKETS = 1 << 15
_PROBABILITY_STEPS = float(1 << 24)


def learn_sentiment(
    reviews: DataFrame,
    reg_param: float = 0.002,
    iterations: int = 15,
    max_examples: int = 1_000_000,
    seed: int = SEED,
) -> SentimentModel:
    """Fit a three-class logistic regression on the unigrams and bigrams of the rated reviews.

    Larger inputs are downsampled to about ``max_examples`` reviews using ``seed``. Ratings become soft labels split
    between neutral and either positive or negative, so 8 counts as 0.6 positive and 0.4 neutral. That makes
    :func:`rating_from_sentiment` an estimate of the rating itself. One empty-text example per class keeps the fit
    well defined when a class is missing or there are no ratings at all.
    """
    rated = reviews.where(is_training_example()).select("review_text", "rating")
    if not (n_rated := rated.count()):
        log.warning(NO_TRAINING_DATA_WARNING)
    rated = rated.where(
        uniform(F.struct("review_text", "rating"), "sentiment", seed) * n_rated
        <= max_examples
    )
    priors = create_local_df(
        reviews.sparkSession,
        [("", 0.0), ("", 5.0), ("", 10.0)],
        "review_text string, rating double",
    )
    polarity = clip(F.col("rating") / 5 - 1, -1.0, 1.0)
    label_weights = F.array(-polarity, 1 - F.abs(polarity), polarity)
    examples = (
        checkpoint(
            _with_features(spread(rated).union(priors.coalesce(1))).select(
                "_features", "rating"
            )
        )
        .select("_features", F.posexplode(label_weights).alias("label", "share"))
        .where(F.col("share") > 0)
    )
    lr_model = LogisticRegression(
        featuresCol="_features",
        weightCol="share",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        family="multinomial",
        standardization=False,
        regParam=reg_param,
        maxIter=iterations,
    ).fit(examples)

    def score(df: DataFrame) -> DataFrame:
        # Truncate the probabilities, since their last digits depend on task completion order during the fit.
        negative, positive = (
            F.floor(F.col("_p")[i] * _PROBABILITY_STEPS) / _PROBABILITY_STEPS
            for i in (0, 2)
        )
        scored = lr_model.transform(_with_features(df)).withColumn(
            "_p", vector_to_array(F.col("_probability"))
        )
        return _with_probabilities(
            scored, df.columns, [negative, 1 - negative - positive, positive]
        )

    return score


def make_batch_sentiment_model(
    load_classifier: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]],
) -> SentimentModel:
    """Wrap an external classifier that maps texts to probabilities. ``load_classifier`` runs once per task."""

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classifier = load_classifier()
        for texts in batches:
            yield pd.Series(list(np.asarray(classifier(texts.tolist()), np.float64)))

    def score(df: DataFrame) -> DataFrame:
        scored = df.withColumn(
            "_p", F.pandas_udf(classify, "array<double>")("review_text")
        )
        return _with_probabilities(
            scored, df.columns, [F.col("_p")[i] for i in range(3)]
        )

    return score


def make_lexicon_sentiment_model(
    positive_words: Collection[str], negative_words: Collection[str]
) -> SentimentModel:
    """Build a model that needs no ratings. Each matched word (a-z only) adds 2 to its class weight; neutral's is 1."""

    def score(df: DataFrame) -> DataFrame:
        def lexicon_weight(lexicon: Collection[str]) -> Column:
            return 2 * F.array_size(
                F.filter("_words", lambda word: word.isin(*lexicon))
            )

        tokenized = df.withColumn(
            "_words", F.regexp_extract_all(F.lower("review_text"), F.lit("[a-z]+"), 0)
        )
        weighted = tokenized.withColumns(
            {
                "_against": lexicon_weight(negative_words),
                "_for": lexicon_weight(positive_words),
            }
        )
        class_weights = [F.col("_against"), F.lit(1), F.col("_for")]
        return _with_probabilities(
            weighted,
            df.columns,
            [weight / sum(class_weights) for weight in class_weights],
        )

    return score


def _with_features(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("_words", words("review_text")).withColumn(
        "_terms", append_bigrams("_words")
    )
    return HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=_HASH_BUCKETS, binary=True
    ).transform(tokenized)


def _with_probabilities(
    scored: DataFrame, passthrough_cols: list[str], probabilities: list[Column]
) -> DataFrame:
    return scored.select(
        *passthrough_cols,
        *(value.alias(name) for name, value in zip(PROBABILITY_COLUMNS, probabilities)),
    )


def rating_from_sentiment() -> Column:
    """Convert sentiment probabilities to a rating from 0 (certainly negative) to 10 (certainly positive)."""
    return F.round(5 * (F.col("p_positive") - F.col("p_negative") + 1), 2)


def is_training_example() -> Column:
    return F.col("rating").isNotNull() & has_text("review_text")


def needs_rating() -> Column:
    return F.col("rating").isNull() & has_text("review_text")


def _predict_where(
    reviews: DataFrame, condition: Column, model: SentimentModel
) -> DataFrame:
    """Score only the rows matching ``condition``, then union them with the rest to avoid a join."""
    scored = model(reviews.where(condition)).withColumn(
        "predicted_rating", rating_from_sentiment()
    )
    return scored.unionByName(reviews.where(~condition), allowMissingColumns=True)


def fill_ratings(reviews: DataFrame, model: SentimentModel | None = None) -> DataFrame:
    """Add the probabilities, ``predicted_rating``, ``rating_filled`` and ``origin``, preserving existing ratings."""
    origin = (
        F.when(F.col("rating").isNotNull(), "given")
        .when(F.col("predicted_rating").isNotNull(), "predicted")
        .otherwise("missing")
    )
    return _predict_where(
        reviews, needs_rating(), model or learn_sentiment(reviews)
    ).withColumns(
        {"rating_filled": F.coalesce("rating", "predicted_rating"), "origin": origin}
    )


def validate_sentiment(
    reviews: DataFrame,
    train_fn: Callable[[DataFrame], SentimentModel] = learn_sentiment,
    seed: int = SEED,
) -> DataFrame:
    """Predict ratings for a ``held_out`` 20% of the rated reviews, using a model trained on the rest."""
    rated = reviews.where(is_training_example())
    split_df = rated.withColumn("held_out", in_validation_split("review_id", seed))
    return _predict_where(
        split_df, F.col("held_out"), train_fn(split_df.where(~F.col("held_out")))
    )
