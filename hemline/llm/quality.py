"""Document quality scoring with a naive Bayes support vector machine (NBSVM)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hemline.llm.classifier import TextClassifier, TrainingSample
from hemline.llm.kernels import nbsvm
from hemline.llm.kernels.bags import word_and_shape_ngrams

QUALITY_THRESHOLD = 0.3


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample: TrainingSample = TrainingSample(),
    *,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> TextClassifier:
    """Train a classifier for the 0/1 column ``label`` of ``labels`` on a bounded ``sample`` of the labelled documents.

    Features are binary indicators of hashed token and token-shape n-grams. Each is scaled by its log-count ratio
    between the two classes, with ``smoothing`` pseudo-counts. A linear model with hinge loss and penalty ``cost`` is
    fitted by dual coordinate descent, and its margins are calibrated by cross-validation.

    Terms that occur in only one sampled text are dropped, and a warning is issued if the solver does not converge. If
    either class has no examples, as with empty input, every text scores the smoothed prior of label 1.
    """
    features, classes = sample.draw(docs, labels, label, word_and_shape_ngrams)
    return TextClassifier(
        word_and_shape_ngrams,
        nbsvm.fit(features, classes, cost, smoothing, sample.seed),
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows scoring at least ``threshold``, unchanged and without a shuffle. Null texts score as empty."""
    return docs.filter(classifier.score(text_column) >= threshold)
