"""Toxicity scoring with a factorization machine over hashed terms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hemline.llm.classifier import TextClassifier, TrainingSample
from hemline.llm.kernels import factorization
from hemline.llm.kernels.bags import words_and_stems

TOXICITY_THRESHOLD = 0.7


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample: TrainingSample = TrainingSample(),
    *,
    rank: int = 4,
    l1_penalty: float = 0.3,
    steps: int = 600,
) -> TextClassifier:
    """Train a classifier for the binary ``label`` column of ``labels`` on a bounded ``sample`` of labeled documents.

    Terms are 32-bit hashes of lowercased words, and of stems paired with their number of word forms. Each term has a
    weight and a vector of ``rank`` latent factors, and each pair of terms in a text adds the inner product of their
    factors. This captures interactions a linear model cannot, such as a word that is harmless when describing objects
    but abusive next to the name of a group. The vocabulary is uncapped and includes every term found in at least two
    sampled texts; a term found in only one would just overfit to it. The model is trained for ``steps`` batches with
    lasso regularization of strength ``l1_penalty``, and terms that end at zero are pruned.

    Toxic texts are rare, so the classes are weighted equally: a score of 0.5 means both are equally likely. If either
    class has no examples, as with empty input, every text scores the smoothed positive class rate.
    """
    features, targets = sample.draw(docs, labels, label, words_and_stems)
    model = factorization.fit(features, targets, rank, l1_penalty, steps, sample.seed)
    return TextClassifier(words_and_stems, model)


def drop_toxic(
    docs: DataFrame,
    classifier: TextClassifier,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score below ``threshold``, unchanged and without a shuffle. Null texts are scored as empty."""
    return docs.filter(classifier.score(text_column) < threshold)
