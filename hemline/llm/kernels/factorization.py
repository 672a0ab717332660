"""A second-order factorization machine over binary term features (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hemline.llm.kernels.bags import Bags, logistic, prior_log_odds

_MIN_DOC_FREQ = 2
_PSEUDO_COUNT = 5
_TEXTS_PER_LABEL = 64
_MIN_KEEP_RATE = 0.1
_WEIGHT_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.1
_INIT_SCALE = 0.02
_INITIAL_ACCUMULATOR = 1e-4


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the log odds as ``bias`` plus the term weights plus the pairwise inner products of the term factors."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        return logistic(
            self.bias
            + _compute_margins(
                bags.within(self.vocabulary), self.weights, self.factors
            )[0]
        )


def fit(
    bags: Bags, labels: np.ndarray, rank: int, penalty: float, steps: int, seed: int
) -> FactorizationMachine:
    """Minimize the logistic loss with proximal AdaGrad on class-balanced mini-batches.

    The lasso ``penalty`` keeps most terms at zero; without it, noise from thousands of irrelevant words would outweigh
    the few informative ones in a long text. Terms correlated with the label get a lower penalty and a higher learning
    rate. Feature dropout ensures that terms which co-occur in long texts are also predictive alone in short ones.
    """
    if len(set(labels)) < 2:
        return FactorizationMachine(
            np.empty(0, np.int32),
            prior_log_odds(labels),
            np.empty(0),
            np.empty((0, rank)),
        )
    vocabulary = bags.shared_terms(_MIN_DOC_FREQ)
    bags = bags.within(vocabulary)
    n_terms = len(vocabulary)
    relevance = _term_relevance(bags, labels, n_terms)
    shrinkage = penalty / len(bags) / relevance
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    rng = np.random.default_rng(seed)
    bias, bias_accumulator = 0.0, _INITIAL_ACCUMULATOR
    weights = _ProximalAdaGrad(
        np.zeros((n_terms, 1)), _WEIGHT_LEARNING_RATE * relevance, shrinkage
    )
    factors = _ProximalAdaGrad(
        rng.normal(0, _INIT_SCALE, (n_terms, rank)),
        _FACTOR_LEARNING_RATE * relevance,
        shrinkage,
    )
    for step in range(steps):
        sample = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_LABEL) for indices in class_indices]
        )
        batch = _apply_dropout(bags.take(sample), rng)
        terms, inverse = _reindex_terms(batch.terms, n_terms)
        batch_weights = weights.at(step, terms)
        batch_factors = factors.at(step, terms)
        grads = compute_gradients(
            Bags(batch.first, inverse),
            labels[sample],
            bias,
            batch_weights[:, 0],
            batch_factors,
        )
        bias_accumulator += grads[0] ** 2
        bias -= _WEIGHT_LEARNING_RATE * grads[0] / np.sqrt(bias_accumulator)
        weights.descend(step, terms, batch_weights, grads[1][:, None])
        factors.descend(step, terms, batch_factors, grads[2])
    weights = weights.at(steps, slice(None))[:, 0]
    factors = factors.at(steps, slice(None))
    is_active = (weights != 0) | factors.any(axis=1)
    return FactorizationMachine(
        vocabulary[is_active], float(bias), weights[is_active], factors[is_active]
    )


class _ProximalAdaGrad:
    """A proximal AdaGrad optimizer with one row of parameters per term and lazy regularization.

    Every step shrinks every row towards zero. A row shrinks at a constant rate while it is absent from the batches, so
    its shrinkage is deferred until it is next read. The cost of a step thus depends on the batch, not the vocabulary.
    """

    def __init__(
        self, values: np.ndarray, learning_rates: np.ndarray, shrinkage: np.ndarray
    ):
        self._values = values
        self._rates = learning_rates
        self._shrink = shrinkage
        self._squares = np.full(len(values), _INITIAL_ACCUMULATOR)
        self._moved_at = np.zeros(len(values))

    def at(self, step: int, terms: np.ndarray | slice) -> np.ndarray:
        values = self._values[terms]
        pending_shrinkage = (
            (step - self._moved_at[terms]) * self._pace(terms) * self._shrink[terms]
        )
        return (
            values
            * np.maximum(
                0, 1 - pending_shrinkage / np.maximum(np.sqrt(_squares(values)), 1e-12)
            )[:, None]
        )

    def descend(
        self, step: int, terms: np.ndarray, values: np.ndarray, gradient: np.ndarray
    ) -> None:
        self._squares[terms] += _squares(gradient)
        self._values[terms], self._moved_at[terms] = (
            values - self._pace(terms)[:, None] * gradient,
            step,
        )

    def _pace(self, terms: np.ndarray | slice) -> np.ndarray:
        return self._rates[terms] / np.sqrt(self._squares[terms])


def compute_gradients(
    bags: Bags,
    labels: np.ndarray,
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
    margins, sums = _compute_margins(bags, weights, factors)
    errors = (logistic(bias + margins) - labels) / len(labels)
    row_ids = bags.owners()
    grads = np.array(
        [
            np.bincount(bags.terms, grad[row_ids], len(weights))
            for grad in (errors, *errors * sums.T)
        ]
    ).T
    return errors.sum(), grads[:, 0], grads[:, 1:] - grads[:, :1] * factors


def _compute_margins(
    bags: Bags, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return margins and factor sums in one pass, using: pairwise sum = (square of sum - sum of squares) / 2."""
    sums = bags.sums(factors)
    return bags.sums(weights - 0.5 * _squares(factors)) + 0.5 * _squares(sums), sums


def _squares(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _apply_dropout(bags: Bags, rng: np.random.Generator) -> Bags:
    """Drop terms at random, using a separately sampled keep rate for each text."""
    keep_rates = rng.uniform(_MIN_KEEP_RATE, 1, len(bags))
    keep_mask = rng.random(len(bags.terms)) < keep_rates[bags.owners()]
    return Bags(
        np.concatenate([[0], np.cumsum(keep_mask)])[bags.first], bags.terms[keep_mask]
    )


def _reindex_terms(terms: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms and each input term's index among them, without sorting."""
    is_present = np.zeros(n_terms, bool)
    indices = np.empty(n_terms, np.intp)
    is_present[terms] = True
    distinct = np.flatnonzero(is_present)
    indices[distinct] = np.arange(len(distinct))
    return distinct, indices[terms]


def _term_relevance(bags: Bags, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """Return a score in (0, 1] for each term that increases with its absolute correlation with the label."""
    counts = bags.class_counts(labels, n_terms)
    doc_freq = counts.sum(axis=0)
    scale = np.sqrt((doc_freq + _PSEUDO_COUNT) * (len(bags) - doc_freq + _PSEUDO_COUNT))
    correlation = np.abs(counts[1] - doc_freq * labels.mean()) / scale
    return np.sqrt(np.maximum(correlation / correlation.max(initial=1e-12), 1e-4))
