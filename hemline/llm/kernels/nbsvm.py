"""Linear SVM on binary term features scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np

from hemline.llm.kernels.bags import Bags, logistic, prior_log_odds

_MIN_DOC_FREQ = 2
_FOLDS = 3
_MOST_EPOCHS = 50
_TOLERANCE = 0.1


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier whose log odds are ``bias`` plus the sum of a document's term weights."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        return logistic(self.bias + bags.within(self.vocabulary).sums(self.weights))


def fit(
    bags: Bags, labels: np.ndarray, cost: float, smoothing: float, seed: int
) -> LinearModel:
    """Train on all documents and calibrate the output to log odds with Platt scaling on cross-validated margins."""
    if len(set(labels)) < 2:
        return LinearModel(np.empty(0, np.int32), prior_log_odds(labels), np.empty(0))
    vocabulary = bags.shared_terms(_MIN_DOC_FREQ)
    bags = bags.within(vocabulary)
    rng = np.random.default_rng(seed)

    def train_svm(doc_ids: np.ndarray) -> tuple[np.ndarray, float]:
        train_bags = bags.take(doc_ids)
        ratios = log_count_ratios(
            train_bags.class_counts(labels[doc_ids], len(vocabulary)), smoothing
        )
        weights, bias = dual_coordinate_descent(
            train_bags, labels[doc_ids], ratios, cost, rng
        )
        return weights * ratios, bias

    label_order = np.argsort(labels, kind="stable")
    margins = np.zeros(len(bags))
    for fold in range(_FOLDS):
        held_out = label_order[fold::_FOLDS]
        weights, bias = train_svm(np.setdiff1d(label_order, held_out))
        margins[held_out] = bias + bags.take(held_out).sums(weights)
    slope, intercept = _fit_platt_scaling(margins, labels)
    weights, bias = train_svm(label_order)
    is_nonzero = weights != 0
    return LinearModel(
        vocabulary[is_nonzero], slope * bias + intercept, slope * weights[is_nonzero]
    )


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each term's relative frequency in class 1 to its relative frequency in class 0.

    Pseudo-counts are proportional to class size. Equal ones would bias every rare term towards the smaller class.
    """
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + 2 * smoothing / class_totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def dual_coordinate_descent(
    bags: Bags,
    labels: np.ndarray,
    scales: np.ndarray,
    cost: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``|w|^2 / 2 + cost * hinge losses``, with ``scales`` as feature values.

    Each step solves for one document's dual variable and updates the primal weights to match (Hsieh et al., 2008).
    """
    signs = (2 * labels - 1).tolist()
    hessian_diag = [
        1 + np.square(scales[bags[doc_id]]).sum() for doc_id in range(len(bags))
    ]
    duals = [0.0] * len(bags)
    weights = np.zeros(len(scales))
    bias = 0.0
    for _ in range(_MOST_EPOCHS):
        max_gradient = 0.0
        for doc_id in rng.permutation(len(bags)).tolist():
            terms = bags[doc_id]
            values = scales.take(terms)
            gradient = signs[doc_id] * ((weights.take(terms) * values).sum() + bias) - 1
            new_dual = min(
                max(duals[doc_id] - gradient / hessian_diag[doc_id], 0.0), cost
            )
            if new_dual != duals[doc_id]:
                delta = (new_dual - duals[doc_id]) * signs[doc_id]
                weights[terms] += delta * values
                bias += delta
                duals[doc_id], max_gradient = new_dual, max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"the descent has not converged in {_MOST_EPOCHS} epochs; a lower cost converges sooner"
        )
    return weights, float(bias)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the margins. Smoothed targets keep it finite on separable data (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian of the loss so that steps never overshoot.
    inverse_hessian = np.linalg.pinv(features.T @ features / 4)
    coefficients = np.array([1.0, 0.0])
    for _ in range(2000):
        coefficients -= inverse_hessian @ (
            (logistic(features @ coefficients) - targets) @ features
        )
    # A small sample can give a negative slope, which would reverse the ranking, so fall back to the raw margins.
    return (
        (float(coefficients[0]), float(coefficients[1]))
        if coefficients[0] > 0
        else (1.0, 0.0)
    )
