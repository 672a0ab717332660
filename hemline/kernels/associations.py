"""Compute word embeddings from co-occurrence counts, one batch of words at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hemline.kernels.vectors import to_matrix, to_vectors, unit

# Quantize values to multiples of these steps so that sums are exact and independent of row order.
_PROFILE_STEP = 2.0**-10
_VECTOR_STEP = 2.0**-16


def ppmi_profiles(cooccurrences: pa.Array, shares: np.ndarray) -> np.ndarray:
    """Compute each word's normalized positive pointwise mutual information (PPMI) with the anchor words.

    ``shares`` holds the marginal probability of each anchor.
    """
    counts = to_matrix(cooccurrences)
    expected = counts.sum(axis=1, keepdims=True) * shares
    ppmi = np.log(
        np.maximum(
            np.divide(counts, expected, out=np.zeros_like(counts), where=expected > 0),
            1,
        )
    )
    return _quantize(unit(ppmi), _PROFILE_STEP)


def gram_rows(
    batches: Iterator[pa.RecordBatch], shares: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial Gram matrix of the anchors, with one row per ``anchor``.

    Each word is weighted by the bit length of its document frequency.
    """
    gram = np.zeros((len(shares), len(shares)))
    for batch in batches:
        profiles = ppmi_profiles(batch["company"], shares)
        gram += profiles.T * np.frexp(batch["n_texts"].to_numpy())[1] @ profiles
    if gram.any():
        yield pa.record_batch(
            {"anchor": np.arange(len(gram)), "products": to_vectors(gram)}
        )


def project(
    cooccurrences: pa.Array, weights: pa.Array, shares: np.ndarray, axes: np.ndarray
) -> pa.Array:
    """Project each word's PPMI profile onto ``axes`` and scale the result so its norm equals the word's weight."""
    vectors = (
        unit(ppmi_profiles(cooccurrences, shares) @ axes) * weights.to_numpy()[:, None]
    )
    return to_vectors(_quantize(vectors, _VECTOR_STEP).astype(np.float32))


def principal_axes(gram: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top eigenvectors as columns, scaled by their singular values and zero-padded to ``dimensions``.

    The first eigenvector is skipped: PPMI profiles are non-negative, so it captures the component common to all words.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    axes = (
        eigenvectors
        * np.sqrt(eigenvalues.clip(min=0) / max(eigenvalues.max(initial=0), 1))
    )[:, -2::-1][:, :dimensions]
    return _quantize(
        np.pad(axes, ((0, 0), (0, dimensions - axes.shape[1]))), _VECTOR_STEP
    )


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    return np.rint(values / step) * step
