"""Hashed binary bag-of-words features for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.tokens import (
    WORDS,
    WORDS_AND_SYMBOLS,
    Tokens,
    argsort_hashes,
    iter_chunks,
    mix64,
    normalize_symbols,
    rolling_hashes,
    run_starts,
)

_CHUNK_BYTES = 1 << 19
_STEM_BYTES = (4, 6)
_MAX_COUNTED_OCCURRENCES = 4
_SHAPE_WIDTHS = (2, 4)
# Map each byte to a character class: uppercase letter, digit or other letter. Symbols map to themselves.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[np.frombuffer(WORDS, bool)] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class Bags:
    """A binary document-term matrix in CSR form: text ``i`` has distinct terms ``terms[first[i] : first[i + 1]]``."""

    first: np.ndarray
    terms: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.terms[self.first[text] : self.first[text + 1]]

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values[term]`` over the terms of each text."""
        sums = np.zeros((len(self), *values.shape[1:]))
        non_empty = np.diff(self.first) > 0
        sums[non_empty] = np.add.reduceat(
            values[self.terms], self.first[:-1][non_empty]
        )
        return sums

    def take(self, texts: Iterable[int]) -> Bags:
        return stack_bags([self[text] for text in texts])

    def within(self, vocabulary: np.ndarray) -> Bags:
        """Map terms to their indices in the sorted ``vocabulary``, dropping out-of-vocabulary terms."""

        def encode(terms: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(vocabulary, terms).astype(np.int32)
            return (
                indices[vocabulary.take(indices, mode="clip") == terms]
                if len(vocabulary)
                else indices[:0]
            )

        return stack_bags([encode(self[text]) for text in range(len(self))])

    def shared_terms(self, texts: int) -> np.ndarray:
        """Return the sorted terms with a document frequency of at least ``texts``."""
        terms = np.sort(self.terms)
        candidates = terms[: max(len(terms) - texts + 1, 0)]
        return candidates[(candidates == terms[texts - 1 :]) & run_starts(candidates)]

    def class_counts(self, labels: np.ndarray, n_terms: int) -> np.ndarray:
        """Return each term's document frequency for label 0 and for label 1."""
        counts = np.zeros((2, n_terms))
        for text, label in enumerate(labels):
            counts[label, self[text]] += 1
        return counts

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.first.astype(np.int32), self.terms)


def stack_bags(rows: list[np.ndarray]) -> Bags:
    return Bags(
        np.cumsum([0, *map(len, rows)]), np.concatenate([np.empty(0, np.int32), *rows])
    )


def words_and_stems(texts: pa.Array) -> Iterator[Bags]:
    """Extract lowercase words and their prefix stems, so that a model generalizes across forms of a word.

    One word may share a prefix with an insult by chance, but several rarely do. A stem therefore gets separate terms
    for occurring in at least one, two, three and four distinct words of a text.
    """
    for chunk in iter_chunks(normalize_symbols(texts, lower=True), _CHUNK_BYTES):
        tokens = Tokens(chunk, WORDS)
        word_keys = _keys(tokens, tokens.hashes())
        order = argsort_hashes(word_keys)
        unique_idx = order[run_starts(word_keys[order])]
        lengths = tokens.ends[unique_idx] - tokens.starts[unique_idx]
        stem_keys = (
            _keys(tokens, tokens.hashes(size))[unique_idx[lengths >= size]]
            for size in _STEM_BYTES
        )
        yield _build_bags(
            tokens, [word_keys[unique_idx], *map(_number_occurrences, stem_keys)]
        )


def word_and_shape_ngrams(texts: pa.Array) -> Iterator[Bags]:
    """Extract unigrams and bigrams of words and symbol runs, plus n-grams of their token shapes.

    A shape encodes the classes of a token's first and last byte and whether it repeats the previous token. This
    captures all-caps text, markup and repeated words regardless of vocabulary.
    """
    for chunk in iter_chunks(normalize_symbols(texts, lower=False), _CHUNK_BYTES):
        tokens = Tokens(chunk, WORDS_AND_SYMBOLS)
        hashes = tokens.hashes()
        data = np.frombuffer(tokens.data, np.uint8)
        is_run_start = run_starts(hashes) | (tokens.places() == 0)
        shapes = (
            _BYTE_SHAPES[data[tokens.starts]] << 9
            | _BYTE_SHAPES[data[tokens.ends - 1]] << 1
            | is_run_start
        )
        shape_ngrams = [
            (rolling_hashes(shapes, width), width) for width in _SHAPE_WIDTHS
        ]
        ngrams = [(hashes, 1), (rolling_hashes(hashes, 2), 2), *shape_ngrams]
        yield _build_bags(
            tokens,
            [_keys(tokens, hashed)[tokens.fits(width)] for hashed, width in ngrams],
        )


def _keys(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Build a 64-bit key per token, with the text index in the high 32 bits and the term hash in the low 32."""
    return tokens.owners().astype(np.uint64) << 32 | hashes >> 32


def _number_occurrences(keys: np.ndarray) -> np.ndarray:
    """Give each of a key's first ``_MAX_COUNTED_OCCURRENCES`` occurrences a distinct term, and drop the rest."""
    keys = np.sort(keys)
    positions = np.arange(len(keys), dtype=np.uint64)
    occurrence_idx = positions - np.maximum.accumulate(positions * run_starts(keys))
    return (keys ^ mix64(occurrence_idx) >> 32)[
        occurrence_idx < _MAX_COUNTED_OCCURRENCES
    ]


def _build_bags(tokens: Tokens, key_arrays: list[np.ndarray]) -> Bags:
    """Merge and deduplicate ``key_arrays`` into one bag of terms per text."""
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[run_starts(keys)]
    return Bags(
        np.searchsorted(keys, np.arange(len(tokens.first), dtype=np.uint64) << 32),
        keys.astype(np.int32),
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing so that they are defined even with no examples."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
