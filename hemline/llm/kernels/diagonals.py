"""Find periodic runs (tandem repeats) in texts by seed-and-extend along diagonals.

A run of period ``q`` matches itself shifted by ``q`` words, so it is a segment of the diagonal with that lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.tokens import (
    NON_SPACE_MASK,
    Tokens,
    as_bytes,
    argsort_hashes,
    iter_chunks,
    run_starts,
)

SCHEMA = "runs array<struct<start: int, length: int, period: int>>, echoes array<struct<start: int, end: int>>"
_CHUNK_BYTES = 1 << 19


def find_runs(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    """Return each text's ``runs``, sorted by start and period, and ``echoes``, the merged spans of their repeats.

    The repeats of a run are everything after its first period.
    """
    results = []
    for chunk in iter_chunks(as_bytes(texts), _CHUNK_BYTES):
        tokens = Tokens(chunk, NON_SPACE_MASK)
        # Give the same word a different id in each text, so that seeds and extensions never cross text boundaries.
        words = (
            tokens.owners().astype(np.int64) * len(tokens.starts)
            + tokens.encoded().indices.to_numpy()
        )
        runs = sorted(_extend_seeds(words, min_words, min_repeats))
        starts, periods, ends = np.array(runs, np.int64).reshape(-1, 3).T
        runs_by_text = _group_by_text(
            tokens, {"start": starts}, length=ends - starts, period=periods
        )
        repeat_spans = _group_by_text(
            tokens, dict(zip(("start", "end"), _merge_spans(starts + periods, ends)))
        )
        results.append(
            pa.StructArray.from_arrays([runs_by_text, repeat_spans], ["runs", "echoes"])
        )
    return pa.concat_arrays(results)


def _extend_seeds(
    words: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, period, end)`` for every run, skipping seeds covered by an earlier extension at the same lag."""
    end_by_lag: dict[int, int] = {}
    for positions, lags in find_seeds(words, min_words, min_repeats):
        for position, lag in zip(positions.tolist(), lags.tolist()):
            if position >= end_by_lag.get(lag, 0):
                end_by_lag[lag] = _first_mismatch(words, position, lag)
                if end_by_lag[lag] + lag - position >= max(
                    min_words, min_repeats * lag
                ):
                    yield position, lag, end_by_lag[lag] + lag


def find_seeds(
    words: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each band of lags, yield the sorted positions where a k-gram recurs at a lag in that band, and those lags.

    A band runs from the smallest lag not yet covered up to ``k``, the minimum self-overlap of any run with at least
    that lag. A k-gram therefore contains a full period, so within a run its next occurrence is exactly one minimal
    period later. Each occurrence only needs to be paired with the next, which avoids a quadratic all-pairs comparison,
    and a run's first seed is at its start.
    """
    positions, width, min_lag = np.arange(len(words)), 1, 1
    positions, ids, lags = _index_repeated_grams(positions, words)
    while len(positions):
        k = min(
            max(min_words, min_repeats * lag) - lag
            for lag in range(min_lag, min_lag + min_words)
        )
        while width < k:
            # Prefix doubling: combine two overlapping n-grams into a longer one, which can repeat only if both do.
            step = min(width, k - width)
            right = np.full(len(words) + step, -1)
            right[positions] = ids
            right = right[positions + step]
            positions, ids, lags = _index_repeated_grams(
                positions[right >= 0], (ids * len(words) + right)[right >= 0]
            )
            width += step
        in_band = (lags >= min_lag) & (lags <= k)
        yield positions[in_band], lags[in_band]
        min_lag = k + 1


def _index_repeated_grams(
    positions: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of repeated n-grams, their compact ids, and the lag to each next occurrence (0 if none)."""
    order = argsort_hashes(ngrams.view(np.uint64))
    is_first = run_starts(ngrams[order])
    is_last = np.roll(is_first, -1)
    ids, lags = np.empty((2, len(positions)), np.int64)
    ids[order] = np.where(is_first & is_last, -1, np.cumsum(is_first) - 1)
    lags[order] = np.where(is_last, 0, np.diff(positions[order], append=0))
    return positions[ids >= 0], ids[ids >= 0], lags[ids >= 0]


def _first_mismatch(words: np.ndarray, place: int, lag: int) -> int:
    """Return the first position at or after ``place`` whose word does not recur ``lag`` words later."""
    step = 32
    while place + lag < len(words):
        shifted = words[place + lag : place + lag + step]
        mismatches = shifted != words[place : place + len(shifted)]
        if mismatches.any():
            return place + int(mismatches.argmax())
        place, step = place + len(shifted), 2 * step
    return place


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _group_by_text(
    tokens: Tokens, positions: dict[str, np.ndarray], **sizes: np.ndarray
) -> pa.ListArray:
    """Build a list of structs for each text, with ``positions`` made relative to the text's first word."""
    offsets = np.searchsorted(positions["start"], tokens.first).astype(np.int32)
    text_starts = np.repeat(tokens.first[:-1], np.diff(offsets))
    fields = {
        **{name: values - text_starts for name, values in positions.items()},
        **sizes,
    }
    structs = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, structs)
