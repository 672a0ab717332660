"""N-gram counting and stupid-backoff scoring for one block of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.counting import decompress_texts
from hemline.llm.kernels.tokens import (
    WORDS,
    Tokens,
    incremental_hashes,
    argsort_hashes,
    normalize_symbols,
    run_starts,
)

# Key of the empty n-gram, whose count is the total word count. It sorts before all other keys.
_EMPTY_KEY = 0
_NON_WORD_TO_SPACE = bytes(code if WORDS[code] else ord(" ") for code in range(256))


def plain_words(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase the texts and replace non-word characters with spaces."""
    return (
        text.translate(_NON_WORD_TO_SPACE).replace(b"  ", b" ")
        for text in normalize_symbols(texts, lower=True)
    )


@dataclass(frozen=True)
class NgramCounter:
    """Counts and scores n-grams of up to ``order`` words, keyed by 64-bit hashes.

    With ``leave_out``, every document is counted and then scored without its own counts (leave-one-out). Otherwise,
    documents flagged as ``scored`` are excluded from the counts.
    """

    order: int
    backoff: float
    leave_out: bool

    def explode(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct n-gram keys and their counts within the block."""
        tokens, keys = self._keys(block)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        counts[_EMPTY_KEY] = tokens.first[-1]
        if not self.leave_out and (is_scored := block["scored"].to_numpy()).any():
            train_keys, train_counts = self.explode(block.filter(~is_scored))
            counts[:] = 0
            counts[np.searchsorted(keys, train_keys)] = train_counts
        return keys, counts

    def score(self, block: pa.Table, totals: np.ndarray) -> pa.Table:
        """Sum the word scores of each scored document, given the global ``totals`` of the keys from :meth:`explode`."""
        tokens, keys = self._keys(block)
        doc_ids = tokens.owners()
        valid_masks = [tokens.fits(width) for width in range(1, self.order + 1)]
        key_doc_ids = np.concatenate(
            [np.full(1, -1, doc_ids.dtype), *(doc_ids[mask] for mask in valid_masks)]
        )
        key_counts = self._look_up(np.concatenate(keys), totals, key_doc_ids)

        context_counts = (totals[_EMPTY_KEY] - self.leave_out * tokens.counts)[doc_ids]
        freqs = 1 / (context_counts + 1)
        match_widths = np.zeros(len(doc_ids), np.int32)
        for width, ngram_counts in enumerate(
            np.split(key_counts, np.cumsum([*map(len, keys)]))[1:-1], start=1
        ):
            counts = np.zeros(len(doc_ids), np.int64)
            counts[valid_masks[width - 1]] = ngram_counts
            counts = counts.clip(0, context_counts)
            seen = np.flatnonzero(counts)
            freqs[seen + width - 1], match_widths[seen + width - 1] = (
                counts[seen] / context_counts[seen],
                width,
            )
            context_counts = counts

        steps = np.minimum(tokens.places() + 1, self.order) - match_widths
        sums = np.bincount(
            doc_ids, np.log10(freqs) + steps * np.log10(self.backoff), len(block)
        ).astype(np.float64)
        n_backoffs = np.bincount(doc_ids, steps, len(block)).astype(np.int64)
        scores = {
            "n_words": tokens.counts,
            "n_backoffs": n_backoffs,
            "log10_score": sums,
        }
        return pa.table(
            {"id": block["id"], "copies": block["copies"], **scores}
        ).filter(block["scored"])

    def _look_up(
        self, keys: np.ndarray, totals: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return each key's global count, minus its occurrences in its own document if ``leave_out`` is set."""
        order = argsort_hashes(keys)
        is_new_key = run_starts(keys[order])
        # The sort is stable, so a key's occurrences within one document are contiguous.
        starts = np.flatnonzero(is_new_key | run_starts(owners[order]))
        run_lengths = np.diff(starts, append=len(keys))
        run_totals = totals[np.cumsum(is_new_key[starts]) - 1]
        counts = np.empty(len(keys), np.int64)
        counts[order] = np.repeat(
            run_totals - self.leave_out * run_lengths, run_lengths
        )
        return counts

    def _keys(self, block: pa.Table) -> tuple[Tokens, list[np.ndarray]]:
        """Return the block's tokens and one array of n-gram keys for each width from 0 to ``order``."""
        tokens = Tokens(decompress_texts(block), WORDS)
        keys = [np.array([_EMPTY_KEY], np.uint64)]
        for width, hashes in enumerate(
            incremental_hashes(tokens.hashes(), self.order), start=1
        ):
            keys.append(np.maximum(hashes[tokens.fits(width)], _EMPTY_KEY + 1))
        return tokens, keys
