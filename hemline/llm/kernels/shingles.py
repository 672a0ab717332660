"""Shingle sets for one block of documents, sorted in a global order that puts rare shingles first."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.counting import TreeAggregation, decompress_texts
from hemline.llm.kernels.tokens import (
    NON_SPACE_MASK,
    Tokens,
    argsort_hashes,
    rolling_hashes,
    run_starts,
)

# A shingle is encoded as its log-scale frequency level followed by its hash, so a bytewise sort gives the global order.
SHINGLE = np.dtype([("level", "u1"), ("hash", ">u8")])
SCHEMA = "key binary, copies long, size long, n_shared long, shingles binary, prefix array<long>"


@dataclass(frozen=True)
class ShingleCounter:
    width: int
    threshold: Fraction
    counting: TreeAggregation

    def count(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the document frequency of each shingle within the block."""
        keys = self.counting.shortened(self._sets(block)[0])
        starts = np.flatnonzero(run_starts(keys))
        return keys[starts], np.diff(starts, append=len(keys))

    def order(self, block: pa.Table, totals: np.ndarray) -> pa.Table:
        """Return each document's set ``size``, its shared ``shingles`` in global order, and their ``prefix``.

        Shingles unique to one document cannot contribute to an overlap and are dropped. A document with too few shared
        shingles to reach the threshold keeps none. A matching set overlaps the other set in at least
        ``threshold * size`` shingles, so their first common shingle lies in the ``prefix`` of both (prefix filtering).
        """
        hashes, doc_ids = self._sets(block)
        doc_freqs = totals[np.cumsum(run_starts(self.counting.shortened(hashes))) - 1]
        sizes, n_shared = (
            np.bincount(ids, minlength=len(block))
            for ids in (doc_ids, doc_ids[doc_freqs > 1])
        )
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        n_shared[n_shared < min_overlap] = 0

        shared_indices = np.flatnonzero((doc_freqs > 1) & (n_shared > 0)[doc_ids])
        levels = np.frexp(doc_freqs[shared_indices])[1]
        order = np.argsort(
            doc_ids[shared_indices].astype(np.int64) << 8 | levels, kind="stable"
        )
        shared_indices, shingles = shared_indices[order], np.empty(
            len(shared_indices), SHINGLE
        )
        shingles["level"], shingles["hash"] = levels[order], hashes[shared_indices]
        starts = np.cumsum(n_shared) - n_shared
        prefix_lengths = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
        in_prefix = np.arange(len(shared_indices)) < np.repeat(
            starts + prefix_lengths, n_shared
        )
        offsets = np.cumsum(np.append(0, prefix_lengths), dtype=np.int32)
        columns = {
            "size": sizes,
            "n_shared": n_shared,
            "shingles": pa.array(
                [
                    shingle_set.tobytes()
                    for shingle_set in np.split(shingles, starts[1:])
                ],
                pa.binary(),
            ),
            "prefix": pa.ListArray.from_arrays(
                offsets, hashes[shared_indices[in_prefix]].view(np.int64)
            ),
        }
        return pa.table({"key": block["key"], "copies": block["copies"], **columns})

    def _sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle hash, document index) pairs in sorted order."""
        tokens = Tokens(decompress_texts(block), NON_SPACE_MASK)
        word_hashes = tokens.hashes()
        hashes = rolling_hashes(word_hashes, self.width)
        valid = tokens.fits(self.width)
        for length in range(1, self.width):
            starts = tokens.first[:-1][tokens.counts == length]
            hashes[starts] = rolling_hashes(
                word_hashes[starts[:, None] + np.arange(length)].ravel(), length
            )[::length]
            valid[starts] = True
        hashes = hashes[valid]
        doc_ids = tokens.owners()[valid]
        order = argsort_hashes(hashes)
        hashes, doc_ids = hashes[order], doc_ids[order]
        is_new_pair = run_starts(hashes) | run_starts(doc_ids)
        return hashes[is_new_pair], doc_ids[is_new_pair]
