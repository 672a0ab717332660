"""Aggregate counts of hashed keys across all blocks of a corpus, and return to each block the totals for its keys.

A pack's ``part`` identifies the receiving block or bucket, and its ``salt`` identifies the sender. Keys are sent in
sorted order and their totals come back in the same order, so the sender and an offset within its pack are enough to
locate the original occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from hemline.llm.kernels.packs import PackLayout
from hemline.llm.kernels.tokens import argsort_hashes, run_starts

_BITS_WITHIN_BUCKET = 30


class HashGroups:
    """A sort-based group-by over an array of hashes. ``keys`` holds the distinct hashes in sorted order."""

    def __init__(self, hashes: np.ndarray):
        self._order = argsort_hashes(hashes)
        sorted_hashes = hashes[self._order]
        self._starts = np.flatnonzero(run_starts(sorted_hashes))
        self.keys = sorted_hashes[self._starts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per input hash) by key."""
        return np.add.reduceat(values[self._order], self._starts, dtype=np.int64)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand ``values`` (one per key) to one per input hash, in the original order."""
        expanded = np.empty(len(self._order), values.dtype)
        expanded[self._order] = np.repeat(
            values, np.diff(self._starts, append=len(self._order))
        )
        return expanded


@dataclass(frozen=True)
class TreeAggregation:
    """A tree aggregation in ``levels`` shuffles, from ``fan_out ** levels`` blocks to the same number of buckets.

    At each level a bucket receives pre-aggregated counts from ``fan_out`` senders. This bounds skew: no bucket gets
    more than ``fan_out`` records per key, even for a key that appears in every block.
    """

    fan_out: int
    levels: int

    @property
    def blocks(self) -> int:
        return self.fan_out**self.levels

    def shortened(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to cheaper keys, for use where overcounting is acceptable: about 1 in 1,000 keys collides."""
        dropped_bits = 64 - _BITS_WITHIN_BUCKET - self.blocks.bit_length()
        return hashes >> dropped_bits << dropped_bits

    def send(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Route sorted, distinct keys to buckets by replacing one base-``fan_out`` digit of ``sender`` with theirs."""
        stride = self.fan_out ** (self.levels - 1 - level)
        digits = (
            ((keys >> 32) * self.blocks >> 32).astype(np.int64) // stride % self.fan_out
        )
        receivers = sender + (digits - sender // stride % self.fan_out) * stride
        return pa.table(
            self._sent.pack(
                self._sent.records(receivers, key=keys, count=counts), 1, sender
            )
        )

    def forward(self, packs: pa.Table, level: int) -> pa.Table:
        """Sum one bucket's incoming counts by key and send them to the next level."""
        records = self._sent.unpack(packs)
        groups = HashGroups(records["key"])
        return self.send(
            packs["part"][0].as_py(), groups.keys, groups.sums(records["count"]), level
        )

    def answer(
        self,
        packs: pa.Table,
        responses: pa.Table | None = None,
        at_least: int | None = None,
    ) -> pa.Table:
        """Return totals to a bucket's senders, taken from ``responses`` if given and otherwise summed locally."""
        records = self._sent.unpack(packs)
        groups = HashGroups(records["key"])
        totals = (
            groups.sums(records["count"])
            if responses is None
            else self.totals(responses)
        )
        totals = totals if at_least is None else totals >= at_least
        senders = np.repeat(packs["salt"].to_numpy(), packs["size"].to_numpy())
        replies = self._answered.records(senders, total=groups.spread(totals))
        return pa.table(self._answered.pack(replies, 1, packs["part"][0].as_py()))

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Unpack ``responses`` into one total for each key that their receiver sent."""
        return self._answered.unpack(responses.sort_by("salt"))["total"]

    @property
    def _sent(self) -> PackLayout:
        return PackLayout(
            {"key": "<u8", "count": "<i8"}, ("key",), self.blocks, self.blocks
        )

    @property
    def _answered(self) -> PackLayout:
        return PackLayout({"total": "<i8"}, (), self.blocks, self.blocks)


def squeeze(
    batches: Iterable[pa.RecordBatch], prepare: Callable[[pa.Array], Iterable[bytes]]
) -> Iterator[pa.RecordBatch]:
    """Preprocess and compress ``text``, then deduplicate each batch, recording row counts in ``copies``."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = pa.array(map(compressor.compress, prepare(batch["text"])), pa.binary())
        rows = pa.table(batch).drop_columns("text").append_column("text", texts)
        deduplicated = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from deduplicated.rename_columns(
            [*rows.column_names, "copies"]
        ).to_batches()


def decompress_texts(block: pa.Table) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist()))
