"""Kernels for finding repeated passages: generate windows, match them within each bucket, and merge the hits.

Each window is shuffled as a record of its hash, its location (``row`` and ``place``) and its ``role``. The first four
bytes of the hash select the bucket, and the remaining bytes are the ``key`` that is compared within that bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from hemline.llm.kernels.packs import PackLayout
from hemline.llm.kernels.tokens import (
    NON_SPACE_MASK,
    Tokens,
    as_bytes,
    argsort_hashes,
    iter_chunks,
    rolling_hashes,
    run_starts,
)

POSITION_FIELDS = {"row": "<i8", "place": "<i4"}
ANCHOR_FIELDS = {"key": "<u4", "role": "u1", **POSITION_FIELDS}
DIGEST_FIELDS = {"key": "S12", "role": "u1", **POSITION_FIELDS}
# Window roles: a probe (0) matches only indexed windows, an indexed window matches any other window, and a settled
# window is already a confirmed hit.
_INDEXED, _SETTLED = 1, 2


def anchor_windows(
    batches: Iterable[pa.RecordBatch], layout: PackLayout, block: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit every window of ``block`` words as a probe, and also index those that start at a multiple of ``block``."""
    rows = (
        row
        for batch in batches
        for row in zip(as_bytes(batch["text"]), batch["number"].to_pylist())
    )
    for chunk in iter_chunks(rows, chunk_bytes, lambda row: len(row[0])):
        texts, row_ids = zip(*chunk)
        tokens = Tokens(texts, NON_SPACE_MASK)
        valid = tokens.fits(block)
        hashes = rolling_hashes(tokens.hashes(), block)[valid]
        positions = tokens.places()[valid]
        yield _pack_windows(
            layout,
            hashes,
            positions % block == 0,
            np.repeat(row_ids, tokens.counts)[valid],
            positions,
        )


def extended_windows(
    batches: Iterable[pa.RecordBatch], layout: PackLayout, width: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit every window of ``width`` words that starts within its row's ``spans``, indexed by a digest of its words."""
    passages = (
        (row_id, span["start"], words[span["start"] : span["end"] + width - 1])
        for batch in batches
        for row_id, words, spans in zip(
            batch["number"].to_pylist(),
            map(bytes.split, as_bytes(batch["text"])),
            batch["spans"].to_pylist(),
        )
        for span in spans
    )
    hashed_passages = (
        (row_id, start, _window_digests(words, width))
        for row_id, start, words in passages
    )
    for chunk in iter_chunks(
        hashed_passages, chunk_bytes, lambda passage: 8 * len(passage[2])
    ):
        hashes = np.concatenate([digests for _, _, digests in chunk])
        row_ids = np.concatenate(
            [np.full(len(digests), row_id) for row_id, _, digests in chunk]
        )
        positions = np.concatenate(
            [start + np.arange(len(digests)) for _, start, digests in chunk]
        )
        yield _pack_windows(
            layout, hashes, np.ones(len(hashes), bool), row_ids, positions
        )


def combine(windows: np.ndarray, buckets: range) -> np.ndarray:
    """Pre-aggregate the windows that multiple chunks sent to a range of ``buckets``, marking duplicates as hits."""
    hash_size = windows.dtype.fields["role"][1]
    hashes = np.ascontiguousarray(
        windows.view(np.uint8).reshape(len(windows), -1)[:, :hash_size]
    )
    return _combine_windows(windows, hashes.view(f"S{hash_size}").ravel(), buckets)


def match(packs: pa.Table, layout: PackLayout, hit_layout: PackLayout) -> pa.Table:
    """Return the positions of one bucket's hits, from both the probe side and the indexed side, packed by row ID."""
    windows = layout.unpack(packs)
    is_hit = windows["role"] == _SETTLED
    pending = np.flatnonzero(~is_hit)
    order, starts, sizes = _group_equal_values(windows["key"][pending])
    has_indexed = np.logical_or.reduceat(
        windows["role"][pending][order] == _INDEXED, starts
    )
    is_hit[pending[order]] = np.repeat(has_indexed & (sizes > 1), sizes)
    row_ids = windows["row"][is_hit]
    positions = windows["place"][is_hit]
    return pa.table(
        hit_layout.pack(
            hit_layout.records(
                row_ids % hit_layout.buckets, row=row_ids, place=positions
            )
        )
    )


def merge_hits(
    packs: pa.Table, hit_layout: PackLayout, lookback: int, length: int
) -> pa.Table:
    """Expand each hit to ``[place - lookback, place + length)`` and merge overlapping or adjacent spans per row."""
    hits = hit_layout.unpack(packs)
    row_ids, row_indices = np.unique(hits["row"], return_inverse=True)
    sort_keys = np.sort(row_indices << 32 | hits["place"])
    span_starts = np.flatnonzero(
        np.diff(sort_keys, prepend=-(1 << 32)) > lookback + length
    )
    first_hits = sort_keys[span_starts]
    last_hits = sort_keys[np.append(span_starts[1:], len(sort_keys)) - 1]
    bounds = [
        np.maximum(first_hits.astype(np.int32) - lookback, 0),
        last_hits.astype(np.int32) + length,
    ]
    offsets = np.searchsorted(first_hits >> 32, np.arange(len(row_ids) + 1)).astype(
        np.int32
    )
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    return pa.table({"number": row_ids, "spans": spans})


def _window_digests(words: list[bytes], width: int) -> np.ndarray:
    text = b" ".join(words)
    offsets = np.cumsum([0, *(len(word) + 1 for word in words)]).tolist()
    digests = [
        blake2b(text[start : end - 1], digest_size=16).digest()
        for start, end in zip(offsets, offsets[width:])
    ]
    return np.frombuffer(b"".join(digests), "S16")


def _group_equal_values(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the values, and the start and size of each run of equal values in that order."""
    order = argsort_hashes(values)
    starts = np.flatnonzero(run_starts(values[order]))
    return order, starts, np.diff(starts, append=len(values))


def _pack_windows(
    layout: PackLayout,
    hashes: np.ndarray,
    is_indexed: np.ndarray,
    row_ids: np.ndarray,
    positions: np.ndarray,
) -> pa.RecordBatch:
    parts = hashes.view([("route", "<u4"), ("key", layout.dtype["key"])])
    roles = is_indexed * np.uint8(_INDEXED)
    windows = layout.records(
        parts["route"] % layout.buckets,
        key=parts["key"],
        role=roles,
        row=row_ids,
        place=positions,
    )
    return layout.pack(_combine_windows(windows, hashes, range(layout.buckets)))


def _combine_windows(
    windows: np.ndarray, hashes: np.ndarray, buckets: range
) -> np.ndarray:
    """Deduplicate windows by hash, forwarding one representative of each hash to its bucket.

    Local duplicates are already known to be hits and are redistributed by row ID. This runs on each chunk and again
    between shuffles to limit skew: even a passage found in every document sends only about ``fan_out`` records to
    its bucket.
    """
    pending = np.flatnonzero(windows["role"] != _SETTLED)
    order, starts, sizes = _group_equal_values(hashes[pending])
    order = pending[order]
    first_indices = np.sort(order[starts])
    windows["role"][order[starts]] = np.maximum.reduceat(windows["role"][order], starts)
    representatives = windows.take(first_indices)
    windows["role"][order[np.repeat(sizes > 1, sizes)]] = _SETTLED
    hits = windows.compress(windows["role"] == _SETTLED)
    hits["bucket"], hits["key"] = buckets.start + hits["row"] % len(
        buckets
    ), np.zeros_like(hits["key"])
    return np.concatenate([representatives, hits])
