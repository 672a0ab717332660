"""SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from hemline.llm.kernels.tokens import as_bytes

_HASH_BATCH_SIZE = 1 << 15


def fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    return pa.array(
        [_fingerprint(text, shingle_words, seed) for text in as_bytes(texts)],
        pa.int64(),
    )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        votes += (
            np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE])
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)
