"""Vectorized tokenization, and hashing of tokens and token sequences."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A token is a run of bytes of the same class. These lookup tables map each byte to its class; class 0 is a separator.
_BYTES = [bytes([code]) for code in range(256)]
NON_SPACE_MASK = bytes(not byte.isspace() for byte in _BYTES)
WORDS = bytes(byte.isalnum() or not byte.isascii() for byte in _BYTES)
WORDS_AND_SYMBOLS = bytes(
    is_non_space + is_word for is_non_space, is_word in zip(NON_SPACE_MASK, WORDS)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position. Windows that run past the end are invalid."""
    sums = np.zeros(len(hashes) + width + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64)),
        out=sums[1 : len(hashes) + 1],
    )
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    return mix64((sums[width:-1] - sums[: len(hashes)]) * inverse_powers + width + 1)


def incremental_hashes(hashes: np.ndarray, max_width: int) -> Iterator[np.ndarray]:
    """Yield window hashes for each width from 1 to ``max_width``.

    This is cheaper than calling :func:`rolling_hashes` for each width, because each result extends the previous one.
    """
    window_hashes = hashes
    yield window_hashes
    for offset in range(1, max_width):
        window_hashes = mix64(
            window_hashes * _HASH_MULTIPLIER + np.roll(hashes, -offset)
        )
        yield window_hashes


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def lower_ascii(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    return map(bytes.lower, as_bytes(texts))


def normalize_symbols(
    texts: pa.Array | pa.ChunkedArray, lower: bool
) -> Iterator[bytes]:
    """Replace non-ASCII symbols with ``~``, so that every remaining non-ASCII byte is part of a word."""
    for start in range(0, len(texts), 1024):
        batch = texts.slice(start, 1024)
        batch = pc.utf8_lower(batch) if lower else batch
        yield from as_bytes(
            pc.replace_substring_regex(batch, r"[^\p{L}\p{M}\p{N}\x00-\x7f]", "~")
        )


def iter_chunks[T](
    items: Iterable[T], limit: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each list as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item) + 1
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort unsigned hashes or digests.

    NumPy's ``sort`` is several times faster than ``argsort``, so the high bits of each hash are packed into one integer
    with its index and sorted directly. A merge sort then fixes the few positions where those bits were tied.
    """
    if not len(hashes):
        return np.empty(0, np.int64)
    packed = (
        hashes.astype("S8").view(">u8") if hashes.dtype.kind == "S" else hashes
    ).astype(np.uint64)
    packed -= packed.min()
    index_bits = len(hashes).bit_length()
    packed >>= max(int(packed.max()).bit_length() + index_bits - 64, 0)
    packed <<= index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    presorted = hashes.take(order)
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


class Tokens:
    """The tokens of a batch of documents, in order. Document ``i`` has the token indices ``first[i]:first[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], byte_classes: bytes):
        # Pad the buffer so that 16 bytes can be read from the start of any token.
        self.data = b" ".join([b"", *texts, b" " * 16])
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(run_starts(class_ids))
        is_token = class_ids[boundaries[:-1]] > 0
        self.starts = boundaries[:-1][is_token]
        self.ends = boundaries[1:][is_token]
        self.first = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the document index of each token."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each token within its document."""
        return (
            np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)
        ).astype(np.int32)

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of ``width`` tokens can start and stay within its document."""
        return np.arange(len(self.starts)) + width <= np.repeat(
            self.first[1:], self.counts
        )

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the tokens. Two indices are equal if and only if their tokens are equal."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        tokens_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return tokens_and_gaps.take(
            np.arange(0, len(offsets) - 1, 2)
        ).dictionary_encode()

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_bytes`` bytes."""
        sizes = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        tail = uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 8)]
        hashes = mix64(mix64(head) + tail * _HASH_MULTIPLIER + sizes.astype(np.uint64))
        long_ids = np.flatnonzero(sizes > 16)
        spans = zip(self.starts[long_ids].tolist(), sizes[long_ids].tolist())
        hashes[long_ids] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[i : i + n]) for i, n in spans),
            np.uint64,
        )
        return hashes
