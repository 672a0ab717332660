"""Phrase counting for one block of documents: count Rabin-Karp fingerprints, then materialize the frequent phrases."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hemline.llm.kernels.counting import TreeAggregation, HashGroups, decompress_texts
from hemline.llm.kernels.tokens import Tokens, as_bytes, rolling_hashes

SCHEMA = "group string, phrase binary, size int, count long"
# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZE_DELIMITERS = bytes.maketrans(
    _PHRASE_DELIMITERS + b"\t", b"." * len(_PHRASE_DELIMITERS) + b" "
)
_WORD_BYTE_MASK = bytes(code not in b" ." for code in range(256))


def plain_pieces(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase ASCII letters, and replace phrase delimiters with ``.`` and tabs with spaces."""
    return (text.lower().translate(_NORMALIZE_DELIMITERS) for text in as_bytes(texts))


@dataclass(frozen=True)
class PhraseCounter:
    max_words: int
    counting: TreeAggregation

    def count(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Count the occurrences of each fingerprint in the block."""
        tokens, starts, fingerprints = self._fingerprints(block)
        copies = np.repeat(block["copies"].to_numpy(), tokens.counts)
        return fingerprints.keys, fingerprints.sums(copies[np.concatenate(starts)])

    def materialize(self, block: pa.Table, is_frequent: np.ndarray) -> pa.Table:
        """Return the phrases that have a frequent fingerprint, with their exact counts within the block.

        Occurrences are grouped by their words rather than by fingerprint, which resolves hash collisions.
        The count of the empty phrase is the total word count.
        """
        tokens, starts, fingerprints = self._fingerprints(block)
        frequent_masks = np.split(
            fingerprints.spread(is_frequent > 0), np.cumsum([*map(len, starts)])
        )
        words = tokens.encoded()
        groups = block["group"].combine_chunks().dictionary_encode()
        word_ids = words.indices.to_numpy()
        group_ids = np.repeat(groups.indices.to_numpy(), tokens.counts)
        copies = np.repeat(block["copies"].to_numpy(), tokens.counts)

        # Track the ID of the frequent phrase starting at each token. Each iteration refines the IDs by one more word.
        phrase_ids = group_ids.astype(np.int64)
        positions = np.arange(len(word_ids))
        tables = []
        for size in range(self.max_words + 1):
            if size:
                positions = starts[size - 1][frequent_masks[size - 1]]
                positions = positions[phrase_ids[positions] >= 0]
                phrase_ids[positions] = (
                    phrase_ids[positions] * len(words.dictionary)
                    + word_ids[positions + size - 1]
                )
            by_phrase = HashGroups(phrase_ids[positions].view(np.uint64))
            phrase_ids = np.full(len(word_ids), -1)
            samples = np.empty(len(by_phrase.keys), np.int64)
            phrase_ids[positions] = by_phrase.spread(np.arange(len(by_phrase.keys)))
            samples[phrase_ids[positions]] = positions
            decoded = words.dictionary.take(
                word_ids[samples[:, None] + np.arange(size)].ravel()
            ).cast(pa.binary())
            word_lists = pa.ListArray.from_arrays(
                size * np.arange(len(samples) + 1, dtype=np.int32), decoded
            )
            columns = {
                "group": groups.dictionary.take(group_ids[samples]),
                "phrase": pc.binary_join(word_lists, b" "),
                "size": np.full(len(samples), size, np.int32),
                "count": by_phrase.sums(copies[positions]),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def _fingerprints(
        self, block: pa.Table
    ) -> tuple[Tokens, list[np.ndarray], HashGroups]:
        """Return the tokens, the start positions for each phrase size, and the phrase fingerprints salted by group."""
        tokens = Tokens(decompress_texts(block), _WORD_BYTE_MASK)
        delimiter_counts = np.cumsum(
            np.frombuffer(tokens.data, np.uint8) == ord("."), dtype=np.int32
        )
        segments = delimiter_counts[tokens.starts] + tokens.owners()
        salts = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(block["group"])), np.uint64
        )
        word_hashes = tokens.hashes() ^ np.repeat(salts, tokens.counts)
        sizes = range(1, self.max_words + 1)
        starts = [
            np.flatnonzero(
                segments[n - 1 :] == segments[: max(len(segments) - n + 1, 0)]
            )
            for n in sizes
        ]
        hashes = np.concatenate(
            [
                rolling_hashes(word_hashes, n)[positions]
                for n, positions in zip(sizes, starts)
            ]
        )
        return tokens, starts, HashGroups(self.counting.shortened(hashes))
