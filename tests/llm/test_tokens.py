from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from hemline.llm.documents import text_or_empty, split_words
from hemline.llm.kernels.tokens import argsort_hashes
from tests.llm.corpus import documents


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_argsort_hashes_is_stable_when_leading_bits_collide(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    assert hashes.tolist() == values


@given(
    st.lists(
        st.tuples(
            st.sampled_from([bytes(8), b"\xff" * 8, b"a\0" * 4]),
            st.binary(min_size=4, max_size=4),
        )
    )
)
def test_argsort_hashes_compares_all_digest_bytes(digest_parts):
    digests = [prefix + suffix for prefix, suffix in digest_parts]
    assert argsort_hashes(np.array(digests, "S12")).tolist() == sorted(
        range(len(digests)), key=digests.__getitem__
    )


def test_splits_words_on_ascii_whitespace_only(docs_of):
    texts = [
        None,
        "",
        *(f"{char}a{char}{char}b {char}" for char in map(chr, [*range(0xA1), 0x2003])),
    ]
    actual = (
        docs_of(documents(texts))
        .orderBy("doc_id")
        .select(split_words(text_or_empty("text")))
        .collect()
    )
    assert [[word.encode() for word in words] for (words,) in actual] == [
        (t or "").encode().split() for t in texts
    ]
