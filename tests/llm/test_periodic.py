from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.llm import queries
from hemline.llm.kernels import diagonals
from hemline.llm.periodic import collapse_runs, find_runs
from tests.llm.corpus import to_multiset, documents, generate_text


def brute_force_periodic_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find runs by trying every period at every position. Each run is reported with its smallest period."""
    hashes = np.array([hash(word) for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        bounds = np.flatnonzero(
            np.diff(hashes[period:] == hashes[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] + period - bounds[:, 0] >= max(min_words, min_repeats * period)
        ].tolist():
            periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def summarize_runs(words: list[bytes]) -> tuple:
    runs = brute_force_periodic_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: -run[1], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )


def detect_runs(texts: list[str], *thresholds: int) -> list[list[tuple]]:
    results = diagonals.find_runs(
        pa.array([" ".join(text) for text in texts]), *thresholds
    ).to_pylist()
    return [[tuple(run.values()) for run in result["runs"]] for result in results]


_NESTED_REPEATS_STRATEGY = st.recursive(
    st.text("abc", min_size=1, max_size=3),
    lambda inner: st.builds(
        lambda parts, n: "".join(parts) * n,
        st.lists(inner, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(_NESTED_REPEATS_STRATEGY, min_size=1, max_size=3),
    st.sampled_from([(6, 4), (1, 3), (20, 3), (9, 7)]),
)
def test_nested_repetitions_match_brute_force(texts, thresholds):
    assert detect_runs(texts, *thresholds) == [
        brute_force_periodic_runs(list(text), *thresholds) for text in texts
    ]


def test_finds_long_period_whose_short_ngrams_all_repeat():
    rng = random.Random(1)
    # The second unit is the Thue-Morse word, on which polynomial hashes modulo a power of two collide.
    for unit in (
        "".join(rng.choices("ab", k=700)),
        "".join("ab"[n.bit_count() % 2] for n in range(4096)),
    ):
        (runs,) = detect_runs(["c" + 4 * unit + "c"], 6, 4)
        assert (
            1,
            4 * len(unit),
            len(unit),
        ) in runs and runs == brute_force_periodic_runs(list("c" + 4 * unit + "c"))
        assert all(
            period < len(unit)
            for _, _, period in detect_runs([(4 * unit)[1:]], 6, 4)[0]
        )


def test_long_single_word_run_has_linear_seed_count_and_is_extended_once(monkeypatch):
    assert (
        sum(
            len(positions)
            for positions, _ in diagonals.find_seeds(np.zeros(10**6, np.int64), 6, 4)
        )
        < 10**6
    )
    original_first_mismatch = diagonals._first_mismatch
    calls = []
    monkeypatch.setattr(
        diagonals,
        "_first_mismatch",
        lambda *args: calls.append(args) or original_first_mismatch(*args),
    )
    assert detect_runs(["a" * 10**6], 6, 4) == [[(0, 10**6, 1)]] and len(calls) == 1


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows, docs_of, any_size):
    rng = random.Random(2)
    periodic_rows = documents(
        [
            f"{generate_text(rng, n)} {(generate_text(rng, 7 * n) + ' ') * 5}"
            for n in range(1, 9)
        ]
    )
    report_df = queries.summarize_runs(
        odd_docs.unionByName(docs_of(periodic_rows), allowMissingColumns=True)
    )
    assert to_multiset(report_df) == to_multiset(
        (row[0], *summarize_runs((row[1] or "").encode().split()))
        for row in odd_rows + periodic_rows
    )


def test_collapsing_preserves_whitespace_and_other_columns(docs_of, odd_docs):
    docs = docs_of(
        documents(
            [
                " Title\n\nho hum ho  hum\nho hum ho hum ho End.\n",
                "a a a a a",
                "A a a a a a",
                None,
            ]
        )
    )
    assert [
        (row.text, row.runs, row.n_dropped)
        for row in collapse_runs(docs).orderBy("doc_id").collect()
    ] == [
        (" Title\n\nho hum End.\n", [(1, 9, 2)], 7),
        ("a a a a a", [], 0),
        ("A a a a a a", [], 0),
        (None, [], 0),
    ]
    assert find_runs(find_runs(odd_docs)).columns == [*odd_docs.columns, "runs"]
    assert to_multiset(find_runs(odd_docs).drop("runs")) == to_multiset(odd_docs)
