from __future__ import annotations

import random
from collections import Counter

import pytest

from hemline.llm.substrings import remove_repeats
from tests.llm.corpus import to_multiset, documents, generate_text


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [tuple((row[1] or "").encode().split()) for row in rows]
    ngram_counts = Counter(
        words[i : i + width] for words in texts for i in range(len(words) - width + 1)
    )
    results = []
    for row, words in zip(rows, texts):
        removed_indices = {
            i + offset
            for i in range(len(words))
            if ngram_counts[words[i : i + width]] > 1
            for offset in range(width)
        }
        results.append(
            (
                row[0],
                len(words),
                len(removed_indices),
                *(word for i, word in enumerate(words) if i not in removed_indices),
            )
        )
    return results


def collect_results(cleaned_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, *(row.text or "").encode().split())
        for row in cleaned_df.collect()
    ]


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows, any_size):
    cleaned_df = remove_repeats(odd_docs)
    assert cleaned_df.columns == [*odd_docs.columns, "n_removed", "repeats"]
    assert to_multiset(collect_results(cleaned_df)) == to_multiset(
        brute_force_substring_dedup(odd_rows, 35)
    )


def test_removes_min_length_repeats_at_every_alignment_and_keeps_shorter_ones(docs_of):
    rng, texts = random.Random(8), []
    for length in (34, 35):
        for first_offset in range(18):
            for second_offset in range(18):
                passage = generate_text(rng, length)
                texts += [
                    f"{generate_text(rng, first_offset)} one {passage} one",
                    f"{generate_text(rng, second_offset)} two {passage}",
                ]
    rng.shuffle(texts)
    actual = collect_results(remove_repeats(docs_of(documents(texts))))
    assert Counter(row[2] for row in actual) == {0: 648, 35: 648}
    assert to_multiset(actual) == to_multiset(
        brute_force_substring_dedup(documents(texts), 35)
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 3000), (8, 3), (13, 2)])
def test_random_repeats_in_small_vocabulary_match_brute_force(
    docs_of, width, vocabulary
):
    rng = random.Random(width)
    rows = documents(
        " ".join(map(str, rng.choices(range(vocabulary), k=length)))
        for length in range(70)
    )
    assert to_multiset(
        collect_results(remove_repeats(docs_of(rows), width))
    ) == to_multiset(brute_force_substring_dedup(rows, width))


def test_preserves_whitespace_in_remaining_text(docs_of):
    cleaned_df = remove_repeats(
        docs_of(documents([" Title\n\na b  c\nEnd.\n", "a\tb c", "A b c", None])), 3
    )
    assert [
        (row.text, row.repeats) for row in cleaned_df.orderBy("doc_id").collect()
    ] == [
        (" Title\n\nEnd.\n", [(1, 4)]),
        ("", [(0, 3)]),
        ("A b c", []),
        (None, []),
    ]
