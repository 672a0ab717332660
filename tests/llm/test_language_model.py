from __future__ import annotations

import math
from collections import Counter

import pytest
import regex

from hemline.llm.language_model import score_documents
from tests.llm.corpus import to_multiset, documents


def brute_force_scores(rows: list[tuple], order: int) -> list[tuple]:
    duplicate_counts = Counter((row[0], row[1] or "") for row in rows)
    tokenized_docs = [
        (doc_id, regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()))
        for doc_id, text in duplicate_counts
    ]

    def count_ngrams(words: list[str]) -> Counter:
        return Counter(
            tuple(words[i : i + n])
            for n in range(order + 1)
            for i in range(len(words) - max(n - 1, 0))
        )

    corpus_counts, results = Counter(), []
    for _, words in tokenized_docs:
        corpus_counts.update(count_ngrams(words))
    for doc_id, words in tokenized_docs:
        doc_counts = count_ngrams(words)
        score = 0.0
        backoffs = 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            score += math.log10(
                (corpus_counts[ngram] - doc_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
        results.append(
            (doc_id, len(words), backoffs, round(score + backoffs * math.log10(0.4), 4))
        )
    return [
        result
        for result, num_copies in zip(results, duplicate_counts.values())
        for _ in range(num_copies)
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_brute_force(odd_docs, odd_rows, order, any_size):
    scores = score_documents(odd_docs, order=order).collect()
    assert to_multiset(
        (*row[:3], round(row.log10_score, 4)) for row in scores
    ) == to_multiset(brute_force_scores(odd_rows, order))
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scores)


def test_reference_corpus_scores_match_hand_computed_values(docs_of):
    reference = docs_of(documents(["a b c", "a b d", "b c"]))
    (row,) = score_documents(docs_of(documents(["A b, c d z"])), reference).collect()
    expected = (2 / 8) * (2 / 2) * (1 / 2) * (0.4**2 * 1 / 8) * (0.4**3 / 9)
    assert tuple(row) == pytest.approx(
        (0, 5, 5, math.log10(expected), expected ** (-1 / 5))
    )


def test_all_words_are_out_of_vocabulary_without_other_documents(docs_of):
    docs = docs_of(documents(["a a"]))
    for reference in (None, docs.limit(0)):
        assert score_documents(docs, reference).first().log10_score == pytest.approx(
            3 * math.log10(0.4)
        )


def test_words_with_48_bit_hash_collision_are_counted_separately(docs_of):
    scores = score_documents(docs_of(documents(["jcfdgbb", "hjofllb hjofllb hjofllb"])))
    assert scores.filter("doc_id = 0").first().perplexity == pytest.approx(10)
