from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hemline.llm.collocations import CollocationExtractor
from hemline.llm.kernels import counting
from hemline.scaling.frames import create_local_df
from tests.llm.corpus import to_multiset, documents


def count_phrases(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", segment))
            for size in range(max_words + 1):
                counts.update(
                    (lang or "und", words[i : i + size])
                    for i in range(len(words) - max(size - 1, 0))
                )
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, k: int, max_words: int = 4
) -> list[tuple]:
    counts = count_phrases(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), count in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * count >= 80 * counts[lang, words[i:j]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:position]], counts[lang, words[position:]])
            for position in range(1, len(words))
        ]
        weakest_split = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        scored.append(
            (
                lang,
                b" ".join(words),
                count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * count // sum(weakest_split),
            )
        )
    ranks, results = Counter(), []
    for lang, phrase, *stats in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1])
    ):
        ranks[lang] += 1
        results.append((lang, ranks[lang], phrase.decode(), *stats))
    return [row for row in results if row[1] <= k]


def generate_documents(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [
        "a",
        "B",
        "b",
        "ß",
        "￮",
        "😀",
        "new York",
        "of the",
        "in spite of it",
        "x y",
        "\0",
    ]
    separators = [" "] * 25 + list(".,;:!?\n\x0b\x0c\r\t") + ["  ", ". ", "-"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))
        for _ in range(90)
    ]
    return [
        (n, text, ["en", "de", None, "und"][n % 4], None, None)
        for n, text in enumerate(texts + texts[:9])
    ]


def test_matches_brute_force_on_edge_cases(odd_docs, odd_rows, docs_of, any_size):
    docs = odd_docs.unionByName(
        docs_of(generate_documents(1)), allowMissingColumns=True
    )
    assert to_multiset(
        CollocationExtractor(min_count=3).best(docs, 150)
    ) == to_multiset(brute_force_collocations(odd_rows + generate_documents(1), 3, 150))


@pytest.mark.parametrize("max_words", [2, 6])
def test_matches_brute_force_with_custom_max_words(docs_of, max_words):
    actual = CollocationExtractor(min_count=2, max_words=max_words).best(
        docs_of(generate_documents(2))
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_collocations(generate_documents(2), 2, 2000, max_words)
    )


def test_counts_are_exact_despite_fingerprint_collisions(docs_of, monkeypatch):
    monkeypatch.setattr(counting, "_BITS_WITHIN_BUCKET", 6)
    counts = count_phrases(generate_documents(3)).items()
    expected = [
        (lang, b" ".join(words).decode(), len(words), n)
        for (lang, words), n in counts
        if n >= 8
    ]
    assert to_multiset(
        CollocationExtractor(min_count=8).frequent_phrases(
            docs_of(generate_documents(3))
        )
    ) == to_multiset(expected)


def test_drops_phrase_subsumed_at_80_percent_even_if_longer_phrase_is_dropped(docs_of):
    texts = ["a b c d"] * 16 + ["a b c"] * 4 + ["a b"] * 5 + ["c d"] * 5
    actual = (
        CollocationExtractor(min_count=2)
        .best(docs_of(documents(texts)))
        .orderBy("rank")
        .collect()
    )
    assert actual == [
        ("xx", 1, "c d", 21, 25, 21, 96, 913043),
        ("xx", 2, "a b c d", 16, 25, 21, 96, 695652),
    ]


def test_score_is_exact_when_products_exceed_64_bits(spark, monkeypatch):
    phrase_count = 3 * 10**18 + 1
    left_count = 9 * 10**18
    right_count = 8 * 10**18 + 7
    counts = [
        ("xx", "", 0, left_count),
        ("xx", "a", 1, left_count),
        ("xx", "b", 1, right_count),
        ("xx", "a b", 2, phrase_count),
    ]
    monkeypatch.setattr(
        CollocationExtractor, "frequent_phrases", lambda _, counts_df: counts_df
    )
    scores = CollocationExtractor().scores(
        create_local_df(
            spark, counts, "group string, phrase string, size int, count long"
        )
    )
    assert to_multiset(scores.select("score")) == {
        (2_000_000 * phrase_count // (left_count + right_count),): 1
    }
