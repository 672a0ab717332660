from __future__ import annotations

import random
import re

from hemline.llm.decontamination import Decontaminator
from hemline.scaling.frames import create_local_df
from tests.llm.corpus import to_multiset, documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, passage in ((item_id, words(passage)) for item_id, passage in items):
        ngram_size = min(len(passage), 13)
        ngrams = {
            tuple(passage[i : i + ngram_size])
            for i in range(len(passage) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
        *sorted(matched_ids - {None}),
    )


def test_report_matches_brute_force_despite_hash_collisions(
    spark, odd_docs, odd_rows, any_size
):
    long_doc_words = odd_rows[50][1].split()
    passages = [
        ", ".join(long_doc_words[245:270]),
        " ".join(long_doc_words[250:263]),
        " ".join(long_doc_words[-13:]),
        " ".join(long_doc_words[:12]) + " x",
    ]
    items = [
        *enumerate([*passages, "ONE; two", "la la", "İß", "iß", "?!", None]),
        (0, "coda"),
        (None, "intro"),
    ]
    report = (
        Decontaminator(create_local_df(spark, items, ITEMS_SCHEMA), max_set_bytes=16)
        .report(odd_docs)
        .collect()
    )
    assert {row.key for row in report} == {"mine"}
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.contaminated, *row["items"])
        for row in report
    ]
    assert to_multiset(actual) == to_multiset(
        (row[0], *brute_force_contamination(row[1], items)) for row in odd_rows
    )
    assert all(
        sum(end - start for start, end in row.spans) == row.n_hit for row in report
    )


def test_benchmark_exceeding_max_set_bytes_is_probed_in_single_scan(
    spark, docs_of, monkeypatch
):
    rng = random.Random(4)
    scans = []
    original_probe = Decontaminator._probable_hits
    items = [(n, generate_text(rng, 60)) for n in range(100)]
    texts = [
        f"{generate_text(rng, 300)} {' '.join(items[n][1].split()[n : 2 * n])}"
        for n in range(20)
    ]
    monkeypatch.setattr(
        Decontaminator,
        "_probable_hits",
        lambda *args: scans.append(original_probe(*args)) or scans[-1],
    )
    report = Decontaminator(
        create_local_df(spark, items, ITEMS_SCHEMA), max_set_bytes=16_000
    ).report(docs_of(documents(texts)))
    actual = {
        row.text: (row.n_words, row.n_hit, row.contaminated, *row["items"])
        for row in report.collect()
    }
    assert actual == {text: brute_force_contamination(text, items) for text in texts}
    assert len(scans) == 1 and scans[0].count() < 0.05 * 300 * len(texts)


def test_drops_documents_at_5_percent_overlap_and_removes_all_matched_spans(
    spark, docs_of
):
    benchmark = create_local_df(spark, [(1, "Two words")], ITEMS_SCHEMA)
    docs = docs_of(
        documents(
            [
                "two words" + " x" * 38,
                "two words" + " x" * 39,
                "(A: TWO-words, two words. B)",
                None,
            ]
        )
    )
    assert {
        row.doc_id for row in Decontaminator(benchmark).drop_documents(docs).collect()
    } == {1, 3}
    cleaned_rows = (
        Decontaminator(benchmark).remove_spans(docs).orderBy("doc_id").collect()
    )
    assert [row.text for row in cleaned_rows] == [
        " ".join("x" * 38),
        " ".join("x" * 39),
        "(A: B)",
        None,
    ]
    assert to_multiset(
        Decontaminator(benchmark.limit(0)).drop_documents(docs)
    ) == to_multiset(docs)


def test_splits_words_only_on_non_alphanumeric_ascii(spark, docs_of):
    items = [(1, "two words")]
    texts = [
        f"Two{symbol}WORDS" for symbol in map(chr, [*range(0x100), 0x2014, 0x1F600])
    ]
    report = (
        Decontaminator(create_local_df(spark, items, ITEMS_SCHEMA))
        .report(docs_of(documents(texts)))
        .collect()
    )
    actual = {
        row.text: (row.n_words, row.n_hit, row.contaminated, *row["items"])
        for row in report
    }
    assert actual == {text: brute_force_contamination(text, items) for text in texts}
