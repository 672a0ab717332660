"""Tests for the production queries and the pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from hemline.llm import queries, queries_sql
from hemline.scaling.frames import create_local_df
from tests.compare import assert_tables_equal, run_sql
from tests.llm import corpus
from tests.llm.test_pii import PATTERNS, find_spans_with_regex
from tests.llm.test_simhash import fingerprint

SCHEMAS = {
    "documents": corpus.DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}
SQL_BY_QUERY = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.repeated_passage_report: queries_sql.REPEATED_PASSAGES,
    queries.contamination_report: queries_sql.CONTAMINATION,
    queries.language_model_scores: queries_sql.BACKOFF_SCORES,
    queries.similar_document_groups: queries_sql.SIMILAR_DOCUMENTS,
    queries.best_collocations: queries_sql.BEST_COLLOCATIONS,
}
QUERIES_WITHOUT_SQL = [
    queries.temperature_mix,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.pii_report,
    queries.periodic_run_report,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def sample_texts(small_dir):
    return dict(
        zip(
            *run_sql(small_dir, "SELECT doc_id, text FROM documents")
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_exact_queries_match_reference_sql(spark, small_dir, query):
    assert_tables_equal(
        query(spark, small_dir), run_sql(small_dir, SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, small_dir, sample_texts):
    actual = {
        row.doc_id: row.fingerprint
        for row in queries.near_duplicate_groups(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: f"{fingerprint(text) % 2**64:016x}"
        for doc_id, text in sample_texts.items()
    }


def test_pii_report_counts_and_hashes_audited_kinds(spark, small_dir, sample_texts):
    report = queries.pii_report(spark, small_dir).collect()
    assert len(report) == len(sample_texts) and any(row.spans for row in report)
    for row in report:
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in find_spans_with_regex(sample_texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            "".join(spans).count(kind) for kind in PATTERNS
        ]
        assert set(spans) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
    ids=["toxicity", "quality"],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, medium_dir, tmp_path, query, label, folds, fold, threshold
):
    scores = query(spark, medium_dir).collect()
    docs, labels = (
        queries.read(spark, medium_dir, table).collect()
        for table in ("documents", "labels")
    )
    held_out = {
        row.doc_id
        for row in docs
        if zlib.crc32(str(row.doc_id).encode()) % folds == fold
    }
    assert (
        len(scores) == len(docs)
        and {row.doc_id for row in scores if row.held_out} == held_out
    )
    assert all(row.predicted == (row.score >= threshold) for row in scores)
    predicted = {row.doc_id: row.predicted for row in scores}
    assert (
        np.mean(
            [
                predicted[row.doc_id] == row[label]
                for row in labels
                if row.doc_id in held_out
            ]
        )
        > 0.93
    )

    flipped_labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if doc_id in held_out
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in labels
    ]
    flipped_dir = write_tables(
        spark, tmp_path, documents=docs[::-1], labels=flipped_labels
    )
    assert corpus.to_multiset(query(spark, flipped_dir)) == corpus.to_multiset(scores)


def test_long_text_passes_all_stages_without_truncation(spark, tmp_path, docs_of):
    # The email address is fictitious.
    long_text = corpus.generate_text(random.Random(3), 150_000)
    docs, training_rows = docs_of(
        corpus.documents([f"{long_text} a@b.example"])
    ), corpus.documents(["fine"])
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=training_rows,
        labels=[(0, 1, 0)],
        benchmark=[(1, "x")],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = docs_of([row[:5] for row in stage(spark, docs, data_dir).collect()])
    assert [row.text for row in docs.collect()] == [f"{long_text} <EMAIL>"]


def test_each_stage_removes_only_its_target_rows(spark, tmp_path, docs_of):
    rng = random.Random(9)
    toxic_flags = [int(n % 5 == 0) for n in range(300)]
    training_texts = [
        corpus.generate_text(rng, rng.randrange(5, 300))
        + flag * f" {corpus.TOXIC_WORDS[0]}"
        for flag in toxic_flags
    ]
    question = corpus.generate_text(rng, 20)
    clean_texts = [corpus.generate_text(rng, 100) for _ in range(12)]
    labels = [(n, 1, flag) for n, flag in enumerate(toxic_flags)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=corpus.documents(training_texts),
        labels=labels,
        benchmark=[(1, question)],
    )
    # The email address is fictitious.
    injected_texts = [
        f"{clean_texts[0]} {corpus.TOXIC_WORDS[0]}",
        clean_texts[0],
        clean_texts[0] + "\n",
        f"{clean_texts[1]} {question}",
        "a@b.example",
    ]
    rows = corpus.documents(
        [*injected_texts, None, "", *clean_texts[2:]], ["web"] * 7 + [None]
    )
    docs = corpus.with_conflicting_columns(docs_of([*rows, rows[-1], (None,) * 5]))

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs.dtypes
        removed_ids[name] = {
            doc_id
            for (doc_id,) in corpus.to_multiset(docs.select("doc_id"))
            - corpus.to_multiset(output_df.select("doc_id"))
        }
        docs = output_df
    assert removed_ids == {
        "toxicity": {0},
        "near_duplicates": {2, 6, 16, None},
        "decontamination": {3},
        "pii": set(),
    }
    assert docs.filter("doc_id = 4").select("text", "n_chars").first() == ("<EMAIL>", 7)
    source_counts = corpus.to_multiset(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).select("source")
    )
    assert source_counts[(None,)] > 2 and source_counts[("web",)] < 10
