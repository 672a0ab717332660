"""Tests for the toxicity and quality classifiers. All toxic words and group names are fictional."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemline.llm.classifier import TrainingSample
from hemline.llm.kernels import factorization, nbsvm
from hemline.llm.kernels.bags import (
    logistic,
    stack_bags,
    word_and_shape_ngrams,
    words_and_stems,
)
from hemline.llm.quality import fit_quality, filter_by_quality
from hemline.llm.toxicity import drop_toxic, fit_toxicity
from hemline.scaling.frames import create_local_df
from tests.llm.corpus import TOXIC_WORDS, to_multiset, documents, generate_text

LABELS_SCHEMA = "doc_id long, toxic int, quality int"


def make_labels_df(spark, values):
    return create_local_df(
        spark, [(n, value, value) for n, value in enumerate(values)], LABELS_SCHEMA
    )


def test_factorization_machine_learns_interactions_that_linear_model_cannot(
    spark, docs_of
):
    """Each word is toxic with only one of the two groups (an XOR pattern), with noise from 20,000 filler words."""
    rng = random.Random(2)
    groups = ["zorbians", "quillfolk"]
    fillers = [f"w{n}" for n in range(20_000)]
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(8000)]
    texts = [
        " ".join([TOXIC_WORDS[word], *rng.choices(fillers, k=60), groups[group]])
        for word, group in pairs
    ]
    true_labels = [int(word == group) for word, group in pairs]
    docs = docs_of(documents(texts))
    labels = make_labels_df(spark, true_labels[:5300])

    def held_out_accuracy(rank: int) -> float:
        scores = docs.filter("doc_id >= 5300").select(
            "doc_id", fit_toxicity(docs, labels, rank=rank).score()
        )
        return np.mean(
            [(score > 0.5) == true_labels[doc_id] for doc_id, score in scores.collect()]
        )

    assert held_out_accuracy(rank=4) > 0.95
    assert held_out_accuracy(rank=0) < 0.8


def test_margin_sums_linear_and_pairwise_terms():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=4)
    factors = rng.normal(size=(4, 3))
    model = factorization.FactorizationMachine(
        np.array([-5, 2, 7, 9], np.int32), 0.3, weights, factors
    )
    margin = (
        0.3
        + weights[[0, 1, 3]].sum()
        + sum(a @ b for a, b in itertools.combinations(factors[[0, 1, 3]], 2))
    )
    bags = stack_bags([np.array(terms, np.int32) for terms in ([], [9, 2, -5, 11], [])])
    assert model.probabilities(bags) == pytest.approx(
        logistic(np.array([0.3, margin, 0.3]))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    doc_terms = [rng.permutation(6)[:size] for size in (0, 1, 2, 4, 6, 3)]
    labels = np.array([0, 1, 1, 0, 1, 0])

    def unpack_params(params: np.ndarray) -> tuple:
        return params[0], params[1:7], params[7:].reshape(6, 3)

    def loss(params: np.ndarray) -> float:
        bias, weights, factors = unpack_params(params)
        interactions = [
            sum(a @ b for a, b in itertools.combinations(factors[terms], 2))
            for terms in doc_terms
        ]
        margins = (
            bias
            + np.array([weights[terms].sum() for terms in doc_terms])
            + interactions
        )
        return np.logaddexp(0, margins * (1 - 2 * labels)).mean()

    params = rng.normal(0, 0.5, 25)
    actual = np.concatenate(
        [
            np.ravel(grad)
            for grad in factorization.compute_gradients(
                stack_bags(doc_terms), labels, *unpack_params(params)
            )
        ]
    )
    assert actual == pytest.approx(
        [(loss(params + h) - loss(params - h)) / 2e-6 for h in 1e-6 * np.eye(25)],
        abs=1e-7,
    )


def test_detects_toxic_word_at_end_of_long_text(spark, docs_of):
    rng = random.Random(3)
    true_labels = [int(n % 6 == 0) for n in range(600)]
    texts = [
        generate_text(rng, rng.randrange(5, 400))
        + toxic * f" {rng.choice(TOXIC_WORDS)}"
        for toxic in true_labels
    ]
    classifier = fit_toxicity(
        docs_of(documents(texts)), make_labels_df(spark, true_labels)
    )
    long_text = generate_text(rng, 200_000)
    test_docs = docs_of(
        documents([long_text, long_text + " «DÜNKELBOLD»", "snarfles!", "", None])
    )
    assert {row.doc_id for row in drop_toxic(test_docs, classifier).collect()} == {
        0,
        3,
        4,
    }


def test_distinct_forms_of_stem_outweigh_single_repeated_prefix_match(spark, docs_of):
    rng = random.Random(4)
    suffixes = ["ed", "ing", "ers", "ish", "ful", "ness", "ward", "some"]
    true_labels = [int(n % 4 == 0) for n in range(400)]
    suffixes_per_doc = [
        rng.sample(suffixes, 3) if toxic else [rng.choice(suffixes)] * 3
        for toxic in true_labels
    ]
    texts = [
        " ".join(
            [generate_text(rng, 20), *(f"grubnik{suffix}" for suffix in doc_suffixes)]
        )
        for doc_suffixes in suffixes_per_doc
    ]
    classifier = fit_toxicity(
        docs_of(documents(texts)), make_labels_df(spark, true_labels)
    )
    unseen_forms = ["grubnikor grubnikly grubnikest", "grubnikor grubnikor grubnikor"]
    test_docs = docs_of(
        documents([f"{generate_text(rng, 20)} {words}" for words in unseen_forms])
    )
    assert [row.doc_id for row in drop_toxic(test_docs, classifier).collect()] == [1]


def test_quality_classifier_generalizes_to_unseen_words(spark, docs_of):
    rng = random.Random(5)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:1] * 30),
    ]
    texts = [
        (
            corruptions[n % 3](generate_text(rng, 40))
            if n % 4 == 0
            else generate_text(rng, 40)
        )
        for n in range(400)
    ]
    classifier = fit_quality(
        docs_of(documents(texts)),
        make_labels_df(spark, [int(n % 4 > 0) for n in range(400)]),
    )
    unseen_text = "these words never came up in any labelled text"
    docs = docs_of(
        documents([unseen_text, *(corrupt(unseen_text) for corrupt in corruptions)])
    )
    assert [
        row.doc_id for row in filter_by_quality(docs, classifier, 0.5).collect()
    ] == [0]


def test_log_count_ratios_match_hand_computed_values():
    assert nbsvm.log_count_ratios(
        np.array([[1.0, 3, 2], [3, 1, 2]]), 1
    ) == pytest.approx(np.log([2, 0.5, 1]))


@pytest.mark.parametrize(("cost", "weight"), [(10, 0.5), (0.1, 0.2)])
def test_dual_descent_finds_max_margin_for_given_cost(cost, weight):
    bags = stack_bags([np.array([0], np.int32), np.array([1], np.int32)])
    scales = np.array([2.0, 2.0])
    weights, bias = nbsvm.dual_coordinate_descent(
        bags, np.array([1, 0]), scales, cost, np.random.default_rng(0)
    )
    assert [*weights, bias] == pytest.approx([weight, -weight, 0], abs=0.01)


def test_dual_descent_objective_matches_projected_gradient_solver(monkeypatch):
    rng, cost = np.random.default_rng(2), 0.5
    term_mask = rng.random((60, 12)) < 0.4
    scales = rng.normal(size=12)
    labels = (term_mask @ scales + rng.normal(size=60) > 0).astype(int)
    signed_features = (2 * labels - 1)[:, None] * np.column_stack(
        [term_mask * scales, np.ones(60)]
    )
    duals = np.zeros(60)
    gram = signed_features @ signed_features.T
    for _ in range(50_000):
        duals = (duals + (1 - gram @ duals) / np.trace(gram)).clip(0, cost)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost * np.maximum(1 - signed_features @ weights, 0).sum()
        )

    solver_args = (
        stack_bags([*map(np.flatnonzero, term_mask)]),
        labels,
        scales,
        cost,
        rng,
    )
    actual = objective(np.append(*nbsvm.dual_coordinate_descent(*solver_args)))
    assert actual == pytest.approx(objective(duals @ signed_features), rel=0.02)
    monkeypatch.setattr(nbsvm, "_MOST_EPOCHS", 1)
    with pytest.warns(UserWarning, match="not converged"):
        nbsvm.dual_coordinate_descent(*solver_args)


@pytest.mark.parametrize("featurize", [words_and_stems, word_and_shape_ngrams])
def test_featurization_is_independent_of_other_texts_in_batch(featurize, odd_rows):
    def extract_terms(texts: list) -> list[list[int]]:
        return [
            bags[n].tolist()
            for bags in featurize(pa.array(texts, pa.string()))
            for n in range(len(bags))
        ]

    texts = [row[1] for row in odd_rows] + ["same", "same"]
    assert extract_terms(texts) == [extract_terms([text])[0] for text in texts]


def test_training_sample_respects_limits_and_ignores_row_order(spark, docs_of):
    rows = documents([f"w{n:04}" for n in range(200)] + ["too long " * 9])
    labels = make_labels_df(spark, [n % 2 for n in range(201)])
    for sample, expected_size in (
        (TrainingSample(max_rows=30), 30),
        (TrainingSample(max_bytes=104), 20),
    ):
        first, second = (
            sample.draw(docs_of(input_rows), labels, "toxic", words_and_stems)
            for input_rows in (rows, rows[::-1])
        )
        assert len(first[0]) == expected_size
        assert (first[0].terms.tolist(), first[1].tolist()) == (
            second[0].terms.tolist(),
            second[1].tolist(),
        )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, odd_docs, odd_rows, fit
):
    labels = make_labels_df(spark, [0, 1, None, 7] * 16).union(
        create_local_df(spark, [(0, 1, 1), (None, 1, 1)], LABELS_SCHEMA)
    )
    scores = odd_docs.select(
        F.coalesce("text", F.lit("")), fit(odd_docs, labels).score()
    ).collect()
    assert len(scores) == len(odd_rows) and all(0 <= score <= 1 for _, score in scores)
    assert len(set(scores)) == len(dict(scores))
    single_class_model = fit(odd_docs, make_labels_df(spark, [0, 0]))
    assert to_multiset(odd_docs.select(F.round(single_class_model.score(), 9))) == {
        (0.25,): len(odd_rows)
    }
