from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemline.errors import InvalidInputError
from hemline.functions.draws import random_sort_key
from hemline.llm import queries
from hemline.llm.mixing import mix_sources, source_weights
from hemline.scaling.frames import create_local_df
from hemline.settings import SEED
from tests.llm.corpus import to_multiset, documents, generate_text


@pytest.fixture
def weigh(spark):
    totals_df = create_local_df(
        spark, [("a", 900), ("b", 100)], "source string, n_tokens long"
    )
    return lambda *args: {
        row.source: row for row in source_weights(totals_df, *args).collect()
    }


def test_exponent_meets_target_entropy(weigh):
    # An exponent of 0.5 turns the 900:100 token ratio into 3:1.
    actual = weigh(-(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25)), 4)
    assert (
        actual["a"].exponent,
        actual["a"].weight,
        actual["b"].budget,
    ) == pytest.approx((0.5, 0.75, 250))
    assert weigh(0.1, 4)["a"].exponent == 1


def test_repetition_limit_overrides_target_entropy(weigh):
    assert weigh(1.0, 2)["b"].budget == pytest.approx(200)
    assert weigh(1.0, 2, 300)["b"].budget == pytest.approx(150, rel=1e-6)
    with pytest.raises(InvalidInputError):
        weigh(1.0, 2, 2001)


def test_mix_fills_token_budgets_evenly_regardless_of_row_order(docs_of, any_size):
    rng = random.Random(1)
    rows = documents(
        [generate_text(rng, rng.randrange(1, 21)) for _ in range(600)],
        ["hot"] * 16 + ["b", "b", "", None],
    )
    mixed = mix_sources(docs_of(rows), 0.95, block_tokens=100).collect()
    total_tokens = sum(len(row[1].split()) for row in rows)
    weights = {row.source: row.source_weight for row in mixed}
    assert -sum(
        weight * math.log(weight, 4) for weight in weights.values()
    ) == pytest.approx(0.95)
    sample_counts = Counter(row.doc_id for row in mixed)
    for source, weight in weights.items():
        for cutoff in (0.5, 1):
            sampled_tokens = sum(
                row.n_tokens
                for row in mixed
                if row.source == source and row.position < cutoff
            )
            assert abs(sampled_tokens - cutoff * weight * total_tokens) <= 10
        source_sample_counts = [
            sample_counts[row[0]] for row in rows if row[3] == source
        ]
        assert max(source_sample_counts) - min(source_sample_counts) <= 1
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)
    assert to_multiset(
        mix_sources(docs_of(rows[::-1]).repartition(3), 0.95, block_tokens=100)
    ) == to_multiset(mixed)


def test_heavily_duplicated_row_is_spread_evenly_across_mix(docs_of, any_size):
    rng = random.Random(3)
    rows = documents([generate_text(rng, 10) for _ in range(600)], ["only"])
    rows += [(None, *rows[0][1:])] * 300
    mixed = mix_sources(docs_of(rows).repartition(3), 0, block_tokens=100).collect()
    assert to_multiset([row[:2] for row in mixed]) == to_multiset(
        [row[:2] for row in rows]
    )
    sorted_rows = sorted(mixed, key=lambda row: row.position)
    token_counts = np.array([row.n_tokens for row in sorted_rows])
    assert [row.position for row in sorted_rows] == pytest.approx(
        (token_counts.cumsum() - token_counts / 2) / token_counts.sum()
    )
    duplicates_per_bin = (
        np.array([row.doc_id is None for row in sorted_rows])
        .reshape(6, 150)
        .sum(axis=1)
    )
    assert 30 < duplicates_per_bin.min() and duplicates_per_bin.max() < 70
    assert to_multiset(
        mix_sources(docs_of(rows[::-1]), 0, block_tokens=100)
    ) == to_multiset(mixed)


def test_temperature_mix_matches_sequential_reference(spark, docs_of, tmp_path):
    """The reference uses Spark only for the seeded sort keys and finds the exponent with a fine grid search."""
    rng = random.Random(2)
    sources = ["hot"] * 8 + ["b", "b", "c"]
    docs = docs_of(
        documents(
            [generate_text(rng, rng.randrange(1, 900)) for _ in range(300)], sources
        )
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    token_counts = {row.doc_id: len(row.text.split()) for row in docs.collect()}
    totals = Counter()
    for doc_id, n_tokens in token_counts.items():
        totals[sources[doc_id % len(sources)]] += n_tokens
    grid = np.array([*totals.values()]) ** np.linspace(0, 1, 2_000_001)[:, None]
    grid /= grid.sum(axis=1, keepdims=True)
    weights = dict(
        zip(totals, grid[-(grid * np.log(grid)).sum(axis=1) >= 0.98 * math.log(3)][-1])
    )

    block_counts = F.create_map(
        *(
            F.lit(item)
            for name in totals
            for item in (name, math.ceil(totals[name] / 2**15))
        )
    )
    sort_keys_df = (
        docs.withColumns({"name": F.col("source"), "key": F.xxhash64("doc_id", "text")})
        .withColumn("source", F.to_json(F.struct("source")))
        .withColumn(
            "block",
            F.pmod(random_sort_key("key", "block", SEED), block_counts[F.col("name")]),
        )
        .withColumn("epoch", F.explode(F.lit([0, 1, 2, 3, 4])))
        .withColumn(
            "block_lot",
            random_sort_key(F.struct("source", "epoch", "block"), "blocks", SEED),
        )
        .select(
            "epoch",
            "block_lot",
            random_sort_key(F.struct("epoch", "key"), "documents", SEED),
            "name",
            "doc_id",
        )
    )
    cumulative_tokens, expected = Counter(), {}
    for epoch, _, _, source, doc_id in sorted(sort_keys_df.collect()):
        expected[doc_id, epoch] = (
            cumulative_tokens[source] + token_counts[doc_id] / 2
        ) / (weights[source] * totals.total())
        cumulative_tokens[source] += token_counts[doc_id]
    actual = {
        (row.doc_id, row.epoch): row.position
        for row in queries.temperature_mix(spark, str(tmp_path)).collect()
    }
    assert actual == pytest.approx(
        {key: position for key, position in expected.items() if position < 1}, rel=1e-5
    )


def test_zero_target_entropy_keeps_each_non_blank_row_once(odd_docs, odd_rows):
    mixed_df = mix_sources(odd_docs.withColumn("epoch", F.lit("old")), target_entropy=0)
    assert mixed_df.columns == [
        *odd_docs.columns,
        "epoch",
        "n_tokens",
        "source_weight",
        "position",
    ]
    expected = [(*row[:2], "mine", 0) for row in odd_rows if (row[1] or "").strip()]
    assert to_multiset(
        mixed_df.select("doc_id", "text", "block", "epoch")
    ) == to_multiset(expected)


def test_accepts_custom_token_count_column(docs_of):
    mixed_df = mix_sources(
        docs_of(documents(["abc", None, "de"])), 0, tokens=F.col("n_chars")
    )
    assert to_multiset(mixed_df.select("doc_id", "n_tokens")) == to_multiset(
        [(0, 3), (2, 2)]
    )
