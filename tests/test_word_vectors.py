"""Tests for the trained style encoder. The catalog texts are synthetic."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from hemline.errors import MissingSourceError
from hemline.operators.word_vectors import WordVectors
from hemline.plans import styles
from hemline.queries.shared_sql import ARTICLES
from hemline.scaling.frames import create_local_df
from hemline.sources.tables import Tables
from tests.compare import run_sql

# Synonym pairs mapped to their context words. Each text uses only one word of a pair.
THEMES = {
    ("crimson", "scarlet"): "red bold fiery warm ruby vivid",
    ("seaside", "beach"): "sand linen breeze sunny straw waves",
    ("office", "bureau"): "desk tailored meeting pencil collar smart",
    ("woollen", "knitted"): "winter cosy thick ribbed soft chunky",
}


def make_texts_df(spark, texts):
    return create_local_df(spark, [(text,) for text in texts], "style_text string")


def encode(spark, encoder, texts) -> dict:
    return {
        row.style_text: np.array(row.embedding)
        for row in encoder(make_texts_df(spark, texts)).collect()
    }


@pytest.fixture(scope="module")
def catalog():
    rng = random.Random(1)
    themes = rng.choices(list(THEMES.items()), k=300)
    return [
        f"The {rng.choice(pair)} dress, {' '.join(rng.sample(context.split(), 3))}"
        for pair, context in themes
    ]


def test_non_anchor_synonyms_are_similar_without_cooccurring(spark, catalog):
    encoder = WordVectors.learn(
        make_texts_df(spark, catalog), ["the"], dimensions=8, anchors=28
    )
    vectors = encode(spark, encoder, itertools.chain(*THEMES))
    for word_a, word_b in itertools.combinations(vectors, 2):
        cosine = vectors[word_a] @ vectors[word_b]
        assert (
            cosine > 0.8
            if {(word_a, word_b), (word_b, word_a)} & set(THEMES)
            else cosine < 0.4
        )


def test_saved_encoder_is_invariant_to_row_order_and_duplicates(
    spark, catalog, tmp_path, request
):
    texts = [
        "Scarlet, by the beach",
        "the",
        "unheard words",
        "Words, unheard!",
        "?",
        None,
    ]
    with pytest.raises(MissingSourceError, match="no complete encoder"):
        WordVectors.load(spark, str(tmp_path))
    WordVectors.learn(make_texts_df(spark, catalog), ["the"]).save(str(tmp_path))
    vectors = encode(spark, WordVectors.load(spark, str(tmp_path)), texts)
    assert [round(np.linalg.norm(vectors[text]), 5) for text in texts] == [
        1,
        1,
        1,
        1,
        0,
        0,
    ]
    assert (
        vectors[texts[2]].tolist() == vectors[texts[3]].tolist()
        and len(vectors[None]) == 384
    )

    request.getfixturevalue("as_if_huge")
    retrained = WordVectors.learn(
        make_texts_df(spark, [*catalog[::-1], *catalog[:50], None]).repartition(3),
        ["the"],
    )
    assert all(
        (vector == vectors[text]).all()
        for text, vector in encode(spark, retrained, texts).items()
    )


@pytest.mark.parametrize("texts", [[], ["lonely"]])
def test_distinct_words_are_orthogonal_without_cooccurrence_data(spark, texts):
    vectors = encode(
        spark, WordVectors.learn(make_texts_df(spark, texts)), ["lonely", "silk"]
    )
    assert vectors["lonely"].any() and vectors["lonely"] @ vectors["silk"] == 0


def test_training_job_clusters_words_by_occasion_and_writes_product_vectors(
    spark, medium_dir, tmp_path
):
    tables = Tables(spark, medium_dir)
    output_path = f"{tmp_path}/vectors"
    result_pdf = styles.train_style_encoder(
        tables, f"{tmp_path}/encoder", output_path
    ).rows.toPandas()
    words = result_pdf.dropna(subset="occasion")
    vectors = np.stack(words.embedding)
    occasions = words.occasion.to_numpy()
    pairs = np.triu_indices(len(words), 1)
    cosines = (vectors @ vectors.T)[pairs]
    is_same_occasion = (occasions[:, None] == occasions)[pairs]
    assert (cosines[is_same_occasion, None] > cosines[~is_same_occasion]).mean() > 0.85

    dresses = result_pdf[result_pdf.kind == "dress"]
    token_sets = [set(text.lower().split()) for text in dresses.style_text]
    vectors = np.stack(dresses.embedding)
    jaccard = [
        len(left & right) / max(len(left | right), 1)
        for left, right in itertools.combinations(token_sets, 2)
    ]
    cosines_by_jaccard = (vectors @ vectors.T)[np.triu_indices(len(token_sets), 1)][
        np.argsort(jaccard)
    ]
    assert (
        cosines_by_jaccard[-len(jaccard) // 10 :].mean()
        > cosines_by_jaccard[: len(jaccard) // 2].mean() + 0.1
    )
    codes_sql = f"SELECT DISTINCT product_code FROM {ARTICLES} WHERE product_type_name = 'Dress'"
    written_codes = {
        row.product_code
        for row in tables.using(product_vectors=output_path).product_vectors.collect()
    }
    assert (
        written_codes
        == set(dresses.text_key)
        == set(run_sql(medium_dir, codes_sql)[0].drop_null().to_pylist())
    )


def test_new_season_uses_saved_encoder_and_reports_vocabulary_drift(
    spark, catalog, tmp_path
):
    WordVectors.learn(make_texts_df(spark, catalog), ["the"]).save(
        f"{tmp_path}/encoder"
    )
    csv_lines = {
        "a.csv": [
            "Product Code,Prod-Name,Product Type Name,Detail Desc",
            "1,The scarlet,Dress,néon",
            '2,The bureau,Dress,"néon, néon, vinyl"',
            "1,A later line,Dress,beach",
            "3,No dress,Blouse,beach",
        ],
        "b.csv": ["product_code,prod_name,product_type_name", "4,Undescribed,Dress"],
    }
    rows = [
        (name, n, line.encode("latin-1"))
        for name in csv_lines
        for n, line in enumerate(csv_lines[name], start=1)
    ]
    lines_df = create_local_df(
        spark, rows[::-1], "file_name string, line_no long, line_bytes binary"
    )
    paths = f"{tmp_path}/encoder", f"{tmp_path}/vectors"
    report = styles.encode_new_season(
        Tables(spark, catalog_lines=lines_df), *paths
    ).report
    assert (report["known_share"], report["unknown_words"]) == (
        2 / 5,
        {"néon": 2, "vinyl": 1},
    )
    assert (
        "b.csv lacks detail_desc" in report["warnings"][0]
        and "only 40%" in report["warnings"][1]
    )

    vectors = encode(
        spark, WordVectors.load(spark, paths[0]), [pair[0] for pair in THEMES]
    )
    output_rows = Tables(spark, product_vectors=paths[1]).product_vectors.collect()
    nearest = {
        row.product_code: max(vectors, key=lambda word: vectors[word] @ row.embedding)
        for row in output_rows
    }
    assert nearest == {"0000000001": "crimson", "0000000002": "office"}
    empty_result = styles.encode_new_season(
        Tables(spark, catalog_lines=lines_df.limit(0)), *paths
    )
    assert empty_result.report == {
        "n_dresses": 0,
        "known_share": None,
        "unknown_words": {},
    }
