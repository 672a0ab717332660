"""Label texts with occasions by TF-IDF similarity to the occasion descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.errors import InvalidInputError
from hemline.functions.numeric import sort_key
from hemline.operators.catalog import product_texts
from hemline.operators.tfidf import Corpus, collect_stop_words
from hemline.scaling.frames import collect_with_limit, create_local_df, spread
from hemline.scaling.scratch import checkpoint

LABEL_RANKS = (1, 2, 3)
_MAX_OCCASIONS = 1000


def build_catalog_corpus(
    articles: DataFrame, occasions: DataFrame, stop_words: DataFrame
) -> Corpus:
    """Build a corpus of product texts and occasion descriptions, keyed by ``kind`` and ``doc_key``."""
    product_docs = spread(checkpoint(product_texts(articles))).select(
        F.lit("product"), "product_code", "product_text"
    )
    occasion_docs = occasions.select(F.lit("occasion"), "occasion", "description")
    return Corpus.of(
        product_docs.union(occasion_docs).toDF("kind", "doc_key", "text"),
        collect_stop_words(stop_words, "catalog"),
    )


def match_occasions(
    texts: DataFrame, occasions: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Replace the ``text`` column with ``matches``: every occasion and its TF-IDF cosine similarity, highest first.

    Each vocabulary entry stores the term's count in every occasion description. A text's similarities are then
    sums over its own terms, which avoids a cross join between texts and occasions.
    """
    occasion_rows = sorted(
        collect_with_limit(occasions, "occasions", _MAX_OCCASIONS),
        key=lambda row: row.list_order,
    )
    if not occasion_rows:
        raise InvalidInputError("there are no occasions to match texts against")
    seed_docs = create_local_df(
        texts.sparkSession,
        enumerate(row.description for row in occasion_rows),
        "seed int, text string",
    )
    documents = spread(texts).unionByName(
        seed_docs.coalesce(1), allowMissingColumns=True
    )
    corpus = Corpus.of(documents, collect_stop_words(stop_words, "catalog"))

    def aggregate_per_seed(sql_template: str) -> Column:
        return F.array(
            *(F.expr(sql_template.format(seed=i)) for i in range(len(occasion_rows)))
        )

    seed_counts = F.when(
        F.count("seed") > 0,
        aggregate_per_seed("sum(term_count) FILTER (WHERE seed = {seed})"),
    )
    vocabulary = checkpoint(corpus.vocabulary(seed_counts.alias("seed_counts")))
    seed_norms = (
        vocabulary.filter("kept")
        .agg(aggregate_per_seed("sqrt(sum(pow(idf * seed_counts[{seed}], 2)))"))
        .first()[0]
    )
    occasion_names = F.lit([row.occasion for row in occasion_rows])
    norms = F.lit([norm or 1.0 for norm in seed_norms])

    def build_match(dot_product: Column, seed_index: Column) -> Column:
        score = F.coalesce(
            dot_product / (F.col("length") * F.get(norms, seed_index)), F.lit(0.0)
        )
        return F.struct(
            -sort_key(score),
            seed_index,
            F.get(occasion_names, seed_index).alias("occasion"),
            score.alias("score"),
        )

    key_cols = [name for name in texts.columns if name != "text"]
    return (
        corpus.weigh(vocabulary)
        .filter("seed IS NULL")
        .groupBy(key_cols)
        .agg(
            aggregate_per_seed("sum(seed_counts[{seed}] * idf * weight)").alias("dots"),
            F.expr("sqrt(sum(weight * weight))").alias("length"),
        )
        .select(
            *key_cols, F.sort_array(F.transform("dots", build_match)).alias("matches")
        )
    )


def label_products(
    texts: DataFrame, occasions: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return the top three occasions for each row of :func:`product_texts`, as ``top1``, ``score1`` and so on."""
    matched = match_occasions(
        texts.select("product_code", F.col("product_text").alias("text")),
        occasions,
        stop_words,
    )
    return matched.select(
        "product_code",
        *(
            F.get("matches", rank - 1)[field].alias(f"{prefix}{rank}")
            for rank in LABEL_RANKS
            for field, prefix in (("occasion", "top"), ("score", "score"))
        ),
    )


def labels_as_array() -> Column:
    """Return a product's label columns as an array of (``occasion``, ``score``) structs."""
    return F.array(
        *(
            F.struct(
                F.col(f"top{n}").alias("occasion"), F.col(f"score{n}").alias("score")
            )
            for n in LABEL_RANKS
        )
    )


def count_products_by_occasion(labels: DataFrame, occasions: DataFrame) -> DataFrame:
    """Count the products labelled with each occasion, both in total and with a positive score."""
    counts = (
        labels.select(F.inline(labels_as_array()))
        .groupBy("occasion")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(F.col("score") > 0).alias("n_positive"),
        )
    )
    return occasions.select("occasion").join(counts, "occasion", "left").fillna(0)


def label_reviews(
    reviews: DataFrame, occasions: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return the most similar occasion for each review text, or null with score 0 if none matches."""
    texts = reviews.select(
        "review_id", "rented_for", F.col("review_text").alias("text")
    ).dropna(subset=["text"])
    best_match = F.get(F.filter("matches", lambda match: match["score"] > 0), 0)
    return (
        match_occasions(texts, occasions, stop_words)
        .withColumn("best", best_match)
        .select(
            "review_id",
            "rented_for",
            "best.occasion",
            F.coalesce("best.score", F.lit(0.0)).alias("score"),
        )
    )
