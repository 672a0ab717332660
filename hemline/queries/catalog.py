"""Catalog queries: product texts, TF-IDF terms and occasion labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.operators import catalog, labelling
from hemline.plans import preparation, texts
from hemline.scaling.scratch import create_scratch_paths
from hemline.sources.schemas import ARTICLES
from hemline.sources.tables import Tables


def catalog_product_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with the text of its first variant, which is used for labelling."""
    return catalog.product_texts(Tables(spark, data_dir).articles)


def catalog_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unigram and bigram in the product and occasion texts with its document frequency and IDF."""
    tables = Tables(spark, data_dir)
    vocabulary = labelling.build_catalog_corpus(
        tables.articles, tables.occasions, tables.stop_words
    ).vocabulary()
    n_words = F.when(F.col("term").contains(" "), 2).otherwise(1)
    return vocabulary.select(
        "term", n_words.alias("n_words"), "doc_freq", "idf", "kept"
    )


def catalog_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF vector of each product and occasion text, with one row per term."""
    tables = Tables(spark, data_dir)
    return labelling.build_catalog_corpus(
        tables.articles, tables.occasions, tables.stop_words
    ).unit_weights()


def label_catalog_occasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: label each product with its top three occasions by text similarity, and write the labels and counts."""
    tables = Tables(spark, data_dir)
    output_paths = create_scratch_paths(
        spark, "catalog_labels.csv", "occasion_counts.csv"
    )
    return texts.label_catalog(tables, tables.path(ARTICLES), *output_paths).rows


def occasion_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each occasion, count the products that have it among their top three labels."""
    tables = Tables(spark, data_dir)
    return labelling.count_products_by_occasion(
        preparation.catalog_labels(tables), tables.occasions
    )


def dress_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and labels of catalog dresses with a positive similarity to at least one occasion."""
    return preparation.dress_master(Tables(spark, data_dir))


def sample_dress_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dress master, flagging the deterministic 60% sample that can be assigned to test reviews."""
    return preparation.dress_rack(Tables(spark, data_dir)).sample()
