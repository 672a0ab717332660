"""Streaming product catalog with one row per product, updated from variants that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.streaming.base import MergeStreamJob, deduplicate_stream

_FIRST_ARTICLE_COLUMNS = ["article_id", "prod_name", "product_type_name", "detail_desc"]


class StreamingCatalog(MergeStreamJob):
    """Track each product's variant with the lowest article ID and its number of distinct variants.

    The state store holds only the article IDs seen so far, so redelivered variants are dropped before the merge.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        articles = stream.filter(F.col("product_code").isNotNull()).select(
            "product_code", *_FIRST_ARTICLE_COLUMNS
        )
        return deduplicate_stream(articles, ["article_id"]).withColumn(
            "n_articles", F.lit(1)
        )

    @staticmethod
    def combine(df: DataFrame) -> DataFrame:
        first_article = F.min_by(F.struct(*_FIRST_ARTICLE_COLUMNS), "article_id")
        return (
            df.groupBy("product_code")
            .agg(first_article.alias("first"), F.sum("n_articles").alias("n_articles"))
            .select("product_code", "first.*", "n_articles")
        )
