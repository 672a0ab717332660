"""Deduplicate the catalog's color variants to one row per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.errors import InvalidInputError
from hemline.functions.text import empty_to_null, has_visible_ascii_ends, trim
from hemline.scaling.scratch import checkpoint
from hemline.sources.schemas import ARTICLE_TEXT_COLUMNS

# Placeholders for missing names and descriptions.
NO_NAME = "no name"
NO_DESCRIPTION = "no description"


def _is_dress() -> Column:
    return F.col("product_type_name") == "Dress"


def first_article_per_product(articles: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each product's variant with the smallest ``article_id``."""
    first_article = F.min_by(F.struct("article_id", *columns), "article_id")
    return (
        articles.filter(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(first_article.alias("first"))
        .select("product_code", "first.*")
    )


def product_texts(articles: DataFrame) -> DataFrame:
    """Concatenate each product's descriptive columns into a lowercase ``product_text``."""
    trimmed_columns = (
        F.when(has_visible_ascii_ends(col), col).otherwise(empty_to_null(trim(col)))
        for col in map(F.col, ARTICLE_TEXT_COLUMNS)
    )
    text = F.lower(F.concat_ws(" ", *trimmed_columns))
    return first_article_per_product(articles, *ARTICLE_TEXT_COLUMNS).select(
        "product_code", "article_id", text.alias("product_text")
    )


def product_names(articles: DataFrame) -> DataFrame:
    """Return the raw ``prod_name`` of each product."""
    return first_article_per_product(articles, "prod_name").drop("article_id")


def dresses(articles: DataFrame) -> DataFrame:
    """Return the products that have a variant of type 'Dress', with the name of the first such variant."""
    return product_names(articles.filter(_is_dress()))


def with_dress_names(recommendations: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``prod_name`` for display. It is null only for products that are not dresses in the catalog."""
    return recommendations.join(
        dresses(articles).fillna(NO_NAME, ["prod_name"]), "product_code", "left"
    )


def dress_master(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the dresses that match at least one occasion, with their names and labels."""
    score_columns = [name for name in labels.columns if name.startswith("score")]
    has_positive_score = sum(F.coalesce(name, F.lit(0.0)) for name in score_columns) > 0
    labeled_dresses = checkpoint(
        dresses(articles).join(labels.filter(has_positive_score), "product_code")
    )
    if labeled_dresses.isEmpty():
        has_dresses = not dresses(articles).isEmpty()
        raise InvalidInputError(
            "no dress matches any occasion"
            if has_dresses
            else "the catalog has no dress"
        )
    return labeled_dresses


def style_texts(articles: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return the name and description of each rented dress, falling back to all rented products if none is a dress."""
    rented_codes = checkpoint(rentals.select("product_code").distinct())

    def select_rented_products(candidates: DataFrame) -> DataFrame:
        return first_article_per_product(candidates, "prod_name", "detail_desc").join(
            rented_codes, "product_code", "semi"
        )

    products = checkpoint(select_rented_products(articles.filter(_is_dress())))
    if products.isEmpty():
        products = select_rented_products(articles)
    return _with_style_text(products)


def dress_style_texts(articles: DataFrame) -> DataFrame:
    """Return the name and description of every dress in the catalog, whether or not it was rented."""
    return _with_style_text(
        first_article_per_product(
            articles.filter(_is_dress()), "prod_name", "detail_desc"
        )
    )


def _with_style_text(products: DataFrame) -> DataFrame:
    return products.fillna(
        {"prod_name": NO_NAME, "detail_desc": NO_DESCRIPTION}
    ).select(
        "product_code",
        "article_id",
        "prod_name",
        trim(F.concat_ws(" ", "prod_name", "detail_desc")).alias("style_text"),
    )
