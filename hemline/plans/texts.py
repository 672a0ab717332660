"""Text processing jobs for the catalog and reviews."""

from __future__ import annotations

from pyspark.sql import functions as F

from hemline.operators import catalog, labelling, phrases, sentiment
from hemline.plans.report import JobResult, Report
from hemline.scaling.scratch import checkpoint
from hemline.sources.schemas import ARTICLES, RENTAL_REVIEWS
from hemline.sources.sinks import write_and_materialize, write_csv
from hemline.sources.tables import Tables


def label_catalog(
    tables: Tables, source: str, labels_path: str, counts_path: str
) -> JobResult:
    """Label the products in the catalog at ``source`` and write the labels and per-occasion counts as CSV.

    ``tables`` supplies the occasions and stop words. Text columns missing from the catalog are ignored.
    """
    report = Report()
    articles = tables.using(articles=source).read(ARTICLES.requiring("product_code"))
    texts = checkpoint(catalog.product_texts(articles))
    labels = labelling.label_products(texts, tables.occasions, tables.stop_words)
    labels = checkpoint(texts.join(labels, "product_code"))
    counts = checkpoint(labelling.count_products_by_occasion(labels, tables.occasions))
    write_csv(labels, labels_path)
    write_csv(counts.orderBy("occasion"), counts_path)
    report.add_rows("occasion_counts", counts, "occasion")
    return JobResult(labels, report)


def find_review_phrases(tables: Tables) -> JobResult:
    """Find the most frequent review phrases per stated occasion, to identify occasions worth subdividing."""
    report = Report()
    reviews = tables.read(RENTAL_REVIEWS.requiring("rented_for", "review_text"))
    valid_count = F.count_if(phrases.has_occasion_and_text())
    report.add_row(
        "rows", reviews.agg(F.count("*").alias("read"), valid_count.alias("kept"))
    )
    return JobResult(phrases.top_phrases(reviews, tables.stop_words), report)


def fill_missing_ratings(
    tables: Tables, output: str, model: sentiment.SentimentModel | None = None
) -> JobResult:
    """Write all rental reviews with ``rating_filled``. If ``model`` is omitted, train one on the rated reviews."""
    report = Report()
    reviews = tables.read(
        RENTAL_REVIEWS.requiring("rating", "review_text").with_others()
    )
    if model is None and reviews.filter(sentiment.is_training_example()).isEmpty():
        report.warn(sentiment.NO_TRAINING_DATA_WARNING)
    report.add("reviews_to_score", reviews.filter(sentiment.needs_rating()).count())
    return JobResult(
        write_and_materialize(sentiment.fill_ratings(reviews, model), output), report
    )
