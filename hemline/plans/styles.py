"""Jobs that train a style encoder on the catalog, embed catalog texts as product vectors, and evaluate them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.numeric import total
from hemline.functions.text import remove_stop_words, words
from hemline.operators import catalog, encoding, hybrid
from hemline.operators.collaborative import RentalHistory
from hemline.operators.significance import compute_paired_gains
from hemline.operators.style import with_style_score
from hemline.operators.tfidf import collect_stop_words
from hemline.operators.word_vectors import WordVectors
from hemline.plans.report import JobResult, Report
from hemline.scaling.overlap import run_concurrently
from hemline.scaling.scratch import checkpoint
from hemline.sources import exports
from hemline.sources.schemas import ARTICLES, PRODUCT_VECTORS
from hemline.sources.sinks import write_table
from hemline.sources.tables import Tables

# Minimum number of dresses a word must appear in to be included in the training job's result.
_MIN_DRESSES = 5
# An encoder is considered stale if its vocabulary covers less than this fraction of the words in the dress texts.
_MIN_VOCABULARY_COVERAGE = 0.8
_NUM_DISPLAY_WORDS = 10
_ARTICLE_TEXT_SCHEMA = ARTICLES.requiring(
    "product_code", "prod_name", "product_type_name", "detail_desc"
)


def fit_and_save_encoder(tables: Tables, encoder_folder: str) -> str:
    """Train word vectors on all article names and descriptions, save them, and return the saved path."""
    texts = tables.articles.select(
        F.concat_ws(" ", "prod_name", "detail_desc").alias("style_text")
    )
    return WordVectors.learn(
        texts, collect_stop_words(tables.stop_words, "catalog")
    ).save(encoder_folder)


def train_style_encoder(
    tables: Tables, encoder_folder: str, vectors_output: str
) -> JobResult:
    """Train and save the encoder, then encode every dress.

    The result contains the dress embeddings and, for evaluating the encoder, the embeddings of their frequent words.
    A word's ``occasion`` is set if it appears in exactly one occasion description. Those descriptions are not in the
    training data, so words from the same occasion cluster together only if the encoder has captured their meaning.
    """
    path = fit_and_save_encoder(tables, encoder_folder)
    stop_words = collect_stop_words(tables.stop_words, "catalog")
    encoder = WordVectors.load(tables.spark, encoder_folder)
    result = _write_vectors(tables.articles, encoder, vectors_output)
    result.report.add("encoder", path)

    def explode_words(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
        return df.select(
            *keep_cols,
            F.explode(
                remove_stop_words(F.array_distinct(words(text_col)), stop_words)
            ).alias("style_text"),
        )

    frequent_words = (
        explode_words(result.rows, "style_text")
        .groupBy("style_text")
        .count()
        .filter(f"count >= {_MIN_DRESSES}")
    )
    occasions_by_word = explode_words(
        tables.occasions, "description", "occasion"
    ).groupBy("style_text")
    word_labels = occasions_by_word.agg(
        F.when(F.min("occasion") == F.max("occasion"), F.min("occasion")).alias(
            "occasion"
        )
    )
    word_embeddings = encoder(
        checkpoint(frequent_words.join(word_labels, "style_text", "left"))
    )
    embeddings = result.rows.selectExpr(
        "'dress'", "product_code", "style_text", "string(NULL)", "embedding"
    ).union(
        word_embeddings.selectExpr(
            "'word'", "style_text", "style_text", "occasion", "embedding"
        )
    )
    return JobResult(
        embeddings.toDF("kind", "text_key", "style_text", "occasion", "embedding"),
        result.report,
    )


def encode_dresses(tables: Tables, encoder_folder: str, output: str) -> JobResult:
    """Encode every catalog dress with a saved encoder, without retraining, and write the ``product_vectors`` table.

    Reports the encoder's vocabulary coverage of the dress texts and warns if it needs retraining.
    """
    encoder = WordVectors.load(tables.spark, encoder_folder)
    result = _write_vectors(tables.articles, encoder, output)
    _report_vocabulary_coverage(encoder, result)
    return result


def encode_new_season(tables: Tables, encoder_folder: str, output: str) -> JobResult:
    """Like :func:`encode_dresses`, but for not yet cataloged dresses from the Latin-1 files in ``catalog_lines``.

    The vectors share the catalog's embedding space, so new dresses can be matched to style preferences before their
    first rental. Each dress uses the text of its first line. Files missing a required column are skipped with a
    warning.
    """
    encoder = WordVectors.load(tables.spark, encoder_folder)
    lines = exports.decode_latin1_lines(tables.catalog_lines)
    # Source article IDs may be missing or duplicated, so use the file name and line number as a surrogate key.
    articles = exports.load_lines(lines, _ARTICLE_TEXT_SCHEMA).withColumn(
        "article_id", F.struct("file_name", "line_no")
    )
    result = _write_vectors(articles, encoder, output)
    rejected_files = exports.validate_file_headers(lines, _ARTICLE_TEXT_SCHEMA).filter(
        "NOT accepted"
    )
    n_rejected, first_rejected = rejected_files.agg(
        F.count("*"), F.min(F.struct("file_name", "missing_columns"))
    ).first()
    if n_rejected:
        result.report.warn(
            f"files left out: {n_rejected}; {first_rejected.file_name} lacks {first_rejected.missing_columns}"
        )
    _report_vocabulary_coverage(encoder, result)
    return result


def _write_vectors(articles: DataFrame, encoder: WordVectors, output: str) -> JobResult:
    result = JobResult(
        checkpoint(
            encoding.embed_products(
                checkpoint(catalog.dress_style_texts(articles)), encoder
            )
        )
    )
    write_table(result.rows.select("product_code", "embedding"), output)
    result.report.add("n_dresses", result.rows.count())
    return result


def _report_vocabulary_coverage(encoder: WordVectors, result: JobResult) -> None:
    vocabulary = checkpoint(encoder.vocabulary_of(result.rows))
    report = result.report
    known_count = total(F.when(F.col("known"), F.col("n_texts")))
    coverage = report.add(
        "known_share",
        vocabulary.agg(F.try_divide(known_count, F.sum("n_texts"))).first()[0],
    )
    unknown_words = (
        vocabulary.filter("NOT known").drop("known").orderBy(F.desc("n_texts"), "word")
    )
    report.add("unknown_words", dict(unknown_words.take(_NUM_DISPLAY_WORDS)))
    if coverage is not None and coverage < _MIN_VOCABULARY_COVERAGE:
        report.warn(
            f"the encoder knows only {coverage:.0%} of these dresses' words; learn it again"
        )


def compare_encoders(
    tables: Tables, encoder_folder: str, **extra_encoders: encoding.TextEncoder
) -> JobResult:
    """Measure the hybrid ranker's holdout gain from each type of style vector over a rating-and-fit baseline.

    Compares ``hashed`` words, a ``learned`` encoder that this job trains and saves, any ``extra_encoders``, and the
    precomputed ``delivered`` vectors if present. All variants rank the same candidates, whose smoothed scores are
    computed once.
    """
    report = Report()
    holdout = tables.holdout_rentals
    precomputed_vectors = tables.read_if_present(PRODUCT_VECTORS)
    path, history, texts = run_concurrently(
        tables.spark,
        lambda: fit_and_save_encoder(tables, encoder_folder),
        lambda: RentalHistory.of(tables.rentals),
        lambda: checkpoint(catalog.dress_style_texts(tables.articles)),
    )
    report.add("encoder", path)
    scores = checkpoint(history.smoothed_scores())

    def rank_with_vectors(vectors: DataFrame) -> DataFrame:
        return checkpoint(
            hybrid.hybrid_lists(with_style_score(scores, history, vectors))
        )

    def rank_with_encoder(encoder: encoding.TextEncoder) -> DataFrame:
        return rank_with_vectors(
            checkpoint(encoding.embed_products(texts, encoder).drop("style_text"))
        )

    encoders = {
        "hashed": encoding.hashed_words,
        "learned": WordVectors.load(tables.spark, encoder_folder),
        **extra_encoders,
    }
    tasks = {
        name: partial(rank_with_encoder, encoder) for name, encoder in encoders.items()
    }
    if precomputed_vectors is not None:
        tasks["delivered"] = partial(rank_with_vectors, precomputed_vectors)
    recommendations_by_model = dict(
        zip(tasks, run_concurrently(tables.spark, *tasks.values()))
    )
    baseline = hybrid.hybrid_lists(scores.withColumn("style_score", F.lit(0.0)))
    gains = checkpoint(
        compute_paired_gains(holdout, baseline, recommendations_by_model)
    )
    if all(
        row["verdict"] != "better"
        for row in report.add_rows("gains", gains, "metric", "model")
    ):
        report.warn("this holdout shows no gain from any style vectors")
    return JobResult(gains, report)
