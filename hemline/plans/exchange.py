"""CSV import and export jobs for exchanging tables with external systems."""

from __future__ import annotations

from pyspark.sql import functions as F

from hemline.operators.collaborative import pair_means
from hemline.plans.report import JobResult, Report
from hemline.sources import exports
from hemline.sources.csv_files import read_written_csv
from hemline.sources.schemas import RENTAL_REVIEWS, REVIEW_EXPORT
from hemline.sources.sinks import write_and_materialize, write_csv
from hemline.sources.tables import Tables
from hemline.sources.wide_matrix import write_product_matrix

_MAX_LOGGED_REJECTIONS = 1000


def load_review_exports(tables: Tables, output: str, rejected_path: str) -> JobResult:
    """Load all valid review files into one table, and write the list of rejected files to ``rejected_path``."""
    report = Report()
    header_checks = exports.validate_file_headers(tables.review_lines, REVIEW_EXPORT)
    rejected_files = write_and_materialize(
        header_checks.filter(~F.col("accepted")).select("file_name", "missing_columns"),
        rejected_path,
    )
    n_rejected = report.add(
        "refused_files", {"count": rejected_files.count(), "listed_at": rejected_path}
    )["count"]
    for file_name, missing_columns in rejected_files.orderBy("file_name").take(
        _MAX_LOGGED_REJECTIONS
    ):
        report.warn(f"refused {file_name}: it lacks {missing_columns}")
    if n_rejected > _MAX_LOGGED_REJECTIONS:
        report.warn(
            f"{n_rejected - _MAX_LOGGED_REJECTIONS} more files were refused; {rejected_path} lists them all"
        )
    return JobResult(
        write_and_materialize(
            exports.load_lines(tables.review_lines, REVIEW_EXPORT), output
        ),
        report,
    )


def export_reviews_csv(tables: Tables, output: str) -> JobResult:
    """Write the rental reviews as CSV, and read them back as the downstream job would."""
    write_csv(tables.rental_reviews, output)
    return JobResult(read_written_csv(tables.spark, output, RENTAL_REVIEWS.ddl))


def export_rating_matrix(tables: Tables, output: str) -> JobResult:
    """Write the mean-rating model as a context-by-product matrix, and return its row index."""
    return JobResult(write_product_matrix(pair_means(tables.rentals), output))
