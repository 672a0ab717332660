"""Scheduled incremental jobs. Each syncs the table in ``folder`` with its source and then exits.

Rerunning a job on the same folder resumes from the last committed state.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hemline.errors import MissingSourceError
from hemline.operators import hybrid
from hemline.plans.report import JobResult, Report
from hemline.plans.scoring import ScoredHistory
from hemline.sources import files, schemas
from hemline.sources.months import MonthPartitionedTable, find_new_deliveries
from hemline.sources.sinks import write_and_materialize
from hemline.sources.tables import Tables
from hemline.streaming.catalog import StreamingCatalog
from hemline.streaming.deliveries import MonthlyMeans, PatchedRatings
from hemline.streaming.rentals import DailyHitRate, StreamingScores
from hemline.streaming.reviews import ReviewCleaningJob, ClusterAssignmentJob

RECENT_MONTHS = 6
# Deduplicating rentals across runs requires IDs from the source. IDs generated per file would collide.
_RENTALS_WITH_ID_SCHEMA = replace(schemas.RENTALS, row_id=None)


def clean_new_reviews(tables: Tables, folder: str) -> JobResult:
    job = ReviewCleaningJob(tables.spark, folder, tables.rental_reviews)
    return JobResult(job.catch_up(tables.stream(schemas.SHOP_REVIEWS)))


def assign_new_shoppers(tables: Tables, folder: str) -> JobResult:
    job = ClusterAssignmentJob(tables.spark, folder, tables.rental_reviews)
    return JobResult(job.catch_up(tables.stream(schemas.SHOP_REVIEWS)))


def update_scores(tables: Tables, folder: str) -> JobResult:
    return JobResult(
        StreamingScores(tables.spark, folder).catch_up(tables.stream(schemas.RENTALS))
    )


def update_catalog(tables: Tables, folder: str) -> JobResult:
    articles = tables.stream(schemas.ARTICLES.requiring("article_id", "product_code"))
    return JobResult(StreamingCatalog(tables.spark, folder).catch_up(articles))


def update_hit_rates(tables: Tables, folder: str) -> JobResult:
    rentals = tables.stream(
        schemas.HOLDOUT_RENTALS.requiring(
            "product_code", "body_group", "rented_for", "rented_at"
        )
    )
    job = DailyHitRate(
        tables.spark, folder, lambda: ScoredHistory(tables).hybrid_lists()
    )
    return JobResult(job.catch_up(rentals))


def archive_rentals(tables: Tables, folder: str) -> JobResult:
    """Append rentals to an archive partitioned by month, skipping those already archived."""
    archive = _open_rental_archive(tables.spark, folder)
    archive.add(tables.read(_RENTALS_WITH_ID_SCHEMA))
    result = JobResult(archive.read(archive.deliveries()))
    result.report.add("deliveries", archive.deliveries())
    return result


def _open_rental_archive(spark: SparkSession, folder: str) -> MonthPartitionedTable:
    return MonthPartitionedTable(spark, folder, schemas.RENTALS, "rented_at")


def _open_existing_archive(spark: SparkSession, folder: str) -> MonthPartitionedTable:
    if not files.exists(spark, folder):
        raise MissingSourceError(f"no rentals are archived at {folder}")
    return _open_rental_archive(spark, folder)


def recommend_from_recent_months(
    tables: Tables,
    folder: str,
    archive: str,
    n_months: int = RECENT_MONTHS,
    last_month: str | None = None,
) -> JobResult:
    """Write hybrid recommendations from the latest months of ``archive``, so that past seasons' dresses age out.

    Only those partitions are read, so the cost does not grow with the archive's history. The window ends at the latest
    archived month by default; set ``last_month`` to reproduce an earlier state or to exclude future-dated rentals.
    """
    report = Report()
    archive_table = _open_existing_archive(tables.spark, archive)
    months = report.add("deliveries", archive_table.latest(n_months, last_month))
    if len(months) < n_months:
        report.warn(f"only {len(months)} of the {n_months} months have rentals")
    recommendations = ScoredHistory(
        tables.using(rentals=archive_table.read(months))
    ).hybrid_lists()
    return JobResult(
        write_and_materialize(
            hybrid.format_recommendations(recommendations, tables.articles), folder
        ),
        report,
    )


def merge_months(
    tables: Tables,
    folder: str,
    last_month: str | None = None,
    archive: str | None = None,
) -> JobResult:
    """Merge new months of rentals into the mean ratings. Each month is merged only once.

    Set ``last_month`` to the last complete month; otherwise all months are assumed complete.

    With an ``archive`` written by :func:`archive_rentals`, partitions of already merged months are never read. With
    the unpartitioned ``rentals`` table, those months are filtered out by predicate pushdown, so the amount of data
    skipped depends on row order.
    """
    model = MonthlyMeans(tables.spark, folder)
    if archive is None:
        new_deliveries = find_new_deliveries(
            tables.rentals, "rented_at", model.merged_deliveries()
        )
        model.backfill(
            new_deliveries, lambda deliveries: tables.rentals, last_month=last_month
        )
    else:
        archive_table = _open_existing_archive(tables.spark, archive)
        model.backfill(
            archive_table.deliveries(), archive_table.read, last_month=last_month
        )
    result = JobResult(model.read())
    result.report.add("merged_deliveries", model.merged_deliveries())
    return result


def audit_months(tables: Tables, folder: str) -> JobResult:
    """Recount all rentals and warn about months that have changed since :func:`merge_months` merged them."""
    model = MonthlyMeans(tables.spark, folder)
    result = JobResult(model.read())
    for delivery, count_diff in result.report.add(
        "late_ratings", model.late_ratings(tables.rentals)
    ).items():
        suggested_fix = (
            "merge them as a late batch"
            if count_diff > 0
            else "rebuild in a new folder"
        )
        result.report.warn(
            f"delivery {delivery} has {count_diff:+} ratings since it was merged; {suggested_fix}"
        )
    return result


def merge_late_rentals(
    tables: Tables, folder: str, late_rentals: str | DataFrame
) -> JobResult:
    """Merge late-arriving rentals, given as a path or DataFrame, into the means built by :func:`merge_months`.

    The merge is idempotent: each rental is counted once, even if resubmitted. Previously merged IDs are read only for
    the months in the batch.
    """
    model = MonthlyMeans(tables.spark, folder)
    if not model.merged_deliveries():
        raise MissingSourceError(f"no month has been merged at {folder}")
    added_ratings = model.merge_late(
        tables.using(rentals=late_rentals).read(_RENTALS_WITH_ID_SCHEMA)
    )
    result = JobResult(model.read())
    result.report.add("added_ratings", added_ratings)
    return result


def merge_patches(tables: Tables, folder: str) -> JobResult:
    """Upsert rating patches, skipping months whose patches are unchanged since the last run."""
    ratings = PatchedRatings(tables.spark, folder, tables.rental_reviews)
    merged_deliveries = ratings.backfill(tables.rating_patches)
    result = JobResult(ratings.read())
    result.report.add("merged_deliveries", merged_deliveries)
    return result
