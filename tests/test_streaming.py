"""Tests that streaming and incremental jobs match the batch result, regardless of batching or failures."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hemline.errors import MissingColumnError, MissingSourceError
from hemline.plans import upkeep
from hemline.plans.scoring import ScoredHistory
from hemline.queries import incremental, incremental_sql, ratings_sql
from hemline.scaling.frames import create_local_df
from hemline.sources import files
from hemline.sources.months import find_new_deliveries
from hemline.sources.tables import Tables
from hemline.streaming.catalog import StreamingCatalog
from hemline.streaming.deliveries import MonthlyMeans, PatchedRatings
from hemline.streaming.rentals import DailyHitRate, StreamingScores
from hemline.streaming.reviews import ReviewCleaningJob, ClusterAssignmentJob
from tests import made_up
from tests.compare import assert_tables_equal, run_sql


class StreamInputDir:
    """A streaming source directory that receives a table's rows, shuffled and split into four files."""

    def __init__(self, spark, base_dir, table: str, rows: list[dict]):
        self.data_dir = str(base_dir / "inbox")
        self._spark = spark
        self._table = table
        self._path = base_dir / "inbox" / f"{table}.parquet"
        self._path.mkdir(parents=True)
        self._rows = random.Random(2).sample(rows, len(rows))

    def receive(self, *parts: int):
        """Write the given part files and return a stream that reads one file per micro-batch."""
        for part in parts:
            made_up.write_file(
                self._path / f"{part}.parquet", self._table, self._rows[part::4]
            )
        return Tables(self._spark, self.data_dir).stream(
            made_up.SCHEMAS[self._table], files_per_batch=1
        )


@pytest.fixture
def stop_next_merge(monkeypatch):
    """Return a function that makes the next merge fail just before or just after it commits."""
    original_write_json = files.write_json

    def inject_failure(after_commit: bool) -> None:
        def failing_write_json(*args, **kwargs):
            monkeypatch.setattr(files, "write_json", original_write_json)
            if after_commit:
                original_write_json(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(files, "write_json", failing_write_json)

    return inject_failure


def hit_rate_job(spark, job_dir, tables):
    return DailyHitRate(spark, job_dir, lambda: ScoredHistory(tables).hybrid_lists())


@pytest.mark.parametrize(
    ("make_job", "table", "sql"),
    [
        (
            lambda spark, job_dir, tables: StreamingScores(spark, job_dir),
            "rentals",
            ratings_sql.SMOOTHED_SCORES,
        ),
        (
            lambda spark, job_dir, tables: StreamingCatalog(spark, job_dir),
            "articles",
            incremental_sql.PRODUCT_TABLE,
        ),
        (hit_rate_job, "holdout_rentals", incremental_sql.DAILY_HIT_RATES),
    ],
    ids=["scores", "catalog", "hit_rate"],
)
def test_streams_merge_each_batch_exactly_once(
    make_job, table, sql, tables, rows, odd_dir, tmp_path, stop_next_merge
):
    source = StreamInputDir(tables.spark, tmp_path, table, rows[table])

    def run_job(*parts):
        return make_job(tables.spark, str(tmp_path / "job"), tables).catch_up(
            source.receive(*parts)
        )

    assert run_job(0).count() > 0
    for part, after_commit in ((1, False), (2, True)):
        stop_next_merge(after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job(part)
    assert_tables_equal(run_job(3), run_sql(odd_dir, sql))


def test_scores_are_up_to_date_while_query_is_running(spark, rows, tmp_path):
    source = StreamInputDir(spark, tmp_path, "rentals", rows["rentals"])
    job = StreamingScores(spark, str(tmp_path / "job"))
    query = job.start(source.receive(0, 1), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_tables_equal(
            job.read(), run_sql(source.data_dir, ratings_sql.SMOOTHED_SCORES)
        )
        assert (
            "rocksdbSstFileSize"
            in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()


def test_rejects_stream_missing_required_column(spark, tables, tmp_path):
    tables.rentals.drop("fit").write.parquet(str(tmp_path / "rentals"))
    with pytest.raises(MissingColumnError, match="rentals lacks fit"):
        incremental.stream_smoothed_scores(spark, str(tmp_path))


def restart_with_batch_replay(job_class, tables, rows, tmp_path):
    """Run one batch, delete its checkpoint commit to simulate a crash, and restart with no training reviews."""
    source = StreamInputDir(
        tables.spark, tmp_path, "shop_reviews", rows["shop_reviews"]
    )
    job_dir = tmp_path / "job"
    job_class(tables.spark, str(job_dir), tables.rental_reviews).catch_up(
        source.receive(0)
    )
    for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    return job_class(
        tables.spark, str(job_dir), tables.rental_reviews.limit(0)
    ).catch_up(source.receive(1, 2, 3))


def test_review_cleaning_resumes_and_preserves_raw_values_of_rejected_rows(
    tables, rows, odd_dir, tmp_path
):
    output_df = restart_with_batch_replay(ReviewCleaningJob, tables, rows, tmp_path)
    expected = run_sql(odd_dir, incremental_sql.REVIEW_STATUSES)
    assert_tables_equal(output_df.select(expected.column_names), expected)
    for row in output_df.filter("status <> 'clean'").collect():
        raw_review = rows["shop_reviews"][row.review_id]
        assert all(
            row[f"raw_{name}"] == raw_review[name]
            for name in ReviewCleaningJob.raw_columns
        )


def test_cluster_assignment_resumes_with_saved_model(
    spark, tables, rows, odd_dir, tmp_path
):
    output_df = restart_with_batch_replay(ClusterAssignmentJob, tables, rows, tmp_path)
    assert_tables_equal(output_df, incremental.stream_assign_shoppers(spark, odd_dir))


def test_months_merge_exactly_once_in_any_order(
    spark, tables, odd_dir, tmp_path, stop_next_merge
):
    months = find_new_deliveries(tables.rentals, "rented_at")
    model = MonthlyMeans(spark, str(tmp_path))
    assert model.merge(tables.rentals, months[-2:]) == ["2024-03-01", "undated"]
    snapshot = model.read().toArrow()

    stop_next_merge(after_commit=False)
    with pytest.raises(InterruptedError):
        model.merge(tables.rentals, months[:2])
    restarted = MonthlyMeans(spark, str(tmp_path))
    assert_tables_equal(restarted.read(), snapshot)

    assert restarted.merge(tables.rentals, months[3:]) == months[3:-2]
    assert restarted.merge(tables.rentals) == months[:3]
    assert restarted.merge(tables.rentals) == []
    assert_tables_equal(
        restarted.read(), run_sql(odd_dir, incremental_sql.MERGED_MEANS)
    )


def test_patch_merge_is_idempotent_and_order_independent(
    spark, tables, odd_dir, tmp_path, stop_next_merge
):
    patches_df = tables.rating_patches
    is_recent = F.coalesce(F.year("patched_at") == 2024, F.lit(False))
    ratings = PatchedRatings(spark, str(tmp_path), tables.rental_reviews)
    ratings.merge(patches_df.filter(is_recent))
    snapshot = ratings.read().toArrow()

    stop_next_merge(after_commit=False)
    with pytest.raises(InterruptedError):
        ratings.merge(patches_df.filter(~is_recent))
    restarted = PatchedRatings(spark, str(tmp_path), tables.rental_reviews)
    assert_tables_equal(restarted.read(), snapshot)

    for _ in range(2):
        restarted.merge(patches_df.filter(~is_recent))
    assert_tables_equal(
        restarted.read(), run_sql(odd_dir, incremental_sql.LATEST_RATINGS)
    )


def test_audit_reports_late_data_unless_open_month_is_deferred(
    tables, odd_dir, tmp_path
):
    partial = tables.using(
        rentals=tables.rentals.filter(
            "rented_at < '2024-03-01T00:00:00Z' OR rental_id % 2 = 0"
        )
    )
    expected = run_sql(odd_dir, incremental_sql.MERGED_MEANS)
    upkeep.merge_months(partial, str(tmp_path / "hasty"))
    assert (
        "warnings" not in upkeep.audit_months(partial, str(tmp_path / "hasty")).report
    )
    upkeep.merge_months(tables, str(tmp_path / "hasty"))
    audit = upkeep.audit_months(tables, str(tmp_path / "hasty"))
    n_missing = sum(expected["n_ratings"].to_pylist()) - sum(
        row.n_ratings for row in audit.rows.collect()
    )
    assert sum(audit.report["late_ratings"].values()) == n_missing > 0
    assert "2024-03-01" in audit.report["warnings"][0]

    upkeep.merge_months(partial, str(tmp_path / "patient"), last_month="2024-02")
    deferred_result = upkeep.merge_months(tables, str(tmp_path / "patient"))
    assert (
        "warnings" not in upkeep.audit_months(tables, str(tmp_path / "patient")).report
    )
    assert_tables_equal(deferred_result.rows, expected)


def test_late_rentals_merge_exactly_once_and_open_months_are_deferred(
    tables, odd_dir, tmp_path, stop_next_merge
):
    on_time_tables = tables.using(rentals=tables.rentals.filter("rental_id % 3 != 0"))
    late_df = tables.rentals.filter("rental_id % 3 = 0")
    state_dir = str(tmp_path)
    with pytest.raises(MissingSourceError):
        upkeep.merge_late_rentals(tables, state_dir, late_df)
    snapshot = upkeep.merge_months(
        on_time_tables, state_dir, last_month="2024-02"
    ).rows.toArrow()

    stop_next_merge(after_commit=False)
    with pytest.raises(InterruptedError):
        upkeep.merge_late_rentals(tables, state_dir, late_df)
    audit = upkeep.audit_months(tables, state_dir)
    assert_tables_equal(audit.rows, snapshot)

    added_ratings = upkeep.merge_late_rentals(tables, state_dir, late_df).report[
        "added_ratings"
    ]
    assert added_ratings and added_ratings == audit.report["late_ratings"]
    for noop_df in (late_df.repartition(3), late_df.limit(0)):
        assert (
            upkeep.merge_late_rentals(tables, state_dir, noop_df).report[
                "added_ratings"
            ]
            == {}
        )
    result = upkeep.merge_months(tables, state_dir)
    assert "warnings" not in upkeep.audit_months(tables, state_dir).report
    assert_tables_equal(result.rows, run_sql(odd_dir, incremental_sql.MERGED_MEANS))


def test_late_batches_are_deduplicated_against_each_other_and_merged_months(
    tables, odd_dir, tmp_path
):
    upkeep.merge_months(
        tables.using(rentals=tables.rentals.filter("rental_id % 4 > 1")), str(tmp_path)
    )
    for predicate in ("rental_id % 4 = 0", "rental_id % 4 < 3"):
        means_df = upkeep.merge_late_rentals(
            tables, str(tmp_path), tables.rentals.filter(predicate)
        ).rows
    assert_tables_equal(means_df, run_sql(odd_dir, incremental_sql.MERGED_MEANS))
    with pytest.raises(MissingColumnError, match="rental_id"):
        upkeep.merge_late_rentals(
            tables, str(tmp_path), tables.rentals.drop("rental_id")
        )


def test_reviews_arriving_after_their_patches_are_inserted_and_patched(
    tables, odd_dir, tmp_path
):
    upkeep.merge_patches(
        tables.using(rental_reviews=tables.rental_reviews.filter("review_id % 2 = 0")),
        str(tmp_path),
    )
    result = upkeep.merge_patches(
        tables.using(rating_patches=tables.rating_patches.limit(0)), str(tmp_path)
    )
    assert_tables_equal(result.rows, run_sql(odd_dir, incremental_sql.LATEST_RATINGS))


def test_patch_merge_writes_only_patches_newer_than_stored(spark, tables, tmp_path):
    def make_patches_df(*records):
        return create_local_df(
            spark,
            records,
            "user_id long, item_id long, rating double, patched_at string",
        )

    join_keys = {"user_id": F.col("review_id"), "item_id": F.lit(7)}
    reviews_df = tables.rental_reviews.filter("review_id < 2").withColumns(join_keys)
    initial_patches = [(0, 7, 2.0, "2023-01-10"), (1, 7, 4.0, "2023-05-10")]
    initial_tables = tables.using(
        rental_reviews=reviews_df, rating_patches=make_patches_df(*initial_patches)
    )
    upkeep.merge_patches(initial_tables, str(tmp_path))
    existing_paths = set(tmp_path.rglob("*"))
    assert (
        upkeep.merge_patches(initial_tables, str(tmp_path)).report["merged_deliveries"]
        == []
    )
    assert set(tmp_path.rglob("*")) == existing_paths

    late_df = make_patches_df(
        *initial_patches, (0, 7, 6.0, "2023-01-20"), (1, 7, 8.0, "2023-01-20")
    )
    result = upkeep.merge_patches(
        initial_tables.using(rating_patches=late_df), str(tmp_path)
    )
    assert result.report["merged_deliveries"] == ["2023-01-01"]
    assert dict(result.rows.select("review_id", "rating").collect()) == {0: 6.0, 1: 4.0}
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.glob("*/*.parquet")) - existing_paths)
        ).count()
        == 1
    )


def test_stream_accepts_same_column_aliases_as_batch(spark, tables, odd_dir, tmp_path):
    renamed_df = tables.rentals.withColumnsRenamed(
        {"body_group": "cluster_id", "rented_for": "Rented For"}
    )
    renamed_df.drop("context").write.parquet(str(tmp_path / "rentals"))
    scores_df = upkeep.update_scores(
        Tables(spark, str(tmp_path)), str(tmp_path / "scores")
    ).rows
    assert_tables_equal(scores_df, run_sql(odd_dir, ratings_sql.SMOOTHED_SCORES))
