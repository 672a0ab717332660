"""Tests for serving recommendations to new shoppers from a stored run."""

from __future__ import annotations

import shutil

import pytest

from hemline import cli
from hemline.errors import MissingSourceError, InvalidInputError
from hemline.plans import full_run, serving
from hemline.sources.tables import Tables
from tests.compare import assert_tables_equal


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    return (
        run_dir,
        full_run.run(spark, odd_dir, str(run_dir)).rows.orderBy("rank").collect(),
    )


@pytest.fixture
def shipped(finished, tmp_path):
    """Copy only the serving directory of the completed run to a new location."""
    shutil.copytree(
        finished[0] / serving.SERVING_DIR, tmp_path / "run" / serving.SERVING_DIR
    )
    return tmp_path / "run"


def test_served_clusters_and_recommendations_match_stored_run(
    spark, tables, finished, shipped, tmp_path
):
    run_dir, recommendations = finished
    clustered = spark.read.parquet(str(run_dir / "clustered_test")).withColumnRenamed(
        "review_id", "request_id"
    )
    reviews = tables.shop_reviews.withColumnRenamed("review_id", "request_id")
    requests = reviews.join(
        clustered.select("request_id", "rented_for"), "request_id", "left"
    )
    requests = requests.fillna("picnic", ["rented_for"])
    stats_before = {path: path.stat() for path in shipped.rglob("*")}
    result = serving.serve_requests(
        Tables(spark, requests=requests), str(shipped), f"{tmp_path}/answers"
    )

    comparable_df = result.rows.drop("occasion", "recommended")
    assert_tables_equal(
        comparable_df.join(clustered, "request_id", "semi"),
        clustered.select(comparable_df.columns),
    )
    responses = result.rows.collect()
    for row in responses:
        assert (
            (row.context is None)
            == (row.cluster_id is None)
            == (None in (row.height_cm, row.size_scaled))
        )
        assert row.recommended == [
            entry.product_code
            for entry in recommendations
            if entry.context == row.context
        ]
    counts = result.report["requests"]
    assert (
        reviews.count()
        == counts["n_requests"]
        > counts["n_placed"]
        > counts["n_served"]
        > 0
    )
    assert {path: path.stat().st_mtime for path in shipped.rglob("*")} == {
        p: s.st_mtime for p, s in stats_before.items()
    }


def test_serve_shopper_reads_only_one_context_partition(
    spark, finished, shipped, capsys
):
    shopper_args = spark, str(shipped), "work", "5' 6\"", "8", 34.0, "B"
    context = serving.serve_shopper(*shopper_args).report["shopper"]["context"]
    for path in shipped.rglob("*.parquet"):
        if path.parent.name != f"context={context}":
            path.write_bytes(bytes(path.stat().st_size))
    recommendations = serving.serve_shopper(*shopper_args).report["list"]
    assert recommendations and recommendations == [
        entry.asDict() for entry in finished[1] if entry.context == context
    ]

    cli_args = [
        "--occasion",
        "work",
        "--height",
        "5ft 6in",
        "--size",
        "8",
        "--bra-size",
        "34",
        "--cup-size",
        "b",
    ]
    assert cli.main(["serve", "--run", str(shipped), *cli_args]) == 0
    assert recommendations[0]["product_code"] in capsys.readouterr().out
    invalid_height_result = serving.serve_shopper(
        spark, str(shipped), "work", "tall", "8"
    )
    assert (
        invalid_height_result.rows.isEmpty()
        and invalid_height_result.report["warnings"]
    )


def test_load_rejects_missing_or_incomplete_run(spark, shipped, tmp_path):
    with pytest.raises(MissingSourceError, match="no complete run"):
        serving.StoredRun.load(spark, str(tmp_path))
    next(shipped.rglob("*.parquet")).write_bytes(b"cut short for the test")
    with pytest.raises(InvalidInputError, match="incomplete"):
        serving.StoredRun.load(spark, str(shipped))
