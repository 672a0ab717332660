"""Jobs that assign body clusters and context keys to the ``train_set`` and ``test_set`` tables.

All models are fitted on the train set only. ``starts`` selects the initialisation method for the prototypes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.keys import context_key
from hemline.operators.assignment import is_excluded
from hemline.operators.body_features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    NUMERIC_FEATURES_WITH_BAND,
)
from hemline.operators.body_model import BodyModel
from hemline.operators.cleaning import union_splits
from hemline.operators.collaborative import pair_means
from hemline.operators.kprototypes import NUM_CLUSTERS, SPREAD
from hemline.plans.report import JobResult, Report
from hemline.scaling.overlap import run_concurrently
from hemline.settings import SEED
from hemline.sources.schemas import TEST_SET, TRAIN_SET
from hemline.sources.sinks import write_and_materialize, write_table
from hemline.sources.tables import Tables


def cluster_with_categorical_band(
    tables: Tables,
    train_output: str,
    test_output: str,
    means_output: str,
    k: int = NUM_CLUSTERS,
    seed: int = SEED,
    starts: str = SPREAD,
) -> JobResult:
    """Cluster all rows with bra band and cup as categorical features, and write both splits and the mean-rating model."""
    report = Report()
    train = tables.read(TRAIN_SET)
    test = tables.read(TEST_SET)
    assign_clusters = _fit_cluster_assigner(
        train, NUMERIC_FEATURES, CATEGORICAL_FEATURES, k, seed, starts, report
    )
    train, test = _write_clustered_splits(
        assign_clusters, [(train, train_output), (test, test_output)]
    )
    write_table(pair_means(train), means_output)
    return JobResult(union_splits(train, test), report)


def cluster_with_numeric_band(
    tables: Tables,
    train_output: str,
    test_output: str,
    k: int = NUM_CLUSTERS,
    seed: int = SEED,
    starts: str = SPREAD,
) -> JobResult:
    """Cluster with bra band as a numeric feature, and write both splits. Excluded occasions get a null ``cluster_id``."""
    report = Report()
    train = tables.read(TRAIN_SET)
    test = tables.read(TEST_SET)
    assign_clusters = _fit_cluster_assigner(
        train.filter(~is_excluded()),
        NUMERIC_FEATURES_WITH_BAND,
        ["cup_size"],
        k,
        seed,
        starts,
        report,
    )

    def assign_unless_excluded(df: DataFrame) -> DataFrame:
        return assign_clusters(df).withColumn(
            "cluster_id", F.when(~is_excluded(), F.col("cluster_id"))
        )

    train, test = _write_clustered_splits(
        assign_unless_excluded, [(train, train_output), (test, test_output)]
    )
    return JobResult(union_splits(train, test), report)


def _fit_cluster_assigner(
    train: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int,
    seed: int,
    starts: str,
    report: Report,
) -> Callable[[DataFrame], DataFrame]:
    """Fit medians, scaling and prototypes, and return a function that adds ``cluster_id`` without changing other columns."""
    model, fit_result = BodyModel.fit(
        train, numeric_cols, categorical_cols, k, seed, starts
    )
    columns = ["cluster_id", *numeric_cols, *categorical_cols, "n_rows", "cost"]
    report.add(
        "clusters", [dict(zip(columns, cluster)) for cluster in fit_result.clusters()]
    )
    report["model"] = asdict(model)
    return model.place


def _write_clustered_splits(
    assign_clusters: Callable[[DataFrame], DataFrame],
    splits: Sequence[tuple[DataFrame, str]],
) -> list[DataFrame]:
    """Add ``cluster_id`` and ``context`` to each split and write it to its output path."""

    def write_split(df: DataFrame, output: str) -> DataFrame:
        context = context_key(F.col("cluster_id"), F.col("rented_for"))
        return write_and_materialize(
            assign_clusters(df).withColumn("context", context), output
        )

    return run_concurrently(
        splits[0][0].sparkSession,
        *(partial(write_split, df, output) for df, output in splits),
    )
