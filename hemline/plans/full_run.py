"""Resumable end-to-end pipeline from raw reviews and catalog data to the top ten recommendations per context."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS
from hemline.operators import hybrid, list_quality
from hemline.operators.assignment import DressRack
from hemline.operators.body_model import BodyModel
from hemline.operators.cleaning import SizeScaler
from hemline.operators.collaborative import RentalHistory
from hemline.operators.sentiment import PROBABILITY_COLUMNS, SentimentModel
from hemline.plans import clustering, preparation, scoring, styles, texts
from hemline.plans.report import JobResult, Report
from hemline.plans.serving import SERVING_DIR, StoredRun
from hemline.scaling.joins import join_lookup
from hemline.settings import SEED
from hemline.sources import files, schemas
from hemline.sources.sinks import write_and_materialize, write_csv, write_table
from hemline.sources.tables import Tables

_REQUIRED_INPUTS = (
    schemas.ARTICLES,
    schemas.OCCASIONS,
    schemas.STOP_WORDS,
    schemas.RENTAL_REVIEWS,
    schemas.RENTAL_REVIEWS.requiring("review_text"),
    schemas.SHOP_REVIEWS,
)
_LEARNED_VECTORS = "learned_vectors"
# Parquet copy of the labels for downstream stages. It omits the product texts and avoids CSV record splitting and parsing.
_LABELS_FILE = "catalog_labels.parquet"


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    seed: int = SEED,
    encodings: Mapping[str, str] | None = None,
    *,
    sentiment: SentimentModel | None = None,
    sentiment_version: str | None = None,
    keep_excluded: bool = False,
    learn_styles: bool = False,
    csv: bool = False,
) -> JobResult:
    """Run all incomplete or stale stages and return the recommendations.

    A stage is complete once its marker exists in ``_stages``; the marker is written after the stage's outputs. It
    records the upstream state (input fingerprints and seed, or the previous stage's run ID) and the fingerprints of
    the outputs. A stage therefore reruns if it was interrupted, if its outputs were modified, or if anything
    upstream changed.

    Passing a ``sentiment`` model skips training one, so reviews do not need ratings. Its imputed ratings are reused only
    by runs with the same ``sentiment_version``. ``keep_excluded`` retains excluded occasions in the prepared and
    clustered splits, with a null context. ``csv`` adds a final stage that also exports every table as CSV.

    With ``learn_styles``, ``product_vectors`` is not required: an extra stage trains an encoder and embeds the catalog.
    """
    inputs = Tables(spark, input_folder, encodings)
    stages = _PipelineStages(
        inputs, output_folder, seed, sentiment, keep_excluded, learn_styles
    )
    sentiment_id = (
        "learned"
        if sentiment is None
        else f"supplied {sentiment_version or uuid.uuid4().hex}"
    )
    stage_options = {"fill": sentiment_id, "prepare_train": keep_excluded}
    report = Report(stages_run=[])
    upstream_state = [seed, *_validate_inputs(inputs, learn_styles)]
    for name, run_stage, outputs in stages.in_order(csv):
        marker_path = files.join(output_folder, "_stages", f"{name}.json")
        marker = (
            files.read_json(spark, marker_path)
            if files.exists(spark, marker_path)
            else {}
        )
        paths = [stages.path(output) for output in outputs]
        dependencies = [upstream_state, stage_options.get(name)]
        if marker.get("after") != dependencies or marker.get(
            "outputs"
        ) != _fingerprint_paths(spark, paths):
            marker = {
                "id": uuid.uuid4().hex,
                "after": dependencies,
                "report": run_stage(*paths).report,
            }
            marker["outputs"] = _fingerprint_paths(spark, paths)
            files.write_json(spark, marker_path, marker)
            report["stages_run"].append(name)
        report[name], upstream_state = marker["report"], marker["id"]
    return JobResult(stages.read("recommendations"), report)


def trace_train_ratings(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return each clustered train row of a completed run with its rating's ``origin`` and its context-product ``rank``."""
    train = spark.read.parquet(files.join(output_folder, "clustered_train"))
    train = train.select(
        "review_id",
        "user_id",
        "fit",
        "rating",
        _rating_origin(),
        "product_code",
        "context",
    )
    recommendations = spark.read.parquet(
        files.join(output_folder, "recommendations")
    ).select(*PAIR_KEYS, "rank", "final_score")
    return join_lookup(train, recommendations, PAIR_KEYS, spread_by="review_id").select(
        *train.columns, "rank", "final_score"
    )


def _rating_origin() -> Column:
    return F.when(F.col("patched"), "patch").otherwise(F.col("origin")).alias("origin")


def _validate_inputs(inputs: Tables, learn_styles: bool) -> list[str]:
    """Fail fast if a required table or column is missing; otherwise return the input fingerprints."""
    required = (
        _REQUIRED_INPUTS
        if learn_styles
        else (*_REQUIRED_INPUTS, schemas.PRODUCT_VECTORS)
    )
    for schema in required:
        inputs.read(schema)
    optional = (
        []
        if inputs.read_if_present(schemas.RATING_PATCHES) is None
        else [schemas.RATING_PATCHES]
    )
    return _fingerprint_paths(
        inputs.spark, sorted({inputs.path(schema) for schema in (*required, *optional)})
    )


def _fingerprint_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    return [
        files.fingerprint(spark, path) if files.exists(spark, path) else "missing"
        for path in paths
    ]


class _PipelineStages:
    """Stage definitions. Each stage takes its output paths as arguments and reads upstream outputs from disk."""

    def __init__(
        self,
        inputs: Tables,
        folder: str,
        seed: int,
        sentiment: SentimentModel | None,
        keep_excluded: bool,
        learn_styles: bool,
    ):
        self._folder = folder
        self._seed = seed
        self._sentiment = sentiment
        self._keep_excluded = keep_excluded
        self._learn_styles = learn_styles
        self._tables = inputs.using(
            catalog_labels=self.path(_LABELS_FILE),
            **{
                name: self.path(name)
                for name in ("train_set", "test_set", "smoothed_scores")
            },
            **(
                {"product_vectors": self.path(_LEARNED_VECTORS)} if learn_styles else {}
            ),
        )

    def in_order(
        self, csv: bool
    ) -> list[tuple[str, Callable[..., JobResult], list[str]]]:
        stages = [
            (
                "label",
                self._label,
                ["catalog_labels.csv", "occasion_counts.csv", _LABELS_FILE],
            ),
            ("fill", self._fill, ["filled_reviews"]),
            ("prepare_train", self._prepare_train, ["train_set", "size_scale.json"]),
            ("prepare_test", self._prepare_test, ["test_set"]),
            (
                "cluster",
                self._cluster,
                ["clustered_train", "clustered_test", "body_model.json"],
            ),
            ("score", self._score, ["smoothed_scores"]),
            ("recommend", self._recommend, ["recommendations", SERVING_DIR]),
        ]
        table_names = [
            name
            for _, _, outputs in stages
            for name in outputs
            if "." not in name and name != SERVING_DIR
        ]
        csv_outputs = [f"{name}.csv" for name in table_names]
        if self._learn_styles:
            stages.insert(-1, ("encode", self._encode, ["encoder", _LEARNED_VECTORS]))
        return [*stages, ("export", self._export, csv_outputs)] if csv else stages

    def path(self, name: str) -> str:
        return files.join(self._folder, name)

    def read(self, name: str) -> DataFrame:
        return self._tables.spark.read.parquet(self.path(name))

    @cached_property
    def _rack(self) -> DressRack:
        """Built lazily from the persisted labels and cached across stages."""
        return preparation.dress_rack(self._tables, self._seed)

    @cached_property
    def _history(self) -> RentalHistory:
        """Built lazily from the persisted clustered train set and cached across stages."""
        return RentalHistory.of(self._clustered().rentals)

    def _label(
        self, labels_csv_path: str, counts_path: str, labels_parquet_path: str
    ) -> JobResult:
        result = texts.label_catalog(
            self._tables,
            self._tables.path(schemas.ARTICLES),
            labels_csv_path,
            counts_path,
        )
        write_table(schemas.CATALOG_LABELS.conform(result.rows), labels_parquet_path)
        return result

    def _fill(self, output: str) -> JobResult:
        return texts.fill_missing_ratings(self._tables, output, self._sentiment)

    def _prepare_train(self, output: str, scaler_path: str) -> JobResult:
        imputed_reviews = self.read("filled_reviews").withColumn(
            "rating", F.col("rating_filled")
        )
        tables = self._tables.using(
            rental_reviews=imputed_reviews.drop(
                *PROBABILITY_COLUMNS, "predicted_rating", "rating_filled"
            )
        )
        result = preparation.prepare_train_set(
            tables, output, scaler_path, self._keep_excluded, self._seed, self._rack
        )
        result.report.add(
            "rows_per_origin",
            dict(self.read("train_set").groupBy(_rating_origin()).count().collect()),
        )
        return result

    def _prepare_test(self, output: str) -> JobResult:
        scaler = self._size_scale()
        return preparation.prepare_test_set(
            self._tables, output, scaler, self._keep_excluded, self._seed, self._rack
        )

    def _size_scale(self) -> SizeScaler:
        return preparation.load_size_scale(
            self._tables.spark, self.path("size_scale.json")
        )

    def _cluster(self, train_path: str, test_path: str, model_path: str) -> JobResult:
        result = clustering.cluster_with_numeric_band(
            self._tables, train_path, test_path, seed=self._seed
        )
        files.write_json(self._tables.spark, model_path, result.report.pop("model"))
        return result

    def _score(self, output: str) -> JobResult:
        return scoring.build_smoothed_scores(self._clustered(), output, self._history)

    def _encode(self, encoder_path: str, vectors_path: str) -> JobResult:
        styles.fit_and_save_encoder(self._tables, encoder_path)
        return styles.encode_dresses(self._tables, encoder_path, vectors_path)

    def _recommend(self, output: str, serving_path: str) -> JobResult:
        tables, report = self._clustered(), Report()
        ranked = scoring.ScoredHistory(tables, self._history).hybrid_lists()
        recommendations = write_and_materialize(
            hybrid.format_recommendations(ranked, tables.articles), output
        )
        report.add_row(
            "test_set",
            list_quality.context_rank_metrics(recommendations, tables.holdout_rentals),
        )
        body_model = BodyModel.from_dict(
            files.read_json(tables.spark, self.path("body_model.json"))
        )
        StoredRun(self._size_scale(), body_model, recommendations).save(serving_path)
        return JobResult(recommendations, report)

    def _export(self, *csv_paths: str) -> JobResult:
        for csv_path in csv_paths:
            write_csv(
                self._tables.spark.read.parquet(csv_path.removesuffix(".csv")), csv_path
            )
        return JobResult(self.read("recommendations"))

    def _clustered(self) -> Tables:
        """Return tables that use the non-excluded clustered reviews as rentals, with clusters as body groups."""
        columns = [
            "review_id",
            "user_id",
            "product_code",
            "cluster_id",
            "rented_for",
            "rating",
            "fit",
        ]
        train, test = (
            self.read(name).filter("NOT excluded")
            for name in ("clustered_train", "clustered_test")
        )
        return self._tables.using(
            rentals=train.select(columns), holdout_rentals=test.select(columns)
        )
