"""Serve recommendations to new shoppers from a completed run's artifacts, without refitting or recomputing them."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions import measurements as M
from hemline.functions.keys import context_key
from hemline.operators.body_model import BodyModel
from hemline.operators.cleaning import SizeScaler
from hemline.plans.report import JobResult, Report
from hemline.scaling.frames import create_local_df
from hemline.scaling.joins import join_lookup
from hemline.scaling.ordering import aggregate_product_codes
from hemline.sources import files
from hemline.sources.schemas import REQUESTS
from hemline.sources.sinks import write_and_materialize
from hemline.sources.tables import Tables
from hemline.sources.versions import load_version, save_version

# Subdirectory of a run's output that holds all serving artifacts. It is self-contained and can be copied elsewhere.
SERVING_DIR = "serving"


@dataclass(frozen=True)
class StoredRun:
    """A run's size scaler, body model and recommendations. Recommendations are stored partitioned by context."""

    scale: SizeScaler
    bodies: BodyModel
    lists: DataFrame

    def save(self, folder: str) -> str:
        """Save a new version to a run's :data:`SERVING_DIR` directory and return its path."""
        write_fn = (
            self.lists.repartition("context").write.partitionBy("context").parquet
        )
        metadata = {
            "scale": asdict(self.scale),
            "bodies": asdict(self.bodies),
            "layout": self.lists.schema.toDDL(),
        }
        return save_version(
            self.lists.sparkSession, folder, "run", write_fn, **metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, run_folder: str) -> StoredRun:
        """Load the latest completed run, which any session may have written. Raises if it is missing or corrupt."""
        path, metadata = load_version(spark, files.join(run_folder, SERVING_DIR), "run")
        recommendations = spark.read.schema(metadata["layout"]).parquet(path)
        return cls(
            SizeScaler(**metadata["scale"]),
            BodyModel.from_dict(metadata["bodies"]),
            recommendations,
        )

    def place(self, requests: DataFrame) -> DataFrame:
        """Parse each request's body measurements and assign its ``cluster_id`` and ``context``.

        Both columns are null if the height or size is missing.
        """
        size = M.size_number("size")
        features = requests.select(
            "request_id",
            "occasion",
            M.height_cm("height").alias("height_cm"),
            F.when(size.isNotNull(), self.scale.of(size)).alias("size_scaled"),
            M.band_label(F.col("bra_size")).alias("bra_size"),
            M.cup_label("cup_size").alias("cup_size"),
        )
        cluster_id = F.when(
            F.col("height_cm").isNotNull() & F.col("size_scaled").isNotNull(),
            F.col("cluster_id"),
        )
        assignment_cols = {
            "cluster_id": cluster_id,
            "context": context_key(cluster_id, F.col("occasion")),
        }
        return self.bodies.place(features).withColumns(assignment_cols)

    def recommend(self, requests: DataFrame) -> DataFrame:
        """Return the output of :meth:`place` plus a ``recommended`` array of product codes in rank order.

        The array is empty if the context is null or has no recommendations.
        """
        assigned = self.place(requests)
        joined = join_lookup(
            assigned,
            aggregate_product_codes(self.lists),
            ["context"],
            spread_by="request_id",
        )
        return joined.select(
            *assigned.columns, F.coalesce("recommended", F.array()).alias("recommended")
        )

    def list_for(self, request: DataFrame) -> DataFrame:
        """Return the recommendations for a single request, with product names and score components.

        The context is a scalar subquery evaluated at runtime, which prunes the scan to that context's partition.
        """
        return self.lists.filter(
            F.col("context") == self.place(request).select("context").scalar()
        )


def serve_requests(tables: Tables, run_folder: str, output: str) -> JobResult:
    """Write recommendations for every row of the ``requests`` table using a stored run."""
    report = Report()
    responses = write_and_materialize(
        StoredRun.load(tables.spark, run_folder).recommend(tables.read(REQUESTS)),
        output,
    )
    count_exprs = (
        "count(*) AS n_requests",
        "count(context) AS n_placed",
        "count_if(size(recommended) > 0) AS n_served",
    )
    report.add_row("requests", responses.selectExpr(*count_exprs))
    return JobResult(responses, report)


def serve_shopper(
    spark: SparkSession,
    run_folder: str,
    occasion: str,
    height: str,
    size: str,
    bra_size: float | None = None,
    cup_size: str | None = None,
) -> JobResult:
    """Serve one shopper from a stored run and report their body features, context and recommendations."""
    report = Report()
    run = StoredRun.load(spark, run_folder)
    request = create_local_df(
        spark, [(0, occasion, height, size, bra_size, cup_size)], REQUESTS.ddl
    )
    shopper = report.add_row("shopper", run.place(request).drop("request_id"))
    recommendations = run.list_for(request)
    if not report.add_rows("list", recommendations, "rank"):
        report.warn(
            f"the run has no list for {shopper['context'] or 'a shopper without a readable height and size'}"
        )
    return JobResult(recommendations.orderBy("rank"), report)
