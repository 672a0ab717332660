"""Streaming jobs that incrementally update scores and recommendation list metrics from rentals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.functions.dates import utc_date
from hemline.functions.keys import PAIR_KEYS
from hemline.functions.measurements import fit_value
from hemline.functions.numeric import total
from hemline.operators import collaborative, list_quality
from hemline.sources import files
from hemline.sources.sinks import write_table
from hemline.streaming.base import MergeStreamJob, deduplicate_stream


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        *(total(name).alias(name) for name in df.columns if name not in keys)
    )


class StreamingScores(MergeStreamJob):
    """Maintain smoothed scores over all rentals received so far.

    The table stores sums per context and product, and scores are computed at read time, so a change in the
    global means applies to every pair without a rewrite. Distinct user counts are additive too, because stateful
    deduplication counts a user only on their first rating of a pair.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        rated = stream.filter(F.col("rating").isNotNull())
        one = F.lit(1).cast("bigint")
        ratings = rated.select(
            *PAIR_KEYS,
            one.alias("n_ratings"),
            F.col("rating").alias("rating_sum"),
            fit_value(F.col("fit")).alias("fit_sum"),
        )
        users = rated.select(*PAIR_KEYS, "user_id").dropna()
        new_users = deduplicate_stream(users, users.columns).select(
            *PAIR_KEYS, one.alias("n_users")
        )
        return ratings.unionByName(new_users, allowMissingColumns=True)

    @staticmethod
    def combine(df: DataFrame) -> DataFrame:
        return _sum_by_keys(df, PAIR_KEYS)

    def read(self) -> DataFrame:
        partial_sums = self.table.read_uncombined()
        return collaborative.smoothed_scores(
            self.combine(partial_sums), collaborative.overall_means(partial_sums)
        )


class DailyHitRate(MergeStreamJob):
    """Track, per UTC day, how often a rented product was in the recommendation list for its context.

    Late-arriving rentals update the day of their event time. ``build_lists`` is called only on the first start;
    its output is persisted and used for all later evaluation.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, build_lists: Callable[[], DataFrame]
    ):
        super().__init__(spark, base_dir)
        self._lists_path = files.join(base_dir, "lists")
        if not files.exists(spark, files.join(self._lists_path, "_SUCCESS")):
            write_table(build_lists().select(*PAIR_KEYS, "rank"), self._lists_path)

    def changes(self, batch: DataFrame) -> DataFrame:
        dated_rentals = list_quality.drop_null_contexts(batch).filter(
            F.col("rented_at").isNotNull()
        )
        return (
            list_quality.count_rentals_by_pair(
                dated_rentals, utc_date("rented_at").alias("rental_day")
            )
            .join(batch.sparkSession.read.parquet(self._lists_path), PAIR_KEYS, "left")
            .groupBy("rental_day")
            .agg(*list_quality.hit_aggregates())
        )

    @staticmethod
    def combine(df: DataFrame) -> DataFrame:
        return _sum_by_keys(df, ["rental_day"])

    def read(self) -> DataFrame:
        metrics = list_quality.with_rank_metrics(self.table.read())
        return metrics.select(
            "rental_day", "n_evaluated", "n_hits", "hit_rate_at_10", "mrr_at_10"
        )
