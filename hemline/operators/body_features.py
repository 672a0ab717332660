"""Summary statistics, imputation and standardization for body features.

Fitting uses ``body_counts``: pre-aggregated feature rows, each weighted by its review count ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hemline.functions.measurements import UNKNOWN, parse_band_label
from hemline.functions.numeric import total
from hemline.scaling.frames import create_local_df
from hemline.scaling.ordering import top_k_per_group, with_running_total

NUMERIC_FEATURES = ["height_cm", "size_scaled"]
CATEGORICAL_FEATURES = ["bra_size", "cup_size"]
NUMERIC_FEATURES_WITH_BAND = [*NUMERIC_FEATURES, "band"]


def with_band(reviews: DataFrame) -> DataFrame:
    """Add a numeric ``band`` column parsed from ``bra_size``."""
    return reviews.withColumn("band", parse_band_label("bra_size"))


def value_counts(body_counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each ``value`` of each ``feature``."""
    unpivoted = body_counts.unpivot("n", list(features), "feature", "value")
    return unpivoted.groupBy("feature", "value").agg(F.sum("n").alias("n"))


def exact_medians(counts: DataFrame) -> dict[str, float]:
    """Compute each feature's exact median from :func:`value_counts` output, omitting all-null features.

    Uses a running total because Spark's ``median`` collects all distinct values in a single task.
    """
    cumulative = with_running_total(
        counts.filter(F.col("value").isNotNull()), ["value"], F.col("n"), ["feature"]
    )
    is_middle = F.col("total").between(
        2 * F.col("preceding"), 2 * (F.col("preceding") + F.col("n"))
    )
    return dict(
        cumulative.filter(is_middle).groupBy("feature").agg(F.avg("value")).collect()
    )


def feature_stats(body_counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's counts, range and median, plus its mean and standard deviation after median imputation."""
    counts = value_counts(body_counts, features)
    medians = exact_medians(counts)
    medians_df = create_local_df(
        body_counts.sparkSession,
        [(name, medians.get(name)) for name in features],
        "feature string, median_value double",
    )
    # Centering on the median makes imputed values 0 and avoids catastrophic cancellation in the variance.
    n = F.col("n")
    value = F.col("value")
    offset = F.col("value") - F.col("median_value")
    mean_offset = F.sum(n * offset) / F.sum(n)
    variance = F.sum(n * offset * offset) / F.sum(n) - mean_offset * mean_offset
    return (
        counts.join(F.broadcast(medians_df), "feature")
        .unionByName(medians_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            total(F.when(value.isNotNull(), n)).alias("n_present"),
            total(F.when(value.isNull(), n)).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("median_value").alias("median_value"),
            (F.max("median_value") + mean_offset).alias("mean_value"),
            F.sqrt(variance).alias("std_value"),
        )
    )


def z_scores(body_counts: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Return an expression per feature that imputes and standardizes it using statistics from ``body_counts``."""

    def standardize(stats: Row) -> Column:
        if not stats.n_present:
            return F.lit(0.0)
        return (
            F.coalesce(stats.feature, F.lit(stats.median_value)) - stats.mean_value
        ) / (stats.std_value or 1.0)

    return {
        stats.feature: standardize(stats)
        for stats in feature_stats(body_counts, features).collect()
    }


def most_frequent_labels(
    body_counts: DataFrame, features: Sequence[str]
) -> dict[str, str]:
    """Return the mode of each feature that has one, ignoring 'unknown' and breaking ties by the smallest value."""
    known_counts = value_counts(body_counts, features).filter(F.col("value") != UNKNOWN)
    return dict(
        top_k_per_group(known_counts, ["feature"], [F.desc("n"), "value"], 1)
        .select("feature", "value")
        .collect()
    )


def impute_labels(df: DataFrame, body_counts: DataFrame) -> DataFrame:
    """Impute unknown bra and cup sizes with their modes in ``body_counts``, and flag the imputed values."""
    modes = most_frequent_labels(body_counts, CATEGORICAL_FEATURES)
    for name, flag_column in zip(CATEGORICAL_FEATURES, ("bra_filled", "cup_filled")):
        df = df.withColumn(flag_column, (F.col(name) == UNKNOWN) & F.lit(name in modes))
        df = df.withColumn(
            name, F.when(F.col(flag_column), modes.get(name)).otherwise(F.col(name))
        )
    return df


def estimate_quartiles(
    df: DataFrame,
    group_column: str,
    features: Sequence[str],
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate the quartiles of each feature per ``group_column`` value, using fixed-size mergeable sketches."""
    percentiles = [25, 50, 75]
    approx_quartiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    return (
        df.unpivot(group_column, list(features), "feature", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(group_column, "feature")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(percentiles), approx_quartiles).alias("estimates"),
        )
        .select(
            group_column,
            "feature",
            "n_values",
            F.explode("estimates").alias("percent", "estimate"),
        )
        .select(group_column, "feature", "percent", "n_values", "estimate")
    )
