"""Normalize the two review sources to common units and track the rows dropped during cleaning.

Rental reviews are the training set and shop reviews are the test set. The ``parse_*`` functions add the same
columns to both, so all downstream steps are shared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.functions import measurements as M
from hemline.functions.numeric import clip
from hemline.scaling.counters import ObservedFrame
from hemline.scaling.scratch import checkpoint

BODY_COLUMNS = ["height_cm", "weight_kg", "bra_size", "cup_size", "size_scaled"]

# Cleaning steps in order, each mapped to the status of a review that fails it.
_STEP_REJECT_REASONS = {
    "dress": "not_dress",
    "height": "bad_height",
    "size": "bad_size",
}
CLEAN = "clean"

# The category value for dresses in each source.
_RENTAL_DRESS_CATEGORY = "dress"
_SHOP_DRESS_CATEGORY = "dresses"


def parse_rental_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``is_dress`` and the parsed measurements. Unparseable values become null or 'unknown'."""
    band, cup = M.split_bust("bust_size")
    return _parse_measurements(reviews, _RENTAL_DRESS_CATEGORY).withColumns(
        {"bra_size": band, "cup_size": cup}
    )


def parse_shop_reviews(reviews: DataFrame) -> DataFrame:
    """Add the same columns as :func:`parse_rental_reviews`, rescaling five-point quality to a ten-point ``rating``."""
    return _parse_measurements(reviews, _SHOP_DRESS_CATEGORY).withColumns(
        {
            "rating": M.ten_point_rating("quality"),
            "rented_for": F.lit(None).cast("string"),
            "bra_size": M.band_label(F.col("bra_size")),
            "cup_size": M.cup_label("cup_size"),
        }
    )


def _parse_measurements(reviews: DataFrame, dress_category: str) -> DataFrame:
    return reviews.withColumns(
        {
            "is_dress": F.col("category").eqNullSafe(dress_category),
            "height_cm": M.height_cm("height"),
            "weight_kg": M.weight_kg("weight"),
            "size_number": M.size_number("size"),
        }
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets on their common columns, labeling each row with its ``split``."""
    common_columns = [
        name for name in train.columns if name in test.columns and name != "split"
    ]
    return train.select(F.lit("train").alias("split"), *common_columns).unionByName(
        test.select(F.lit("test").alias("split"), *common_columns)
    )


def status() -> Column:
    """Return the reject reason for the first cleaning step that a parsed review fails, or 'clean'."""
    return (
        F.when(~F.col("is_dress"), _STEP_REJECT_REASONS["dress"])
        .when(F.col("height_cm").isNull(), _STEP_REJECT_REASONS["height"])
        .when(F.col("size_number").isNull(), _STEP_REJECT_REASONS["size"])
        .otherwise(CLEAN)
    )


@dataclass(frozen=True)
class SizeScaler:
    """Min-max scaler that maps the range of garment sizes seen in training to [0, 10]."""

    low: float | None
    high: float | None

    @classmethod
    def fit(cls, parsed_reviews: DataFrame) -> SizeScaler:
        size = F.when(status() == CLEAN, F.col("size_number"))
        return cls(*parsed_reviews.agg(F.min(size), F.max(size)).first())

    def of(self, size: Column) -> Column:
        if self.low == self.high:
            return F.lit(5.0)
        return clip(10 * (size - self.low) / (self.high - self.low), 0.0, 10.0)


def clean(parsed_reviews: DataFrame, scaler: SizeScaler) -> DataFrame:
    """Keep the reviews whose :func:`status` is 'clean' and add ``size_scaled``."""
    valid_reviews = parsed_reviews.filter(
        "is_dress AND height_cm IS NOT NULL AND size_number IS NOT NULL"
    )
    return valid_reviews.withColumn("size_scaled", scaler.of(F.col("size_number")))


def clean_splits(
    rental_reviews: DataFrame, shop_reviews: DataFrame, scaler: SizeScaler
) -> DataFrame:
    return union_splits(
        clean(parse_rental_reviews(rental_reviews), scaler),
        clean(parse_shop_reviews(shop_reviews), scaler),
    )


def _count_distinct_measurements(rental_reviews: DataFrame) -> DataFrame:
    """Count each combination of raw measurements before parsing, so heavily repeated values are parsed only once."""
    grouped = rental_reviews.filter(
        F.col("category") == _RENTAL_DRESS_CATEGORY
    ).groupBy("category", "height", "bust_size", "size")
    return parse_rental_reviews(
        grouped.agg(F.count("*").alias("n"), F.lit(None).cast("string").alias("weight"))
    )


def fit_size_scaler(rental_reviews: DataFrame) -> SizeScaler:
    return SizeScaler.fit(_count_distinct_measurements(rental_reviews))


def prepare_train_bodies(rental_reviews: DataFrame) -> tuple[DataFrame, SizeScaler]:
    """Return the cleaned training measurements with review counts ``n`` and the fitted size scaler, in one scan."""
    body_counts = checkpoint(_count_distinct_measurements(rental_reviews))
    scaler = SizeScaler.fit(body_counts)
    return clean(body_counts, scaler), scaler


def funnel(parsed_reviews: DataFrame) -> DataFrame:
    """Count the remaining, dropped and unrated rows after each cleaning step, in a single pass."""
    return (
        _with_last_step(parsed_reviews).agg(_funnel_steps()).select(F.inline("steps"))
    )


class ObservedFunnel(ObservedFrame):
    """Collect the :func:`funnel` counts of parsed reviews as observed metrics of the action that consumes ``rows``."""

    def __init__(self, parsed_reviews: DataFrame):
        super().__init__(_with_last_step(parsed_reviews), _funnel_steps())
        self.rows = self.rows.drop("last_step")

    def steps(self) -> list[dict]:
        return [step.asDict() for step in self.values()["steps"]]


def _with_last_step(parsed_reviews: DataFrame) -> DataFrame:
    return parsed_reviews.withColumn(
        "last_step",
        F.array_position(F.lit([*_STEP_REJECT_REASONS.values(), CLEAN]), status()),
    )


def _funnel_steps() -> Column:
    step_exprs = [
        f"""struct(
            {number} AS step_no, '{name}' AS step_name,
            count_if(last_step >= {number}) AS n_rows,
            count_if(last_step = {number - 1}) AS n_dropped,
            count_if(last_step >= {number} AND rating IS NULL) AS n_unrated)"""
        for number, name in enumerate(["loaded", *_STEP_REJECT_REASONS], start=1)
    ]
    return F.array(*map(F.expr, step_exprs)).alias("steps")


def find_unparseable_values(reviews: DataFrame, fields: list[str]) -> DataFrame:
    """Return each distinct unparseable value of the given fields, with its frequency and first review id."""
    raw_value = F.col("raw_value")
    parsed_values = {
        "height": M.height_cm(raw_value),
        "weight": M.weight_kg(raw_value),
        "bust_size": F.nullif(M.split_bust(raw_value)[0], F.lit(M.UNKNOWN)),
        "size": M.size_number(raw_value),
    }
    is_unparseable = F.coalesce(
        *(
            F.when(F.col("field") == name, parsed_values[name].isNull())
            for name in fields
        )
    )
    # The filter references an aggregate to prevent predicate pushdown below the groupBy, so each value is parsed once.
    return (
        reviews.unpivot("review_id", fields, "field", "raw_value")
        .filter(raw_value.isNotNull())
        .groupBy("field", "raw_value")
        .agg(F.count("*").alias("n_rows"), F.min("review_id").alias("first_review_id"))
        .filter(F.when(F.col("n_rows") > 0, is_unparseable))
    )
