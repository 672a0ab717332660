"""Summary statistics for the rentals, and the train set's coverage of the holdout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.functions.keys import PAIR_KEYS, context_from_tag
from hemline.functions.numeric import percent, total
from hemline.operators.catalog import product_names
from hemline.operators.cleaning import union_splits
from hemline.operators.collaborative import has_pair_keys, filter_rated_rentals
from hemline.operators.list_quality import drop_null_contexts
from hemline.scaling.frames import aggregate_to_rows


def group_sizes(rentals: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the rental count, user count and share of rentals per split and body group."""
    return (
        union_splits(rentals, holdout)
        .filter(F.col("body_group").isNotNull())
        .groupBy("split", "body_group")
        .agg(
            F.count("*").alias("n_rentals"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .withColumn(
            "share",
            F.col("n_rentals") / F.sum("n_rentals").over(Window.partitionBy("split")),
        )
    )


def context_profiles(rentals: DataFrame) -> DataFrame:
    """Return the rental, user and product counts, mean height and mean rating of each context."""
    return (
        drop_null_contexts(rentals)
        .groupBy("context", "body_group", "rented_for")
        .agg(
            F.count("*").alias("n_rentals"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("product_code").alias("n_products"),
            F.avg("height_cm").alias("mean_height_cm"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def product_stats(rentals: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the name, rental count, user count and mean rating of each rented product."""
    return (
        rentals.filter(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            F.count("*").alias("n_rentals"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
        .join(product_names(articles), "product_code", "left")
        .select("product_code", "prod_name", "n_rentals", "n_users", "mean_rating")
    )


def _split_presence(splits: DataFrame, *keys: str) -> DataFrame:
    """Count each key's rows per split, and flag whether the model uses any of its train rows.

    Aggregating the union of the splits avoids a join between them.
    """
    is_train = F.col("split") == "train"
    return splits.groupBy(*keys).agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.max(is_train & has_pair_keys() & F.col("rating").isNotNull()).alias(
            "in_model"
        ),
    )


def match_rates(rentals: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row counting the holdout products, rows and contexts covered by the train set and the model."""
    entities = F.create_map(
        F.lit("product"), "product_code", F.lit("context"), "context"
    )
    entity_rows = union_splits(rentals, holdout).select(
        "*", F.explode(entities).alias("entity", "value")
    )
    in_train = F.col("n_train") > 0
    in_test = F.col("n_test") > 0
    in_model = F.col("in_model")

    def is_entity(entity: str) -> Column:
        return (F.col("entity") == entity) & F.col("value").isNotNull()

    def overlap_metrics(entity: str) -> list[Column]:
        n_train, n_test, n_common = (
            F.count_if(is_entity(entity) & condition)
            for condition in (in_train, in_test, in_train & in_test)
        )
        return [
            n_train.alias(f"train_{entity}s"),
            n_test.alias(f"test_{entity}s"),
            n_common.alias(f"common_{entity}s"),
            percent(n_common, n_test).alias(f"{entity}_match_pct"),
        ]

    n_test_rows = total(F.when(F.col("entity") == "product", F.col("n_test")))

    def row_coverage_metrics(name: str, is_covered: Column) -> list[Column]:
        n_covered = total(F.when(is_entity("product") & is_covered, F.col("n_test")))
        return [
            n_covered.alias(f"rows_in_{name}"),
            percent(n_covered, n_test_rows).alias(f"rows_in_{name}_pct"),
        ]

    return _split_presence(entity_rows, "entity", "value").agg(
        *overlap_metrics("product"),
        n_test_rows.alias("test_rows"),
        *row_coverage_metrics("train", in_train),
        F.count_if(is_entity("product") & in_model).alias("model_products"),
        *row_coverage_metrics("model", in_model),
        *overlap_metrics("context"),
    )


def estimate_match_counts(
    rentals: DataFrame, holdout: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct products, contexts and pairs in each split, in their union and in their intersection.

    Only six HyperLogLog sketches per task are shuffled; the intersection is derived by inclusion-exclusion.
    """
    hashes = {
        "product": F.when(
            F.col("product_code").isNotNull(), F.xxhash64("product_code")
        ),
        "context": F.when(F.col("context").isNotNull(), F.xxhash64("context")),
        "pair": F.when(has_pair_keys(), F.xxhash64(*PAIR_KEYS)),
    }

    def sketch_struct(name: str) -> Column:
        sketch = F.hll_sketch_agg(name, sketch_bits)
        return F.struct(
            F.lit(name).alias("entity"),
            F.count(name).alias("n"),
            sketch.alias("sketch"),
        )

    def build_sketches(df: DataFrame) -> DataFrame:
        hashed = df.select(*(value.alias(name) for name, value in hashes.items()))
        return aggregate_to_rows(hashed, map(sketch_struct, hashes))

    def pivot_by_split(value: Column, suffix: str) -> list[Column]:
        return [
            F.max(F.when(F.col("split") == name, value)).alias(f"{name}_{suffix}")
            for name in ("train", "test")
        ]

    n_common = (
        F.col("train_estimate") + F.col("test_estimate") - F.col("union_estimate")
    )
    return (
        union_splits(build_sketches(rentals), build_sketches(holdout))
        .groupBy("entity")
        .agg(
            *pivot_by_split(F.col("n"), "rows"),
            *pivot_by_split(F.hll_sketch_estimate("sketch"), "estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("union_estimate"),
        )
        .withColumn(
            "common_estimate",
            F.greatest(F.least(n_common, "train_estimate", "test_estimate"), F.lit(0)),
        )
    )


def context_coverage(rentals: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count each context's rows per split, its rated products, and the holdout rows those products cover."""
    return (
        _split_presence(drop_null_contexts(union_splits(rentals, holdout)), *PAIR_KEYS)
        .groupBy("context")
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_test").alias("n_test"),
            F.count_if("in_model").alias("n_model_products"),
            total(F.when(F.col("in_model"), F.col("n_test"))).alias("n_test_reachable"),
        )
        .withColumn("in_both", (F.col("n_train") > 0) & (F.col("n_test") > 0))
    )


def product_coverage(
    rentals: DataFrame, holdout: DataFrame, articles: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Flag whether each holdout product appears in the train set, the model, the catalog and the vectors."""
    products = (
        _split_presence(union_splits(rentals, holdout), "product_code")
        .filter(F.col("product_code").isNotNull() & (F.col("n_test") > 0))
        .select(
            "product_code",
            "n_test",
            (F.col("n_train") > 0).alias("in_train"),
            "in_model",
        )
    )
    for flag, table in (("in_catalog", articles), ("has_vector", vectors)):
        known_products = (
            table.select("product_code").distinct().withColumn(flag, F.lit(True))
        )
        products = products.join(known_products, "product_code", "left")
    return products.fillna(False)


def reconcile_tags(holdout: DataFrame, rentals: DataFrame) -> DataFrame:
    """Normalize each legacy context tag, count the rows whose context matches it, and flag whether it is in the model."""
    # Aggregate before normalizing the tags, so the regex runs on distinct values only.
    tag_groups = holdout.filter(F.col("context_tag").isNotNull()).groupBy(
        "context_tag", F.col("context").alias("own")
    )
    model_contexts = (
        filter_rated_rentals(rentals)
        .select("context")
        .distinct()
        .withColumn("in_model", F.lit(True))
    )
    return (
        tag_groups.count()
        .withColumn("context", context_from_tag("context_tag"))
        .groupBy("context_tag", "context")
        .agg(
            F.sum("count").alias("n_rows"),
            total(F.when(F.col("own") == F.col("context"), F.col("count"))).alias(
                "n_agreeing"
            ),
        )
        .join(model_contexts, "context", "left")
        .fillna(False)
        .select("context_tag", "context", "n_rows", "n_agreeing", "in_model")
    )
