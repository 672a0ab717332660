"""Rated rentals and their features, stored as bucketed tables so they can be joined repeatedly without a shuffle."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline import settings
from hemline.functions.keys import PAIR_KEYS
from hemline.functions.numeric import total
from hemline.operators.collaborative import filter_rated_rentals
from hemline.scaling.joins import join_lookup
from hemline.scaling.scratch import checkpoint
from hemline.sources import files
from hemline.sources.versions import load_version, save_version

_BUCKET_KEYS = [*PAIR_KEYS, "piece"]
_ROWS_PER_BUCKET = 2_000_000


@dataclass(frozen=True)
class FeatureStore:
    """Two tables in the session catalog, both bucketed and sorted by context, product and ``piece``.

    ``piece`` is a salt that prevents bucket skew: a hot pair's rentals are spread across several salt values, and its
    features are replicated for each one.
    """

    rentals: DataFrame
    features: DataFrame

    @classmethod
    def write(
        cls, rentals: DataFrame, candidates: DataFrame, folder: str
    ) -> FeatureStore:
        """Write a new version to ``folder``, with one file per bucket. The bucket count scales with the rental count."""
        spark = rentals.sparkSession
        labelled = filter_rated_rentals(rentals).select(
            "rental_id", "user_id", *PAIR_KEYS, "rating"
        )
        pair_counts = checkpoint(labelled.groupBy(PAIR_KEYS).count())
        n_rentals = pair_counts.agg(total("count")).first()[0]
        n_buckets = max(
            math.ceil(n_rentals / _ROWS_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        hot_pairs = pair_counts.withColumn(
            "pieces", F.ceil(F.col("count") / settings.HOT_KEY_ROWS.of(spark))
        ).filter("pieces > 1")
        n_salts = F.coalesce("pieces", F.lit(1))
        salt = F.pmod(F.xxhash64("rental_id"), n_salts)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        with_salt_counts = join_lookup(
            labelled, hot_pairs, PAIR_KEYS, spread_by="rental_id", counted_in="count"
        )
        tables = {
            "rentals": with_salt_counts.select(*labelled.columns, salt.alias("piece")),
            "features": candidates.join(hot_pairs, PAIR_KEYS, "left").select(
                *candidates.columns, all_salts.alias("piece")
            ),
        }

        def write_tables(path: str) -> None:
            for name, df in tables.items():
                writer = (
                    df.repartition(n_buckets, *_BUCKET_KEYS)
                    .write.bucketBy(n_buckets, *_BUCKET_KEYS)
                    .sortBy(*_BUCKET_KEYS)
                )
                writer.saveAsTable(
                    _catalog_table_name(path, name),
                    "parquet",
                    path=files.get_qualified_uri(spark, files.join(path, name)),
                )

        schemas = {name: df.schema.toNullable().toDDL() for name, df in tables.items()}
        save_version(
            spark, folder, "store", write_tables, buckets=n_buckets, layouts=schemas
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> FeatureStore:
        """Open the latest version in ``folder``, registering its tables in the session catalog if they are missing."""
        path, metadata = load_version(spark, folder, "store")
        bucket_spec = "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(
            ", ".join(_BUCKET_KEYS), metadata["buckets"]
        )
        for name, schema in metadata["layouts"].items():
            table = _catalog_table_name(path, name)
            location = files.get_qualified_uri(spark, files.join(path, name))
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {bucket_spec} LOCATION {location!r}"
            )
        return cls(
            **{
                name: spark.table(_catalog_table_name(path, name))
                for name in metadata["layouts"]
            }
        )

    def training_rows(self) -> DataFrame:
        """Join each rated rental to its pair's features with a bucketed sort-merge join, filling nulls with zero."""
        feature_cols = self.features.drop(*_BUCKET_KEYS).columns
        joined = self.rentals.join(self.features.hint("merge"), _BUCKET_KEYS, "left")
        return joined.select(*self.rentals.drop("piece").columns, *feature_cols).fillna(
            0, feature_cols
        )

    def candidates(self) -> DataFrame:
        return self.features.filter("piece = 0").drop("piece")


def _catalog_table_name(path: str, table: str) -> str:
    return f"hemline_{table}_{path.rpartition('-')[2]}"
